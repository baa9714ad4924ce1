"""Fixity audit of replicated web archives with Merkle trees.

Every record of an archive volume is hashed; the hashes of the records that begin in one range
of offsets are hashed together, and so on over wider ranges up to one root per volume. Two
replicas are compared from the roots down, and only the ranges below a differing one are read
further, which ends at the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import written

LEAF_BYTES = 64 << 10
FANOUT = 16
VOLUME_PAGES = 1000


def warc_records(pages: DataFrame, volume_pages: int = VOLUME_PAGES) -> DataFrame:
    """pages (page_id, url, html) as WARC response records: volume, offset and record (binary).

    Pages fill volumes in the order of page_id, volume_pages ids to each, and follow each other
    without gaps. NULL urls and bodies are empty; pages without an id share volume -1.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.format_string("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: %s\r\n"
                           "Content-Type: text/html\r\nContent-Length: %d\r\n\r\n",
                           F.coalesce("url", F.lit("")), F.octet_length(body))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    volume = F.coalesce(F.floor(F.col("page_id") / volume_pages), F.lit(-1)).cast("long")
    before = Window.partitionBy("volume").orderBy("page_id", "url", F.xxhash64("record")).rowsBetween(
        Window.unboundedPreceding, -1)
    return (pages.select("page_id", "url", record.alias("record"), volume.alias("volume"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)))
            .select("volume", "offset", "record"))


def record_digests(records: DataFrame) -> DataFrame:
    """The leaves of a tree: volume, offset, length and SHA-256 of each record.

    Repeated rows count once. Different records at one offset are hashed together, in order.
    """
    digests = records.select("volume", "offset", F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("length"),
                             F.coalesce(F.sha2("record", 256), F.lit("")).alias("digest"))
    merged = F.array_sort(F.collect_set("digest"))
    return digests.groupBy("volume", "offset").agg(
        F.max("length").alias("length"),
        F.when(F.size(merged) == 1, merged[0]).otherwise(F.sha2(F.array_join(merged, ","), 256)).alias("digest"))


def _wider(nodes: DataFrame, width: int) -> DataFrame:
    """Digests of offset ranges of the given width, from those of the records or ranges inside."""
    children = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    lines = F.transform(children, lambda c: F.concat_ws(":", c["offset"].cast("string"), c["digest"]))
    return (nodes.groupBy("volume", (F.col("offset") - F.pmod("offset", F.lit(width))).alias("offset"))
            .agg(F.sha2(F.array_join(lines, ","), 256).alias("digest")))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    def side(nodes, name):
        return nodes.select("volume", "offset", F.struct(*(c for c in nodes.columns if c not in ("volume", "offset"))).alias(name))

    return (side(left, "expected").join(side(right, "found"), ["volume", "offset"], "full")
            .where(~F.col("expected.digest").eqNullSafe(F.col("found.digest"))))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """One row per record in which the replica differs: volume, offset, length (in the original,
    or in the replica if only that has it), status (changed, missing or extra) and both digests.

    original and replica: volume, offset and record. Equal replicas, two empty ones too, give
    no rows. NULL records hash as empty ones of their own; rows without a volume or offset
    can't be located and are left out.
    """
    located = F.col("volume").isNotNull() & F.col("offset").isNotNull()
    trees = [[written(record_digests(r.where(located)), "fixity")] for r in (original, replica)]
    furthest = reduce(max, (t[0].agg(F.max("offset")).first()[0] or 0 for t in trees))
    widths = [LEAF_BYTES]
    while widths[-1] <= furthest:
        widths.append(widths[-1] * FANOUT)
    for tree in trees:
        for width in widths:
            tree.append(written(_wider(tree[-1], width), "fixity"))
    suspects = _differing(trees[0][-1], trees[1][-1])
    for level in range(len(widths) - 1, -1, -1):
        width = widths[level]
        above = suspects.select(F.col("volume").alias("_volume"), F.col("offset").alias("_offset"))

        def below(nodes):
            offset = nodes["offset"]
            inside = (nodes["volume"] == above["_volume"]) & (offset - F.pmod(offset, F.lit(width)) == above["_offset"])
            return nodes.join(above, inside, "left_semi")

        suspects = written(_differing(below(trees[0][level]), below(trees[1][level])), "fixity")
    status = (F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed"))
    return suspects.select("volume", "offset", F.coalesce("expected.length", "found.length").alias("length"),
                           status.alias("status"), F.col("expected.digest").alias("expected_sha256"),
                           F.col("found.digest").alias("found_sha256"))
