"""Documents that share most of their word n-grams, joined exactly through signature trees.

Two documents link when the Jaccard similarity of their sets of 5-word shingles reaches 0.75.
The join finds which documents are connected by links, without listing every link of a large
group:

1. Documents with equal sets become one. To link, two sets must share one of the rarest quarter
   of their shingles; these shingles are the roots of the search.
2. Each set is compared with a few others that it shares most roots with. The links found this way
   already connect most groups.
3. The groups become nodes of a signature tree: a bitmap of all their shingles, one of the
   shingles that all members have, and the range of their sizes. They bound the overlap of any
   two members. Pairs of nodes that share a root are followed down to pairs of sets only where
   the bound allows a link, and those sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, written
from marquee.llm.words import Block, mix, windows, word_blocks

SHINGLE_WORDS = 5
PERCENT = 75
BIT_COLUMNS = 16            # of 64 bits each
WIDE_BITS = 8192            # of a second bitmap, for sets that fill the first
WIDE_FROM = 500             # shingles
PIVOTS = 3
COMMON_COUNT = 10           # documents, from which a shingle counts as common
COMMON_SHINGLES = 1_000_000
LOCAL_REPEATS = 2

BITS = [f"b{k}" for k in range(BIT_COLUMNS)]


def shingle_sets(block: Block, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text of fewer words has its whole sequence as its only shingle, an empty one none.
    """
    rolled, at = windows(block, width)
    first = np.searchsorted(at, block.first)
    for k, count in enumerate(block.counts()):
        if count >= width:
            own = np.sort(rolled[first[k]:first[k + 1]])
            yield own[np.insert(own[1:] != own[:-1], 0, True)]
        elif count:
            words = block.hashes[block.first[k]:block.first[k + 1]]
            yield mix((words * np.arange(3, 3 + 2 * count, 2, dtype=np.uint64)).sum(keepdims=True))
        else:
            yield rolled[:0]


def set_id(shingles: np.ndarray) -> np.uint64:
    """A hash of a set, whatever its order."""
    return mix(np.array([mix(shingles).sum(dtype=np.uint64)]))[0]


def describe_sets(docs: DataFrame) -> DataFrame:
    """For each document its id, set, size and bitmap; and for shingles that are frequent
    within a batch, rows with only token and count."""
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, set long, size long, {', '.join(f'{b} long' for b in BITS)}, wide array<long>, token long, count long"

    names = ["id", "set", "size", *BITS, "wide", "token", "count"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for block in word_blocks(batch.column(1), fold_case=True):
                shingles = list(shingle_sets(block))
                bits, wide = [], []
                for s in shingles:
                    flags = np.zeros(WIDE_BITS, bool)
                    flags[s % np.uint64(WIDE_BITS)] = True
                    # The narrow bitmap is the wide one folded.
                    bits.append(np.packbits(flags.reshape(-1, 64 * BIT_COLUMNS).any(axis=0)).view(np.int64))
                    wide.append(np.packbits(flags).view(np.int64) if len(s) > WIDE_FROM else None)
                ids, nothing = np.array([set_id(s) for s in shingles], np.uint64), pa.nulls(block.texts, pa.int64())
                yield pa.record_batch([batch.column(0).slice(block.row, block.texts), ids.view(np.int64), np.array([len(s) for s in shingles]),
                                       *np.array(bits).T, pa.array(wide, pa.list_(pa.int64())), nothing, nothing], names=names)
                held.append(np.concatenate(shingles))
            if not held:
                continue
            ordered = np.concatenate(held)
            held.clear()
            ordered.sort()
            starts = np.flatnonzero(np.insert(ordered[1:] != ordered[:-1], 0, True)) if len(ordered) else np.zeros(0, int)
            counts = np.diff(np.append(starts, len(ordered)))
            often = counts >= LOCAL_REPEATS
            tokens, counts = ordered[starts[often]].view(np.int64), counts[often].astype(np.int64)
            nothing = pa.nulls(len(tokens), pa.int64())
            yield pa.record_batch([pa.nulls(len(tokens), batch.column(0).type), *[nothing] * (2 + BIT_COLUMNS),
                                   pa.nulls(len(tokens), pa.list_(pa.int64())), tokens, counts], names=names)

    return docs.mapInArrow(describe, schema)


def rare_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """token, set and early: the rarest shingles of each set, one of which any two linked sets share.

    In the common order of shingles, what precedes the first one that two sets share is missing
    from the other set. So that shingle is early in at least one of two linked sets.

    common: shingles that come last in the order, the most frequent ones at its end.
    """
    spark = docs.sparkSession
    by_value = np.argsort(common)
    shared = spark.sparkContext.broadcast((common[by_value], by_value))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            seen = set()
            for block in word_blocks(batch.column(1), fold_case=True):
                tokens, sets, early = [], [], []
                for s in shingle_sets(block):
                    own = set_id(s)
                    if not len(s) or own in seen:
                        continue
                    seen.add(own)
                    needed = len(s) - (PERCENT * len(s) + 99) // 100 + 1
                    if len(known):
                        place = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        is_common = known[place] == s
                        rest = s[is_common][np.argsort(rank[place[is_common]])]
                        s = np.concatenate([s[~is_common], rest])
                    tokens.append(s[:needed])
                    sets.append(np.full(needed, own, np.uint64))
                    early.append(np.arange(needed) * (100 + PERCENT) <= len(s) * (100 - PERCENT))
                if tokens:
                    yield pa.record_batch([np.concatenate(tokens).view(np.int64), np.concatenate(sets).view(np.int64),
                                           pa.array(np.concatenate(early))], names=["token", "set", "early"])

    return docs.mapInArrow(pick, "token long, set long, early boolean")


def shared_only(tokens: DataFrame) -> DataFrame:
    """The distinct rows of tokens that at least two sets have, one of them early."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
        if not columns:
            return
        token, own, early = (np.concatenate(c) for c in zip(*columns))
        columns.clear()
        order = np.argsort(token, kind="stable")
        token, own, early = token[order], own[order], early[order]
        repeated = np.append(token[1:] == token[:-1], False)
        repeated |= np.insert(repeated[:-1], 0, False)
        token, own, early = token[repeated], own[repeated], early[repeated]
        if not len(token):
            return
        order = np.lexsort((own, token))
        token, own, early = token[order], own[order], early[order]
        fresh = np.insert((token[1:] != token[:-1]) | (own[1:] != own[:-1]), 0, True)
        token, own, early = token[fresh], own[fresh], early[fresh]
        starts = np.flatnonzero(np.insert(token[1:] != token[:-1], 0, True))
        sets = np.diff(np.append(starts, len(token)))
        useful = np.repeat((sets > 1) & np.logical_or.reduceat(early, starts), sets)
        token, own, early = token[useful], own[useful], early[useful]
        for k in range(0, len(token), 100_000):
            yield pa.record_batch([token[k:k + 100_000], own[k:k + 100_000], pa.array(early[k:k + 100_000])],
                                  names=["token", "set", "early"])

    return tokens.repartition("token").mapInArrow(select, "token long, set long, early boolean")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that links reach) for the nodes of links (a, b).

    One link of each node already connects most of a group. Only links between the groups found
    that way are followed further, so a large group costs rows in proportion to its size.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    first = _labelled(links.groupBy("a").agg(F.min("b").alias("b")))

    def component(node: str) -> DataFrame:
        return first.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component"))

    # A node that is only ever the smaller one of a pair has a link from the larger one.
    across = written(links.join(component("a"), "a", "left").join(component("b"), "b", "left")
                     .select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b")).where("a != b").distinct(), "links")
    if across.isEmpty():
        return first
    merged = _labelled(across).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    every = first.unionAll(across.select(F.explode(F.array("a", "b")).alias("node"), F.col("node").alias("component"))).dropDuplicates(["node"])
    return every.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))


def _labelled(links: DataFrame) -> DataFrame:
    """Components of links (a, b): labels spread along links and through the labels themselves."""
    both = written(links.select("a", "b").unionAll(links.select("b", "a")), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component"))
    while True:
        labels = written(labels, "labels") if "before" not in labels.columns else labels
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        root = labels.select(F.col("node").alias("_node"), F.col("component").alias("root"))
        labels = written(lower.join(root, lower.component == root._node)
                         .select("node", "before", F.least("component", "root").alias("component")), "labels")
        if labels.where("component < before").isEmpty():
            return labels.select("node", "component")


def _possible_members(pairs: DataFrame, members: DataFrame, signatures: DataFrame, others: DataFrame) -> DataFrame:
    """The pairs (b, member of a) that the bounds allow, for pairs (a, b) of nodes.

    members: key and of, its node. signatures, others: the nodes of the members and of b.
    """
    member = members.join(signatures, "key").select(F.col("of").alias("a"), F.col("key").alias("member"), F.col("node").alias("a_node"))
    other = others.select(F.col("key").alias("b"), F.col("node").alias("b_node"))
    joined = pairs.join(other, "b").join(member, "a").where(_bound("a_node", "b_node"))
    return joined.select(F.col("b").alias("a"), F.col("member").alias("b"))


def _possible_wide(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose wide bitmaps, if both have one, allow a link."""
    def side(name: str) -> DataFrame:
        return leaves.select(F.col("set").alias(name), F.col("size").alias(f"{name}_size"), F.col("wide").alias(f"{name}_wide"))

    def lacking(x: str, y: str) -> Column:
        differences = F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q))))
        return F.coalesce(F.aggregate(differences, F.lit(0), lambda total, n: total + n), F.lit(0))

    most = F.least(F.col("a_size") - lacking("a_wide", "b_wide"), F.col("b_size") - lacking("b_wide", "a_wide"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 + PERCENT) * most >= PERCENT * (F.col("a_size") + F.col("b_size"))).select("a", "b"))


def verified(pairs: DataFrame, docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough to link.

    Their shingles are read again from one document each; leaves tells which.
    """
    pairs = written(_possible_wide(written(pairs, "pairs"), leaves), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    sets = written(_set_contents(docs, written(leaves.select("_id", "set").join(wanted, "set"), "wanted")), "contents")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set").alias(name), F.col("shingles").alias(f"{name}_shingles"))

    overlap = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - overlap
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * overlap >= PERCENT * union).select("a", "b"))


def _set_contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set and shingles of the wanted documents (id, set)."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), fold_case=True):
                shingles = list(shingle_sets(block))
                ends = np.cumsum([0, *map(len, shingles)])
                values = pa.array(np.concatenate(shingles).view(np.int64))
                yield pa.record_batch([batch.column(0).slice(block.row, block.texts),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["set", "shingles"])

    return (docs.join(wanted, docs.id.eqNullSafe(wanted._id)).select("set", "text")
            .mapInArrow(contents, "set long, shingles array<long>"))


def _bound(a: str, b: str) -> Column:
    """Whether members of two nodes can be similar enough: node a's shingles that b lacks can't
    be shared, nor the other way round."""
    def col(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    def lacking(x: str, y: str) -> Column:
        return reduce(Column.__add__, (F.bit_count(col(x, f"all_{c}").bitwiseAND(F.bitwise_not(col(y, f"any_{c}")))) for c in BITS))

    most = F.least(col(a, "largest") - lacking(a, b), col(b, "largest") - lacking(b, a))
    return ((100 + PERCENT) * most >= PERCENT * (col(a, "smallest") + col(b, "smallest")))


def _nodes(sets: DataFrame, key: str) -> DataFrame:
    """Signature nodes over the sets that share a key."""
    node = F.struct(F.min("size").alias("smallest"), F.max("size").alias("largest"),
                    *(F.bit_or(c).alias(f"any_{c}") for c in BITS), *(F.bit_and(c).alias(f"all_{c}") for c in BITS))
    return sets.groupBy(F.col(key).alias("key")).agg(node.alias("node"))


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose bound allows a link."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("key").alias(name), F.col("node").alias(f"{name}_node"))

    return pairs.join(side("a"), "a").join(side("b"), "b").where(_bound("a_node", "b_node")).select("a", "b")


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles and component_id, the smallest id that links
    reach from it, its own included.

    A-Z count as a-z. Documents with equal, not empty sets are linked. NULL and empty texts have
    no shingles and link with nothing. Repeated rows each give a row. A document of NULL id
    takes part; its component is the smallest other id, or NULL.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = written(describe_sets(docs), "sets")
    members = described.where("set is not null").select("id", "set", "size", *BITS, "wide")
    # This order only saves work: any order of shingles gives the same links. So the list may
    # end at a fixed length, which bounds what is broadcast.
    common = (described.where("token is not null").groupBy("token").agg(F.sum("count").alias("count"))
              .where(F.col("count") >= COMMON_COUNT).orderBy(F.desc("count"), "token").limit(COMMON_SHINGLES)
              .select("token").toPandas()["token"].to_numpy(np.int64).view(np.uint64)[::-1])
    roots = written(shared_only(rare_shingles(docs, common)), "roots")

    involved = roots.select("set").distinct()
    leaves = written(members.join(involved, "set").groupBy("set").agg(
        F.min("id").alias("_id"), F.first("size").alias("size"), *(F.first(c).alias(c) for c in [*BITS, "wide"])), "leaves")
    signatures = _nodes(leaves, "set")

    # Copies with changes of their own may be similar to their original only. It has the most
    # widely shared roots, so it is among the sets that others are compared with.
    spread = roots.join(roots.groupBy("token").count(), "token").groupBy("set").agg(F.sum("count").alias("spread"))
    central, scattered = F.struct("spread", "set"), F.struct(F.xxhash64("set"), "set")
    pivots = (roots.join(spread, "set").groupBy("token")
              .agg(F.min("set").alias("low"), F.max(central)["set"].alias("central"), F.min(scattered)["set"].alias("other")))
    closest = (roots.join(pivots, "token")
               .select(F.col("set").alias("a"), F.explode(F.array_distinct(F.array("low", "central", "other"))).alias("b"))
               .where("a != b").groupBy("a", "b").count()
               .groupBy("a").agg(F.sort_array(F.collect_list(F.struct("count", "b")), asc=False).alias("partners"))
               .select("a", F.explode(F.slice("partners", 1, PIVOTS)["b"]).alias("b")))
    links = written(verified(_possible(closest, signatures), docs, leaves), "links")
    groups = connected_components(links)

    grouped = written(leaves.join(groups, leaves.set == groups.node, "left")
                      .withColumn("group", F.coalesce("component", "set")).drop("node", "component", "wide"), "groups")
    by_token = roots.join(grouped.select("set", "group"), "set").groupBy("token", "group").agg(F.bool_or("early").alias("early"))
    first = by_token.where("early").select("token", F.col("group").alias("a"))
    second = by_token.select("token", F.col("group").alias("b"), F.col("early").alias("both"))
    pairs = (first.join(second, "token").where("a < b or (a > b and not both)")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    open_pairs = written(_possible(pairs, _nodes(grouped, "group")), "open-pairs")

    # One side is opened first: a member of a that can't link with anything in b goes no further.
    member = grouped.select(F.col("set").alias("key"), F.col("group").alias("of"))
    opened = _possible_members(open_pairs, member, signatures, _nodes(grouped, "group"))
    more = verified(_possible_members(opened, member, signatures, signatures), docs, leaves)
    components = connected_components(links.unionAll(more))

    labelled = (members.select("id", "set", "size").join(components, members.set == components.node, "left")
                .withColumn("group", F.coalesce("component", "set")).select("id", "size", "group"))
    smallest = labelled.groupBy(F.col("group").alias("_group")).agg(F.min("id").alias("smallest"))
    return (labelled.join(smallest, labelled.group == smallest._group)
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("smallest")).alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(read_table(spark, data_dir, "documents"))
