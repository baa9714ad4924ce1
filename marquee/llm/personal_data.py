"""Personal data in documents: known formats, and identifiers found through their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by format. They seed a
bootstrapping extraction: the words around seeds form lexical patterns, a pattern is trusted as
far as the identifier-like strings in it are known, and strings in trusted patterns become known
in turn. Once a round reveals nothing new, every occurrence of a known string is reported,
whatever its format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import read_table, written
from marquee.llm.words import word_blocks

KINDS = ("email", "ip", "card", "phone")
TRUST = 0.8
CONTEXT_CHARS = 80

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
BORDER = r"\s\"'(),;:!?<>\[\]{}|"
# Tried only where a word begins, so that a long word without digits is read once.
IDENTIFIER = re.compile(rf"(?<![^{BORDER}])[^{BORDER}]*[0-9][^{BORDER}]*+")
IDENTIFIER_DIGITS = 6
# Like phone and card numbers: digit groups joined by single spaces, dots, hyphens or brackets.
DIGIT_GROUPS = re.compile(rf"(?<![^{BORDER}])\(?[0-9]++(?:(?:\)[ .-]?|[ .-]\(?|\()[0-9]++)+(?=[.-]*+(?:[{BORDER}]|$))")
# Like e-mail addresses, with any name for the host.
ADDRESS = re.compile(rf"(?<![^{BORDER}@])[^{BORDER}@]++@[^{BORDER}@]++")
WORD = re.compile(r"\w+")

SPAN = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])
MENTION = T.StructType([*SPAN.fields, T.StructField("instance", T.StringType()),
                        T.StructField("patterns", T.ArrayType(T.StringType()))])


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match, by kind, then start."""
    finders = (emails, ip_addresses, cards, phones)
    return [(k, *span) for k, find in enumerate(finders) for span in find(text)]


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the word on either side of it."""
    before = WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-2:]
    after = WORD.findall(text[end:end + CONTEXT_CHARS].lower())[:1]
    return ([" ".join(before) + " _"] if len(before) == 2 else []) + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds, and other strings with several digits or an @ (of kind None), with their patterns."""
    found = [(k, a, b, text[a:b], patterns_around(text, a, b)) for k, a, b in spans]
    taken = np.zeros(len(text) + 1, bool)
    for _, a, b in spans:
        taken[a:b] = True
    others = set()
    for m in IDENTIFIER.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".-"))
        if sum("0" <= c <= "9" for c in m[0]) >= IDENTIFIER_DIGITS and not taken[start:end].any():
            others.add((start, end))
    rest, at = [], 0
    for a, b in sorted((a, b) for _, a, b in spans):
        rest += [text[at:a], "|" * (b - max(a, at))]
        at = max(at, b)
    rest = "".join([*rest, text[at:]])
    others.update((m.start(), m.end()) for m in DIGIT_GROUPS.finditer(rest) if sum("0" <= c <= "9" for c in m[0]) >= IDENTIFIER_DIGITS)
    others.update((m.start(), m.start() + len(m[0].rstrip(".-"))) for m in ADDRESS.finditer(rest))
    return found + [(None, a, b, text[a:b], patterns_around(text, a, b)) for a, b in sorted(others)]


def find_known_formats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, spans (of known formats) and mentions of each document."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("spans", T.ArrayType(SPAN)),
                           T.StructField("mentions", T.ArrayType(MENTION))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(schema)
        marks = np.zeros(256, bool)
        marks[[*b"0123456789@"]] = True
        for batch in batches:
            spans, others = [], []
            for block in word_blocks(batch.column(1)):
                marked = np.diff(np.concatenate([[0], np.cumsum(marks[block.data])])[block.offsets]) > 0
                for k, has_mark in enumerate(marked):
                    text = batch.column(1)[block.row + k].as_py() if has_mark else ""
                    spans.append(known_formats(text))
                    others.append(mentions(text, spans[-1]))
            span = lambda s: dict(zip(SPAN.names, s))
            yield pa.record_batch([batch.column(0), pa.array([[span(s) for s in x] for x in spans], fields.field(1).type),
                                   pa.array([[dict(zip(MENTION.names, m)) for m in x] for x in others], fields.field(2).type)],
                                  schema=pa.schema([fields.field(0).with_type(batch.column(0).type), fields.field(1), fields.field(2)]))

    return docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(find, schema)


def bootstrap(edges: DataFrame, trust: float = TRUST) -> DataFrame:
    """Strings that trusted patterns reveal: instance and kind.

    edges: pattern, instance and kind (NULL unless the string has a known format). A pattern's
    trust in a kind is the sum of its strings' scores over their number plus one, so a few
    lucky hits are not enough; a string's score is that of its best pattern, and 1 for a seed.
    """
    edges = written(edges.distinct(), "mentions")
    seeds = edges.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    links = edges.select("pattern", "instance").distinct()
    sizes = links.groupBy("pattern").agg(F.count("*").alias("size"))
    unknown = links.join(seeds, "instance", "left_anti")
    scores, before, now = seeds, None, (0, None)
    # Higher scores can reveal more in a later round, so they have to settle too.
    while now != before:
        trusted = (links.join(scores, "instance").groupBy("pattern", "kind").agg(F.sum("score").alias("total"))
                   .join(sizes, "pattern").withColumn("score", F.col("total") / (F.col("size") + 1)).where(F.col("score") >= trust))
        revealed = written(unknown.join(trusted, "pattern").groupBy("instance", "kind").agg(F.max("score").alias("score")), "revealed")
        scores = seeds.unionAll(revealed)
        before, now = now, tuple(revealed.agg(F.count("*"), F.round(F.sum("score"), 3)).first())
    return revealed.groupBy("instance").agg(F.min_by("kind", F.struct(-F.col("score"), "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, *, trust: float = TRUST, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: its id, base and found, arrays of (kind, start, end).

    base: matches of known formats; found: identifiers that only their contexts reveal, which
    never overlap base ones, but may overlap each other. Kinds are indexes of KINDS; positions count code points, the end
    excluded. Both are sorted by kind and start. NULL and empty texts hold nothing; repeated
    rows each give a row.
    """
    # Stored row numbers tell repeated documents apart.
    rows = written(find_known_formats(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    known = bootstrap(each.select(F.explode("patterns").alias("pattern"), "instance", "kind"), trust)
    found = (each.where("kind is null").drop("kind").join(known, "instance")
             .groupBy(F.col("row").alias("_row")).agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("found")))
    return (rows.join(found, rows.row == found._row, "left")
            .select(F.col("id").alias(id_col), F.col("spans").alias("base"),
                    F.coalesce("found", F.array().cast(rows.schema["spans"].dataType)).alias("found")))


def _written_out(spans) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, **settings) -> DataFrame:
    """docs with every found span replaced by its kind, as in <email>; other columns stay.

    Rows without personal data are unchanged. Where spans of two kinds overlap, the one that
    begins first is replaced up to the end of the other.
    """
    key = F.xxhash64("doc_id", "text")
    found = (find_personal_data(docs.withColumn("_key", key), id_col="_key", **settings)
             .select(F.col("_key").alias("_found"), F.array_sort(F.transform(F.concat("base", "found"), lambda s: F.struct(
                 s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans"))
             .where(F.size("_spans") > 0).dropDuplicates(["_found"]))
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    text = F.col("text")

    def replace(done, span):
        begins_inside = span["start"] < done["end"]
        return F.struct(
            F.when(begins_inside, done["text"]).otherwise(F.concat(
                done["text"], F.substring(text, done["end"] + 1, span["start"] - done["end"]), names[span["kind"]])).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"))

    redacted = F.aggregate("_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), replace,
                           lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
    return (docs.join(found, key == found._found, "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(redacted)).select(docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, and all spans."""
    def of_kind(k: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")

    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return (find_personal_data(read_table(spark, data_dir, "documents"))
            .select("doc_id", *counts, F.sha2(_written_out("base"), 256).alias("base_sha256"),
                    _written_out(F.array_sort(F.concat("base", "found"))).alias("spans")))
