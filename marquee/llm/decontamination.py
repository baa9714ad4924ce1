"""Benchmark passages in training documents, found with a positional inverted index.

Benchmark items are cut into windows of consecutive words. A window can only occur where its two
rarest words do, each at its own offset, so the index stores the positions of just those words.
Their lists, shifted to where the window would begin, are intersected; what remains is compared
with the document's own words. Lists that nearly meet mark edited passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, written

WINDOW_WORDS = 10
SLACK = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(folded: Column) -> Column:
    """Runs of letters, digits and all non-ASCII characters, as an array."""
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def text_words(text: Column) -> Column:
    """Words of a text, with A-Z (and no other letters) in lower case."""
    return split_words(F.translate(text, UPPER, LOWER))


def item_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """item_id and phrase (words joined by spaces) of each window; a shorter item is one window."""
    words = benchmark.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (width - 1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.array_join(F.slice("words", F.col("start"), width), " ").alias("phrase")).distinct())


def term_ids(words: Column) -> Column:
    """Small numbers for words. Two words may share one, which only adds places to compare."""
    return F.transform(words, lambda w: F.hash(w))


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index: one row (doc, position from 0, term) per occurrence of a term."""
    occurrences = docs.select("doc", F.posexplode("terms").alias("position", "term"))
    return occurrences.join(terms, "term", "left_semi")


def find_phrases(docs: DataFrame, phrases: DataFrame, slack: int = SLACK) -> DataFrame:
    """Where phrases may begin: doc, phrase, start and shift.

    docs: doc and terms, the ids of its words. phrases: phrase, without repeats. Both have A-Z in lower case.
    shift is 0 where the phrase's two rarest words stand at the right distance, and otherwise
    tells by how many words, at most slack, they miss it.
    """
    split = phrases.select("phrase", F.posexplode(term_ids(F.split("phrase", " "))).alias("offset", "term"))
    wanted = written(split.select("term").distinct(), "terms")
    frequency = docs.select(F.explode("terms").alias("term")).join(wanted, "term", "left_semi").groupBy("term").count()
    ranked = (split.join(frequency, "term", "left")
              .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct(
                  F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"))).alias("by_rarity"))
              .where(F.col("by_rarity")[0]["count"] > 0))
    rarest = F.col("by_rarity")[0]
    second = F.coalesce(F.get("by_rarity", F.lit(1)), rarest)
    anchors = written(ranked.select("phrase", rarest.alias("first"), second.alias("second")), "phrases")
    terms = written(anchors.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct(), "terms")
    index = written(index_terms(docs, terms), "index")

    begun = (index.join(anchors.withColumn("term", F.col("first.term")), "term")
             .select("doc", "phrase", (F.col("position") - F.col("first.offset")).alias("start"), F.col("second.term").alias("term"),
                     F.col("second.offset").alias("offset"), F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("shift"))
             .withColumn("position", F.col("start") + F.col("offset") + F.col("shift")))
    return begun.join(index, ["doc", "term", "position"]).select("doc", "phrase", "start", "shift")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, *, width: int = WINDOW_WORDS,
                           slack: int = SLACK, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the benchmark passages that it holds.

    n_words: its words. n_hit: those inside an occurrence of a window. n_items and items_sha256:
    the number of items with occurring windows, and the SHA-256 of their ids, sorted as strings
    and joined by commas. contaminated: n_hit > 0. n_near_items: items of which a window's
    rarest words stand close to their places, without an exact occurrence of any window.

    benchmark: item_id and text. NULL texts have no words; items without words, and an empty
    benchmark, match nothing. Items of equal ids count as one, and NULL ids only as hits.
    Repeated documents each give a row.
    """
    key = F.xxhash64(id_col, text_col).alias("doc")
    documents = written(docs.select(F.col(id_col).alias("id"), key,
                                    term_ids(text_words(F.col(text_col))).alias("terms")), "words")
    windows = written(item_windows(benchmark, width), "windows")
    found = written(find_phrases(documents.select("doc", "terms"), windows.select("phrase").distinct(), slack), "places")

    suspects = written(found.select("doc").distinct(), "suspects")
    texts = (docs.select(key, F.col(text_col).alias("text")).join(suspects, "doc", "left_semi")
             .dropDuplicates(["doc"]).select("doc", text_words(F.col("text")).alias("words")))
    items = windows.groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    places = (found.groupBy("doc", "phrase").agg(F.collect_set(F.when(F.col("shift") == 0, F.col("start"))).alias("starts"))
              .join(items, "phrase")
              .groupBy("doc").agg(F.collect_list(F.struct("phrase", "starts", "items")).alias("phrases")))

    def occurring(p: Column) -> Column:
        length = F.size(F.split(p["phrase"], " "))
        starts = F.filter(p["starts"], lambda s: (s >= 0) & (F.array_join(F.slice("words", s + 1, length), " ") == p["phrase"]))
        return F.struct(starts.alias("starts"), length.alias("length"), p["items"].alias("items"))

    exact = F.filter(F.transform("phrases", occurring), lambda p: F.size(p["starts"]) > 0)
    positions = F.flatten(F.transform("exact", lambda p: F.flatten(
        F.transform(p["starts"], lambda s: F.sequence(s, s + p["length"] - 1)))))
    near_items = F.array_except(F.flatten("phrases.items"), "hit_items")
    compared = (texts.join(places, "doc").withColumn("exact", exact)
                .withColumn("hit_items", F.array_sort(F.array_distinct(F.flatten("exact.items"))))
                .select(F.col("doc").alias("_doc"), "hit_items", F.size(F.array_distinct(positions)).alias("n_hit"),
                        F.size(near_items).alias("n_near_items")))

    def count(column: Column) -> Column:
        return F.coalesce(column.cast("long"), F.lit(0).cast("long"))

    return (documents.select("id", "doc", F.size("terms").alias("n_words"))
            .join(compared, F.col("doc") == F.col("_doc"), "left")
            .select(F.col("id").alias(id_col), count(F.col("n_words")).alias("n_words"), count(F.col("n_hit")).alias("n_hit"),
                    count(F.size("hit_items")).alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("hit_items", ","), F.lit("")), 256).alias("items_sha256"),
                    (count(F.col("n_hit")) > 0).alias("contaminated"), count(F.col("n_near_items")).alias("n_near_items")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
