"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept. All but the last return documents
with their columns; the last one returns the mix.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, fertility, mixing, personal_data, similarity
from marquee.llm.tables import read_table, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with a key that rows share only if both their id and their text are equal."""
    return docs.withColumn("_key", F.xxhash64(F.isnull("doc_id"), "doc_id", F.isnull("text"), "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return _keyed(docs).join(rejected.select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    verdicts = fertility.quality_rules(_keyed(docs), vocabulary, id_col="_key")
    return _without(docs, verdicts.where(~F.col("kept")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.

    Rows with one id and text are one document and stay once. Documents without words all stay.
    """
    documents = docs.dropDuplicates(["doc_id", "text"])
    groups = similarity.similar_documents(_keyed(documents).withColumn("_id", F.struct("doc_id", "_key")), id_col="_id")
    copies = groups.where(F.col("_id") != F.col("component_id")).select(F.col("_id._key").alias("_key"))
    return _without(documents, copies)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontamination.contaminated_documents(_keyed(docs), read_table(spark, sf_dir, "benchmark"), id_col="_key")
    return _without(docs, found.where("contaminated"))


def personal_data_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.mix_sources(docs, mixing.rotating_weights(docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("personal data", personal_data_redaction),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the documents in a folder of tables, after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
