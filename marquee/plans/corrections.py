"""Following the source's own corrections of movie ids: merges and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.session import new_work_dir
from marquee.sources.landed import is_complete_object


def latest_answers(payloads: DataFrame) -> DataFrame:
    """What the source last said of each requested id: movie_id, and target, the id it answered
    with; NULL if it answered that the movie doesn't exist.

    Failed and unreadable responses, and those without an id, say nothing.
    """
    answered = F.when((F.col("http_status") == 200) & is_complete_object(F.col("body")), F.from_json("body", "id decimal(38,6)")["id"].try_cast("long"))
    told = (payloads.select("movie_id", "fetched_at", "fetch_id", "http_status", answered.alias("target"))
            .where((F.col("http_status") == 404) | F.col("target").isNotNull()))
    return told.groupBy("movie_id").agg(F.max(F.struct("fetched_at", "fetch_id", "target"))["target"].alias("target"))


def corrected_ids(answers: DataFrame) -> DataFrame:
    """One row per merged or deleted id: id and surviving_id (NULL if deleted).

    answers: rows of :func:`latest_answers`. Merges are followed to the first id that isn't merged itself; ids merged into a deleted one
    are deleted too. The smallest id of a circle of merges counts as unchanged.
    Each round doubles how far every id has been followed, so chains of n merges take log(n) rounds.
    """
    spark = answers.sparkSession
    # least: the smallest id passed on the way. done: the end of the way is reached.
    merged = answers.where(F.col("target") != F.col("movie_id"))
    deleted = answers.where(F.col("target").isNull()).select(F.col("movie_id").alias("id"), F.lit(None).cast("long").alias("surviving_id"))
    steps = merged.select(F.col("movie_id").alias("id"), "target", F.least("movie_id", "target").alias("least"), F.lit(False).alias("done"))
    reached, rounds = 1, steps.count()
    while True:
        path = new_work_dir(spark, "merges")
        steps.write.parquet(path)
        steps = spark.read.schema(steps.schema).parquet(path)
        if reached > rounds or steps.where(~F.col("done")).isEmpty():
            break
        onward = steps.select(F.col("id").alias("target"), F.col("target").alias("next"), F.col("least").alias("next_least"), F.col("done").alias("next_done"))
        ended = F.col("next").isNull()
        steps = steps.join(onward, "target", "left").select(
            "id", F.coalesce("next", "target").alias("target"), F.least("least", "next_least").alias("least"),
            (ended | F.coalesce("next_done", F.lit(False))).alias("done"))
        reached *= 2
    # Ids that still go on after as many steps as there are merges run into a circle, and have
    # passed all of it since their target, which lies on it.
    circles = steps.where(~F.col("done")).select(F.col("id").alias("end"), F.col("least").alias("circle_least"))
    ends = (steps.withColumnRenamed("target", "end").join(circles, "end", "left")
            .select("id", F.coalesce("circle_least", "end").alias("end")))
    gone = deleted.select(F.col("id").alias("end"), F.lit(True).alias("gone"))
    return (ends.join(gone, "end", "left").select("id", F.when(F.col("gone").isNull(), F.col("end")).alias("surviving_id"))
            .where(F.col("surviving_id").isNull() | (F.col("surviving_id") != F.col("id"))).unionAll(deleted))


def reconcile_source_ids(spark: SparkSession, raw: DataFrame, payloads: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write the raw table with the source's corrections, and report them.

    The new table at ``path`` has surviving ids in place of merged ones; other values stay. Rows of
    deleted ids go to ``quarantine_path`` instead. ``raw`` itself stays as it is, so readers can
    use it until they turn to the new table. Returns, for each merged or deleted id with raw
    rows: id, action, surviving_id and raw_rows.
    """
    corrections_path = new_work_dir(spark, "corrections")
    corrected_ids(latest_answers(payloads)).write.parquet(corrections_path)
    corrections = spark.read.parquet(corrections_path)
    corrected = raw.join(corrections.withColumn("corrected", F.lit(True)), "id", "left")
    deleted = F.col("corrected").isNotNull() & F.col("surviving_id").isNull()
    corrected.where(~deleted).withColumn("id", F.coalesce("surviving_id", "id")).select(*schemas.RAW_COLUMNS).write.parquet(path)
    corrected.where(deleted).select(*schemas.RAW_COLUMNS).write.parquet(quarantine_path)
    counts = raw.groupBy("id").agg(F.count(F.lit(1)).alias("raw_rows"))
    return counts.join(corrections, "id").select(
        "id", F.when(F.col("surviving_id").isNull(), "deleted").otherwise("merged").alias("action"), "surviving_id", "raw_rows")
