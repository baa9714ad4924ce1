"""A stored silver table whose upkeep costs what changed.

The table is a Parquet dataset partitioned by a hash of the movie id. An update rewrites only the
partitions that hold changed movies, through Spark's dynamic partition overwrite: new files are
written beside the table and take the place of the old ones when all are complete. The other
partitions are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.clean import SILVER_SQL, clean_movies
from marquee.operators.history import load_day

PARTS = 64


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def store_silver(silver: DataFrame, path: str, parts: int = PARTS) -> None:
    """Write a silver table to a new folder."""
    silver.withColumn("part", _part(parts)).repartition("part").write.partitionBy("part").parquet(path)


def stored_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver table stored at path, with the partition of each movie as ``part``."""
    return spark.read.parquet(path)


def silver_changes(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Silver rows that newly loaded raw rows put into a stored silver table.

    change is 'new' for movies that the table lacks and 'revised' for others. Rows that report
    less money than the stored one change nothing, nor do rows that it already holds. NULL ids
    count as one movie.
    """
    def preference(df: DataFrame) -> Column:
        return F.struct(df["budget"] + df["revenue"], df["ingested_at"])

    fresh = clean_movies(loaded)
    old = stored.select("id", "budget", "revenue", "ingested_at")
    return (fresh.join(old, fresh["id"].eqNullSafe(old["id"]), "left")
            .where(old["ingested_at"].isNull() | (preference(fresh) > preference(old)))
            .select(F.when(old["ingested_at"].isNull(), "new").otherwise("revised").alias("change"),
                    *(fresh[c] for c in schemas.SILVER_COLUMNS)))


def update_silver(spark: SparkSession, path: str, loaded: DataFrame, changes_path: str, parts: int = PARTS) -> DataFrame:
    """Bring the silver table stored at path up to date with newly loaded raw rows.

    Returns the changed movies, which are also written to the new folder ``changes_path``.
    ``parts`` must be what the table was stored with. Repeating an update changes nothing.
    """
    stored = stored_silver(spark, path)
    silver_changes(stored, loaded).withColumn("part", _part(parts)).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    touched = [r.part for r in changes.select("part").distinct().collect()]  # at most one row per partition
    if touched:
        changed = changes.select("id", F.lit(True).alias("changed"))
        kept = stored.where(F.col("part").isin(touched)).join(changed, stored["id"].eqNullSafe(changed["id"]), "left_anti")
        (kept.unionByName(changes.drop("change")).repartition("part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))
    return changes.drop("part")


def loaded_until(raw: DataFrame, day: dt.date, including: bool = True) -> DataFrame:
    """Raw rows loaded up to a day; without it if not ``including``."""
    return raw.where(load_day() <= day.isoformat() if including else load_day() < day.isoformat())


def update_silver_sql(day: dt.date) -> str:
    """Reference SQL (DuckDB dialect): the silver rows that a day's load changes."""
    return f"""
WITH movies_raw AS (SELECT * FROM movies_raw WHERE substr(ingested_at, 1, 10) <= '{day}')
SELECT CASE WHEN EXISTS (
           SELECT 1 FROM movies_raw r WHERE r.id IS NOT DISTINCT FROM s.id AND substr(r.ingested_at, 1, 10) < '{day}'
             AND r.title IS NOT NULL AND r.release_date IS NOT NULL AND r.release_date <> ''
       ) THEN 'revised' ELSE 'new' END AS change, s.*
FROM ({SILVER_SQL}) s WHERE substr(s.ingested_at, 1, 10) = '{day}'
"""


UPDATE_SILVER_SQL = update_silver_sql(dt.date(2026, 6, 30))
