"""Every version of every silver movie, with the time it was valid.

Versions are found per movie and load day first, and then only one row per day is looked at per
movie, so the history of a movie observed millions of times is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.clean import (
    SILVER_COLUMNS_SQL, SILVER_TIE_BREAK, silver_total, to_silver_columns, valid_rows,
)
from marquee.operators.history import load_day


def _with_other_days(df: DataFrame, value: Column, figure: Column, days: "Window") -> DataFrame:
    """df with ``other``: ``figure`` over the movie's other ``days``, of each day's ``value``."""
    daily = df.groupBy("id", "load_day").agg(value.alias("value")).select(
        F.col("id").alias("_id"), F.col("load_day").alias("_day"), figure.over(days).alias("other"))
    return df.join(daily, df["id"].eqNullSafe(F.col("_id")) & (df["load_day"] == F.col("_day"))).drop("_id", "_day")


def movie_history(raw: DataFrame) -> DataFrame:
    """Silver's columns of each version, with valid_from and valid_to (NULL for the current one).

    A version begins whenever a newly loaded observation becomes a movie's best one: when it
    reports at least as much money as all earlier ones. Load times are compared as text. Movies
    without an id count as one movie, as in silver.
    """
    # All of silver's columns are in the struct, so its maximum is the best of rows loaded together.
    loads = (valid_rows(raw).groupBy("id", "ingested_at")
             .agg(F.max(F.struct(silver_total().alias("total"), *SILVER_TIE_BREAK)).alias("best"))
             .withColumn("load_day", load_day()))
    by_day = Window.partitionBy("id").orderBy("load_day")
    within = Window.partitionBy("id", "load_day").orderBy("ingested_at")
    earlier = F.max("best.total").over(within.rowsBetween(Window.unboundedPreceding, -1))
    most = _with_other_days(loads, F.max("best.total"), F.max("value"), by_day.rowsBetween(Window.unboundedPreceding, -1))
    beaten = F.coalesce(F.greatest(earlier, "other"), F.col("best.total"))
    versions = most.withColumn("beaten", beaten).where(F.col("best.total") >= F.col("beaten")).drop("other", "beaten")

    ended = _with_other_days(versions, F.min("ingested_at"), F.lead("value"), by_day)
    ended = ended.select("id", "ingested_at", "best.*", F.col("ingested_at").alias("valid_from"),
                         F.coalesce(F.lead("ingested_at").over(within), "other").alias("valid_to"))
    return to_silver_columns(ended, keep=("valid_from", "valid_to"))


def silver_at(history: DataFrame, moment: str) -> DataFrame:
    """The silver table as it stood at a moment, written like the load times."""
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(valid).drop("valid_from", "valid_to")


# Reference SQL (DuckDB dialect).

MOVIE_HISTORY_SQL = f"""
WITH loads AS (
    SELECT *, coalesce(budget, 0) + coalesce(revenue, 0) AS total,
           row_number() OVER (PARTITION BY id, ingested_at ORDER BY coalesce(budget, 0) + coalesce(revenue, 0) DESC,
                              {", ".join(f"{c} DESC NULLS LAST" for c in SILVER_TIE_BREAK)}) AS rn
    FROM movies_raw WHERE title IS NOT NULL AND release_date IS NOT NULL AND release_date <> ''
), compared AS (
    SELECT *, max(total) OVER (PARTITION BY id ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS beaten
    FROM loads WHERE rn = 1
)
SELECT {SILVER_COLUMNS_SQL}, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY id ORDER BY ingested_at) AS valid_to
FROM compared WHERE beaten IS NULL OR total >= beaten
"""
