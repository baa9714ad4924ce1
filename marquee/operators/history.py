"""What the raw table's load history tells: the headline figures as of each load day, the
savings of compaction, and how fast the interest in a movie changes.

Rows are first combined per movie and load day, so a movie observed millions of times costs one
row per day. Running totals over the days come last, on one row per load day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.clean import (
    SILVER_TIE_BREAK, _order_sql, compacted_sql, compaction_total, silver_total, valid_rows,
)


def load_day(ingested_at: Column | str = "ingested_at") -> Column:
    """The day part of a load time, as text."""
    return F.substring(ingested_at, 1, 10)


def _up_to_day() -> "Window":
    """All load days up to a row's own: one row per day of the calendar, so one task is enough."""
    return Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def kpi_history(raw: DataFrame) -> DataFrame:
    """Per load day: the movies, revenue, net profit and mean ROI that silver showed at its end.

    A movie's best observation changes only on some days. Each change adds the difference
    between the new and the old figures to its day, and the days are summed up in order.
    """
    days = raw.select(load_day().alias("load_day")).distinct()
    # Rows that tie on these columns have the same money.
    preference = F.struct(silver_total().alias("total"), "ingested_at", "budget", "revenue")
    daily_best = (valid_rows(raw).groupBy("id", load_day().alias("load_day"))
                  .agg(F.max(preference).alias("best")))
    history = Window.partitionBy("id").orderBy("load_day")
    known = daily_best.select(
        "load_day",
        F.max("best").over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("new"),
        F.max("best").over(history.rowsBetween(Window.unboundedPreceding, -1)).alias("old"))

    def figures(best: str) -> list[Column]:
        budget = F.coalesce(F.col(f"{best}.budget"), F.lit(0))
        revenue = F.coalesce(F.col(f"{best}.revenue"), F.lit(0))
        net = revenue - budget
        # Decimals add up exactly, so that differences leave no rounding errors behind.
        roi = F.when(budget > 0, F.try_divide(net.cast("double"), budget)).cast("decimal(38,18)")
        return [F.col(best).isNotNull().cast("long"), revenue, net,
                F.coalesce(roi, F.lit(0).cast("decimal(38,18)")), (budget > 0).cast("long")]

    names = ["movie_count", "total_revenue", "total_net_profit", "roi_sum", "roi_count"]
    changes = (known.where(~F.col("new").eqNullSafe(F.col("old")))
               .select("load_day", *((new - old).alias(name) for name, new, old in
                                     zip(names, figures("new"), figures("old"))))
               .groupBy("load_day").agg(*(F.sum(name).alias(name) for name in names)))
    totals = days.join(changes, "load_day", "left").select(
        "load_day", *(F.coalesce(F.sum(name).over(_up_to_day()), F.lit(0)).alias(name) for name in names))
    return totals.select("load_day", "movie_count", "total_revenue", "total_net_profit",
                         F.try_divide(F.col("roi_sum").cast("double"), "roi_count").alias("avg_roi"))


def compaction_savings(raw: DataFrame) -> DataFrame:
    """Per load day: rows loaded, how many of them a compaction of the whole table keeps, and the
    table's size before and after that day's compaction, had it run at the end of every day."""
    rows = raw.withColumn("load_day", load_day())
    loaded = rows.groupBy("load_day").agg(F.count(F.lit(1)).alias("loaded_rows"))
    kept = F.max(F.struct(compaction_total().alias("total"), "ingested_at"))["ingested_at"]
    movies = rows.groupBy("id").agg(F.min("load_day").alias("first_day"), load_day(kept).alias("kept_day"))
    daily = (movies.select(F.explode(F.array(
                F.struct(F.col("first_day").alias("load_day"), F.lit(1).alias("new"), F.lit(0).alias("kept")),
                F.struct(F.col("kept_day").alias("load_day"), F.lit(0).alias("new"), F.lit(1).alias("kept")))).alias("d"))
             .groupBy("d.load_day").agg(F.sum("d.new").alias("new"), F.sum("d.kept").alias("kept_rows")))
    sized = (loaded.join(daily, "load_day", "left")
             .select("load_day", "loaded_rows", F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
                     F.coalesce("new", F.lit(0)).alias("new"))
             .withColumn("rows_after", F.sum("new").over(_up_to_day())))
    return sized.select("load_day", "loaded_rows", "kept_rows",
                        (F.col("rows_after") - F.col("new") + F.col("loaded_rows")).alias("rows_before"), "rows_after")


def popularity_velocity(raw: DataFrame) -> DataFrame:
    """Per movie, the change of its popularity per day between its two latest observed days.

    A day's reading is that of its latest row. Movies observed on one day only give no row.
    """
    readings = (raw.where(F.col("id").isNotNull() & F.col("popularity").isNotNull()
                          & C.parse_utc(F.col("ingested_at")).isNotNull())
                .groupBy("id", load_day().cast("date").alias("latest_day"))
                .agg(F.max(F.struct("ingested_at", "popularity"))["popularity"].alias("latest_popularity")))
    latest_first = Window.partitionBy("id").orderBy(F.desc("latest_day"))
    pairs = readings.select(
        "*", F.row_number().over(latest_first).alias("_rank"),
        F.lead("latest_day").over(latest_first).alias("previous_day"),
        F.lead("latest_popularity").over(latest_first).alias("previous_popularity"))
    return (pairs.where((F.col("_rank") == 1) & F.col("previous_day").isNotNull()).drop("_rank")
            .withColumn("velocity", (F.col("latest_popularity") - F.col("previous_popularity"))
                        / F.datediff("latest_day", "previous_day")))


# Reference SQL (DuckDB dialect) over ``movies_raw``. The history is built anew for each day.

KPI_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT substr(ingested_at, 1, 10) AS load_day FROM movies_raw),
seen AS (
    SELECT d.load_day, coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue,
           row_number() OVER (
               PARTITION BY d.load_day, id
               ORDER BY {_order_sql("coalesce(budget, 0) + coalesce(revenue, 0)", SILVER_TIE_BREAK)}
           ) AS pick
    FROM days d JOIN movies_raw r ON substr(r.ingested_at, 1, 10) <= d.load_day
    WHERE title IS NOT NULL AND release_date IS NOT NULL AND release_date <> ''
)
SELECT d.load_day, count(s.load_day) AS movie_count,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS total_revenue,
       CAST(coalesce(sum(revenue - budget), 0) AS BIGINT) AS total_net_profit,
       avg(CASE WHEN budget > 0 THEN (revenue - budget) / budget END) AS avg_roi
FROM days d LEFT JOIN (SELECT * FROM seen WHERE pick = 1) s ON s.load_day = d.load_day
GROUP BY d.load_day
"""

COMPACTION_SAVINGS_SQL = f"""
WITH loaded AS (
    SELECT substr(ingested_at, 1, 10) AS load_day, count(*) AS loaded_rows
    FROM movies_raw GROUP BY 1
), kept AS (
    SELECT substr(ingested_at, 1, 10) AS load_day, count(*) AS kept_rows
    FROM ({compacted_sql()}) GROUP BY 1
), sized AS (
    SELECT l.load_day, l.loaded_rows, coalesce(k.kept_rows, 0) AS kept_rows,
           (SELECT count(*) FROM (SELECT DISTINCT id FROM movies_raw r
                                  WHERE substr(r.ingested_at, 1, 10) <= l.load_day)) AS rows_after
    FROM loaded l LEFT JOIN kept k ON k.load_day = l.load_day
)
SELECT load_day, loaded_rows, kept_rows,
       coalesce(lag(rows_after) OVER (ORDER BY load_day), 0) + loaded_rows AS rows_before, rows_after
FROM sized
"""

POPULARITY_VELOCITY_SQL = """
WITH readings AS (
    SELECT id, CAST(substr(ingested_at, 1, 10) AS DATE) AS day, popularity,
           row_number() OVER (PARTITION BY id, substr(ingested_at, 1, 10)
                              ORDER BY ingested_at DESC, popularity DESC) AS pick
    FROM movies_raw
    WHERE id IS NOT NULL AND popularity IS NOT NULL
      AND regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?$')
      AND TRY_CAST(ingested_at AS TIMESTAMP) IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY day DESC) AS age FROM readings WHERE pick = 1
)
SELECT a.id, a.day AS latest_day, a.popularity AS latest_popularity, b.day AS previous_day,
       b.popularity AS previous_popularity,
       (a.popularity - b.popularity) / date_diff('day', b.day, a.day) AS velocity
FROM numbered a JOIN numbered b ON b.id = a.id AND a.age = 1 AND b.age = 2
"""
