"""Operations monitoring: the daily scorecard and fast approximate measures for large tables.

The scorecard's day is a calendar day in the operations time zone (Asia/Kolkata, UTC+5:30),
so it turns at 18:30 UTC. Raw load times are zoneless UTC strings in a fixed shape; a day's
rows are selected by a text range on the stored string (which Parquet min/max statistics
can skip on) and then confirmed by parsing.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.clean import over_silver

OPERATIONS_TZ = "Asia/Kolkata"
NO_INGEST = "No New Ingest Data"
DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 3, 0, 0, tzinfo=dt.timezone.utc)


def local_day_bounds(as_of: dt.datetime, tz: str = OPERATIONS_TZ) -> tuple[str, str]:
    """UTC start (inclusive) and end (exclusive) of ``as_of``'s local calendar day, as text
    in the stored load-time shape."""
    zone = ZoneInfo(tz)
    local = as_of.astimezone(zone)
    start_local = dt.datetime(local.year, local.month, local.day, tzinfo=zone)
    end_local = start_local + dt.timedelta(days=1)
    fmt = "%Y-%m-%d %H:%M:%S"
    return (start_local.astimezone(dt.timezone.utc).strftime(fmt),
            end_local.astimezone(dt.timezone.utc).strftime(fmt))


def loaded_between(text: Column, start: str, end: str) -> Column:
    """Load time within [start, end): a text-range test the scan can use, then a parse."""
    ts = C.parse_utc(text)
    return ((text >= start) & (text < end)
            & (ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end))))


def local_day(text: Column, tz: str = OPERATIONS_TZ) -> Column:
    """Calendar date in ``tz`` of a zoneless UTC load-time string; NULL if it does not parse."""
    return F.to_date(F.from_utc_timestamp(C.parse_utc(text), tz))


def ingest_scorecard(spark: SparkSession, raw: DataFrame, m: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF, tz: str = OPERATIONS_TZ) -> DataFrame:
    """One row: movies tracked, raw rows loaded on the local day, and the language of that
    day's single best-ROI silver movie (ties by smaller id), or a placeholder.

    Silver is read once: one global aggregate counts its ids (unique in silver, so no
    distinct aggregation is needed) and picks the day's best movie; the raw table is read
    once for the day's rows, with the day's text range pushed to the scan.
    """
    start, end = local_day_bounds(as_of, tz)
    today = loaded_between(F.col("ingested_at"), start, end) & F.col("roi").isNotNull()
    silver_figures = m.agg(
        F.count("id").alias("total_movies_tracked"),
        F.min_by(F.col("language_name"),
                 F.when(today, F.struct(-F.col("roi"), F.col("id")))).alias("_best"))
    added = raw.filter(loaded_between(F.col("ingested_at"), start, end)).select(F.count(F.lit(1)))
    return silver_figures.select(
        "total_movies_tracked",
        added.scalar().alias("added_today"),
        F.coalesce("_best", F.lit(NO_INGEST)).alias("top_roi_language_today"),
    )


def approx_distinct_movies(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct movies per UTC load day, from one HyperLogLog sketch per day.

    The sketches (Apache DataSketches, 2^``lg_config_k`` buckets, relative standard error
    about 0.4% at the default) stay small for days with few movies, are merged map-side
    and could be unioned across days for rollups.
    """
    return (raw.filter(F.col("ingested_at").isNotNull())
            .groupBy(F.substring("ingested_at", 1, 10).alias("load_day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k))
                 .alias("approx_movies"))
            .orderBy("load_day"))


def approx_roi_quantiles_by_language(m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate ROI quartiles per market language (rank error at most 1/``accuracy``)."""
    q = F.percentile_approx("roi", [0.25, 0.5, 0.75], accuracy)
    return (m.filter(F.col("roi").isNotNull())
            .groupBy("language_name")
            .agg(F.count(F.lit(1)).alias("movie_count"), q.alias("_q"))
            .select("language_name", "movie_count",
                    F.col("_q")[0].alias("roi_p25"), F.col("_q")[1].alias("roi_p50"),
                    F.col("_q")[2].alias("roi_p75"))
            .orderBy("language_name"))


def top_companies(m: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Companies holding at least ``min_share`` of all company credits, with their counts.

    Credits are the trimmed parts of the company strings. Counting per name is a grouped
    count with map-side combining, so the shuffle carries one row per name and partition;
    the counts reported are therefore exact, which is within any approximation bound.
    """
    credits = m.select(F.explode(C.split_trimmed(F.col("production_companies")))
                       .alias("company_name"))
    counts = credits.groupBy("company_name").agg(F.count(F.lit(1)).alias("approx_credits"))
    # The total is summed from the per-name counts (a scalar subquery whose shuffle Spark
    # reuses), not from another pass over the credits.
    total = counts.select(F.sum("approx_credits")).scalar()
    return (counts.filter(F.col("approx_credits") >= total * min_share)
            .orderBy(F.col("approx_credits").desc(), "company_name"))


def unusual_load_days(raw: DataFrame, spreads: float = 5.0) -> DataFrame:
    """One row per calendar day from the first to the last load: load_day, loaded_rows, usual_rows,
    spread and verdict ('high', 'low' or 'usual').

    usual_rows is the median over all days with the same weekday, and spread the median distance
    from it, so a few odd days don't move the baseline they are judged by. A day is unusual if it
    is more than ``spreads`` times the spread away. Days without rows count as 0; rows without a
    readable load time are left out.
    """
    counts = (raw.select(C.parse_utc(F.col("ingested_at")).cast("date").alias("load_day")).where(F.col("load_day").isNotNull())
              .groupBy("load_day").agg(F.count(F.lit(1)).alias("rows")))
    calendar = counts.agg(F.min("load_day").alias("first"), F.max("load_day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("load_day"))
    # From here on there is one row per day of the calendar.
    same_weekday = Window.partitionBy(F.weekday("load_day"))
    days = (calendar.join(counts, "load_day", "left")
            .select("load_day", F.coalesce("rows", F.lit(0)).alias("loaded_rows"))
            .withColumn("usual_rows", F.median("loaded_rows").over(same_weekday)))
    distance = F.col("loaded_rows") - F.col("usual_rows")
    return (days.withColumn("spread", F.median(F.abs(distance)).over(same_weekday))
            .withColumn("verdict", F.when(F.abs(distance) <= spreads * F.col("spread"), "usual")
                        .when(distance > 0, "high").otherwise("low")))


# Reference SQL (DuckDB dialect) for the scorecard at the default ``as_of``.
_START, _END = local_day_bounds(DEFAULT_AS_OF)
_LOADED = (
    "regexp_matches(ingested_at, "
    "'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?$') "
    "AND TRY_CAST(ingested_at AS TIMESTAMP) >= TIMESTAMP '{start}' "
    "AND TRY_CAST(ingested_at AS TIMESTAMP) < TIMESTAMP '{end}'"
).format(start=_START, end=_END)

INGEST_SCORECARD_SQL = over_silver(f"""
SELECT (SELECT count(DISTINCT id) FROM silver) AS total_movies_tracked,
       (SELECT count(*) FROM movies_raw WHERE {_LOADED}) AS added_today,
       coalesce((SELECT language_name FROM silver WHERE {_LOADED} AND roi IS NOT NULL
                 ORDER BY roi DESC, id ASC LIMIT 1), '{NO_INGEST}') AS top_roi_language_today
""")

UNUSUAL_LOAD_DAYS_SQL = """
WITH counts AS (
    SELECT CAST(t AS DATE) AS load_day, count(*) AS n
    FROM (SELECT TRY_CAST(ingested_at AS TIMESTAMP) AS t FROM movies_raw
          WHERE regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?'))
    WHERE t IS NOT NULL GROUP BY 1
), days AS (
    SELECT CAST(d AS DATE) AS load_day, coalesce(n, 0) AS loaded_rows, dayofweek(d) AS weekday
    FROM (SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY)) AS d FROM counts)
    LEFT JOIN counts ON load_day = d
), usual AS (
    SELECT weekday, median(loaded_rows) AS usual_rows FROM days GROUP BY weekday
), spreads AS (
    SELECT weekday, median(abs(loaded_rows - usual_rows)) AS spread FROM days JOIN usual USING (weekday) GROUP BY weekday
)
SELECT load_day, loaded_rows, usual_rows, spread,
       CASE WHEN loaded_rows - usual_rows > 5 * spread THEN 'high'
            WHEN usual_rows - loaded_rows > 5 * spread THEN 'low' ELSE 'usual' END AS verdict
FROM days JOIN usual USING (weekday) JOIN spreads USING (weekday)
"""
