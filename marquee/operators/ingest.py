"""Ingestion steps: daily discovery, enrichment, the thirty-day refresh, the historical
backfill, the id export backlog and landing validation.

The clock is an argument (``as_of``, a UTC instant); ``T`` below is its UTC date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import columns as C
from marquee.operators.clean import over_silver
from marquee.sources import landed

DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 3, 0, 0, tzinfo=dt.timezone.utc)
REFRESH_DAYS = 30
BACKFILL_YEARS = (2013, 2026)
EXPORT_CAP = 5000
BACKFILL_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
# Largest number of copies one task generates when a row must be repeated many times.
COPY_CHUNK = 100_000


def run_day(as_of: dt.datetime) -> dt.date:
    return as_of.astimezone(dt.timezone.utc).date()


def discover_recent(pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct movie ids listed by the day's recent-release pages, all targets and pages."""
    day = run_day(as_of).isoformat()
    daily = pages.filter((F.col("kind") == "daily") & (F.col("status_code") == 200)
                         & (F.col("date_to") == day))
    return (daily.select(F.explode("results").alias("r"))
            .select(F.col("r.id").alias("id"))
            .filter(F.col("id").isNotNull())
            .distinct())


def latest_observations(payloads: DataFrame, day: dt.date) -> DataFrame:
    """Per requested movie id, the latest observation among the fetches of run ``day``."""
    return latest_fetches(payloads.filter(F.col("run_date") == F.lit(day)))


def latest_fetches(payloads: DataFrame) -> DataFrame:
    """Per requested movie id, the flattened fetch with the latest fetch time (then the largest
    fetch id; of repeated deliveries, any). Columns: ``requested_id`` plus the 18 raw columns."""
    fetched = landed.flatten_fetches(landed.usable_fetches(payloads))
    window = Window.partitionBy("movie_id").orderBy(F.col("fetched_at").desc(),
                                                    F.col("fetch_id").desc())
    return (fetched.withColumn("_rank", F.row_number().over(window))
            .filter(F.col("_rank") == 1)
            .select(F.col("movie_id").alias("requested_id"), *schemas.RAW_COLUMNS))


def enrich_ids(ids: DataFrame, payloads: DataFrame,
               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The day's observation for each id; ids without a usable fetch are dropped."""
    observed = latest_observations(payloads, run_day(as_of))
    return (ids.select(F.col("id").alias("requested_id"))
            .join(observed, "requested_id", "inner"))


def recent_release(release_date: Column, as_of: dt.datetime) -> Column:
    """Strictly parsed release date on or after T minus the refresh window (no upper bound)."""
    since = run_day(as_of) - dt.timedelta(days=REFRESH_DAYS)
    return C.strict_date(release_date) >= F.lit(since)


def refresh_candidates(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ids of raw rows released recently or in the future, one per raw row (NULLs kept)."""
    return raw.filter(recent_release(F.col("release_date"), as_of)).select("id")


def repeat_rows(df: DataFrame, count_col: str, key: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times, generated in chunks of at most ``chunk`` rows
    spread over tasks by (``key``, chunk), so a row repeated millions of times is not built
    in one task."""
    chunks = F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("long"))
    spread = (df.filter(F.col(count_col) > 0)
              .withColumn("_chunk", F.explode(chunks))
              .repartition(key, "_chunk"))
    size = F.least(F.lit(chunk), F.col(count_col) - F.col("_chunk") * chunk)
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), size.cast("long"))))
            .drop("_chunk", "_copy", count_col))


def refresh_rows(candidates: DataFrame, payloads: DataFrame,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One copy of each candidate id's fresh observation per candidate row.

    Candidates are counted per id first (combined map-side, so a movie with millions of raw
    rows costs one row per partition), joined to the day's observations by id, and the
    copies are generated in chunks.
    """
    counts = (candidates.filter(F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("_copies")))
    observed = latest_observations(payloads, run_day(as_of))
    joined = counts.join(observed, counts["id"] == observed["requested_id"])
    return repeat_rows(joined.select(observed["*"], "_copies").drop("requested_id"),
                       "_copies", "id").select(*schemas.RAW_COLUMNS)


def stratified_top(m: DataFrame, strata: DataFrame, years=BACKFILL_YEARS,
                   largest_quota: int | None = None) -> DataFrame:
    """Per release year and stratum, the most popular movies up to the stratum's quota.

    A stratum with NULL language takes every movie of the year; otherwise movies whose
    original language equals it. Each movie is keyed to the all-languages stratum and to its
    own language, so strata join by equality. ``largest_quota`` (default: read from the
    strata) bounds the ranking with a literal so Spark can keep only that many rows per
    group on each side of the shuffle.
    """
    if largest_quota is None:
        largest_quota = strata.agg(F.max("quota")).first()[0] or 0
    first, last = years
    dated = (m.filter(F.col("release_date").isNotNull())
             .withColumn("release_year", F.year("release_date"))
             .filter(F.col("release_year").between(first, last)))
    keyed = dated.withColumn(
        "_stratum_lang",
        F.explode(F.array_distinct(F.array(F.lit(None).cast("string"),
                                           F.col("original_language")))))
    joined = keyed.join(strata, keyed["_stratum_lang"].eqNullSafe(strata["language"]))
    window = Window.partitionBy("release_year", "stratum_seq").orderBy(
        F.col("popularity").desc_nulls_last(), F.col("id").asc_nulls_last())
    ranked = (joined.withColumn("popularity_rank", F.row_number().over(window))
              .filter(F.col("popularity_rank") <= largest_quota)
              .filter(F.col("popularity_rank") <= F.col("quota")))
    return ranked.select("release_year", "stratum_seq", "popularity_rank", "id", "popularity")


def export_ids(exports: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
               cap: int = EXPORT_CAP) -> DataFrame:
    """The ``cap`` lowest ids of the previous day's export (repeats are separate records)."""
    day = run_day(as_of) - dt.timedelta(days=1)
    return (landed.read_id_export(exports, day)
            .orderBy(F.col("id").asc_nulls_last(), "line_no")
            .limit(cap).select("id"))


def untracked_export_ids(exports: DataFrame, raw: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct ids of the previous day's whole export that the raw table never observed.

    The raw table is only probed for the export's ids (a semi-join, with the one-day export
    as the build side when the planner finds it small), so its id column is not shuffled
    whole; the anti-join then runs on the small matched set.
    """
    day = run_day(as_of) - dt.timedelta(days=1)
    listed = (landed.read_id_export(exports, day).select("id")
              .filter(F.col("id").isNotNull()).distinct())
    seen = raw.select("id").join(listed, "id", "left_semi").distinct()
    return listed.join(seen, "id", "left_anti")


def thin_ids(raw: DataFrame) -> DataFrame:
    """Non-NULL ids of which no raw row knows a budget or a revenue (0 is known)."""
    return (raw.filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max(F.coalesce("budget", "revenue")).alias("_known"))
            .filter(F.col("_known").isNull()).select("id"))


def backlog_observations(exports: DataFrame, raw: DataFrame, payloads: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The latest observation of each movie that waits for enrichment, fetched up to the run day.

    Those are the exported ids never loaded (reason 'export') and the loaded ones without any
    financials (reason 'thin'). Ids without a usable fetch give no row.
    """
    backlog = (untracked_export_ids(exports, raw, as_of).withColumn("reason", F.lit("export"))
               .unionByName(thin_ids(raw).withColumn("reason", F.lit("thin")))
               .withColumnRenamed("id", "requested_id"))
    observed = latest_fetches(payloads.filter(F.col("run_date") <= F.lit(run_day(as_of))))
    return backlog.join(observed, "requested_id")


def backfill_rows(pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Thin raw rows from backfill listings: each movie's first arrival (by request order and
    page position), the summary columns copied, one load time, everything else NULL."""
    listed = landed.explode_discovery(pages.filter(F.col("kind") == "backfill"),
                                      successful_only=False)
    window = Window.partitionBy("id").orderBy("request_seq", "element_index")
    first = (listed.withColumn("_rank", F.row_number().over(window))
             .filter(F.col("_rank") == 1))
    stamp = as_of.astimezone(dt.timezone.utc).strftime(BACKFILL_TIME_FORMAT)
    thin = first.select(
        *[F.col(c) if c in schemas.DISCOVERY_RESULT.fieldNames()
          else (F.lit(stamp) if c == "ingested_at"
                else F.lit(None).cast(schemas.MOVIES_RAW[c].dataType)).alias(c)
          for c in schemas.RAW_COLUMNS])
    return thin


def fetch_outcomes_by_day(payloads: DataFrame) -> DataFrame:
    """Per run day: distinct fetches, redeliveries, and fetches by outcome.

    Copies of a fetch are collapsed first (one row per fetch id with its copy count), so the
    per-day counts need no distinct aggregation.
    """
    per_fetch = (payloads.groupBy("run_date", "fetch_id")
                 .agg(F.count(F.lit(1)).alias("_copies"),
                      F.first("http_status").alias("_status"),
                      F.first(landed.is_complete_object(F.col("body"))).alias("_complete")))
    status = F.col("_status")
    return (per_fetch.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
                 F.count_if((status == 200) & F.col("_complete")).alias("ok"),
                 F.count_if((status == 200) & ~F.col("_complete")).alias("unparseable"),
                 F.count_if(status == 429).alias("rate_limited"),
                 F.count_if(~status.isin(200, 429)).alias("failed"))
            .orderBy("run_date"))


def unparseable_fetches(payloads: DataFrame) -> DataFrame:
    """Successful fetches whose body is NULL or not a complete JSON object, once per fetch."""
    return (payloads.filter((F.col("http_status") == 200)
                            & ~landed.is_complete_object(F.col("body")))
            .dropDuplicates(["fetch_id"])
            .select("fetch_id", "run_date", "fetched_at", "movie_id", "body"))


# Reference SQL (DuckDB dialect) at the default ``as_of`` (2026-06-30 03:00 UTC).
_T = DEFAULT_AS_OF.date()
_SINCE = _T - dt.timedelta(days=REFRESH_DAYS)
_RAW = ", ".join(schemas.RAW_COLUMNS)
_STRICT_DATE = ("CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
                "THEN TRY_CAST(release_date AS DATE) END")

def discover_recent_sql(day: dt.date = _T) -> str:
    return f"""
SELECT DISTINCT r.id AS id FROM (
    SELECT unnest(results) AS r FROM discovery_pages
    WHERE kind = 'daily' AND status_code = 200 AND date_to = '{day.isoformat()}'
) WHERE r.id IS NOT NULL
"""


def latest_observations_sql(day: dt.date = _T) -> str:
    return f"""
SELECT movie_id AS requested_id, {_RAW} FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS pick
    FROM ({landed.FLATTENED_FETCHES_SQL}) WHERE run_date = DATE '{day.isoformat()}'
) WHERE pick = 1
"""


def enrich_ids_sql(day: dt.date = _T) -> str:
    return f"""
SELECT o.* FROM ({discover_recent_sql(day)}) d
JOIN ({latest_observations_sql(day)}) o ON o.requested_id = d.id
"""


def refresh_rows_sql(day: dt.date = _T, source: str = "movies_raw") -> str:
    since = day - dt.timedelta(days=REFRESH_DAYS)
    return f"""
SELECT {", ".join("o." + c for c in schemas.RAW_COLUMNS)}
FROM (SELECT id FROM {source} WHERE {_STRICT_DATE} >= DATE '{since.isoformat()}') c
JOIN ({latest_observations_sql(day)}) o ON o.requested_id = c.id
"""


DISCOVER_RECENT_SQL = discover_recent_sql()
LATEST_OBSERVATIONS_SQL = latest_observations_sql()
ENRICH_IDS_SQL = enrich_ids_sql()
REFRESH_ROWS_SQL = refresh_rows_sql()

REFRESH_CANDIDATES_SQL = f"""
SELECT id FROM movies_raw WHERE {_STRICT_DATE} >= DATE '{_SINCE.isoformat()}'
"""

STRATIFIED_TOP_SQL = over_silver("""
WITH m AS (SELECT *, CAST(year(release_date) AS INTEGER) AS release_year FROM silver
           WHERE release_date IS NOT NULL AND year(release_date) BETWEEN 2013 AND 2026)
SELECT release_year, stratum_seq, CAST(popularity_rank AS INTEGER) AS popularity_rank, id,
       popularity
FROM (
    SELECT m.release_year, s.stratum_seq, s.quota, m.id, m.popularity,
           row_number() OVER (PARTITION BY m.release_year, s.stratum_seq
                              ORDER BY m.popularity DESC NULLS LAST, m.id ASC NULLS LAST)
               AS popularity_rank
    FROM m JOIN backfill_strata s
      ON s.language IS NULL OR s.language = m.original_language
) WHERE popularity_rank <= quota
""".replace("WITH m AS", ", m AS", 1))

_EXPORT_FILE = landed.export_file_name(_T - dt.timedelta(days=1))

INGEST_ID_EXPORT_SQL = f"""
SELECT CAST(json_extract(line, '$.id') AS BIGINT) AS id FROM id_exports
WHERE file_name = '{_EXPORT_FILE}'
ORDER BY id ASC NULLS LAST, line_no LIMIT {EXPORT_CAP}
"""

UNTRACKED_EXPORT_IDS_SQL = f"""
SELECT DISTINCT CAST(json_extract(line, '$.id') AS BIGINT) AS id FROM id_exports
WHERE file_name = '{_EXPORT_FILE}' AND json_extract(line, '$.id') IS NOT NULL
EXCEPT SELECT id FROM movies_raw
"""

ENRICH_BACKLOG_SQL = f"""
WITH backlog AS (
    SELECT id AS requested_id, 'export' AS reason FROM ({UNTRACKED_EXPORT_IDS_SQL})
    UNION ALL
    SELECT id, 'thin' FROM movies_raw WHERE id IS NOT NULL
    GROUP BY id HAVING count(budget) + count(revenue) = 0
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS pick
    FROM ({landed.FLATTENED_FETCHES_SQL}) WHERE run_date <= DATE '{_T.isoformat()}'
)
SELECT b.requested_id, b.reason, {", ".join("o." + c for c in schemas.RAW_COLUMNS)}
FROM backlog b JOIN latest o ON o.movie_id = b.requested_id AND o.pick = 1
"""

FETCH_OUTCOMES_BY_DAY_SQL = """
WITH f AS (
    SELECT run_date, fetch_id, count(*) AS copies, any_value(http_status) AS status,
           coalesce(any_value(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                   AND rtrim(body) LIKE '%}' END), false) AS complete
    FROM detail_payloads GROUP BY run_date, fetch_id
)
SELECT run_date, count(*) AS fetches, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE status = 200 AND complete) AS ok,
       count(*) FILTER (WHERE status = 200 AND NOT complete) AS unparseable,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status NOT IN (200, 429)) AS failed
FROM f GROUP BY run_date ORDER BY run_date
"""

BACKFILL_ROWS_SQL = f"""
SELECT r.id, r.title, r.release_date, CAST(NULL AS BIGINT) AS budget,
       CAST(NULL AS BIGINT) AS revenue, CAST(NULL AS BIGINT) AS runtime, r.popularity,
       r.vote_average, r.vote_count, CAST(NULL AS VARCHAR) AS status,
       CAST(NULL AS VARCHAR) AS tagline, CAST(NULL AS VARCHAR) AS overview,
       r.original_language, CAST(NULL AS BOOLEAN) AS adult, CAST(NULL AS VARCHAR) AS genres,
       CAST(NULL AS VARCHAR) AS production_companies,
       CAST(NULL AS VARCHAR) AS production_countries,
       '{DEFAULT_AS_OF.strftime(BACKFILL_TIME_FORMAT)}' AS ingested_at
FROM (
    SELECT r, row_number() OVER (PARTITION BY r.id ORDER BY request_seq, pos) AS pick
    FROM (SELECT request_seq, unnest(results) AS r, generate_subscripts(results, 1) AS pos
          FROM discovery_pages WHERE kind = 'backfill' AND results IS NOT NULL)
) WHERE pick = 1
"""
