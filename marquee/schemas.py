"""Declared schemas for every table the library reads or writes.

Every source is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of the raw (bronze) movie table, in stored order.
RAW_COLUMNS = [
    "id", "title", "release_date", "budget", "revenue", "runtime", "popularity",
    "vote_average", "vote_count", "status", "tagline", "overview", "original_language",
    "adult", "genres", "production_companies", "production_countries", "ingested_at",
]

MOVIES_RAW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("genres", T.StringType()),
    T.StructField("production_companies", T.StringType()),
    T.StructField("production_countries", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])

# The 17 columns of the silver movie table, in published order.
SILVER_COLUMNS = [
    "id", "title", "release_date", "budget", "revenue", "net_profit", "roi", "popularity",
    "original_language", "ingested_at", "genres", "production_companies",
    "production_countries", "is_adult_content", "vote_average", "vote_count", "language_name",
]

MOVIES_SILVER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("net_profit", T.LongType()),
    T.StructField("roi", T.DoubleType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("production_companies", T.StringType()),
    T.StructField("production_countries", T.StringType()),
    T.StructField("is_adult_content", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("language_name", T.StringType()),
])

# The main data extract: silver plus release year and month name.
SYNC_EXPORT = T.StructType(
    MOVIES_SILVER.fields + [
        T.StructField("release_year", T.IntegerType()),
        T.StructField("release_month", T.StringType()),
    ]
)

DETAIL_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

NAME_LIST = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

# Fields of a detail response body that the loader reads; other keys are ignored.
DETAIL_BODY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("genres", NAME_LIST),
    T.StructField("production_companies", NAME_LIST),
    T.StructField("production_countries", NAME_LIST),
])

DISCOVERY_RESULT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
])

DISCOVERY_PAGES = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("target_language", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("date_to", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("results", T.ArrayType(DISCOVERY_RESULT)),
])

ID_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One line of a daily id export; only the id is used.
ID_EXPORT_LINE = T.StructType([T.StructField("id", T.LongType())])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("budget", T.LongType()),
    T.StructField("genre", T.StringType()),
    T.StructField("language_name", T.StringType()),
    T.StructField("company", T.StringType()),
])

COMPANY_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

BACKFILL_STRATA = T.StructType([
    T.StructField("stratum_seq", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("quota", T.IntegerType()),
])

TABLES = {
    "movies_raw": MOVIES_RAW,
    "detail_payloads": DETAIL_PAYLOADS,
    "discovery_pages": DISCOVERY_PAGES,
    "id_exports": ID_EXPORTS,
    "scenarios": SCENARIOS,
    "company_aliases": COMPANY_ALIASES,
    "backfill_strata": BACKFILL_STRATA,
}
