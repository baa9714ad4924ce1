"""Landed API responses turned into rows: detail payloads, listing pages and id exports.

Responses are parsed on the executors with built-in JSON functions and declared schemas,
never inferred. A detail body is usable only when it is a complete JSON object; the loader's
defaults depend on whether a key is absent or present with JSON ``null``, which
``json_object_keys`` tells apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions import columns as C

LOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# What an absent key becomes in a raw row (a JSON null stays NULL unless noted below).
ABSENT_DEFAULTS = {
    "title": C.UNKNOWN,
    "budget": 0,
    "revenue": 0,
    "runtime": 0,
    "popularity": 0.0,
    "vote_average": 0.0,
    "vote_count": 0,
    "tagline": "",
    "overview": "",
    "original_language": "",
    "adult": False,
}
# Money is 0 whether the key is absent or JSON null.
NULL_AS_ZERO = ("budget", "revenue")
NAME_LISTS = ("genres", "production_companies", "production_countries")


def is_complete_object(body: Column) -> Column:
    """True when the text is one whole JSON object with nothing but white space around it.

    Spark's JSON functions stop reading after the first value, so the text is also read inside
    an object and an array, where trailing text shows.
    """
    inside = F.json_object_keys(F.concat(F.lit('{"b":'), body, F.lit("}")))
    parsed = (F.json_object_keys(body).isNotNull() & (F.size(inside) == 1)
              & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1))
    return F.coalesce(parsed, F.lit(False))


def _joined_names(names: Column) -> Column:
    joined = F.array_join(F.transform(names, lambda item: item["name"]), C.LIST_SEPARATOR)
    return F.when(F.coalesce(F.size(names), F.lit(-1)) > 0, joined).otherwise(C.EMPTY_LIST)


def usable_fetches(payloads: DataFrame) -> DataFrame:
    """Successful fetches with a complete JSON object body, repeated deliveries included."""
    return payloads.filter((F.col("http_status") == 200) & is_complete_object(F.col("body")))


def flatten_fetches(fetches: DataFrame) -> DataFrame:
    """Raw-table columns for usable fetches, keeping fetch_id, movie_id and fetched_at."""
    keys = F.json_object_keys("body")
    # Whole numbers may be written as 1.0e6, which only decimals accept.
    numbers = T.StructType([T.StructField(f.name, T.DecimalType(38, 6) if f.dataType == T.LongType() else f.dataType)
                            for f in schemas.DETAIL_BODY])
    body = F.from_json("body", numbers)
    parsed = fetches.select("fetch_id", "movie_id", "fetched_at",
                            keys.alias("_keys"), body.alias("_b"))
    cols = []
    for field in schemas.MOVIES_RAW.fieldNames():
        if field == "ingested_at":
            cols.append(F.date_format("fetched_at", LOAD_TIME_FORMAT).alias(field))
            continue
        value = F.col("_b")[field]
        if field in NAME_LISTS:
            cols.append(_joined_names(value).alias(field))
            continue
        if field in NULL_AS_ZERO:
            value = F.coalesce(value, F.lit(0))
        if field in ABSENT_DEFAULTS:
            present = F.array_contains(F.col("_keys"), field)
            value = F.when(present, value).otherwise(F.lit(ABSENT_DEFAULTS[field]))
        cols.append(value.try_cast(schemas.MOVIES_RAW[field].dataType).alias(field))
    return parsed.select("fetch_id", "movie_id", "fetched_at", *cols)


def flatten_details(payloads: DataFrame) -> DataFrame:
    """One raw observation per usable fetch: ``fetch_id`` plus the 18 raw columns.

    Repeated deliveries are removed after flattening, so that no response body is shuffled.
    """
    return (flatten_fetches(usable_fetches(payloads)).select("fetch_id", *schemas.RAW_COLUMNS)
            .dropDuplicates(["fetch_id"]))


def explode_discovery(pages: DataFrame, successful_only: bool = True) -> DataFrame:
    """One row per movie summary on a listing page, with its position.

    Pages without results give nothing; with ``successful_only`` so do pages whose status
    is not 200.
    """
    ok = pages.filter(F.col("results").isNotNull())
    if successful_only:
        ok = ok.filter(F.col("status_code") == 200)
    exploded = ok.select("request_seq", "kind", "target_language", "release_year",
                         F.posexplode("results").alias("element_index", "r"))
    return exploded.select(
        "request_seq", F.col("element_index").cast("int").alias("element_index"), "kind",
        "target_language", "release_year",
        *[F.col("r")[f].alias(f) for f in schemas.DISCOVERY_RESULT.fieldNames()],
    )


def export_file_name(day: dt.date) -> str:
    """Name of the daily id export published for ``day``."""
    return f"movie_ids_{day:%m_%d_%Y}.json.gz"


def read_id_export_files(spark, folder: str, day: dt.date) -> DataFrame:
    """Ids of ``day``'s export as landed files (gzip NDJSON named by :func:`export_file_name`)
    in ``folder``, read with a declared schema. A line that is not valid JSON fails the
    job; a missing file gives no rows."""
    path = f"{folder.rstrip('/')}/{export_file_name(day)}"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], schemas.ID_EXPORT_LINE)
    return spark.read.schema(schemas.ID_EXPORT_LINE).option("mode", "FAILFAST").json(path)


def read_id_export(exports: DataFrame, day: dt.date) -> DataFrame:
    """Ids on every line of ``day``'s export file (repeats kept, in line order columns).

    A line that is not valid JSON fails the job; a missing file gives no rows.
    """
    lines = exports.filter(F.col("file_name") == export_file_name(day))
    record = F.from_json("line", schemas.ID_EXPORT_LINE, {"mode": "FAILFAST"})
    broken = F.raise_error(F.concat(F.lit("not one JSON object: "), F.coalesce("line", F.lit("NULL"))))
    return lines.select("line_no", F.when(is_complete_object(F.col("line")), record["id"]).otherwise(broken).alias("id"))


# Reference SQL (DuckDB dialect) over ``detail_payloads`` and ``discovery_pages``.

def _json_field_sql(field: str, sql_type: str) -> str:
    value = (f"json_extract_string(body, '$.{field}')" if sql_type == "VARCHAR"
             else f"CAST(json_extract(body, '$.{field}') AS {sql_type})")
    if field in NULL_AS_ZERO:
        value = f"coalesce({value}, 0)"
    if field in ABSENT_DEFAULTS:
        default = ABSENT_DEFAULTS[field]
        literal = (f"'{default}'" if isinstance(default, str)
                   else ("false" if default is False else repr(default)))
        value = f"CASE WHEN json_type(body, '$.{field}') IS NULL THEN {literal} ELSE {value} END"
    return f"{value} AS {field}"


def _json_names_sql(field: str) -> str:
    return (f"CASE WHEN coalesce(json_array_length(body, '$.{field}'), 0) > 0 "
            f"THEN array_to_string(json_extract_string(body, '$.{field}[*].name'), ', ') "
            f"ELSE 'None' END AS {field}")


_SQL_TYPES = {"LongType()": "BIGINT", "StringType()": "VARCHAR", "DoubleType()": "DOUBLE",
              "BooleanType()": "BOOLEAN"}

USABLE_FETCHES_SQL = """
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) AS copy_no
    FROM detail_payloads WHERE http_status = 200
) WHERE copy_no = 1
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND rtrim(body) LIKE '%}' END
"""

FLATTENED_FETCHES_SQL = "SELECT fetch_id, movie_id, fetched_at, run_date, " + ", ".join(
    _json_names_sql(f) if f in NAME_LISTS
    else ("strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S.%f') AS ingested_at"
          if f == "ingested_at"
          else _json_field_sql(f, _SQL_TYPES[repr(schemas.MOVIES_RAW[f].dataType)]))
    for f in schemas.MOVIES_RAW.fieldNames()
) + f" FROM ({USABLE_FETCHES_SQL})"

FLATTEN_DETAILS_SQL = (f"SELECT fetch_id, {', '.join(schemas.RAW_COLUMNS)} "
                       f"FROM ({FLATTENED_FETCHES_SQL})")

EXPLODE_DISCOVERY_SQL = """
SELECT request_seq, CAST(pos - 1 AS INTEGER) AS element_index, kind, target_language,
       release_year, r.id, r.title, r.release_date, r.original_language, r.popularity,
       r.vote_average, r.vote_count
FROM (
    SELECT *, unnest(results) AS r, generate_subscripts(results, 1) AS pos
    FROM discovery_pages WHERE status_code = 200 AND results IS NOT NULL
)
"""
