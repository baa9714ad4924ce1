"""Publishing the extracts: the main data table and three reference lists, each replaced
whole, plus a typed reader for the main extract.

Extracts are delimited text with a header row, written so that a round trip loses nothing:
values holding separators, quotes or line breaks are quoted, quotes are doubled, white
space is kept, NULL is an empty unquoted field and the empty string an empty quoted one. Each extract is a
:class:`~marquee.sources.tables.TableStore`, so a failed write leaves the previous version
readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from marquee import schemas
from marquee.operators import companies
from marquee.operators.clean import over_silver
from marquee.sources.tables import PARQUET_OPTIONS, TableStore

# Options for writing and reading extracts without loss. NULL is written as an empty
# unquoted field and the empty string as an empty quoted one.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}
# When reading, an empty unquoted field is reported as this marker and then read as NULL,
# while an empty quoted field stays the empty string. Values made of NUL characters alone are
# written with one more, so that none equals the marker.
READ_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": READ_NULL_MARKER}
ONLY_NULS = r"^\x00+\z"


def _texts_changed(df: DataFrame, change) -> DataFrame:
    """df with ``change`` applied to texts made of NUL characters alone."""
    return df.select(*(F.when(F.col(f.name).rlike(ONLY_NULS), change(F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else f.name for f in df.schema))


def escaped(df: DataFrame) -> DataFrame:
    return _texts_changed(df, lambda text: F.concat(text, F.lit(READ_NULL_MARKER)))


def unescaped(df: DataFrame) -> DataFrame:
    return _texts_changed(df, lambda text: F.substring(text, F.lit(2), F.length(text)))

MAIN_DATA = "Main Data"
GENRE_REF = "Genre Ref"
COUNTRY_REF = "Country Ref"
COMPANY_REF = "Company Ref"

GENRE_LIST = T.StructType([T.StructField("genre_name", T.StringType())])
COUNTRY_LIST = T.StructType([T.StructField("country_name", T.StringType())])
COMPANY_LIST = T.StructType([T.StructField("company_name", T.StringType()),
                             T.StructField("movie_count", T.LongType())])

EXTRACTS = {
    MAIN_DATA: ("main_data", schemas.SYNC_EXPORT),
    GENRE_REF: ("genre_ref", GENRE_LIST),
    COUNTRY_REF: ("country_ref", COUNTRY_LIST),
    COMPANY_REF: ("company_ref", COMPANY_LIST),
}


def sync_export(m: DataFrame) -> DataFrame:
    """The main extract: all silver columns plus release year (0 when unknown) and the
    English month name (NULL when unknown)."""
    return m.select(
        *schemas.SILVER_COLUMNS,
        F.coalesce(F.year("release_date"), F.lit(0)).alias("release_year"),
        F.date_format("release_date", "MMMM").alias("release_month"),
    )


def extract_store(spark: SparkSession, root: str, name: str) -> TableStore:
    folder, schema = EXTRACTS[name]
    return TableStore(spark, f"{root.rstrip('/')}/{folder}", schema, fmt="csv",
                      options=CSV_OPTIONS, read_options=CSV_READ_OPTIONS)


def silver_store(spark: SparkSession, root: str) -> TableStore:
    """The written silver table kept at ``root``."""
    return TableStore(spark, root, schemas.MOVIES_SILVER, options=PARQUET_OPTIONS)


def materialize_silver(spark: SparkSession, m: DataFrame, root: str) -> DataFrame:
    """Write silver ``m`` as a new snapshot at ``root`` and return it read back, so that
    everything derived from it starts from written data rather than from the raw table."""
    store = silver_store(spark, root)
    return store.read(store.replace(m))


def publish_extracts(spark: SparkSession, m: DataFrame, aliases: DataFrame,
                     root: str, persist: bool = True) -> DataFrame:
    """Write the four extracts over silver ``m`` and return ``File, Rows`` per extract.

    With ``persist`` silver is cached for the four writes and released afterwards; pass
    ``persist=False`` when ``m`` is already a written table. Row counts are counted while
    each extract is written, so they describe exactly what was published.
    """
    if persist:
        m = m.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            MAIN_DATA: sync_export(m),
            # Sorted over all part files, read in order.
            GENRE_REF: companies.sync_genre_names(m).orderBy(*companies.genre_order()),
            COUNTRY_REF: companies.sync_country_names(m).orderBy(*companies.country_order()),
            COMPANY_REF: companies.sync_company_counts(m, aliases).orderBy(*companies.company_order()),
        }
        counts = []
        for name, df in outputs.items():
            _, rows = extract_store(spark, root, name).replace_counted(escaped(df))
            counts.append((name, rows))
    finally:
        if persist:
            m.unpersist()
    return spark.createDataFrame(counts, "File string, Rows bigint")


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published extract, typed by its declared schema."""
    return unescaped(extract_store(spark, root, name).read())


def write_main_extract(spark: SparkSession, m: DataFrame, root: str) -> int:
    """Write only the main extract; returns its version number."""
    return extract_store(spark, root, MAIN_DATA).replace(escaped(sync_export(m)))


# Reference SQL (DuckDB dialect) over ``movies_raw`` and ``company_aliases``.
SYNC_EXPORT_SQL = over_silver("""
SELECT silver.*, coalesce(CAST(year(release_date) AS INTEGER), 0) AS release_year,
       strftime(release_date, '%B') AS release_month
FROM silver
""")

PUBLISH_EXTRACTS_SQL = f"""
SELECT 'Main Data' AS File, (SELECT count(*) FROM ({SYNC_EXPORT_SQL})) AS Rows
UNION ALL SELECT 'Genre Ref', (SELECT count(*) FROM ({companies.SYNC_GENRE_LIST_SQL}))
UNION ALL SELECT 'Country Ref', (SELECT count(*) FROM ({companies.SYNC_COUNTRY_LIST_SQL}))
UNION ALL SELECT 'Company Ref', (SELECT count(*) FROM ({companies.SYNC_COMPANY_LIST_SQL}))
"""
