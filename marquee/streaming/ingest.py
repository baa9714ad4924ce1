"""Structured Streaming versions of the ingestion and cleaning jobs.

Each function starts a streaming query over a folder of landed Parquet files and returns
it. State lives in the query's checkpoint folder, so a stopped query restarted with the
same checkpoint resumes from saved progress and state: no landed file is read twice and
no micro-batch is written twice (sinks are keyed by micro-batch id). No watermark drops
late rows: a movie can be revised at any time, so state is kept per key.

``trigger`` defaults to processing everything available and stopping, which is how a
scheduled run uses these queries; pass e.g. ``{"processingTime": "1 minute"}`` to run
continuously.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from marquee import schemas
from marquee.operators import clean, monitor
from marquee.sources import landed
from marquee.sources.tables import TableStore
from marquee.streaming.changelog import ChangeLog

AVAILABLE_NOW = {"availableNow": True}
# Per-key state (one entry per movie) is kept in RocksDB on the executors' local disks and
# checkpointed to the shared folder, rather than in executor memory.
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FLATTENED = T.StructType([T.StructField("fetch_id", T.LongType())] + schemas.MOVIES_RAW.fields)
ROW = "_row"
TOTAL = "_total"
DAILY_COUNTS = T.StructType([
    T.StructField("local_day", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
])
DISCOVERED = T.StructType([
    T.StructField("run_day", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("first_request_seq", T.LongType()),
])


def read_landed(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, handler, checkpoint: str, mode: str, trigger: dict | None,
           name: str) -> StreamingQuery:
    """Start a query with RocksDB state. The provider is read when the query starts (and
    then kept in its checkpoint), so the session's own setting is restored right after."""
    spark = df.sparkSession
    previous = spark.conf.get(STATE_PROVIDER_KEY, None)
    spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return (df.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}").outputMode(mode)
                .option("checkpointLocation", checkpoint)
                .foreachBatch(handler)
                .trigger(**(trigger or AVAILABLE_NOW))
                .start())
    finally:
        if previous is None:
            spark.conf.unset(STATE_PROVIDER_KEY)
        else:
            spark.conf.set(STATE_PROVIDER_KEY, previous)


# -- flatten detail responses as they land ------------------------------------------------

def flatten_details_stream(spark: SparkSession, payloads_path: str, log_root: str,
                           raw: TableStore, checkpoint: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None,
                           redelivery_window: str | None = None) -> StreamingQuery:
    """Flatten usable detail responses as they land and append them to the raw table.

    A fetch id delivered again, in the same or a later micro-batch, adds nothing: usable
    fetch ids are deduplicated with streaming state. By default that state keeps every
    fetch id; ``redelivery_window`` (e.g. ``"2 days"``) bounds it to copies whose fetch
    time is within that delay of the newest fetch seen, for feeds where redeliveries are
    known to arrive promptly. Each micro-batch is written to a fetch log (with
    ``fetch_id``) and appended to ``raw``, both keyed by micro-batch id.
    """
    payloads = read_landed(spark, payloads_path, schemas.DETAIL_PAYLOADS, max_files_per_trigger)
    # Flattened first, so that no response body is shuffled.
    rows = landed.flatten_fetches(landed.usable_fetches(payloads))
    if redelivery_window:
        rows = (rows.withWatermark("fetched_at", redelivery_window)
                .dropDuplicatesWithinWatermark(["fetch_id"]))
    else:
        rows = rows.dropDuplicates(["fetch_id"])
    rows = rows.select(*FLATTENED.fieldNames())
    log = ChangeLog(spark, log_root, FLATTENED, ["fetch_id"])
    # Batch keys name the query by its checkpoint, so they stay the same across restarts
    # of this query and differ from any other stream appending to the same table.
    source = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            log.write_batch(batch, batch_id)
            raw.append(batch.select(*schemas.RAW_COLUMNS),
                       f"stream-{source}-{batch_id:012d}", skip_empty=False)
        finally:
            batch.unpersist()

    return _start(rows, handle, checkpoint, "append", trigger, "flatten_details")


def flattened_log(spark: SparkSession, log_root: str) -> DataFrame:
    return ChangeLog(spark, log_root, FLATTENED, ["fetch_id"]).changes() \
        .select(*FLATTENED.fieldNames())


# -- keep the best observation per movie --------------------------------------------------

def _best_row_stream(raw: DataFrame, total: Column, best_row: T.StructType) -> DataFrame:
    """Per id, the largest row when compared column by column: by total, load time and ties.

    The columns compared are all that the result needs, so state holds them once.
    """
    names = [f.name for f in best_row[ROW].dataType if f.name != TOTAL]
    return raw.groupBy("id").agg(F.max(F.struct(total.alias(TOTAL), *names)).alias(ROW))


def _best_row(tie_break: list[str]) -> T.StructType:
    """An id and its best row: the columns of a ranking in their order."""
    fields = [schemas.MOVIES_RAW[c] for c in ("ingested_at", *tie_break)]
    return T.StructType([T.StructField("id", T.LongType()),
                         T.StructField(ROW, T.StructType([T.StructField(TOTAL, T.LongType()), *fields]))])


BEST_ROW = _best_row(clean.COMPACTION_TIE_BREAK)
BEST_SILVER_ROW = _best_row(clean.SILVER_TIE_BREAK)


def compact_bronze_stream(spark: SparkSession, raw_path: str, state_root: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain compaction's choice per movie as raw rows stream in.

    A streaming aggregation keeps, per id, the best row under compaction's ranking (the
    aggregate is combined within each micro-batch before it reaches the state store, so a
    hot movie costs one state update per partition). Changed rows go to a change log.
    """
    raw = read_landed(spark, raw_path, schemas.MOVIES_RAW, max_files_per_trigger)
    best = _best_row_stream(raw, clean.compaction_total(), BEST_ROW)
    log = ChangeLog(spark, state_root, BEST_ROW, ["id"])
    return _start(best, log.write_batch, checkpoint, "update", trigger, "compact_bronze")


def compacted_table(spark: SparkSession, state_root: str) -> DataFrame:
    best = ChangeLog(spark, state_root, BEST_ROW, ["id"]).current()
    return best.select("id", f"{ROW}.*").select(*schemas.RAW_COLUMNS)


def clean_movies_stream(spark: SparkSession, raw_path: str, state_root: str,
                        checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain silver's choice per movie (valid rows only) as raw rows stream in."""
    raw = read_landed(spark, raw_path, schemas.MOVIES_RAW, max_files_per_trigger)
    best = _best_row_stream(clean.valid_rows(raw), clean.silver_total(), BEST_SILVER_ROW)
    log = ChangeLog(spark, state_root, BEST_SILVER_ROW, ["id"])
    return _start(best, log.write_batch, checkpoint, "update", trigger, "clean_movies")


def silver_table(spark: SparkSession, state_root: str) -> DataFrame:
    best = ChangeLog(spark, state_root, BEST_SILVER_ROW, ["id"]).current()
    return clean.to_silver_columns(best.select("id", f"{ROW}.*"))


# -- load monitor ------------------------------------------------------------------------

def daily_ingest_counts_stream(spark: SparkSession, raw_path: str, state_root: str,
                               checkpoint: str, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count raw rows per local load day and movie as they stream in (late rows included)."""
    raw = read_landed(spark, raw_path, schemas.MOVIES_RAW, max_files_per_trigger)
    counts = (raw.withColumn("local_day", monitor.local_day(F.col("ingested_at")))
              .filter(F.col("local_day").isNotNull())
              .groupBy("local_day", "id")
              .agg(F.count(F.lit(1)).alias("loaded_rows")))
    log = ChangeLog(spark, state_root, DAILY_COUNTS, ["local_day", "id"])
    return _start(counts, log.write_batch, checkpoint, "update", trigger, "daily_ingest_counts")


def daily_ingest_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Per local day: raw rows loaded and distinct non-NULL movies."""
    pairs = ChangeLog(spark, state_root, DAILY_COUNTS, ["local_day", "id"]).current()
    return (pairs.groupBy("local_day")
            .agg(F.sum("loaded_rows").alias("loaded_rows"),
                 F.count("id").alias("distinct_movies"))
            .orderBy("local_day"))


# -- discovery --------------------------------------------------------------------------

def daily_discovery_stream(spark: SparkSession, pages_path: str, state_root: str,
                           checkpoint: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the ids discovered per run day, with the first request that listed each."""
    pages = read_landed(spark, pages_path, schemas.DISCOVERY_PAGES, max_files_per_trigger)
    daily = pages.filter((F.col("kind") == "daily") & (F.col("status_code") == 200)
                         & F.col("date_to").isNotNull())
    found = (daily.select(F.to_date("date_to").alias("run_day"), "request_seq",
                          F.explode("results").alias("r"))
             .select("run_day", F.col("r.id").alias("id"), "request_seq")
             .filter(F.col("id").isNotNull())
             .groupBy("run_day", "id")
             .agg(F.min("request_seq").alias("first_request_seq")))
    log = ChangeLog(spark, state_root, DISCOVERED, ["run_day", "id"])
    return _start(found, log.write_batch, checkpoint, "update", trigger, "daily_discovery")


def discovered_ids(spark: SparkSession, state_root: str) -> DataFrame:
    return ChangeLog(spark, state_root, DISCOVERED, ["run_day", "id"]).current()


# Reference SQL (DuckDB dialect) for the final tables of the two monitors; the other
# streams end equal to their batch jobs' SQL.
DAILY_INGEST_COUNTS_SQL = """
SELECT local_day, count(*) AS loaded_rows, count(DISTINCT id) AS distinct_movies FROM (
    SELECT CAST(timezone('Asia/Kolkata', timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMP)))
                AS DATE) AS local_day, id
    FROM movies_raw
    WHERE regexp_matches(ingested_at,
                         '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?$')
) WHERE local_day IS NOT NULL
GROUP BY local_day ORDER BY local_day
"""

DAILY_DISCOVERY_SQL = """
SELECT CAST(date_to AS DATE) AS run_day, r.id AS id, min(request_seq) AS first_request_seq
FROM (SELECT date_to, request_seq, unnest(results) AS r FROM discovery_pages
      WHERE kind = 'daily' AND status_code = 200 AND date_to IS NOT NULL)
WHERE r.id IS NOT NULL
GROUP BY 1, 2
"""
