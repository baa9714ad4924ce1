"""Streaming jobs run over the landed tables: each streams a landed table through its query
until everything available is processed, then returns the table the query maintains.

State, checkpoints and outputs go to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import bronze as bronze_plans
from marquee.session import new_work_dir, use_utc
from marquee.sources.tables import landed_pattern, table_path
from marquee.streaming import ingest as streams


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "stream-flatten")
    raw = bronze_plans.bronze_store(spark, f"{work}/movies_raw",
                                    base=table_path(data_dir, "movies_raw"))
    _run(streams.flatten_details_stream(
        spark, landed_pattern(data_dir, "detail_payloads"), f"{work}/fetch_log", raw,
        f"{work}/checkpoint"))
    return streams.flattened_log(spark, f"{work}/fetch_log")


def stream_compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "stream-compact")
    _run(streams.compact_bronze_stream(spark, landed_pattern(data_dir, "movies_raw"),
                                       f"{work}/state", f"{work}/checkpoint"))
    return streams.compacted_table(spark, f"{work}/state")


def stream_clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "stream-clean")
    _run(streams.clean_movies_stream(spark, landed_pattern(data_dir, "movies_raw"),
                                     f"{work}/state", f"{work}/checkpoint"))
    return streams.silver_table(spark, f"{work}/state")


def stream_daily_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: raw rows loaded and distinct non-NULL movies."""
    use_utc(spark)
    work = new_work_dir(spark, "stream-counts")
    _run(streams.daily_ingest_counts_stream(spark, landed_pattern(data_dir, "movies_raw"),
                                            f"{work}/state", f"{work}/checkpoint"))
    return streams.daily_ingest_counts(spark, f"{work}/state")


def stream_daily_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "stream-discovery")
    _run(streams.daily_discovery_stream(spark, landed_pattern(data_dir, "discovery_pages"),
                                        f"{work}/state", f"{work}/checkpoint"))
    return streams.discovered_ids(spark, f"{work}/state")
