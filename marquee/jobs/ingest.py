"""Jobs over the landed responses and the raw table: flattening, discovery, enrichment,
refresh candidates, backfill selection, id export backlog and landing validation.

Jobs that change the raw table keep it in a fresh folder under the shared checkpoint
folder, starting from the landed ``movies_raw`` read in place: the landed data is never
modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import clean, drift, ingest
from marquee.plans import bronze as bronze_plans
from marquee.plans import corrections, daily, publish
from marquee.session import new_work_dir, use_utc
from marquee.sources import landed
from marquee.sources.tables import read_table, table_path

AS_OF = ingest.DEFAULT_AS_OF
REPLAY_FIRST = dt.date(2026, 6, 24)
REPLAY_LAST = dt.date(2026, 6, 30)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _raw_store(spark: SparkSession, data_dir: str, purpose: str):
    work = new_work_dir(spark, purpose)
    store = bronze_plans.bronze_store(spark, f"{work}/movies_raw",
                                      base=table_path(data_dir, "movies_raw"))
    return work, store


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw observation per usable fetch: ``fetch_id`` plus the 18 raw columns."""
    return landed.flatten_details(_read(spark, data_dir, "detail_payloads"))


def explode_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie summary on a listing page, with its position."""
    return landed.explode_discovery(_read(spark, data_dir, "discovery_pages"))


def discover_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movie ids listed by the day's recent-release pages, all targets and pages."""
    return ingest.discover_recent(_read(spark, data_dir, "discovery_pages"), AS_OF)


def enrich_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's observation for each id; ids without a usable fetch are dropped."""
    ids = ingest.discover_recent(_read(spark, data_dir, "discovery_pages"), AS_OF)
    return ingest.enrich_ids(ids, _read(spark, data_dir, "detail_payloads"), AS_OF)


def refresh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of raw rows released recently or in the future, one per raw row (NULLs kept)."""
    return ingest.refresh_candidates(_read(spark, data_dir, "movies_raw"), AS_OF)


def stratified_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year and stratum, the most popular movies up to the stratum's quota."""
    m = clean.clean_movies(_read(spark, data_dir, "movies_raw"))
    return ingest.stratified_top(m, _read(spark, data_dir, "backfill_strata"))


def ingest_id_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 lowest ids of the previous day's export (repeats are separate records)."""
    return ingest.export_ids(_read(spark, data_dir, "id_exports"), AS_OF)


def untracked_export_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of the previous day's whole export that the raw table never observed."""
    return ingest.untracked_export_ids(_read(spark, data_dir, "id_exports"),
                                       _read(spark, data_dir, "movies_raw"), AS_OF)


def fetch_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing validation per run day; unparseable bodies are written to a quarantine table
    (under the shared folder) with their fetch id."""
    payloads = _read(spark, data_dir, "detail_payloads")
    quarantine = f"{new_work_dir(spark, 'quarantine')}/unparseable_fetches"
    ingest.unparseable_fetches(payloads).write.parquet(quarantine)
    return ingest.fetch_outcomes_by_day(payloads)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw table with its compaction; the old snapshot stays readable until the
    new one is complete. Returns the new table."""
    _, store = _raw_store(spark, data_dir, "compact")
    return bronze_plans.compact(store)


def merge_batch_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of raw rows: the new table is the compaction of the table and the
    batch."""
    _, store = _raw_store(spark, data_dir, "merge")
    batch = bronze_plans.day_batch(_read(spark, data_dir, "detail_payloads"),
                                   ingest.run_day(AS_OF))
    return bronze_plans.merge_batch(store, batch)


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the thin backfill rows (first arrival per movie) and return them."""
    _, store = _raw_store(spark, data_dir, "backfill")
    return bronze_plans.backfill_load(store, _read(spark, data_dir, "discovery_pages"), AS_OF)


def enrich_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest observation of each exported movie never loaded and of each loaded one
    without financials; return them."""
    work, store = _raw_store(spark, data_dir, "backlog")
    return bronze_plans.enrich_backlog(store, _read(spark, data_dir, "id_exports"),
                                       _read(spark, data_dir, "detail_payloads"), f"{work}/backlog", AS_OF)


def refresh_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a fresh observation per raw row of a recent or future release; return them."""
    _, store = _raw_store(spark, data_dir, "refresh")
    return bronze_plans.refresh_recent(store, _read(spark, data_dir, "detail_payloads"), AS_OF)


def publish_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four extracts over silver ``m`` and return ``File, Rows`` per extract."""
    work = new_work_dir(spark, "publish")
    silver = clean.clean_movies(_read(spark, data_dir, "movies_raw"))
    return publish.publish_extracts(spark, silver, _read(spark, data_dir, "company_aliases"),
                                    f"{work}/extracts")


def sync_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main extract: all silver columns plus release year (0 when unknown) and the
    English month name (NULL when unknown)."""
    return publish.sync_export(clean.clean_movies(_read(spark, data_dir, "movies_raw")))


def reload_main_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of a published extract, typed by its declared schema."""
    work = new_work_dir(spark, "reload")
    silver = clean.clean_movies(_read(spark, data_dir, "movies_raw"))
    publish.write_main_extract(spark, silver, f"{work}/extracts")
    return publish.read_extract(spark, f"{work}/extracts", publish.MAIN_DATA)


def _daily_inputs(spark: SparkSession, data_dir: str):
    return (_read(spark, data_dir, "discovery_pages"), _read(spark, data_dir, "detail_payloads"),
            _read(spark, data_dir, "company_aliases"))


def daily_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the daily job for ``as_of``'s UTC day and return the raw table."""
    work, store = _raw_store(spark, data_dir, "daily")
    pages, payloads, aliases = _daily_inputs(spark, data_dir)
    return daily.daily_ingest_run(spark, store, pages, payloads, aliases, f"{work}/extracts",
                                  AS_OF)


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every day from ``first`` to ``last`` in order, each day on the
    table the previous day left; returns the final raw table."""
    work, store = _raw_store(spark, data_dir, "replay")
    pages, payloads, aliases = _daily_inputs(spark, data_dir)
    return daily.replay_daily_runs(spark, store, pages, payloads, aliases, f"{work}/extracts",
                                   REPLAY_FIRST, REPLAY_LAST)


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types of each run day's detail responses, and which are new."""
    return drift.payload_drift(_read(spark, data_dir, "detail_payloads"))


def reconcile_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table with merged ids replaced and deleted movies taken out; list those ids."""
    work = new_work_dir(spark, "reconcile")
    return corrections.reconcile_source_ids(
        spark, _read(spark, data_dir, "movies_raw"), _read(spark, data_dir, "detail_payloads"), f"{work}/movies_raw", f"{work}/quarantine")
