"""Ingestion jobs against their reference SQL, on two scales and the odd tables."""

from __future__ import annotations

import os

import pytest

from marquee.jobs import ingest as jobs
from marquee.operators import clean, ingest
from marquee.sources import landed

from oracle import assert_same_rows, normalise

CASES = [
    ("flatten_details", jobs.flatten_details, landed.FLATTEN_DETAILS_SQL),
    ("explode_discovery", jobs.explode_discovery, landed.EXPLODE_DISCOVERY_SQL),
    ("discover_recent", jobs.discover_recent, ingest.DISCOVER_RECENT_SQL),
    ("enrich_ids", jobs.enrich_ids, ingest.ENRICH_IDS_SQL),
    ("refresh_candidates", jobs.refresh_candidates, ingest.REFRESH_CANDIDATES_SQL),
    ("stratified_top", jobs.stratified_top, ingest.STRATIFIED_TOP_SQL),
    ("ingest_id_export", jobs.ingest_id_export, ingest.INGEST_ID_EXPORT_SQL),
    ("untracked_export_ids", jobs.untracked_export_ids, ingest.UNTRACKED_EXPORT_IDS_SQL),
    ("fetch_outcomes_by_day", jobs.fetch_outcomes_by_day, ingest.FETCH_OUTCOMES_BY_DAY_SQL),
    ("backfill_load", jobs.backfill_load, ingest.BACKFILL_ROWS_SQL),
    ("refresh_recent", jobs.refresh_recent, ingest.REFRESH_ROWS_SQL),
    ("compact_bronze", jobs.compact_bronze, clean.COMPACTED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


from marquee.plans import bronze, publish  # noqa: E402

PLAN_CASES = [
    ("merge_batch_into_bronze", jobs.merge_batch_into_bronze, bronze.MERGE_BATCH_SQL),
    ("sync_export", jobs.sync_export, publish.SYNC_EXPORT_SQL),
    ("reload_main_extract", jobs.reload_main_extract, publish.SYNC_EXPORT_SQL),
    ("publish_extracts", jobs.publish_extracts, publish.PUBLISH_EXTRACTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PLAN_CASES, ids=[c[0] for c in PLAN_CASES])
def test_plans_match_reference_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


import datetime as dt  # noqa: E402

from marquee.plans import daily  # noqa: E402

RUN_CASES = [
    ("daily_ingest_run", jobs.daily_ingest_run, daily.DAILY_INGEST_RUN_SQL),
    ("replay_daily_runs", jobs.replay_daily_runs,
     daily.replay_sql(dt.date(2026, 6, 24), dt.date(2026, 6, 30))),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", RUN_CASES, ids=[c[0] for c in RUN_CASES])
def test_daily_runs_match_reference_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_failed_publish_skips_refresh_and_resume_finishes(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from marquee.sources.tables import read_table, table_path

    data_dir = os.path.join(data_root, "odd")
    pages = read_table(spark, data_dir, "discovery_pages")
    payloads = read_table(spark, data_dir, "detail_payloads")
    aliases = read_table(spark, data_dir, "company_aliases")
    broken = aliases.withColumn("canonical", F.expr("CAST(1 DIV 0 AS STRING)"))
    store = bronze.bronze_store(spark, str(tmp_path / "raw"),
                                base=table_path(data_dir, "movies_raw"))
    with pytest.raises(Exception):
        daily.daily_ingest_run(spark, store, pages, payloads, broken, str(tmp_path / "x"))
    # Compaction finished before publishing failed; the refresh did not run.
    compacted = store.read()
    assert compacted.count() == compacted.select("id").distinct().count()
    final = daily.daily_ingest_run(spark, store, pages, payloads, aliases, str(tmp_path / "x"))
    expected = daily.daily_ingest_run(
        spark, bronze.bronze_store(spark, str(tmp_path / "raw2"),
                                   base=table_path(data_dir, "movies_raw")),
        pages, payloads, aliases, str(tmp_path / "y"))
    assert normalise(final.collect()) == normalise(expected.collect())
