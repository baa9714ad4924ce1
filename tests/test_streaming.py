"""Streaming jobs: whole-table runs against reference SQL, and runs over files that land in
two waves with a stop and restart in between, which must end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from marquee.jobs import streams as jobs
from marquee.operators import clean
from marquee.plans import bronze as bronze_plans
from marquee.sources import landed
from marquee.sources.tables import read_table
from marquee.streaming import changelog
from marquee.streaming import ingest as streams
from marquee.streaming.changelog import ChangeLog

from oracle import assert_same_rows, normalise

CASES = [
    ("stream_flatten_details", jobs.stream_flatten_details, landed.FLATTEN_DETAILS_SQL),
    ("stream_compact_bronze", jobs.stream_compact_bronze, clean.COMPACTED_SQL),
    ("stream_clean_movies", jobs.stream_clean_movies, clean.SILVER_SQL),
    ("stream_daily_ingest_counts", jobs.stream_daily_ingest_counts,
     streams.DAILY_INGEST_COUNTS_SQL),
    ("stream_daily_discovery", jobs.stream_daily_discovery, streams.DAILY_DISCOVERY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _land(df, folder: str, name: str, parts: int, start: int) -> None:
    """Write ``df`` as ``parts`` landed files named ``<name>-<n>.parquet``."""
    scratch = os.path.join(tempfile.mkdtemp(dir=folder, prefix="_staging"), "out")
    df.repartition(parts).write.parquet(scratch)
    files = sorted(f for f in os.listdir(scratch) if f.endswith(".parquet"))
    for offset, file in enumerate(files):
        os.rename(os.path.join(scratch, file),
                  os.path.join(folder, f"{name}-{start + offset:04d}.parquet"))


def _two_waves(spark, data_dir, name, run, between=None):
    """Land half the rows, run to completion, land the rest (with repeats of the first
    half), then restart from the same checkpoint. Returns the work folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    table = read_table(spark, data_dir, name)
    first, second = table.randomSplit([0.5, 0.5], seed=7)
    _land(first, landing, name, 3, 0)
    pattern = os.path.join(landing, f"{name}*.parquet")
    for query in run(pattern, work):
        query.awaitTermination()
        assert query.exception() is None
    if between is not None:
        between(work)
    _land(second.unionByName(first.limit(50)), landing, name, 3, 10)
    for query in run(pattern, work):
        query.awaitTermination()
        assert query.exception() is None
    return work


def test_compaction_stream_survives_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")

    def run(pattern, work):
        yield streams.compact_bronze_stream(spark, pattern, f"{work}/state",
                                            f"{work}/checkpoint", max_files_per_trigger=1)

    def fold(work):
        assert ChangeLog(spark, f"{work}/state", streams.BEST_ROW, ["id"]).fold() is not None

    work = _two_waves(spark, data_dir, "movies_raw", run, between=fold)
    got = streams.compacted_table(spark, f"{work}/state")
    want = clean.compact_bronze(read_table(spark, data_dir, "movies_raw"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_silver_stream_survives_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")

    def run(pattern, work):
        yield streams.clean_movies_stream(spark, pattern, f"{work}/state",
                                          f"{work}/checkpoint", max_files_per_trigger=2)

    work = _two_waves(spark, data_dir, "movies_raw", run)
    got = streams.silver_table(spark, f"{work}/state")
    want = clean.clean_movies(read_table(spark, data_dir, "movies_raw"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_flatten_stream_adds_each_fetch_once(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = bronze_plans.seed_bronze(spark, tempfile.mkdtemp(prefix="raw-") + "/t",
                                   read_table(spark, data_dir, "movies_raw"))
    before = raw.read().count()

    def run(pattern, work):
        yield streams.flatten_details_stream(spark, pattern, f"{work}/log", raw,
                                             f"{work}/checkpoint", max_files_per_trigger=1)

    work = _two_waves(spark, data_dir, "detail_payloads", run)
    got = streams.flattened_log(spark, f"{work}/log")
    want = landed.flatten_details(read_table(spark, data_dir, "detail_payloads"))
    assert normalise(got.collect()) == normalise(want.collect())
    assert raw.read().count() == before + want.count()


def test_logs_stay_short(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_EVERY", 3)
    log = ChangeLog(spark, str(tmp_path), T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())]), ["k"])
    for n in range(14):
        log.write_batch(spark.createDataFrame([(n % 5, n), (None, n)], "k long, v long"), n)
        assert len(os.listdir(tmp_path)) <= 9
    assert {(r.k, r.v) for r in log.current().collect()} == {(None, 13), *((n % 5, n) for n in range(9, 14))}


def test_state_holds_a_row_once(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "movies_raw")
    best = streams._best_row_stream(raw, clean.compaction_total(), streams.BEST_ROW)
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" not in plan and best.schema == streams.BEST_ROW


@pytest.mark.parametrize("job,name,batch", [
    (jobs.stream_flatten_details, "detail_payloads", landed.flatten_details), (jobs.stream_clean_movies, "movies_raw", clean.clean_movies)])
def test_a_second_landed_file_counts_in_streams_and_batch_jobs(spark, data_root, tmp_path, job, name, batch):
    for source in ("movies_raw", "detail_payloads"):
        table = read_table(spark, os.path.join(data_root, "sf0.001"), source)
        for half in table.randomSplit([0.5, 0.5], seed=3):
            half.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{source}.parquet"))
    assert normalise(job(spark, str(tmp_path)).collect()) == normalise(batch(read_table(spark, str(tmp_path), name)).collect())


def test_load_counts_stream_survives_restart(spark, data_root):
    from pyspark.sql import functions as F

    from marquee.operators import monitor

    data_dir = os.path.join(data_root, "odd")

    def run(pattern, work):
        yield streams.daily_ingest_counts_stream(spark, pattern, f"{work}/state",
                                                 f"{work}/checkpoint", max_files_per_trigger=1)

    work = _two_waves(spark, data_dir, "movies_raw", run)
    got = streams.daily_ingest_counts(spark, f"{work}/state")
    raw = read_table(spark, data_dir, "movies_raw")
    # The second wave repeats 50 rows of the first, which count again as loaded rows.
    repeated = raw.randomSplit([0.5, 0.5], seed=7)[0].limit(50)
    both = raw.unionByName(repeated).withColumn("local_day",
                                                monitor.local_day(F.col("ingested_at")))
    want = (both.filter(F.col("local_day").isNotNull()).groupBy("local_day")
            .agg(F.count(F.lit(1)).alias("loaded_rows"),
                 F.count_distinct("id").alias("distinct_movies")))
    assert normalise(got.collect()) == normalise(want.collect())


def test_discovery_stream_survives_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")

    def run(pattern, work):
        yield streams.daily_discovery_stream(spark, pattern, f"{work}/state",
                                             f"{work}/checkpoint", max_files_per_trigger=1)

    work = _two_waves(spark, data_dir, "discovery_pages", run)
    got = streams.discovered_ids(spark, f"{work}/state")
    want = jobs.stream_daily_discovery(spark, data_dir)
    assert normalise(got.collect()) == normalise(want.collect())
