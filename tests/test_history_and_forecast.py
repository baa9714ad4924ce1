"""Hand-written cases of the load history, the forecast, hot-key joins and lossless extracts."""

from __future__ import annotations

import datetime as dt
import math
import os
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.quantiles import grouped_with_median
from marquee.functions.skew import spread_join
from marquee.jobs import silver as jobs
from marquee.operators import clean, dashboard, forecast, history, scenarios
from marquee.plans import publish
from marquee.sources import landed


def raw_rows(spark, *rows):
    """Raw observations made up for a test; columns not given are NULL."""
    default = dict.fromkeys(schemas.RAW_COLUMNS) | {"title": "Made up", "release_date": "2020-01-02"}
    return spark.createDataFrame([tuple((default | r)[c] for c in schemas.RAW_COLUMNS) for r in rows],
                                 schemas.MOVIES_RAW)


def test_history_keeps_what_was_known_on_each_day(spark):
    raw = raw_rows(
        spark,
        dict(id=1, budget=10, revenue=30, ingested_at="2025-01-01 01:00:00"),
        dict(id=1, budget=10, revenue=20, ingested_at="2025-01-02 01:00:00"),
        dict(id=1, budget=10, revenue=60, ingested_at="2025-01-03 01:00:00"),
        dict(id=2, title=None, budget=9, revenue=9, ingested_at="2025-01-02 01:00:00"),
        dict(id=None, revenue=5, ingested_at="2025-01-03 02:00:00"))
    assert [tuple(r) for r in history.kpi_history(raw.union(raw)).orderBy("load_day").collect()] == [
        ("2025-01-01", 1, 30, 20, 2.0), ("2025-01-02", 1, 30, 20, 2.0), ("2025-01-03", 2, 65, 55, 5.0)]
    assert [tuple(r) for r in history.compaction_savings(raw).orderBy("load_day").collect()] == [
        ("2025-01-01", 1, 0, 1, 1), ("2025-01-02", 2, 1, 3, 2), ("2025-01-03", 2, 2, 4, 3)]


def test_velocity_spans_days_without_readings(spark):
    raw = raw_rows(
        spark,
        dict(id=1, popularity=9.0, ingested_at="2025-01-01 01:00:00"),
        dict(id=1, popularity=8.0, ingested_at="2025-01-01 23:00:00.5"),
        dict(id=1, popularity=2.0, ingested_at="2025-01-04 01:00:00"),
        dict(id=1, popularity=1.0, ingested_at="yesterday"),
        dict(id=2, popularity=1.0, ingested_at="2025-01-04 01:00:00"))
    assert [tuple(r) for r in history.popularity_velocity(raw).collect()] == [
        (1, dt.date(2025, 1, 4), 2.0, dt.date(2025, 1, 1), 8.0, -2.0)]


def test_backtest_looks_at_earlier_releases_only(spark):
    raw = raw_rows(
        spark,
        dict(id=1, budget=10, revenue=30, genres="Music", release_date="2020-01-01", ingested_at="a"),
        dict(id=2, budget=10, revenue=5, genres="Musical", release_date="2020-01-01", ingested_at="a"),
        dict(id=3, budget=20, revenue=40, genres="Music, Drama", release_date="2020-01-02", ingested_at="a"))
    got = {(r.id, r.genre): tuple(r)[2:] for r in scenarios.backtest_scenarios(clean.clean_movies(raw)).collect()}
    assert got == {(1, "Music"): (0, None, 30, None), (2, "Musical"): (0, None, 5, None),
                   (3, "Music"): (2, 20 + 20 * 0.75, 40, 0.5), (3, "Drama"): (0, None, 40, None)}


def test_original_language_filter(spark):
    raw = raw_rows(spark, dict(id=1, original_language="ja", ingested_at="a"), dict(id=2, original_language="hi", ingested_at="a"))
    assert [r.id for r in dashboard.cohort_filter(clean.clean_movies(raw), original_languages=["ja"]).collect()] == [1]


def test_forecast_beats_the_median(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = jobs.forecast_revenue(spark, data_dir).collect()
    assert all(math.isfinite(r.predicted_revenue) and r.predicted_revenue > 0 for r in rows)
    known = [r for r in rows if r.actual_revenue]
    past = jobs.silver(spark, data_dir).where("budget > 0 and revenue > 0").where(F.col("release_date") < F.lit(forecast.DEFAULT_CUTOFF))
    usual = median(r.revenue for r in past.select("revenue").collect())
    error = mean(abs(math.log(r.predicted_revenue / r.actual_revenue)) for r in known)
    assert error <= 0.75 * mean(abs(math.log(usual / r.actual_revenue)) for r in known)


def test_forecast_without_past_movies_is_the_budget(spark):
    raw = raw_rows(spark, dict(id=1, budget=10, revenue=0, release_date="2025-01-01", ingested_at="a"))
    assert [tuple(r) for r in forecast.forecast_revenue(clean.clean_movies(raw)).collect()] == [(1, 10, None, 10.0)]


def test_spread_join_equals_a_plain_join(spark):
    large = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("k"), "id")
    small = spark.createDataFrame([("hot", 1), (None, 2), ("cold", 3)], "k string, v int")
    got = spread_join(large, small, ["k"], by=["id"])
    assert got.columns == ["k", "id", "v"]
    assert sorted((r.id, r.v) for r in got.collect()) == [(i, 1 if i % 3 else 2) for i in range(1000)]


def test_no_shuffle_by_hot_group_alone(spark):
    values = spark.range(1000).select(F.lit("hot").alias("k"), F.col("id").cast("double").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        medians = grouped_with_median(values, ["k"], "v", "m", [F.count(F.lit(1)).alias("n")])
        assert medians.collect()[0].m == 499.5
        plan = medians._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_part" in plan


def test_no_response_body_is_shuffled(spark, data_root):
    payloads = spark.read.parquet(os.path.join(data_root, "sf0.001", "detail_payloads.parquet"))
    plan = landed.flatten_details(payloads)._jdf.queryExecution().executedPlan().toString()
    above_scan = plan.split("Exchange")[0]
    assert "Exchange" in plan and "body#" not in above_scan


@pytest.mark.parametrize("title", ["\0", "\0\0", "", "a\0", " ", '"'])
def test_extracts_keep_unusual_titles(spark, tmp_path, title):
    silver = clean.clean_movies(raw_rows(spark, dict(id=1, title=title, ingested_at="a")))
    publish.write_main_extract(spark, silver, str(tmp_path))
    row = publish.read_extract(spark, str(tmp_path), publish.MAIN_DATA).first()
    assert (row.title, row.original_language) == (title, None)
