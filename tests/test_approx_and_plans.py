"""Approximate measures within their stated error bounds, and the shape of key plans."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.jobs import silver as jobs
from marquee.operators import clean, monitor
from marquee.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_within_bound(spark, data_dir):
    raw = read_table(spark, data_dir, "movies_raw")
    approx = {r.load_day: r.approx_movies
              for r in monitor.approx_distinct_movies(raw).collect()}
    exact = {r.d: r.n for r in raw.filter(F.col("ingested_at").isNotNull())
             .groupBy(F.substring("ingested_at", 1, 10).alias("d"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2, 0.02 * n), day


def test_approx_quartiles_within_rank_bound(spark, data_dir):
    m = clean.clean_movies(read_table(spark, data_dir, "movies_raw"))
    result = monitor.approx_roi_quantiles_by_language(m).collect()
    values = {}
    for r in m.filter(F.col("roi").isNotNull()).select("language_name", "roi").collect():
        values.setdefault(r.language_name, []).append(r.roi)
    assert {r.language_name for r in result} == set(values)
    for r in result:
        group = sorted(values[r.language_name])
        n = len(group)
        assert r.movie_count == n
        assert r.roi_p25 <= r.roi_p50 <= r.roi_p75
        for q, got in ((0.25, r.roi_p25), (0.5, r.roi_p50), (0.75, r.roi_p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks, got
            slack = max(1, 0.01 * n)
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_top_companies_bounds(spark, data_dir):
    m = clean.clean_movies(read_table(spark, data_dir, "movies_raw"))
    credits = m.select(F.explode(C.split_trimmed(F.col("production_companies"))).alias("c"))
    exact = {r.c: r["count"] for r in credits.groupBy("c").count().collect()}
    total = sum(exact.values())
    got = {r.company_name: r.approx_credits for r in monitor.top_companies(m).collect()}
    for name, count in exact.items():
        if count >= 0.01 * total:
            assert name in got
        if count < 0.005 * total:
            assert name not in got
    for name, approx in got.items():
        assert abs(approx - exact[name]) <= 0.001 * total


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_one_shuffle_and_group_limits(spark, data_root):
    plan = _plan(jobs.silver(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("Exchange") == 1
    assert plan.count("WindowGroupLimit") == 2
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("name", [
    "genre_profitability", "dashboard_export", "score_scenarios", "genre_summary",
    "parent_studio_efficiency", "ingest_scorecard", "approx_distinct_movies",
])
def test_no_python_in_report_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = jobs.silver(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(title), IsNotNull(release_date)" in plan
    for dropped in ("runtime", "tagline", "overview", "status"):
        assert f"{dropped}:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_incremental_compaction_does_not_shuffle_kept_rows(spark, data_root, tmp_path):
    from marquee.plans import bronze

    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "movies_raw")
    first, second = raw.randomSplit([0.98, 0.02], seed=1)
    store = bronze.bronze_store(spark, str(tmp_path / "raw"))
    store.replace(first)
    bronze.compact(store)
    store.append(second, "later")
    plan = bronze.compacted_rows(store)._jdf.queryExecution().executedPlan().toString()
    # The kept rows meet the changed ids in a broadcast anti-join; only the changed ids'
    # rows reach the exchange in front of the window.
    assert "LeftAnti, BuildRight" in plan
    assert plan.count("WindowGroupLimit") == 2


def test_silver_of_a_compacted_table_is_not_shuffled(spark, data_root, tmp_path):
    from oracle import normalise

    from marquee.plans import bronze

    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "movies_raw")
    store = bronze.bronze_store(spark, str(tmp_path / "raw"))
    store.replace(raw)
    compacted = bronze.compact(store)
    silver = bronze.silver_rows(store)
    assert "Exchange" not in _plan(silver)
    assert normalise(silver.collect()) == normalise(clean.clean_movies(compacted).collect())
    # Appended rows can repeat an id, so a choice has to be made again.
    store.append(raw, "again")
    silver = bronze.silver_rows(store)
    assert silver.count() == silver.select("id").distinct().count()
    assert normalise(silver.collect()) == normalise(clean.clean_movies(store.read()).collect())
