"""Hand-built rows for the rules that are easy to get wrong: the two deduplications, date
parsing, money defaults, tier bounds, thresholds, the local-day boundary, JSON defaults,
substring matching, row repetition and scenario scoring."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.matching import match_values
from marquee.operators import clean, dashboard, ingest, monitor, reports, scenarios
from marquee.sources import landed


def raw_rows(spark, rows):
    """Raw rows from dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in schemas.RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.MOVIES_RAW)


def at(clock: str) -> str:
    return f"2024-01-01 {clock}"


# Rows e1 to e11: id, title, release_date, budget, revenue, load time.
EDGE = [
    dict(id=1, title="A", release_date="2020-05-01", budget=100, revenue=300,
         ingested_at=at("01:00:00")),
    dict(id=1, title="A", release_date="2020-05-01", budget=100, revenue=200,
         ingested_at=at("02:00:00")),
    dict(id=2, title="B", release_date="2020-05-01", budget=0, revenue=0,
         ingested_at=at("01:00:00")),
    dict(id=2, title="B", release_date="2020-05-01", budget=None, revenue=None,
         ingested_at=at("02:00:00")),
    dict(id=3, title=None, release_date="2020-05-01", budget=900, revenue=900,
         ingested_at=at("01:00:00")),
    dict(id=3, title="C", release_date="2020-05-01", budget=10, revenue=10,
         ingested_at=at("02:00:00")),
    dict(id=4, title="D", release_date="TBA", budget=10_000_000, revenue=0,
         ingested_at=at("03:00:00")),
    dict(id=5, title="E", release_date="", budget=1, revenue=1, ingested_at=at("03:00:00")),
    dict(id=6, title="F", release_date="2020", budget=50_000_000, revenue=50_000_000,
         ingested_at=at("18:29:59")),
    dict(id=7, title="", release_date="2020-02-29", budget=150_000_000, revenue=300_000_000,
         ingested_at=at("18:30:00")),
    dict(id=8, title="H", release_date="2020-02-30", budget=150_000_001, revenue=None,
         ingested_at=at("04:00:00")),
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    return raw_rows(spark, EDGE)


def test_silver_choices(edge_raw):
    rows = {r.id: r for r in clean.clean_movies(edge_raw).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 7, 8]
    assert rows[1].revenue == 300 and rows[1].roi == 2.0
    assert rows[2].ingested_at == at("02:00:00") and rows[2].roi is None
    assert rows[3].title == "C"
    assert rows[4].release_date is None and rows[4].roi == -1.0
    assert rows[6].release_date is None
    assert rows[7].title == "" and rows[7].release_date == dt.date(2020, 2, 29)
    assert rows[8].release_date is None and rows[8].revenue == 0 and rows[8].roi == -1.0
    assert rows[1].language_name == "Other International"
    assert rows[1].is_adult_content == "false"
    assert rows[1].genres == "Unknown"


def test_compaction_choices(edge_raw):
    rows = {r.id: r for r in clean.compact_bronze(edge_raw).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert rows[1].revenue == 300
    assert rows[2].budget == 0 and rows[2].ingested_at == at("01:00:00")
    assert rows[3].title is None and rows[3].budget == 900


def test_compaction_laws(spark, edge_raw):
    once = clean.compact_bronze(edge_raw)
    assert sorted(once.collect()) == sorted(clean.compact_bronze(once).collect())
    first, second = edge_raw.randomSplit([0.5, 0.5], seed=3)
    batched = clean.compact_bronze(
        clean.compact_bronze(first).unionByName(clean.compact_bronze(second)))
    assert sorted(batched.collect()) == sorted(once.collect())


def test_null_ids_form_one_group(spark):
    raw = raw_rows(spark, [
        dict(id=None, title="x", release_date="2020-01-01", budget=1, revenue=1,
             ingested_at=at("01:00:00")),
        dict(id=None, title="y", release_date="2020-01-01", budget=5, revenue=5,
             ingested_at=at("02:00:00")),
    ])
    assert [r.title for r in clean.clean_movies(raw).collect()] == ["y"]
    assert [r.title for r in clean.compact_bronze(raw).collect()] == ["y"]


def test_rejected_rows_complement(edge_raw):
    rejected = clean.rejected_rows(edge_raw)
    reasons = {(r.id, r.reject_reason) for r in rejected.collect()}
    assert reasons == {(3, "missing_title"), (5, "missing_release_date")}
    assert rejected.count() + clean.valid_rows(edge_raw).count() == edge_raw.count()


def test_tier_bounds(spark):
    budgets = [0, 9_999_999, 10_000_000, 50_000_000, 50_000_001, 150_000_000, 150_000_001]
    m = spark.createDataFrame([(b,) for b in budgets], "budget bigint")
    got = [r.budget_tier for r in reports.with_budget_tier(m).collect()]
    assert got == ["Low Budget (<$10M)", "Low Budget (<$10M)", "Mid Budget ($10M-$50M)",
                   "Mid Budget ($10M-$50M)", "High Budget ($50M-$150M)",
                   "High Budget ($50M-$150M)", "Mega Blockbuster (>$150M)"]


def _silver_like(spark, rows):
    return clean.clean_movies(raw_rows(spark, rows))


def test_genre_threshold_is_strict(spark):
    rows = []
    for i in range(20):
        rows.append(dict(id=i, title="t", release_date="2020-01-01", budget=10, revenue=20,
                         genres="Action", ingested_at=at("01:00:00")))
    for i in range(21):
        rows.append(dict(id=100 + i, title="t", release_date="2020-01-01", budget=10,
                         revenue=30, genres="Comedy, Action", ingested_at=at("01:00:00")))
    result = reports.genre_profitability(_silver_like(spark, rows)).collect()
    assert [(r.genres, r.total_movies, r.avg_roi) for r in result] == [("Comedy, Action", 21, 2.0)]


@pytest.mark.parametrize("revenue,expected", [(1125, 0.13), (875, -0.13)])
def test_rounding_halves_away_from_zero(spark, revenue, expected):
    rows = [dict(id=i, title="t", release_date="2020-01-01", budget=1000, revenue=revenue,
                 production_companies="S", ingested_at=at("01:00:00")) for i in range(11)]
    result = reports.studio_efficiency(_silver_like(spark, rows)).collect()
    # ROI 0.125 and -0.125 are exact binary halves, so their means are exact too.
    assert result[0].avg_roi == expected


@pytest.mark.parametrize("revenues,pop,expected_none", [
    ([], [], True),
    ([5], [1.0], True),
    ([5, 6, 7], [2.0, 2.0, 2.0], True),
    ([5, 6, 8], [1.0, 2.0, 3.0], False),
])
def test_correlation_edge_cases(spark, revenues, pop, expected_none):
    rows = [dict(id=i, title="t", release_date="2020-01-01", budget=1, revenue=r, popularity=p,
                 vote_average=1.0, ingested_at=at("01:00:00"))
            for i, (r, p) in enumerate(zip(revenues, pop))]
    m = _silver_like(spark, rows) if rows else _silver_like(spark, EDGE).limit(0)
    row = reports.revenue_correlations(m).collect()[0]
    assert (row.popularity_revenue_correlation is None) == expected_none
    assert row.rating_revenue_correlation is None


def test_scorecard_day_turns_at_1830_utc(spark, edge_raw):
    m = clean.clean_movies(edge_raw)
    card = monitor.ingest_scorecard(
        spark, edge_raw, m, dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)).collect()[0]
    assert card.total_movies_tracked == 7
    assert card.added_today == 10
    assert card.top_roi_language_today == "Other International"
    late = monitor.ingest_scorecard(
        spark, edge_raw, m, dt.datetime(2024, 1, 1, 19, 0, tzinfo=dt.timezone.utc)).collect()[0]
    assert late.added_today == 1
    empty = monitor.ingest_scorecard(
        spark, edge_raw, m, dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)).collect()[0]
    assert empty.added_today == 0 and empty.top_roi_language_today == "No New Ingest Data"


def test_flatten_defaults_absent_versus_null(spark):
    # Made-up response bodies for the test.
    bodies = [
        (1, '{"id": 10}'),
        (2, '{"id": 11, "title": null, "budget": null, "runtime": null, "popularity": null,'
            ' "tagline": null, "adult": null, "genres": null, "production_companies": [],'
            ' "production_countries": [{"name": "India"}, {"name": "Fr\\u00e4nce"}]}'),
        (3, '{"id": 12, "title": "Trunc'),
        (4, None),
    ]
    payloads = spark.createDataFrame(
        [(f, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 2, 0), 1, 200, b) for f, b in bodies]
        + [(1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 2, 0), 1, 200, bodies[0][1]),
           (5, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 2, 0), 1, 404, '{"id": 1}')],
        schemas.DETAIL_PAYLOADS)
    rows = {r.fetch_id: r for r in landed.flatten_details(payloads).collect()}
    assert sorted(rows) == [1, 2]
    absent, null = rows[1], rows[2]
    assert (absent.title, absent.budget, absent.runtime, absent.popularity, absent.tagline,
            absent.original_language, absent.adult, absent.genres) == \
        ("Unknown", 0, 0, 0.0, "", "", False, "None")
    assert absent.release_date is None and absent.status is None
    assert (null.title, null.budget, null.runtime, null.popularity, null.tagline,
            null.adult) == (None, 0, None, None, None, None)
    assert null.genres == "None" and null.production_companies == "None"
    assert null.production_countries == "India, Fränce"


def test_substring_matching_equals_brute_force(spark):
    rng = random.Random(11)
    alphabet = "abcAB, é"
    strings = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
               for _ in range(60)] + ["Nigeria", "NIGER", ""]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4)))
              for _ in range(25)] + ["Niger", "niger", ""]
    s_df = spark.createDataFrame([(s,) for s in strings] + [(None,)], "s string")
    v_df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = {(r.s, r.v) for r in match_values(s_df, "s", v_df, "v").collect()}
    want = {(s, v) for s in strings for v in values if v.lower() in s.lower()}
    assert got == want


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([(1, 7), (2, 1), (3, 0)], "id bigint, n bigint")
    got = ingest.repeat_rows(df, "n", "id", chunk=3).groupBy("id").count().collect()
    assert sorted((r.id, r["count"]) for r in got) == [(1, 7), (2, 1)]


def test_scenarios_with_and_without_comparables(spark):
    rows = [dict(id=i, title="t", release_date="2020-01-01", budget=5_000_000,
                 revenue=rev, original_language="hi", genres="Drama, Music",
                 production_companies="Acme Films", ingested_at=at("01:00:00"))
            for i, rev in enumerate([10_000_000, 2_500_000])]
    m = _silver_like(spark, rows)
    props = spark.createDataFrame([
        (1, None, 1_000_000, "musical", None, None),
        (2, None, 1_000_000, "MUSIC", "Hindi", "acme"),
        (3, None, 1_000_000, None, None, None),
        (4, None, None, None, None, None),
        (5, None, 90_000_000, None, None, None),
    ], schemas.SCENARIOS)
    got = {r.scenario_id: r for r in scenarios.score_scenarios(m, props).collect()}
    assert got[1].comparable_count == 0 and got[1].avg_roi is None
    assert got[2].comparable_count == 2 and got[2].avg_roi == pytest.approx(0.25)
    assert got[2].expected_profit == pytest.approx(250_000)
    assert got[2].expected_revenue == pytest.approx(1_250_000)
    assert got[2].success_rate == pytest.approx(0.5)
    assert got[3].comparable_count == 2
    assert got[4].comparable_count == 0 and got[4].success_rate is None
    assert got[5].comparable_count == 0


def test_cohort_without_parameters_is_silver(edge_raw):
    m = clean.clean_movies(edge_raw)
    assert sorted(dashboard.cohort_filter(m).collect()) == sorted(m.collect())


def test_stratified_top_quotas(spark):
    rows = [dict(id=i, title="t", release_date="2020-06-01", popularity=float(i),
                 original_language="hi" if i % 2 else "en", ingested_at=at("01:00:00"))
            for i in range(10)]
    strata = spark.createDataFrame([(0, None, 3), (1, "hi", 2)], schemas.BACKFILL_STRATA)
    got = ingest.stratified_top(_silver_like(spark, rows), strata).collect()
    picked = sorted((r.stratum_seq, r.popularity_rank, r.id) for r in got)
    assert picked == [(0, 1, 9), (0, 2, 8), (0, 3, 7), (1, 1, 9), (1, 2, 7)]


def test_backfill_keeps_first_arrival(spark):
    pages = spark.createDataFrame([
        (2, dt.datetime(2024, 1, 1), "backfill", None, 2020, None, None, 1, 200,
         [(7, "late", "2020-01-01", "en", 1.0, 1.0, 1)]),
        (1, dt.datetime(2024, 1, 1), "backfill", None, 2020, None, None, 1, 200,
         [(8, "x", "2020-01-01", "en", 1.0, 1.0, 1), (7, "first", "2020-01-01", "en", 1.0,
                                                      1.0, 1)]),
        (3, dt.datetime(2024, 1, 1), "backfill", None, 2020, None, None, 2, 500, None),
    ], schemas.DISCOVERY_PAGES)
    rows = {r.id: r for r in ingest.backfill_rows(pages).collect()}
    assert rows[7].title == "first" and rows[7].budget is None
    assert rows[7].ingested_at == "2026-06-30 03:00:00"


def test_malformed_export_line_fails(spark):
    # Made-up export lines for the test; the second is not valid JSON.
    exports = spark.createDataFrame([
        ("movie_ids_06_29_2026.json.gz", 1, '{"id": 5, "adult": false}'),
        ("movie_ids_06_29_2026.json.gz", 2, '{"id": 6, "adult": '),
    ], schemas.ID_EXPORTS)
    with pytest.raises(Exception):
        ingest.export_ids(exports).collect()
    assert ingest.export_ids(exports.filter("line_no = 1")).collect()[0].id == 5
    missing = ingest.export_ids(exports, dt.datetime(2020, 1, 2, tzinfo=dt.timezone.utc))
    assert missing.collect() == []


def test_main_extract_round_trip_keeps_text(spark, tmp_path):
    from marquee.plans import publish

    titles = ["a,b", 'say "hi"', "line1\nline2", "  pad  ", "", None, "ünïcødé 漢字",
              "cr\r\nlf", "back\\slash", "null", '"', "\t tab"]
    rows = [dict(id=i, title=t, release_date="2020-01-01", budget=3, revenue=7,
                 popularity=0.1 + i / 3, ingested_at=at("01:00:00"))
            for i, t in enumerate(titles)]
    m = _silver_like(spark, rows)
    publish.write_main_extract(spark, m, str(tmp_path))
    back = publish.read_extract(spark, str(tmp_path), publish.MAIN_DATA)
    assert back.dtypes == publish.sync_export(m).dtypes
    assert sorted(back.collect()) == sorted(publish.sync_export(m).collect())


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    from marquee.plans import bronze

    store = bronze.bronze_store(spark, str(tmp_path / "raw"))
    store.replace(raw_rows(spark, EDGE))
    bad = raw_rows(spark, EDGE).withColumn("budget", F.expr("1 div 0"))
    with pytest.raises(Exception):
        store.replace(bad)
    assert store.read().count() == len(EDGE)
    store.replace(raw_rows(spark, EDGE[:3]))
    assert store.read().count() == 3


@pytest.mark.parametrize("accuracy", [5, 100, 10_000])
def test_exact_median_matches_brute_force(spark, accuracy):
    from statistics import median

    from marquee.functions.quantiles import grouped_with_median

    rng = random.Random(5)
    rows = []
    for group, size in (("big", 3001), ("even", 400), ("dups", 999), ("one", 1), ("none", 3)):
        for _ in range(size):
            if group == "dups":
                value = rng.choice([-1.0, -1.0, -1.0, 0.5, 2.0])
            elif group == "none":
                value = None
            else:
                value = rng.uniform(-5, 5)
            rows.append((group, value))
    rows.append((None, 1.5))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.m, r.n) for r in grouped_with_median(
        df, ["g"], "v", "m", [F.count(F.lit(1)).alias("n")], accuracy).collect()}
    for group in ("big", "even", "dups", "one", None):
        values = [v for g, v in rows if g == group]
        assert got[group][0] == pytest.approx(median(values), abs=1e-12)
        assert got[group][1] == len(values)
    assert got["none"] == (None, 3)


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_exact_quantiles_match_sorting(spark, accuracy):
    import numpy as np

    from marquee.functions.quantiles import grouped_quantiles

    rng = random.Random(6)
    rows = [("big", rng.uniform(-5, 5)) for _ in range(3001)] + [("few", float(i * i)) for i in range(10)]
    rows += [("copies", rng.choice([-1.0, -1.0, -1.0, 0.5, 2.0])) for _ in range(999)]
    rows += [("one", 4.0), (None, 1.5), (None, 2.5), ("big", None), ("none", None)]
    ranks = {"least": 0.0, "low": 0.01, "third": 1 / 3, "half": 0.5, "more": 0.55, "high": 0.9, "most": 1.0}
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", ranks, accuracy).collect()}
    assert set(got) == {"big", "few", "copies", "one", None}
    for group, row in got.items():
        values = [v for g, v in rows if g == group and v is not None]
        assert row.n == len(values)
        assert [row[name] for name in ranks] == pytest.approx(list(np.quantile(values, list(ranks.values()))))


def test_token_matching_is_whole_parts(spark):
    s_df = spark.createDataFrame([("Niger, France",), ("Nigeria",), (" niger ",)], "s string")
    v_df = spark.createDataFrame([("Niger",), ("france",)], "v string")
    got = {(r.s, r.v) for r in match_values(s_df, "s", v_df, "v", mode="token").collect()}
    assert got == {("Niger, France", "Niger"), ("Niger, France", "france"), (" niger ", "Niger")}


def test_views_answer_sql(spark, edge_raw):
    from marquee.plans.views import register_views

    register_views(spark, edge_raw, dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc))
    assert spark.sql("SELECT count(*) AS n FROM dim_movies_cleaned").first().n == 7
    assert spark.sql("SELECT added_today FROM v_automation_scorecard").first().added_today == 10
    assert spark.sql("SELECT count(*) AS n FROM lk_genre_analysis").first().n == 7


def test_export_files_read_and_fail_on_bad_lines(spark, tmp_path):
    import gzip

    from marquee.sources.landed import export_file_name, read_id_export_files

    day = dt.date(2026, 6, 29)
    # Made-up export lines for the test.
    with gzip.open(tmp_path / export_file_name(day), "wt") as handle:
        handle.write('{"id": 3, "adult": false}\n{"id": 4, "video": false}\n')
    assert sorted(r.id for r in read_id_export_files(spark, str(tmp_path), day).collect()) == [3, 4]
    assert read_id_export_files(spark, str(tmp_path), dt.date(2026, 6, 1)).count() == 0
    bad = dt.date(2026, 6, 28)
    with gzip.open(tmp_path / export_file_name(bad), "wt") as handle:
        handle.write('{"id": 3}\n{"id": \n')
    with pytest.raises(Exception):
        read_id_export_files(spark, str(tmp_path), bad).collect()


def test_incremental_compaction_equals_full(spark, data_root, tmp_path):
    import os

    from marquee.plans import bronze
    from marquee.sources.tables import read_table

    data_dir = os.path.join(data_root, "odd")
    raw = read_table(spark, data_dir, "movies_raw")
    first, second, third = raw.randomSplit([0.6, 0.2, 0.2], seed=9)
    store = bronze.bronze_store(spark, str(tmp_path / "raw"))
    store.replace(first)
    bronze.compact(store)                      # whole-table compaction, marked
    store.append(second, "later")
    incremental = bronze.merge_batch(store, third)   # only changed ids recompacted
    assert store.has_mark(store.current_version(), bronze.COMPACTED)
    full = clean.compact_bronze(raw)
    assert sorted(map(tuple, incremental.collect()), key=str) == \
        sorted(map(tuple, full.collect()), key=str)
    again = bronze.compact(store)
    assert sorted(map(tuple, again.collect()), key=str) == \
        sorted(map(tuple, full.collect()), key=str)


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys):
    import os

    from marquee.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"clean_movies", "daily_ingest_run", "stream_clean_movies"} <= set(jobs)
    assert main(["run", "budget_tier_efficiency", os.path.join(data_root, "sf0.001"),
                 "--show", "5"]) == 0
    assert "budget_tier" in capsys.readouterr().out


def test_strict_date_equals_brute_force(spark):
    import re

    from marquee.functions import columns as C

    rng = random.Random(21)
    pieces = ["2020", "1999", "0999", "2021", "02", "2", "29", "30", "31", "13", "00", "1",
              "-", "-", " ", "x", "", "2020-02-29", "2021-02-29", "TBA"]
    samples = {"".join(rng.choice(pieces) for _ in range(rng.randint(1, 5)))
               for _ in range(400)}
    samples |= {"2020-5-7", "2019", "2019-07", "2021-02-30", "2024-08-21 ", "2020-02-29"}

    def expected(text):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
            return None
        year, month, day = (int(p) for p in text.split("-"))
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None

    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: r.d for r in df.select("s", C.strict_date(F.col("s")).alias("d")).collect()}
    for text in samples:
        assert got[text] == expected(text), text
