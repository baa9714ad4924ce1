"""Versions of movies, and the stored silver table that is updated by its changes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marquee.jobs import silver as jobs
from marquee.operators import clean, versions
from marquee.operators.history import load_day
from marquee.plans import stored_silver
from oracle import assert_same_rows, normalise
from test_history_and_forecast import raw_rows

DAY = dt.date(2026, 6, 30)


def same(a, b):
    assert a.columns == b.columns
    assert normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_equal_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_same_rows(jobs.movie_history(spark, data_dir), data_dir, versions.MOVIE_HISTORY_SQL) > 2000
    assert assert_same_rows(jobs.update_silver(spark, data_dir), data_dir, stored_silver.UPDATE_SILVER_SQL) > 0


def test_versions_begin_with_as_much_money(spark):
    raw = raw_rows(spark, *(dict(id=i, budget=b, revenue=0, ingested_at=t) for i in (1, None) for b, t in [
        (5, "2025-01-01 01:00:00"), (4, "2025-01-01 02:00:00"), (5, "2025-01-01 03:00:00"), (1, "2025-01-02 01:00:00"),
        (7, "2025-01-04 01:00:00"), (None, "2025-01-05 01:00:00"), (7, "2025-01-05 02:00:00")]))
    got = versions.movie_history(raw.union(raw)).where("id = 1").orderBy("valid_from").select("budget", "valid_from", "valid_to")
    assert [tuple(r) for r in got.collect()] == [
        (5, "2025-01-01 01:00:00", "2025-01-01 03:00:00"), (5, "2025-01-01 03:00:00", "2025-01-04 01:00:00"),
        (7, "2025-01-04 01:00:00", "2025-01-05 02:00:00"), (7, "2025-01-05 02:00:00", None)]
    assert versions.movie_history(raw).count() == 8


@pytest.mark.parametrize("moment", ["2025-02-03", "2025-11-30 12:00:00", "2026-06-30 23:59:59.9"])
def test_any_past_state_can_be_reported(spark, data_root, moment):
    raw = jobs.raw_movies(spark, os.path.join(data_root, "sf0.001"))
    same(versions.silver_at(versions.movie_history(raw), moment), clean.clean_movies(raw.where(raw.ingested_at <= moment)))


def _files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_updates_rewrite_only_changed_partitions(spark, data_root, tmp_path):
    raw = jobs.raw_movies(spark, os.path.join(data_root, "sf0.001"))
    path = str(tmp_path / "silver")
    stored_silver.store_silver(clean.clean_movies(stored_silver.loaded_until(raw, DAY, including=False)), path)
    before = _files(path)
    loaded = raw.where(load_day() == DAY.isoformat())
    changes = stored_silver.update_silver(spark, path, loaded, str(tmp_path / "changes"))
    after = _files(path)
    touched = {os.path.dirname(f) for f in before.keys() ^ after.keys()}
    assert 0 < len(touched) <= changes.count() and touched < {os.path.dirname(f) for f in before}
    expected = clean.clean_movies(stored_silver.loaded_until(raw, DAY))
    same(stored_silver.stored_silver(spark, path).drop("part"), expected)
    assert stored_silver.update_silver(spark, path, loaded, str(tmp_path / "again")).isEmpty() and _files(path) == after


def test_updates_add_and_revise(spark, tmp_path):
    path = str(tmp_path / "silver")
    old = raw_rows(spark, dict(id=1, budget=5, ingested_at="2025-01-01"), dict(id=2, budget=5, ingested_at="2025-01-01"), dict(ingested_at="2025-01-01"))
    new = raw_rows(spark, dict(id=1, budget=5, ingested_at="2025-01-02"), dict(id=2, budget=4, ingested_at="2025-01-02"),
                   dict(id=3, ingested_at="2025-01-02"), dict(id=4, title=None, ingested_at="2025-01-02"), dict(ingested_at="2025-01-02"))
    stored_silver.store_silver(clean.clean_movies(old), path, parts=3)
    changes = stored_silver.update_silver(spark, path, new.union(new), str(tmp_path / "changes"), parts=3)
    assert {(r.id, r.change) for r in changes.collect()} == {(1, "revised"), (3, "new"), (None, "revised")}
    same(stored_silver.stored_silver(spark, path).drop("part"), clean.clean_movies(old.union(new)))
