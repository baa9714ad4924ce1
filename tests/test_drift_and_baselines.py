"""Response format drift, unusual load days and genre combinations against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.jobs import ingest as ingest_jobs
from marquee.jobs import silver as silver_jobs
from marquee.operators import clean, drift, monitor
from marquee.operators.combinations import genre_combinations
from marquee.sources.landed import usable_fetches
from marquee.sources.tables import read_table
from oracle import assert_same_rows
from test_history_and_forecast import raw_rows

FOLDERS = ["sf0.01", "odd"]
JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def paths(value, path=""):
    below = value.items() if isinstance(value, dict) else [(None, v) for v in value] if isinstance(value, list) else []
    for key, inner in below:
        name = f"{path}[]" if key is None else f"{path}.{key}" if path else key
        yield name, JSON_TYPES[type(inner)]
        yield from paths(inner, name)


def plain_drift(fetches):
    days, held = defaultdict(set), defaultdict(set)
    for r in fetches:
        days[r.run_date].add(r.fetch_id)
        for path, kind in paths(json.loads(r.body)):
            held[r.run_date, path, kind].add(r.fetch_id)
    first = {}
    for day, path, kind in sorted(held):
        first.setdefault((path, kind), day)
    return {(day, path, kind): (len(ids), len(ids) / len(days[day]), first[path, kind] == day > min(days))
            for (day, path, kind), ids in held.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_drift(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    fetches = usable_fetches(read_table(spark, data_dir, "detail_payloads")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in ingest_jobs.payload_drift(spark, data_dir).collect()} == plain_drift(fetches)


def test_planted_drift(spark):
    # Responses made up for the test: a new key, a changed type, an escaped key and a deep value.
    bodies = [(1, 1, '{"id": 1, "genres": []}'), (2, 1, '{"id": 2}'), (3, 2, '{"id": "3", "genres": [{"name": null}, 5]}'),
              (3, 2, '{"id": "3", "genres": [{"name": null}, 5]}'), (4, 2, r'{"id": 4, "a": {"b": {"c": [[true]]}}}'), (5, 2, "{")]
    payloads = spark.createDataFrame(
        [(i, dt.date(2025, 1, day), dt.datetime(2025, 1, day), i, 200, body) for i, day, body in bodies], schemas.DETAIL_PAYLOADS)
    rows = {(r.run_date.day, r.path, r.json_type): (r.responses, r.share, r.is_new) for r in drift.payload_drift(payloads).collect()}
    assert rows[1, "id", "number"] == (2, 1.0, False) and rows[2, "id", "number"] == (1, 0.5, False)
    assert rows[2, "id", "string"] == (1, 0.5, True) and rows[2, "genres[].name", "null"] == (1, 0.5, True)
    assert rows[2, "genres[]", "number"][2] and rows[2, "a.b.c[][]", "boolean"][2] and len(rows) == 13
    assert drift.payload_drift(payloads.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_unusual_load_days_equal_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(silver_jobs.unusual_load_days(spark, data_dir), data_dir, monitor.UNUSUAL_LOAD_DAYS_SQL)


def test_planted_gap_and_spike(spark):
    first, rows = dt.date(2025, 1, 6), []
    for i in range(70):
        n = {21: 0, 36: 40}.get(i, 10 + i % 3)  # a missed and a repeated load, made up for the test
        rows += [dict(id=k, ingested_at=f"{first + dt.timedelta(i)} 01:00:00") for k in range(n)]
    raw = raw_rows(spark, *rows, dict(id=1, ingested_at="yesterday"))
    got = monitor.unusual_load_days(raw).collect()
    assert {((r.load_day - first).days, r.verdict) for r in got if r.verdict != "usual"} == {(21, "low"), (36, "high")}
    assert len(got) == 70 and sum(r.loaded_rows for r in got) == len(rows) and monitor.unusual_load_days(raw.limit(0)).isEmpty()


def plain_combinations(movies):
    sets = [({g.strip() for g in m.genres.split(",")} - {"", "None", "Unknown"}, m.roi) for m in movies]
    sets, held = [(s, roi) for s, roi in sets if s], defaultdict(list)
    for genres, roi in sets:
        for k in range(1, len(genres) + 1):
            for c in combinations(sorted(genres), k):
                held[c].append(roi)
    expected = {}
    for c, rois in held.items():
        if len(c) > 1 and len(rois) / len(sets) >= 0.01:
            known, share = [r for r in rois if r is not None], len(rois) / len(sets)
            expected[", ".join(c)] = (len(c), len(rois), share, share / prod(len(held[g,]) / len(sets) for g in c),
                                      sum(known) / len(known) if known else None)
    return expected


@pytest.mark.parametrize("folder", [*FOLDERS, None])
def test_genre_combinations(spark, data_root, folder):
    if folder:
        m = silver_jobs.silver(spark, os.path.join(data_root, folder))
    else:  # 300 made-up movies, of which exactly 1% share a pair
        genres = ["Drama, War , Drama"] * 3 + ["War,Music"] * 2 + ["Drama"] * 150 + ["Music, Drama,War,Noir"] * 1 + ["Noir"] * 144 + ["None", "Unknown", ", ,"]
        m = clean.clean_movies(raw_rows(spark, *(dict(id=i, genres=g, budget=i % 2, revenue=i) for i, g in enumerate(genres))))
    got = {r[0]: tuple(r)[1:] for r in genre_combinations(m).collect()}
    expected = plain_combinations(m.collect())
    assert got.keys() == expected.keys() and got
    for name, row in got.items():
        assert row == pytest.approx(expected[name])
    assert genre_combinations(m.where(F.lit(False))).isEmpty()
