"""Merged and deleted movie ids against a plain version."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.jobs import ingest as jobs
from marquee.plans import corrections
from marquee.sources.landed import flatten_fetches, usable_fetches
from marquee.sources.tables import read_table
from test_history_and_forecast import raw_rows


def plain_corrections(target) -> dict:
    """Follow each id one merge at a time; target is NULL for deleted ids."""
    found = {}
    for start in target:
        way, at = [start], start
        while target.get(at, at) not in (at, None) and target[at] not in way:
            at = target[at]
            way.append(at)
        if target.get(at, at) is None:
            at = None
        elif target.get(at, at) != at:
            at = min(way[way.index(target[at]):])
        if at != start:
            found[start] = at
    return found


@pytest.mark.parametrize("seed", range(4))
def test_chains_and_circles_of_merges(spark, seed):
    rng = random.Random(seed)
    target = {i: rng.choice([None, i, *[rng.randrange(60)] * (4 + 20 * (seed % 2))]) for i in range(40)}
    target |= {100 + i: 101 + i for i in range(30)} | {200 + i: 200 + (i + 1) % 7 for i in range(7)} | {3000: 203, 150: 206}
    answers = spark.createDataFrame(list(target.items()), "movie_id long, target long")
    assert {r.id: r.surviving_id for r in corrections.corrected_ids(answers).collect()} == plain_corrections(target)


def test_corrected_table_and_quarantine(spark, tmp_path):
    # Responses made up for the test: 1 merged into 2, 3 deleted, 4 deleted and back, 5 unreadable.
    answers = [(1, 1, 200, '{"id": 2}'), (2, 1, 200, '{"id": 1}'), (3, 3, 404, None), (4, 4, 404, "gone"), (5, 4, 200, '{"id": 4}'),
               (6, 5, 200, '{"id": 9'), (7, 5, 503, "{}"), (0, 1, 200, '{"id": 7}'), (8, 1, 200, '{"id": 2}'), (9, 6, 404, "")]
    payloads = spark.createDataFrame([(i, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, i), movie, status, body)
                                      for i, movie, status, body in answers], schemas.DETAIL_PAYLOADS)
    raw = raw_rows(spark, *(dict(id=i, title=f"t{i}") for i in (1, 1, 2, 3, 4, 5, None)))
    got = corrections.reconcile_source_ids(spark, raw, payloads.union(payloads), str(tmp_path / "new"), str(tmp_path / "gone"))
    assert {tuple(r) for r in got.collect()} == {(1, "merged", 2, 2), (3, "deleted", None, 1)}
    assert Counter((r.id, r.title) for r in spark.read.parquet(str(tmp_path / "new")).collect()) == Counter(
        {(2, "t1"): 2, (2, "t2"): 1, (4, "t4"): 1, (5, "t5"): 1, (None, "tNone"): 1})
    assert [r.title for r in spark.read.parquet(str(tmp_path / "gone")).collect()] == ["t3"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciled_ids_equal_plain_version(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    payloads = read_table(spark, data_dir, "detail_payloads")
    told = flatten_fetches(usable_fetches(payloads)).where(F.col("id").isNotNull()).select("movie_id", "fetched_at", "fetch_id", "id")
    told = told.union(payloads.where("http_status = 404").select("movie_id", "fetched_at", "fetch_id", F.lit(None).cast("long")))
    target = {r.movie_id: r.id for r in sorted(told.collect(), key=lambda r: r[:3])}
    rows = Counter(r.id for r in read_table(spark, data_dir, "movies_raw").select("id").collect())
    expected = {(i, "deleted" if s is None else "merged", s, rows[i]) for i, s in plain_corrections(target).items() if rows[i]}
    assert {tuple(r) for r in jobs.reconcile_source_ids(spark, data_dir).collect()} == expected and expected
