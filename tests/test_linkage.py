"""Near-text joins, groups of linked ids, doubled movies and company spellings against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import unicodedata

import pytest
from marquee.functions.components import connected
from marquee.jobs import silver as jobs
from marquee.operators import listings
from marquee.sources.tables import read_table
from test_history_and_forecast import raw_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a: str, b: str) -> bool:
    most = max(len(a), len(b)) // 10
    return abs(len(a) - len(b)) <= most and edit_distance(a, b) <= most


def word_characters(text: str) -> str:
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower())


def groups(links) -> dict:
    label = {}
    for a, b in links:
        low, high = sorted((label.setdefault(a, a), label.setdefault(b, b)))
        label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(k, k + 1) for k in range(60)], [(0, k) for k in range(1, 50)] + [(99, 98)],
    [(random.Random(k).randrange(80), random.Random(k + 999).randrange(80)) for k in range(50)]])
def test_connected_groups(spark, links):
    got = {r.id: r.group_id for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups([x for x in links if x[0] != x[1]])


def plain_double_listings(rows) -> dict:
    """Group by id, from all pairs of observations."""
    seen = set()
    for r in rows:
        title = word_characters(r.title or "").replace(" ", "")
        if r.id is not None and title not in ("", "unknown") and re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", r.release_date or ""):
            try:
                seen.add((dt.date(*map(int, r.release_date.split("-"))), title, r.id))
            except ValueError:
                pass
    seen, links = sorted(seen), []
    for i, (day, title, a) in enumerate(seen):
        for other_day, other, b in seen[i + 1:]:
            if (other_day - day).days > 7:
                break
            if a != b and near(title, other):
                links.append((a, b))
    return groups(links)


def test_planted_double_listings(spark):
    raw = raw_rows(
        spark,
        dict(id=1, title="The Glass Harbour", release_date="2020-01-01"),
        dict(id=1, title="The Glass Harbour II", release_date="2021-01-01"),
        dict(id=2, title="the glass-harbor!", release_date="2020-01-08"),
        dict(id=3, title="The Glass Harbour", release_date="2020-01-09"),
        dict(id=4, title="The Glass Harbour", release_date="2020-1-16"),
        dict(id=5, title="Glass Harbour", release_date="2020-01-01"),
        dict(id=6, title="Unknown", release_date="2020-01-01"), dict(id=7, title="unknown", release_date="2020-01-01"),
        dict(id=8, title="...", release_date="2020-01-01"), dict(id=9, title="!", release_date="2020-01-01"),
        dict(id=10, title="Short", release_date="2020-01-01"), dict(id=11, title="Shirt", release_date="2020-01-01"),
        dict(id=12, title="The Glass Harbour", release_date="2020"), dict(id=None, title="The Glass Harbour", release_date="2020-01-01"))
    got = listings.double_listings(raw.union(raw)).collect()
    assert {(r.group_id, r.id, r.group_size) for r in got} == {(1, 1, 4), (1, 2, 4), (1, 3, 4), (1, 4, 4)}
    assert listings.double_listings(raw.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_double_listings_equal_all_pairs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.double_listings(spark, data_dir).collect()
    assert got or folder == "odd"
    assert {r.id: r.group_id for r in got} == plain_double_listings(read_table(spark, data_dir, "movies_raw").collect())


def plain_suggestions(credits, aliases) -> dict:
    canonical = dict(aliases)
    listed = {name for pair in aliases for name in pair}
    words = {name: " ".join(word_characters(name).split()) for name in {*credits, *listed}}
    found = {}
    for name, n in credits.items():
        fits = []
        for other in words:
            known = other in listed
            if name in listed or not words[name] or not words[other] or not (known or (-credits[other], other) < (-n, name)):
                continue
            begins = known and f"{words[name]} ".startswith(f"{words[other]} ")
            if near(words[name], words[other]) or begins:
                fits.append((edit_distance(words[name], words[other]), not known, -credits.get(other, 0), other))
        if fits:
            distance, _, _, other = min(fits)
            found[name] = (n, other, distance, canonical.get(other, other))
    return found
