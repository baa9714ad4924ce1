"""Benchmark passages and maximal conversations against plain versions, on random small tables."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marquee.llm import conversations, decontamination


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain_leaks(text, benchmark):
    words, hit, items = words_of(text), set(), set()
    for item, passage in benchmark:
        own = words_of(passage)
        width = min(10, len(own))
        windows = {tuple(own[k:k + width]) for k in range(len(own) - width + 1)} if own else set()
        found = {k for k in range(len(words)) if tuple(words[k:k + width]) in windows}
        hit |= {k + d for k in found for d in range(width)}
        items |= {str(item)} if found else set()
    return len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("seed", [1, 2])
def test_leaks_equal_plain_search(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Few different words, so that windows overlap, repeat and nearly match.
    word = lambda: rng.choice(["The", "the", "sea", "SEA", "Été", "7", "日本", "of"])
    benchmark = [(i, rng.choice([" ", ", ", "-"]).join(word() for _ in range(n))) for i, n in enumerate([1, 4, 9, 10, 11, 14, 30, 30, 60])]
    benchmark += [(20, None), (21, "?!"), (22, benchmark[5][1])]
    texts = [None, "", "...", " ".join(word() for _ in range(3000))]
    for _, passage in benchmark[2:9]:
        part = passage.split(" ")
        texts += [f"xx {passage}yy", f"xx. {passage}; zz {passage}", " ".join(part[1:]), " ".join([*part[:5], "odd", *part[5:]]), " ".join(part[3:14])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: tuple(r)[1:6] for r in decontamination.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert got == {i: plain_leaks(t, benchmark) for i, t in enumerate(texts)}


def test_maximal_conversations_equal_plain_comparison(spark, tmp_path):
    # Invented turns of few kinds, so that many conversations begin alike.
    rng = random.Random(3)
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "bye", "", None])) for _ in range(rng.randrange(1, 5))] for i in range(300)}
    rows = [(i, 3 * k, role, text) for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    spark.createDataFrame(rows + rows[:50], "conv_id long, turn long, role string, text string").write.parquet(str(tmp_path / "conversations.parquet"))
    first = {}
    for i, turns in talks.items():
        first.setdefault(tuple(turns), i)
    continued = {t[:k] for t in first for k in range(1, len(t))}
    expected = {i: (len(t), "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in t))
                for t, i in first.items() if t not in continued}
    assert {r.conv_id: (r.n_turns, r.text) for r in conversations.training_conversations(spark, str(tmp_path)).collect()} == expected
