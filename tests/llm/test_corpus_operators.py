"""The corpus operators against plain Python versions, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import (
    conversations, decontamination, fertility, fixity, mixing, personal_data, similarity, suffix_tree, token_counts,
)
from marquee.llm.words import word_blocks

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = ["the", "of", "Sea", "river", "était", "Straße", "naïve", "x1", "42", "日本", "and", "stone", "cloud", "iron"]
# "id" and "size" clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "one", "Two words", "two WORDS", "a b c d e", "\n".join(["same line here"] * 9)]
    for _ in range(12):
        words = [rng.choice(VOCABULARY) + rng.choice(["", "", ".", str(rng.randrange(99))]) for _ in range(rng.randrange(20, 120))]
        texts += [" ".join(words), " ".join(words)]
        for _ in range(3):
            for _ in range(rng.randrange(1, 5)):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    return [*texts, " ".join(rng.choice(VOCABULARY) for _ in range(30_000))]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], [None, "a", "b"][i % 3], None, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _components(texts):
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_similar_documents(docs, no_docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert got == _components(TEXTS)
    assert len(set(c for _, c in got.values())) < len(got) - 10
    assert similarity.similar_documents(no_docs).isEmpty()


def test_components_of_links(spark):
    rng = random.Random(6)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    links = [x for x in links if x[0] != x[1]]
    label = {x: x for pair in links for x in pair}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {k: low if v == high else v for k, v in label.items()}
    for some, expected in ((links, label), ([], {})):
        got = similarity.connected_components(spark.createDataFrame(some, "a long, b long")).collect()
        assert {r.node: r.component for r in got} == expected and len(got) == len(expected)


def test_suffix_tree_scores(docs, no_docs):
    rows = {r.doc_id: r for r in suffix_tree.score_texts(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[0].n_tokens == 1
    assert any(r.held_out for r in rows.values())
    held_out = [r for r in rows.values() if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert suffix_tree.score_texts(no_docs).isEmpty()


def _tree(texts):
    counts = suffix_tree.count_words(texts)
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    scale = total + suffix_tree.UNSEEN * (distinct + 1)
    tree, longest = suffix_tree.grow_tree(texts, counts, total, scale)
    usual = {r.key: (r["count"] + suffix_tree.UNSEEN) / scale for r in counts.collect()}
    usual[7] = suffix_tree.UNSEEN / scale  # any unseen word
    return usual, {r.key: r.value for r in tree.collect()}, longest


def test_suffix_tree_probabilities_sum_to_one(spark):
    lines = ["the sea of stone", "of the sea and the river", "iron"]
    usual, tree, longest = _tree(spark.createDataFrame([(x,) for x in lines] * 50, "text string"))
    assert sum(usual.values()) == pytest.approx(1) and len(tree) > 6 and longest > 0
    for line in lines:
        block = next(word_blocks(pa.array([line]), fold_case=True))
        symbols, _ = suffix_tree.tokens(block)
        for end in range(1, len(symbols)):
            total = 0
            for word, p in usual.items():
                text = np.append(symbols[:end], np.array([word], np.int64).view(np.uint64))
                for at, context, tail in islice(suffix_tree.runs(text, np.array([0, len(text)])), min(longest, end)):
                    keys = np.array([~context[-1], suffix_tree.run_key(context[-1:], tail[-1:])[0]]).view(np.int64)
                    p *= 10 ** sum(tree.get(int(k), 0) for k in keys)
                total += p
            assert total == pytest.approx(1)


def test_suffix_tree_keeps_rare_and_long_contexts(spark):
    rng = random.Random(3)
    filler = [(" ".join(f"w{rng.randrange(300)}" for _ in range(1000)),) for _ in range(300)]
    # The word after "and then" depends on the third last one. Each phrase is a tiny share of the words.
    phrases = [(f"{a} and then {b}",) for a, b in (("amber", "falcon"), ("cobalt", "walrus")) for _ in range(12)]
    _, tree, longest = _tree(spark.createDataFrame(filler + phrases, "text string"))
    symbols, first = suffix_tree.tokens(next(word_blocks(pa.array(["amber and then falcon"]))))
    _, context, tail = next(islice(suffix_tree.runs(symbols, first), 2, None))
    assert longest >= 3 and tree[int(suffix_tree.run_key(context, tail).view(np.int64)[1])] > 0


def test_suffix_tree_scores_a_lone_empty_text(spark):
    row, = suffix_tree.score_texts(spark.createDataFrame([(0, None)], "doc_id long, text string")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (1, 1, 1) and row.score == pytest.approx(row.base_score)


def test_suffix_tree_in_one_pass_and_in_many_branches(spark, monkeypatch):
    rng = random.Random(4)
    texts = spark.createDataFrame([(i, " ".join(rng.choices(["the", *"abcdefgh"], [9, *range(1, 9)], k=60))) for i in range(80)] * 2, "doc_id long, text string")
    tables, written = [], suffix_tree.written
    monkeypatch.setattr(suffix_tree, "written", lambda df, purpose: tables.append(purpose) or written(df, purpose))

    def scores(depth):
        tables.clear()
        rows = sorted(tuple(r) for r in suffix_tree.score_texts(texts, depth=depth).collect())
        return rows, len(tables)

    whole, stored = scores(5)
    assert scores(2)[1] == stored   # longer contexts need no more passes over the texts
    monkeypatch.setattr(suffix_tree, "BRANCH_PLACES", 500)
    for one, split in zip(whole, scores(5)[0], strict=True):
        assert split == pytest.approx(one)


def test_quality_rules(docs, no_docs):
    rows = {r.doc_id: r for r in fertility.quality_rules(docs, _path("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + d for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for d in range(8)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert rows[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (rows[i].kept and rows[i].base_failed)
    assert fertility.quality_rules(no_docs, _path("piece_bpe_32k.model")).isEmpty()


def test_quality_rules_with_much_junk(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice(["ka", "lo", "mi", "ter", "son", "ing", "pre", "ve"]) for _ in range(3)) for _ in range(400)]
    # Word lists made up for the test: few different words each, in 40% of the texts.
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(120)]
    texts += [" ".join(rng.choices(["the", "sea", "stone", "river", "cloud", "iron", "and", "of"][:4 + i % 5], k=400)) for i in range(80)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = fertility.quality_rules(docs, _path("piece_bpe_32k.model")).where("kept").select("doc_id", "n_tokens", "entropy").collect()
    assert len(rows) and not [r for r in rows if r.doc_id >= 120]


def test_fixity_audit(spark):
    pages = spark.createDataFrame([(i, f"http://a.test/{i}", "é" * (i % 7) * 500) for i in range(300)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages, volume_pages=100).cache()
    assert fixity.audit_replica(records, records).isEmpty()
    offsets = [r.offset for r in records.where("volume = 1").orderBy("offset").collect()]
    # Damage made up for the test: one changed record, one missing and one that only the replica has.
    changed = F.when((F.col("volume") == 1) & (F.col("offset") == offsets[5]), F.encode(F.lit("#"), "UTF-8")).otherwise(F.col("record"))
    extra = records.where("volume = 2").limit(1).withColumn("volume", F.lit(9).cast("long"))
    replica = records.where((F.col("volume") != 1) | (F.col("offset") != offsets[7])).withColumn("record", changed).union(extra)
    got = {(r.volume, r.offset, r.status) for r in fixity.audit_replica(records, replica).collect()}
    assert {(1, offsets[5], "changed"), (1, offsets[7], "missing")} < got and len(got) == 3


def test_benchmark_passages(spark, docs, no_docs):
    long_item = " ".join(TEXTS[-1].split()[100:130])
    benchmark = spark.createDataFrame([(1, long_item), (2, "two words"), (3, None), (4, "!?"), (5, long_item), (None, "one")],
                                      "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    last = rows[len(TEXTS) - 1]
    assert last.n_hit >= 30 and last.n_items == 2 and last.items_sha256 == hashlib.sha256(b"1,5").hexdigest()
    assert (rows[6].n_hit, rows[6].n_items, rows[3].n_hit, rows[3].n_items) == (2, 1, 1, 0)
    assert not rows[0].contaminated and rows[0].n_words == 0
    assert decontamination.contaminated_documents(no_docs, benchmark).isEmpty()
    assert not decontamination.contaminated_documents(docs, benchmark.limit(0)).where("contaminated").count()


def test_benchmark_passages_in_greek_capitals(spark):
    # The lower case of a capital sigma depends on what follows the word.
    docs = spark.createDataFrame([(1, "ΕΛΛΑΣ:ΝΕΑ")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "ΕΛΛΑΣ ΝΕΑ")], "item_id long, text string")
    assert decontamination.contaminated_documents(docs, benchmark).first().n_hit == 2


def test_source_mix(docs, no_docs):
    weights = mixing.rotating_weights(docs)
    rows = mixing.mix_sources(docs, weights).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        source = [None, "a", "b"][r.doc_id % 3]
        taken[source] += r.taken
        target[source] = r.target
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(rows) == sorted(mixing.mix_sources(docs, weights).collect())
    assert mixing.mix_sources(no_docs, weights).isEmpty()


def test_maximal_conversations(spark):
    # Invented chat turns: conversation 1 begins 2, 3 equals 2, 4 differs in a role, 5 holds a NULL.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 5, "user", "hi"), (3, 9, "assistant", "hello"),
             (4, 0, "system", "hi"), (5, 0, "user", None), (5, 0, "user", None), (None, 0, "user", "alone")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in conversations.maximal_conversations(df).collect()}
    assert set(got) == {2, 4, 5, None} and got[5][0] == 1
    assert got[2] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert conversations.maximal_conversations(df.limit(0)).isEmpty()


def test_personal_data_by_format():
    # Invented contact details.
    text = "mail a.b@c.example.org, call +1 (555) 010-9999 or 10.0.0.256 / 10.0.0.1; card 4111 1111-1111 1111"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.known_formats(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]


def _plain_spans(text):
    """Known formats by one pattern each; matches that fail their rule are left out."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m[0])]


def test_document_personal_data(spark, tmp_path):
    # Invented contact details, mixed with text that only looks like them.
    rng = random.Random(8)
    parts = ["a.b@c.example.org", "x@y", "@@", "10.0.0.1", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111111111111112",
             "+1 (555) 010-9999", "+44 20.7946.0958", "+1", "word", "é日", ".", "-", "7", "  ", "\n"]
    texts = [None, "", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 12))) for _ in range(300))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        spans = _plain_spans(texts[r.doc_id] or "")
        written = [":".join(map(str, s)) for s in spans]
        kinds = Counter(kind for kind, _, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in personal_data.KINDS), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest() and set(written) <= {*r.spans.split(",")}


def test_long_words_without_digits_are_read_once():
    began = time.perf_counter()
    assert personal_data.mentions("x" * 1_000_000, []) == []
    assert time.perf_counter() - began < 2


def test_personal_data_by_context(spark, no_docs):
    # Invented addresses and an account number in the same kind of sentence.
    rows = [(i, f"please contact me at user{i}@mail.example.org today") for i in range(20)]
    rows += [(100, "please contact me at AC-99887766 today"), (101, "version 12345678 is out"), (102, None), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[100].found] == [(0, 21, 32)] and not got[101].found and not got[102].base
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert texts[100] == "please contact me at <email> today" and texts[101] == rows[21][1] and texts[102] is None
    assert personal_data.find_personal_data(no_docs).isEmpty()


def test_personal_data_in_groups_and_without_digits(spark):
    # Invented addresses and phone numbers.
    rows = [(i, f"please write to user{i}@mail.example.org today, or call me on +1 555 010 {1000 + i} now") for i in range(30)]
    rows += [(100, "please write to anna@intranet today"), (101, "or call me on 555 123 4567 now"), (102, "or call me on (555) 123-4568.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert texts[100] == "please write to <email> today"
    assert texts[101] == "or call me on <phone> now" and texts[102] == "or call me on <phone>."


def test_personal_data_rounds_go_on(spark):
    # A pattern is trusted only once the one before it has revealed its string.
    edges = [("p0", "x0", None)] + [(f"p{k}", f"x{j}", None) for k in range(1, 7) for j in (k - 1, k)]
    edges += [(f"p{k}", f"seed{i}", 0) for k in range(7) for i in range(11 if k else 20)]
    known = personal_data.bootstrap(spark.createDataFrame(edges, "pattern string, instance string, kind int")).collect()
    assert {r.instance for r in known} == {f"x{k}" for k in range(7)}


def test_token_counts(docs, no_docs):
    from tokenizers import Tokenizer

    path = _path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(TEXTS)}
    counter = token_counts.PreTokenCounter(path)
    for text in ["a  <|endoftext|>  b", "don't stop", "　x ​\n\n y", " \x1c a"]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False))
    assert token_counts.count_tokens(no_docs, path).isEmpty()


def test_counted_pre_tokens_are_bounded_by_length(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_CHARACTERS", 500)
    counter = token_counts.PreTokenCounter(_path("byte_bpe_50k.json"))
    for k in range(50):
        text = f"{'long' * 50}{k} sea"
        assert counter.count(text) == token_counts.PreTokenCounter(_path("byte_bpe_50k.json")).count(text) if k % 10 == 0 else counter.count(text)
        assert sum(map(len, counter._pieces)) < 1000


def test_pipeline(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(TEXTS[-1].split()[:20]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(mix) < len(TEXTS) and len(TEXTS) - 1 not in {r.doc_id for r in mix}
    components = _components(TEXTS)
    kept = [components[r.doc_id][1] for r in mix]
    assert len(kept) == len(set(kept))
