"""Clustering, hard negatives and token files against plain versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from marquee.llm import clustering, hard_negatives, id_coder, token_files

NAN, INFINITE = float("nan"), float("inf")
# "id", "key" and "first" clash with names that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, key int, first int"


def _vectors():
    rng = np.random.default_rng(4)
    middles = rng.normal(0, 0.4, (5, 4))
    rows = [(i, (middles[i % 5] + rng.normal(0, 0.15, 4)).tolist(), i % 4, "x", 1, 2) for i in range(400)]
    rows += [(400 + i, rows[1][1], i % 3, "x", 1, 2) for i in range(200)]  # many equal vectors
    odd = [None, [], [0.1], [0.1, 0.2, 0.3, None], [0.1, 0.2, 0.3, NAN], [0.1, 0.2, 0.3, -INFINITE]]
    return rows + [(1000 + i, v, 1, None, None, None) for i, v in enumerate(odd)] + [(2000, [0.5, 0.0, -0.0, 0.1], None, None, None, None)]


VECTORS = _vectors()


@pytest.fixture(scope="module")
def embeddings(spark):
    return spark.createDataFrame(VECTORS, SCHEMA).repartition(3).cache()


def _whole(rows):
    fine = [r for r in rows if r[1] and len(r[1]) == 4 and all(x is not None and np.isfinite(x) for x in r[1])]
    return fine, np.floor(256 * np.array([r[1] for r in fine], np.float32).astype(float)).astype(int)


def test_clusters(embeddings):
    rows, points = _whole(VECTORS)
    seeds = sorted(range(len(rows)), key=lambda k: hashlib.sha256(str(rows[k][0]).encode()).hexdigest())
    centroids = points[seeds[:12]]
    for left in (3, 2, 1, 0):
        gaps = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster = gaps.argmin(axis=1)
        if left:
            centroids = np.array([points[cluster == k].sum(axis=0) // max(1, (cluster == k).sum()) if (cluster == k).any() else c
                                  for k, c in enumerate(centroids)])
    distance = gaps.min(axis=1)
    found = clustering.cluster_vectors(embeddings, F.sha2(F.col("vec_id").cast("string"), 256), clusters=12, rounds=3, dimensions=4)
    got = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in found.collect()}
    assert got == {r[0]: (k, d, distance[cluster == k].sum(), distance.sum(), centroids[k].tolist())
                   for r, k, d in zip(rows, cluster.tolist(), distance.tolist())}


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(1)
    for dimensions in (1, 2, 9):
        points, centroids = rng.integers(-3, 4, (300, dimensions)), rng.integers(-3, 4, (20, dimensions))
        gaps = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = clustering.nearest(points, centroids)
        assert (cluster == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_vector_operators_without_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert clustering.cluster_vectors(nothing, F.col("vec_id")).isEmpty()
    assert hard_negatives.mine_hard_negatives(nothing, F.col("vec_id") > 0).isEmpty()


def _negatives(rows, points, every):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    expected = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = points @ points[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:3], 1)}
    return expected


@pytest.mark.parametrize("leaf, piece", [(512, 1 << 14), (8, 60)])
def test_hard_negatives(embeddings, monkeypatch, leaf, piece):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(hard_negatives, "PIECE_ROWS", piece)
    rows, points = _whole([r for r in VECTORS if r[2] is not None])
    repeated = embeddings.union(embeddings.where("vec_id < 9"))
    got = hard_negatives.mine_hard_negatives(repeated, F.col("vec_id") % 3 == 0, dimensions=4).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _negatives(rows, points, 3)


def test_hard_negatives_with_few_or_unusual_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.0], 2), (3, [0.6, 0.0], 2), (4, [-1.0, 0.0], 1), (5, [0.2, 0.0], 3),
            (6, [1e30, 0.0], 4), (None, [0.9, 0.0], 2), (7, [0.9, 0.0], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") == 0, dimensions=2).collect()
    # 1 is the only positive with a positive score: 4 scores below nothing. 6 scores above all windows.
    assert {tuple(r) for r in got} == {(0, 1, 1, 2, 65536, 230 * 256), (0, 1, 2, 3, 65536, 153 * 256)}


def test_tree_leaves_out_subtrees():
    rng = np.random.default_rng(2)
    middles = rng.normal(0, 1000, (6, 3))
    rows = [np.rint(m + rng.normal(0, 20, (50, 3))).astype(np.int64) for m in middles]
    anchors, splits = np.concatenate(rows)[::7], np.array([r[0] for r in rows])
    to_splits, left_out = hard_negatives.distances(splits, anchors), 0
    low = (anchors ** 2).sum(axis=1) - 5000
    for own in rows:
        reach, norms = hard_negatives.distances(splits, own), np.sqrt((own ** 2).sum(axis=1))
        possible = hard_negatives.may_hold(anchors, low, low + 10_000, to_splits, reach.min(axis=1), reach.max(axis=1), norms.min(), norms.max())
        scores = anchors @ own.T
        assert not (((scores >= low[:, None]) & (scores <= low[:, None] + 10_000)).any(axis=1) & ~possible).any()
        left_out += (~possible).sum()
    assert left_out > len(anchors)


@pytest.mark.parametrize("n, vocabulary", [(0, 1), (1, 1), (513, 2), (3000, 300_000), (40_000, 50)])
def test_coded_ids_round_trip(n, vocabulary):
    ids = np.random.default_rng(n).integers(0, vocabulary, n)
    assert (id_coder.decode(id_coder.encode(ids), n) == ids).all()


def test_coder_learns_what_follows():
    ids = np.tile(np.random.default_rng(0).integers(0, 50_000, 1000), 50)
    assert len(id_coder.encode(ids)) < 0.2 * 2 * len(ids)


# Made-up texts: unusual white space, special strings, marks that combine, a long word and a long text.
TEXTS = [None, "", " \t\n", "One two  TWO", "a b\x0bc\x1cd", "<|endoftext|> x<|startoftext|>y", "e ́é ΟΔΟΣ Σ", "don't 123",
         "x" * 50_000, "the sea and the river " * 5000, "日本語 text"]


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("block_ids", [1, 20, token_files.BLOCK_IDS])
def test_token_files(spark, tmp_path, block_ids):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(-i if i else None, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, part string, id int")
    token_files.write_token_ids(docs.repartition(4), _path(), str(tmp_path / "ids"), block_ids=block_ids)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_ids(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = Tokenizer.from_file(_path()), 0
    for i in (0, *range(len(TEXTS) - 1, 0, -1)):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1]
        assert got.pop(-i if i else None) == (start, ids)
        start += len(ids)
    assert not got


def test_token_files_without_documents_or_damaged(spark, tmp_path):
    docs = spark.createDataFrame([(1, "the sea"), (1, "the sea"), (1, None)], "doc_id long, text string")
    token_files.write_token_ids(docs.limit(0), _path(), str(tmp_path / "none"))
    assert token_files.read_token_ids(spark, str(tmp_path / "none")).isEmpty()
    token_files.write_token_ids(docs, _path(), str(tmp_path / "ids"))
    assert sorted(r.start for r in token_files.read_token_ids(spark, str(tmp_path / "ids")).collect()) in ([0, 1, 4], [0, 3, 6], [0, 3, 4])
    # Damage made up for the test: a checksum that the ids don't have.
    spark.read.parquet(str(tmp_path / "ids")).withColumn("crc32", F.col("crc32") + 1).write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_token_ids(spark, str(tmp_path / "damaged")).collect()


def test_token_file_checksums(spark, tmp_path):
    spark.createDataFrame([(2, "the sea"), (1, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = [tuple(r) for r in token_files.document_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()]
    end = np.array([1], "<u4").tobytes()
    assert rows[0] == (1, 0, 1, zlib.crc32(end)) and rows[1][:3] == (2, 1, 3)


def test_words_are_tokenized_together():
    import pyarrow as pa

    tokenizer, texts = token_files.WordTokenizer(_path(), 1), 0
    library = tokenizer._tokenizer
    # Made-up words: some hold the mark that stands between words, or the name of a special token.
    words = [f"w{i}x" for i in range(5000)] + ["\x01", "a\x01b", "\x01\x01", "a<|endoftext|>b", "é", "́", " ", " x"]
    column = pa.array([" ".join(words), None, "\x01 \x01", words[0]])

    class Counting:
        def encode_batch_fast(self, batch, **options):
            nonlocal texts
            texts += len(batch)
            return library.encode_batch_fast(batch, **options)

    tokenizer._tokenizer = Counting()
    ids, lengths = tokenizer(column)
    expected = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in column.to_pylist()]
    assert ids.tolist() == [i for e in expected for i in e]
    assert lengths.tolist() == [len(e) for e in expected]
    assert texts < len(words) / 10


@pytest.mark.parametrize("kept", [3, token_files.KEPT_WORDS])
def test_alike_words_are_tokenized_once(monkeypatch, kept):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "KEPT_WORDS", kept)
    tokenizer, given = token_files.WordTokenizer(_path(), 1), []
    library = tokenizer._tokenizer

    class Noting:
        def encode_batch_fast(self, batch, **options):
            given.extend(batch)
            return library.encode_batch_fast(batch, **options)

    tokenizer._tokenizer = Noting()
    # Made-up words: letters that change with their case or what follows, stops inside, and names of special tokens.
    odd = ["É.", "é,", "é,", "x́,", "ΟΔΟΣ.", "ΟΔΟΣ", "Don't.", "DON'T", "a.B,", "K.", "İ.", "ﬁ!", "日本.", "ǅ,", "ª;", "...", "x..?",
           "<|ENDOFTEXT|>", "<|endoftext|>.", "A<|endoftext|>", "7.", "_a.", "\x01.", "ⅷ.", "a​."]
    for column in (["Sea, SEA sea. river", None, "sea!? RIVER;"], [" ".join(odd), "Sea."], odd, ["sea"]):
        ids, lengths = tokenizer(pa.array(column))
        expected = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in column]
        assert ids.tolist() == [i for e in expected for i in e]
        assert lengths.tolist() == [len(e) for e in expected]
    if kept > 3:
        assert sum(text.lower().split().count("sea") for text in given) == 1
