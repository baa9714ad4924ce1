"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

A node of the tree has split points, and each row belongs to the split point nearest to it. The
node stores how near and how far the rows of each subtree are from every split point. An anchor
looks for rows whose inner product with it lies in a window; together with the rows' norms, that
window is a range of distances. By the triangle inequality, a subtree whose stored ranges don't
meet it holds no such row. The rows of the remaining leaves are compared exactly.

The top node's subtrees are spread over the cluster in pieces of bounded size, and each task
builds the tree below its piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import vectors
from marquee.llm.tables import written

SUBTREES = 32           # of the top node
BRANCHES = 8            # of the nodes below
LEAF_ROWS = 512
PIECE_ROWS = 1 << 14    # rows, and anchors, that one task compares
ANCHORS_AT_ONCE = 1 << 10
NOTHING = np.iinfo(np.int64).min
ANYTHING = 1 << 62


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * vectors.products(a, b)
    return np.sqrt(squares.astype(np.float64))


def may_hold(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, to_splits: np.ndarray,
             near: np.ndarray, far: np.ndarray, shortest: float, longest: float) -> np.ndarray:
    """Whether a subtree can hold rows whose product with each anchor is from low to high.

    to_splits: distances from split points (one per row) to anchors. near, far: the subtree's
    distances from the same split points. shortest, longest: norms of its rows.
    """
    squares = (anchors.astype(np.float64) ** 2).sum(axis=1)
    inner = np.sqrt(np.maximum(squares + shortest ** 2 - 2.0 * high, 0))
    outer = np.sqrt(np.maximum(squares + longest ** 2 - 2.0 * low, 0))
    slack = 1e-6 * (1 + to_splits + far[:, None])
    beyond = np.maximum(inner - to_splits, to_splits - outer) > far[:, None] + slack
    return (low <= high) & ~(beyond | (to_splits + outer < near[:, None] - slack)).any(axis=0)


class Search:
    """The best rows of one piece for some anchors.

    For each anchor and window (low to high), the ``most`` rows with the largest products, ties
    by id. Only rows with the anchor's label count if ``same``, else only those with another.
    """

    def __init__(self, rows: pa.Table, anchors: pa.Table, same: bool, most: int):
        rows = rows.sort_by("id").combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = vectors.matrix(rows["vector"].combine_chunks())
        self.anchor_ids, self.anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.anchors, self.low, self.high = (vectors.matrix(anchors[c].combine_chunks()) for c in ("vector", "low", "high"))
        self.same, self.most = same, most
        self.scores = np.full((*self.low.shape, most), NOTHING)
        self.found = np.zeros(self.scores.shape, np.int64)
        self._visit(np.arange(len(self.ids)), np.arange(len(self.anchors)))

    def _visit(self, rows: np.ndarray, anchors: np.ndarray) -> None:
        if len(rows) <= LEAF_ROWS:
            return self._compare(rows, anchors)
        splits = self.vectors[rows[np.linspace(0, len(rows) - 1, BRANCHES).astype(int)]]
        reach = distances(splits, self.vectors[rows])
        owner = reach.argmin(axis=0)
        if (owner == owner[0]).all():  # equal rows, which no split point tells apart
            for part in np.array_split(rows, len(rows) // LEAF_ROWS + 1):
                self._compare(part, anchors)
            return
        to_splits = distances(splits, self.anchors[anchors])
        norms = np.sqrt((self.vectors[rows].astype(np.float64) ** 2).sum(axis=1))
        for branch in np.unique(owner):
            own = owner == branch
            possible = may_hold(self.anchors[anchors], self.low[anchors].min(axis=1), self.high[anchors].max(axis=1), to_splits,
                                reach[:, own].min(axis=1), reach[:, own].max(axis=1), norms[own].min(), norms[own].max())
            if possible.any():
                self._visit(rows[own], anchors[possible])

    def _compare(self, rows: np.ndarray, anchors: np.ndarray) -> None:
        for start in range(0, len(anchors), ANCHORS_AT_ONCE):
            some = anchors[start:start + ANCHORS_AT_ONCE]
            scores = vectors.products(self.anchors[some], self.vectors[rows])
            allowed = (self.anchor_labels[some, None] == self.labels[rows]) == self.same
            allowed &= self.anchor_ids[some, None] != self.ids[rows]
            for window in range(self.low.shape[1]):
                inside = allowed & (scores >= self.low[some, window, None]) & (scores <= self.high[some, window, None])
                hit = np.flatnonzero(inside.any(axis=1))
                if len(hit):
                    self._keep_best(some[hit], window, np.where(inside[hit], scores[hit], NOTHING), rows)

    def _keep_best(self, anchors: np.ndarray, window: int, scores: np.ndarray, rows: np.ndarray) -> None:
        best, ids = [self.scores[anchors, window]], [self.found[anchors, window]]
        each = np.arange(len(anchors))
        for _ in range(self.most):
            at = scores.argmax(axis=1)  # the first, so the smallest id
            best.append(scores[each, at][:, None])
            ids.append(self.ids[rows[at]][:, None])
            scores[each, at] = NOTHING
        best, ids = np.concatenate(best, axis=1), np.concatenate(ids, axis=1)
        # Complements reverse the order without overflow.
        order = np.lexsort((ids, ~best), axis=1)[:, :self.most]
        best = np.take_along_axis(best, order, axis=1)
        self.scores[anchors, window], self.found[anchors, window] = best, np.take_along_axis(ids, order, axis=1)
        self.low[anchors, window] = np.maximum(self.low[anchors, window], best[:, -1])

    def result(self, keys: pa.ChunkedArray) -> pa.Table:
        anchor, window, rank = np.nonzero(self.scores != NOTHING)
        return pa.table({"key": keys.take(pa.array(anchor)), "window": pa.array(window, pa.int32()),
                         "found": self.found[anchor, window, rank], "score": self.scores[anchor, window, rank]})


@dataclass
class Tree:
    """The top node: rows with their subtree and piece, split points, and what is known of each subtree."""

    rows: DataFrame
    splits: np.ndarray
    subtrees: dict[int, tuple[np.ndarray, np.ndarray, float, float]]  # near, far, shortest, longest
    pieces: list[int]


def plant(rows: DataFrame, subtrees: int = SUBTREES) -> Tree:
    """The top node over rows (key, id, label, vector); its split points are the rows whose keys come first."""
    splits = np.array([r.vector for r in rows.orderBy("key").limit(subtrees).collect()], np.int64)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = vectors.matrix(batch.column("vector"))
                to_splits = distances(splits, values)
                norms = np.sqrt((values.astype(np.float64) ** 2).sum(axis=1))
                owner = to_splits.argmin(axis=0)
                for k in np.unique(owner):
                    own = owner == k
                    yield pa.record_batch([pa.array([x]) for x in (
                        k, own.sum(), to_splits[:, own].min(axis=1), to_splits[:, own].max(axis=1), norms[own].min(), norms[own].max())],
                        names=["subtree", "n", "near", "far", "shortest", "longest"])

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner = distances(splits, vectors.matrix(batch.column("vector"))).argmin(axis=0)
                yield batch.append_column("subtree", pa.array(owner, pa.int32()))

    # Merged over tasks: the least and greatest of each component.
    ranges = (rows.select("vector").mapInArrow(reach, "subtree long, n long, near array<double>, far array<double>, shortest double, longest double")
              .select("*", F.posexplode(F.arrays_zip("near", "far")).alias("split", "both"))
              .groupBy("subtree", "split").agg(F.sum("n").alias("n"), F.min("both.near").alias("near"), F.max("both.far").alias("far"),
                                               F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))
              .orderBy("subtree", "split").collect() if len(splits) else [])
    known, pieces = {}, [1] * max(1, len(splits))
    for k in sorted({r.subtree for r in ranges}):
        own = [r for r in ranges if r.subtree == k]
        known[k] = np.array([r.near for r in own]), np.array([r.far for r in own]), own[0].shortest, own[0].longest
        pieces[k] = -(-own[0].n // PIECE_ROWS)
    placed = rows.mapInArrow(owned, rows.select("*", F.lit(0).alias("subtree")).schema)
    number = F.element_at(F.array(*map(F.lit, pieces)), F.col("subtree") + 1)
    return Tree(written(placed.withColumn("piece", F.pmod("key", number).cast("int")), "tree"), splits, known, pieces)


def _candidates(tree: Tree, anchors: DataFrame, same: bool, most: int, everywhere: bool, groups: int = 1) -> DataFrame:
    """Best rows of each piece (only the anchor's own one, unless everywhere): key, window, found, score."""
    columns = ["key", "id", "label", "vector", "low", "high"]
    if everywhere:
        splits, subtrees = tree.splits, tree.subtrees

        def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values, low, high = (vectors.matrix(batch.column(c)) for c in ("vector", "low", "high"))
                    to_splits = distances(splits, values)
                    for k, known in subtrees.items():
                        possible = may_hold(values, low.min(axis=1), high.max(axis=1), to_splits, *known)
                        some = batch.select(columns).filter(pa.array(possible))
                        yield some.append_column("subtree", pa.array(np.full(some.num_rows, k, np.int32)))

        number = F.element_at(F.array(*map(F.lit, tree.pieces)), F.col("subtree") + 1)
        anchors = (anchors.select(columns).mapInArrow(reached, anchors.select(*columns, "subtree").schema)
                   .withColumn("piece", F.explode(F.sequence(F.lit(0), number - 1))))
    # Many anchors are dealt to groups, each of which meets all rows of a piece.
    place = ["subtree", "piece", "part"]
    anchors = anchors.select(*columns, "subtree", "piece", F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int").alias("part"))
    rows = tree.rows.select("id", "label", "vector", "subtree", "piece", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            rows, anchors = rows.slice(0, 0), anchors.slice(0, 0)
            return pa.table({"key": anchors["key"], "window": pa.array([], pa.int32()), "found": anchors["id"], "score": anchors["id"]})
        return Search(rows, anchors, same, most).result(anchors["key"])

    return (rows.groupBy(*place).cogroup(anchors.groupBy(*place))
            .applyInArrow(search, "key long, window int, found long, score long"))


def best_rows(tree: Tree, anchors: DataFrame, same: bool, most: int) -> DataFrame:
    """For each anchor and window, the ``most`` rows with the largest products: key, window, found, score, rank.

    anchors: rows of the tree with arrays low and high, the windows' limits. An anchor's own piece
    is searched first: what it holds raises the lower limits for the search of all others.
    """
    order = Window.partitionBy("key", "window").orderBy(F.col("score").desc(), "found")

    def ranked(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    limits = (ranked(_candidates(tree, anchors, same, most, everywhere=False)).where(F.col("rank") == most)
              .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least")))
    raised = F.transform("low", lambda x, i: F.greatest(x, F.element_at("least", i)))
    narrowed = written(anchors.join(limits, "key", "left").withColumn("low", F.coalesce(raised, "low")).drop("least"), "anchors")
    groups = -(-narrowed.count() // PIECE_ROWS)
    return written(ranked(_candidates(tree, narrowed, same, most, True, max(1, groups))), "best-rows")


def mine_hard_negatives(df: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, dimensions: int = 64, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as rows of its own label.

    A row's score is its inner product with the anchor, over vectors as whole numbers (see
    :func:`vectors.whole`). Higher scores come first, then smaller ids. An anchor's positives are
    its first other rows with the same label. For each positive, the negatives are the first rows
    with another label that score from least_percent to most_percent of the positive's score.
    Fewer are returned where there are fewer. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without an id or a label, and vectors with other than ``dimensions`` finite components,
    take no part. Rows equal in id, label and vector count once; other columns are ignored. Rows
    that share only the anchor's id are neither its positives nor its negatives.
    """
    fine = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vectors.is_finite(F.col(vector_col)) & (F.size(vector_col) == dimensions)
    rows = (df.where(fine).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                  vectors.whole(F.col(vector_col)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .withColumn("key", F.xxhash64("id", "label", "vector")).dropDuplicates(["key"]))
    tree = plant(written(rows, "vectors"))
    anchors = tree.rows.where("is_anchor").drop("is_anchor")
    unlimited = anchors.withColumns({"low": F.array(F.lit(-ANYTHING)), "high": F.array(F.lit(ANYTHING))})
    positive = best_rows(tree, unlimited, True, positives).select(
        "key", (F.col("rank") - 1).alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))

    # Limits of whole scores; positives that an anchor lacks get an empty window.
    limits = positive.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("window", F.struct(
        F.expr(f"-((-positive_score * {least_percent} - pmod(-positive_score * {least_percent}, 100)) div 100)").alias("low"),
        F.expr(f"(positive_score * {most_percent} - pmod(positive_score * {most_percent}, 100)) div 100").alias("high"))))).alias("limits"))
    windows = [F.element_at("limits", F.lit(k)) for k in range(positives)]
    bounded = anchors.join(limits, "key").withColumns({
        "low": F.array(*(F.coalesce(w["low"], F.lit(ANYTHING)) for w in windows)),
        "high": F.array(*(F.coalesce(w["high"], F.lit(-ANYTHING)) for w in windows))}).drop("limits")
    negative = best_rows(tree, written(bounded, "windows"), False, negatives)
    return (negative.join(positive, ["key", "window"]).join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
            .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
