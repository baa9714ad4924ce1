"""Keyed state published by streaming queries as an append-only change log.

A streaming aggregation in update mode emits, per micro-batch, the new value of every key
that changed. :class:`ChangeLog` writes each micro-batch under its batch id (replacing a
batch written before, so a micro-batch replayed after a restart is written once) and
reads the current table back as the latest value per key. Writes are proportional to the
changes, never to the whole table; reading folds the log with one grouped aggregation,
which Spark combines map-side.

:meth:`ChangeLog.fold` writes the current table as a base next to the log, so later reads
start from the base and only the batches after it; the base becomes visible only once its
write is complete. A running query folds its log every :data:`FOLD_EVERY` batches and then
removes what it had written before the previous fold, which no new reader uses.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch_id"
FOLD_EVERY = 100
_NUMBERED = re.compile(r"(batch|base)=(\d+)$")


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._written: list[str] = []  # by this object since the last fold
        self._folded: list[str] = []
        self._stored = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Record one micro-batch of changed keys (idempotent per batch id)."""
        folder = f"{self.root}/batch={batch_id:012d}"
        (df.select(*self.schema.fieldNames())
         .withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(folder))
        self._written.append(folder)
        if (batch_id + 1) % FOLD_EVERY == 0:
            self._tidy()

    def _tidy(self) -> None:
        """Fold the log, and remove what this object wrote before its previous fold."""
        last = self.fold()
        jvm = self.spark.sparkContext._jvm
        for folder in map(jvm.org.apache.hadoop.fs.Path, self._folded):
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._folded, self._written = self._written, [f"{self.root}/base={last:012d}"]

    def _listing(self, kind: str, complete: bool) -> dict[int, str]:
        jvm = self.spark.sparkContext._jvm
        pattern = f"{self.root}/{kind}=*/_SUCCESS" if complete else f"{self.root}/{kind}=*"
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = {}
        for status in fs.globStatus(path) or []:
            folder = status.getPath().getParent() if complete else status.getPath()
            match = _NUMBERED.search(folder.getName())
            if match:
                found[int(match.group(2))] = f"{self.root}/{folder.getName()}"
        return found

    def changes(self) -> DataFrame:
        """The newest complete base, if any, and every recorded change after it."""
        bases = self._listing("base", complete=True)
        since = max(bases) if bases else -1
        folders = [f for n, f in self._listing("batch", complete=True).items() if n > since]
        if bases:
            folders.append(bases[since])
        if not folders:
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).parquet(*folders)

    def _latest(self) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = (self.changes()
                  .groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"),
                       F.max(BATCH_COL).alias(BATCH_COL)))
        return latest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values],
                             BATCH_COL)

    def current(self) -> DataFrame:
        """The latest value of every key (NULL keys are one key)."""
        return self._latest().select(*self.schema.fieldNames())

    def fold(self) -> int | None:
        """Write the current table as a base covering every batch so far; returns the last
        batch id it covers (None when there is nothing to fold)."""
        batches = self._listing("batch", complete=True)
        if not batches:
            return None
        last = max(batches)
        (self._latest().filter(F.col(BATCH_COL) <= last)
         .write.mode("overwrite").parquet(f"{self.root}/base={last:012d}"))
        return last
