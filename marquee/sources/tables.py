"""Reading the landed tables and keeping writable tables current.

Landed tables are Parquet datasets named ``<name>.parquet`` inside a data folder and are
always read with their declared schema.

A :class:`TableStore` is a writable table kept as numbered snapshot folders
(``v=000001``, ``v=000002`` ...). Replacing the table writes a complete new snapshot next to
the current one; readers pick the newest snapshot whose write finished (Spark's committer
writes ``_SUCCESS`` last), so the old table stays readable until the new one is complete.
Appends go into a sub-folder of the current snapshot named by a batch key and overwrite
that sub-folder, so re-running an append with the same key does not add rows twice.

A store may start from an existing dataset (``base``): that dataset is snapshot 0, read in
place and never written; appends to it go under ``v=000000``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_pattern(data_dir: str, name: str) -> str:
    """The path of a landed table for a file stream: the same file or folder as
    :func:`table_path`, as a glob, since a stream doesn't take the path of a single file."""
    return f"{data_dir.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def scan_movies_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw movie table at ``path`` with the declared bronze schema."""
    return spark.read.schema(schemas.MOVIES_RAW).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


# For tables that are written whole again and again: smaller files than by default.
PARQUET_OPTIONS = {"compression": "zstd"}

_VERSION = re.compile(r"v=(\d+)$")


class TableStore:
    """A table folder with atomic whole-table replacement and keyed, repeatable appends."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 fmt: str = "parquet", options: dict | None = None,
                 read_options: dict | None = None, base: str | None = None):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.options = dict(options or {})
        self.read_options = dict(read_options if read_options is not None else self.options)

    # -- snapshots -------------------------------------------------------------------------
    def versions(self) -> list[int]:
        """Numbers of the complete snapshots, oldest first."""
        fs, jvm = _hadoop_fs(self.spark, self.root)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/v=*/_SUCCESS"))
        numbers = []
        for status in found or []:
            match = _VERSION.search(status.getPath().getParent().getName())
            if match:
                numbers.append(int(match.group(1)))
        if self.base is not None:
            numbers.append(0)
        return sorted(set(numbers))

    def _numbers_in_use(self) -> list[int]:
        """Numbers of every snapshot folder, complete or not (a failed write leaves one)."""
        fs, jvm = _hadoop_fs(self.spark, self.root)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/v=*")) or []
        numbers = [int(m.group(1)) for m in
                   (_VERSION.search(status.getPath().getName()) for status in found) if m]
        return numbers + self.versions()

    def current_version(self) -> int | None:
        numbers = self.versions()
        return numbers[-1] if numbers else None

    def _version_path(self, number: int) -> str:
        return f"{self.root}/v={number:06d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None, batches: bool = True,
             exclude: tuple[str, ...] = (), replaced: bool = True) -> DataFrame:
        """The rows of a snapshot (the newest complete one by default).

        With ``batches=False`` only the rows its replacement wrote are read, not the batches
        appended since; with ``replaced=False`` only the appended batches are read.
        ``exclude`` leaves out the named batches.
        """
        number = self.current_version() if version is None else version
        if number is None:
            return self.spark.createDataFrame([], self.schema)
        path = self._version_path(number)
        fs, jvm = _hadoop_fs(self.spark, path)
        globs = []
        if replaced:
            globs.append(self.base if number == 0 and self.base is not None
                         else f"{path}/part-*")
        if batches:
            skipped = {self._batch_path(number, key) for key in exclude}
            for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*")) or []:
                folder = f"{path}/{status.getPath().getName()}"
                if folder not in skipped:
                    globs.append(f"{folder}/part-*")
        found = [g for g in globs if fs.globStatus(jvm.org.apache.hadoop.fs.Path(g))]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self._reader().option("recursiveFileLookup", "true").load(found)

    def has_batches(self, version: int) -> bool:
        """Whether a snapshot has folders of appended batches."""
        path = self._version_path(version)
        fs, jvm = _hadoop_fs(self.spark, path)
        return bool(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*")))

    def mark(self, version: int, name: str) -> None:
        """Record a fact about a complete snapshot (an empty file named ``name`` in it)."""
        touch(self.spark, f"{self._version_path(version)}/{name}")

    def has_mark(self, version: int, name: str) -> bool:
        return version != 0 and path_exists(self.spark, f"{self._version_path(version)}/{name}")

    def _writer(self, df: DataFrame):
        writer = df.write.format(self.fmt)
        for key, value in self.options.items():
            writer = writer.option(key, value)
        return writer

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot; it becomes current only once complete."""
        return self.replace_counted(df)[0]

    def replace_counted(self, df: DataFrame) -> tuple[int, int]:
        """Like :meth:`replace`, also returning the number of rows written (counted while
        writing, without a second pass)."""
        number = max(self._numbers_in_use(), default=0) + 1
        written = Observation(f"rows_written_{uuid.uuid4().hex}")
        counted = df.select(self.schema.fieldNames()).observe(
            written, F.count(F.lit(1)).alias("rows"))
        self._writer(counted).mode("errorifexists").save(self._version_path(number))
        return number, int(written.get["rows"])

    def _batch_path(self, number: int, batch_key: str) -> str:
        safe_key = re.sub(r"[^0-9A-Za-z_.-]", "_", batch_key)
        return f"{self._version_path(number)}/batch={safe_key}"

    def append(self, df: DataFrame, batch_key: str, skip_empty: bool = True) -> DataFrame:
        """Add ``df`` to the current snapshot under ``batch_key`` and return the rows added,
        read back from where they were written.

        Writing the same key again replaces that batch, so a retried append adds its rows
        once. With ``skip_empty`` an empty ``df`` writes nothing.
        """
        number = self.current_version()
        if number is None:
            number = self.replace(self.spark.createDataFrame([], self.schema))
        target = self._batch_path(number, batch_key)
        written = Observation(f"rows_written_{uuid.uuid4().hex}")
        counted = df.select(self.schema.fieldNames()).observe(
            written, F.count(F.lit(1)).alias("rows"))
        self._writer(counted).mode("overwrite").save(target)
        if skip_empty and int(written.get["rows"]) == 0:
            # The batch folder was made by this call and holds no rows.
            _delete(self.spark, target)
            return self.spark.createDataFrame([], self.schema)
        return self._reader().load(target)

    def _reader(self):
        reader = self.spark.read.schema(self.schema).format(self.fmt)
        for key, value in self.read_options.items():
            reader = reader.option(key, value)
        return reader


def _delete(spark: SparkSession, path: str) -> None:
    fs, jvm = _hadoop_fs(spark, path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _hadoop_fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included), as a record that a step finished."""
    fs, jvm = _hadoop_fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path), True).close()
