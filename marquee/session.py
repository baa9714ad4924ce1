"""Session settings and the shared work folder.

Jobs that write tables (compaction, extracts, streaming sinks) put their output under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``. The setting is read
from the session. Only a local-mode session without the setting gets a fresh temporary
folder, which is what tests run on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; raw load times are zoneless UTC strings."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this must be set (``spark.checkpoint.dir``): a machine-local folder would
    be lost with the executor or driver host. A local-mode session without the setting gets
    a new temporary folder, which is then also used for ``DataFrame.checkpoint``.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="marquee-")
    # Recorded as the context's checkpoint folder, so later calls find and reuse it.
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/marquee/{purpose}-{uuid.uuid4().hex[:12]}"
