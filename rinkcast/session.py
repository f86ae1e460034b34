"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage;
only a local-mode session without it gets a private folder under the system
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(master: str | None = None, app: str = "rinkcast",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions when missing."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster")
    path = tempfile.mkdtemp(prefix="rinkcast-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run."""
    return "/".join([checkpoint_dir(spark), "rinkcast", *parts, uuid.uuid4().hex])


def stash(df, label: str):
    """Write ``df`` once to a fresh table in the shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the rows once; later
    jobs, and retried tasks after a lost executor, read the stored table.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def batches_by_rows(spark: SparkSession):
    """Within, Arrow batches are bounded by their number of rows alone.

    With a bound in bytes, Spark measures all columns of a batch again after each row. For
    the many short columns of a game log that costs more than handing them on. Rows with long
    texts need the bound, and so do sessions that don't limit a batch's rows.
    """
    before = spark.conf.get(BATCH_BYTES_CONF, None)
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= 100_000:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONF, str((1 << 31) - 1))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES_CONF)
        else:
            spark.conf.set(BATCH_BYTES_CONF, before)
