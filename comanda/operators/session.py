"""Session-level helpers: the shared checkpoint folder and scratch locations."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Whether Spark deletes the shuffle files of a query when it ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointDirMissing(RuntimeError):
    """The cluster names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` as the cluster configures it.  Only a local
    session with none configured (a developer machine or a test) gets a fresh
    private folder; a cluster without one is an error, because checkpoints
    on machine-local disks would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="comanda-checkpoint-"))
        return sc.getCheckpointDir()
    raise CheckpointDirMissing("set spark.checkpoint.dir to a folder shared by all executors")


def _run_folder(spark: SparkSession) -> str:
    """This application's own folder under the checkpoint folder, removed when the application ends."""
    jvm, sc = spark._jvm, spark.sparkContext
    folder = f"{checkpoint_dir(spark).rstrip('/')}/comanda-{sc.applicationId}"
    path = jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not store.exists(path):
        store.mkdirs(path)
        store.deleteOnExit(path)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run; it lasts as long as the application."""
    return f"{_run_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count as a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    try:
        return max(1, int(value))
    except ValueError:
        return default


def bounded_tasks(spark: SparkSession, rows: int, task_rows: int) -> int | None:
    """How many tasks sort ``rows`` with at most about ``task_rows`` each; None where Spark's own number is enough.

    Spark may merge the partitions of a shuffle without a number, but leaves every core one.
    """
    tasks = math.ceil(rows / task_rows)
    return tasks if tasks > min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism) else None


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` reliably in the shared checkpoint folder and return the stored copy.

    Cuts the lineage so later passes read exactly the rows computed once.  An
    eager ``checkpoint()`` alone computes the plan twice (once to count, once
    to save), so the rows are cached (memory, spilling to disk) for the
    duration of the save and released afterwards.  The checkpoint survives the
    loss of any executor; the cache is only a shortcut.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return stored


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a scratch folder and return the written table.

    Cuts the lineage like a checkpoint, but later readers can still prune
    columns and push filters, and the rows are computed only once.  Nothing reads
    the shuffle files of the write again, so they go as soon as it has ended.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
