"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small join sides, partition coalescing, skew-join splitting) and
# ANSI-safe expressions. Shuffle partitions should be sized to the cluster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}

# Extra settings for local runs only. Inputs on one machine are small, so the
# cluster defaults (1 MB minimum post-shuffle partition, 4 MB file open cost)
# would leave a single task per stage; finer splits keep every core busy. On a
# cluster the defaults stand: there data volume, not these floors, sets the
# partition count.
LOCAL_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.files.openCostInBytes": "262144",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "peakline") -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (and :data:`LOCAL_CONF` on a
    local master). Without ``shuffle_partitions`` a local session gets 8 and a
    cluster keeps its own setting."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if master.startswith("local"):
        for key, value in LOCAL_CONF.items():
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder set, a fresh temporary folder is created
    and set, so local runs and tests work; on a cluster the setting is required
    because executors must share it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="peakline-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/peakline/{name}-{uuid.uuid4().hex[:12]}"


_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def staged_until_written(spark: SparkSession) -> Iterator[None]:
    """Removes the tables staged within the block when it ends.

    For jobs that write their results within the block. What they return must
    read those results, not a staged table.
    """
    paths: list[str] = []
    outer = _staged.set(paths)
    try:
        yield
    finally:
        _staged.reset(outer)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and
    return a DataFrame reading it back.

    Used where a plan would otherwise recompute a shared intermediate (it feeds
    an aggregate and is joined back to that aggregate's result). The written
    table cuts the lineage, survives the loss of executors, and its re-reads
    get column pruning and filter pushdown. It stays until the end of the
    :func:`staged_until_written` block around the call, if there is one.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    if (staged := _staged.get()) is not None:
        staged.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows as written once to the shared checkpoint folder, for the rounds of an iterative job."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def clustered_for_write(df: DataFrame, partition_column: str, *spread: str) -> DataFrame:
    """Rows range-partitioned on ``partition_column`` (then ``spread``) before a
    write partitioned by that column.

    Without it every task writes a file for each output partition it holds
    rows of, which after a hash shuffle is nearly all of them: tasks times
    experiments files. Range partitioning gives each task a contiguous key
    range, so the write makes about tasks plus experiments files, and the
    ``spread`` columns split a very large experiment over several tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, partition_column, *spread)


def write_results(results: DataFrame, path: str,
                  complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write a result table partitioned by experiment, replacing what is at ``path``, and read it back.

    Rows of a peptide's run lie together, as they share most values and later steps group them.
    ``complete`` adds columns that follow from a row's others, once the rows are in their place.
    """
    together = [c for c in ("experiment_id", "peptide", "replicate") if c in results.columns]
    placed = clustered_for_write(results, "experiment_id", "peptide").sortWithinPartitions(*together)
    results = complete(placed) if complete else placed
    (results.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("experiment_id").parquet(path))
    return results.sparkSession.read.schema(results.schema).parquet(path).select(*results.columns)
