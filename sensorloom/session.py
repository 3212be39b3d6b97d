"""Session-level settings the jobs rely on, and where they keep scratch state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one
    already set on the context).  Only a local-mode session without one gets a
    fresh temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorloom-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, S3, ...) before running jobs that cut lineage"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/sensorloom-{name}-{uuid.uuid4().hex}"


def use_lenient_json(spark: SparkSession) -> None:
    """Let JSON documents repeat a key; the last value wins, as in the feeds."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def use_small_batches(spark: SparkSession) -> None:
    """Hand documents to Python some megabytes at a time, so that a task's memory doesn't grow with
    the number and size of its documents; a single larger document is still handed on whole."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries that first start in here keep their state in RocksDB on the executors'
    disks instead of in their memory; a query that restarts keeps the store that it began with."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
