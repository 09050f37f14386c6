"""Session construction and the shared work folder.

Jobs that write intermediate or published results (text part files, the cell store, stream
checkpoints) put them under the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system that survives the loss of an executor.  Each run takes a fresh sub-folder so
that runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "epiframe", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    Timestamps in the tables carry no zone and are read as UTC, so the session zone is pinned to
    UTC.  Adaptive execution re-plans joins and shuffles from runtime sizes: small sides are
    broadcast only when their measured size is under the threshold, skewed shuffle partitions are
    split, and many small shuffle partitions are coalesced.  Streaming state (windows, per-record
    state, de-duplication keys) is kept in RocksDB on the executors' local disks, off the JVM heap,
    with changelog checkpoints in the shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Raises if the setting is absent: a job must not fall back to a machine-local folder.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder before running jobs "
            "that write results or checkpoints")
    return value.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/epiframe/{label}-{uuid.uuid4().hex[:12]}"
