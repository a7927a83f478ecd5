"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins at run time: it turns a
# join into a broadcast only when the measured side is under the broadcast
# threshold, splits skewed shuffle partitions of sort-merge joins, and
# coalesces small partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # Target shuffle partition size after coalescing, and scan split size:
    # both keep a task's working set well inside executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps one key per distinct row or match for the
    # whole history; RocksDB holds that state on local disk instead of the
    # executor heap, and changelog checkpointing uploads only each batch's
    # changes to the checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # History numbering checkpoints small per-player tables; Spark removes
    # those files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "matchform",
    master: str | None = None,
    conf: dict | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster, set ``shuffle_partitions`` to a few times the total
    executor cores (or the shuffled bytes / 128 MB, whichever is larger);
    adaptive execution coalesces partitions that come out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context, then from ``spark.checkpoint.dir``.  When
    neither is set, a local session registers a folder under its warehouse
    directory; a cluster has no folder that is sure to be shared, so there it
    is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_matchform_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the checkpoint root."""
    return f"{checkpoint_root(spark)}/matchform/{job}/{uuid.uuid4().hex}"
