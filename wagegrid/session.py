"""Session helpers: a tuned local/cluster session and the shared folders a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins and coalesces shuffle partitions at run
# time and splits skewed join partitions (one employer holds a large share of all filings).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove checkpoint files of lineage cuts once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "wagegrid",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Shuffle and scan sizing for a cluster run over ``input_bytes`` of raw input.

    Shuffle partitions are sized so one partition carries about ``target_partition_bytes``
    of the largest shuffle (taken as the input size, an upper bound for these jobs, which
    project few columns and aggregate early), rounded up to whole waves of the cluster's
    cores; adaptive execution then coalesces small partitions and splits skewed ones. Scan
    splits stay at 128 MiB so every core reads a bounded slice of the Parquet files.
    """
    partitions = max(total_cores, -(-input_bytes // target_partition_bytes))
    partitions = -(-partitions // total_cores) * total_cores
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds published tables: ``wagegrid.warehouse.dir`` if set, else Spark's
    ``spark.sql.warehouse.dir`` (a shared file system on a cluster)."""
    root = _conf(spark, "wagegrid.warehouse.dir") or _conf(spark, "spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` as the session names it (or the
    folder already active on the SparkContext).

    Only when the session names none (a local run) is one set, below the warehouse folder,
    so ``DataFrame.checkpoint()`` and streaming checkpoints always land on the shared file
    system rather than a machine-local temporary folder.
    """
    named = _conf(spark, "spark.checkpoint.dir")
    active = spark.sparkContext.getCheckpointDir()
    if active is None:
        named = named or warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(named)
    return (named or active).rstrip("/")


def new_run_id() -> str:
    """A sortable, unique run id: start time, then a random suffix."""
    import datetime

    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y_%m_%d_%H_%M_%S")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


__all__ = ["build_session", "cluster_conf", "warehouse_root", "checkpoint_root", "new_run_id",
           "DEFAULT_CONF"]
