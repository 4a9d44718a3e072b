"""Session helpers: the settings every job relies on, and where the lake lives."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  All are runtime SQL settings, so they can be
# applied to a session that somebody else created.
JOB_SETTINGS = {
    # Every timestamp rule (UTC dates, hours, months) is stated in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tasks that write a few partitions keep a file open for each instead of
    # sorting all their rows first, which would spill wide rows to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

# Starting points for a large cluster (hundreds of executors, tens of TB per run).
# Shuffles start wide and adaptive execution merges them to about the advisory
# size, so a shuffle of a few hundred TB still lands near 256 MB per task and a
# small one collapses to a handful of tasks.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32768",
    "spark.sql.shuffle.partitions": "4096",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LAKE_ROOT_SETTING = "metrolake.lake.root"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "metrolake", master: str | None = None,
                  shuffle_partitions: int | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    ``cluster=True`` also applies :data:`CLUSTER_SETTINGS`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    settings = {**(CLUSTER_SETTINGS if cluster else {}), **JOB_SETTINGS}
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for durable intermediate state.

    Uses ``spark.checkpoint.dir`` as the cluster names it.  The folder must be
    on storage every executor can reach; there is no local fallback.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the lake needs a shared folder "
            f"(or set {LAKE_ROOT_SETTING} to the lake root)")
    return folder.rstrip("/")
