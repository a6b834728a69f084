"""Session settings and the shared scratch folder.

Intermediate tables (staged merges, iteration checkpoints, job outputs written
by the entry-point jobs) live under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local session
without that setting gets a private folder, so tests and laptops work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns joins into broadcasts
# when runtime sizes are small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Writes laid out by day put small tables on all cores, too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Tables are laid out by day: a few thousand partition folders are listed
    # faster by the driver than by a distributed job with one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stockroom", master: str | None = None,
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides any of them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use.

    A cluster must name it in ``spark.checkpoint.dir``. A local session without
    one gets a fresh private folder. A remote client's own folders are out of the
    executors' reach, so its cluster must name one too.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A session without a local SparkContext (a remote client): use the
        # cluster's setting.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockroom-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
