"""Spark session settings the jobs expect, and where shared scratch data goes."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry: UTC so that
# zone-less ISO text and day boundaries mean the same thing on every machine,
# adaptive execution so joins, skewed partitions and shuffle sizes are
# re-planned at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Sizing for a large cluster reading tens of terabytes: many initial shuffle
# partitions that adaptive execution coalesces towards the advisory size (and
# splits when skewed), input splits sized so a task's share fits in executor
# memory with room to spare for sort and aggregation buffers, and a broadcast
# threshold that keeps broadcasts to genuinely small sides (masters, per-budget
# lookups) whose size Spark measures at run time.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "showroom", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied, plus
    :data:`CLUSTER_CONF` when ``cluster`` is set; ``conf`` overrides both."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage cuts live there, because a folder local
    to one machine would be lost together with that machine's executor.  When
    the session names none, a ``_checkpoints`` folder under the warehouse
    directory (shared by every executor) is used and registered.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a frame
    reading it, so plans that use it several times neither recompute it nor
    carry its lineage (a lost executor re-reads the checkpoint instead)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
