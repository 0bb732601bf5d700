"""Request metrics per time bucket maintained from the trace stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.sources.schemas import TRACES
from showroom.sources.tables import TableStore
from showroom.streaming.common import checkpoint_path, source_glob, stream_id, upsert_batches


SKETCH_SIZE = 800  # rank error below 0.5%
RANKS = 1000  # values read from a sketch; so many single ones can be told apart


def percentile(share: float) -> Column:
    """Percentile from ``sketch`` over ``timed`` values, between the two nearest ones."""
    ranks = F.array(*(F.lit(k / RANKS) for k in range(RANKS + 1)))
    place = share * (F.col("timed") - 1)

    def between(values: Column) -> Column:
        value = lambda at: F.get(values, F.round((at + 0.5) * RANKS / F.col("timed")).cast("int"))
        return value(F.floor(place)) + (place - F.floor(place)) * (value(F.ceil(place)) - value(F.floor(place)))

    return F.when(F.col("timed") > 0, F.transform(F.array(F.kll_sketch_get_quantile_bigint("sketch", ranks)), between)[0])


def request_metrics_stream(spark: SparkSession, root: str, width: str = "1 minute",
                           lateness: str = "10 minutes", store: TableStore | None = None,
                           max_files_per_trigger: int = 100) -> DataFrame:
    """Per-bucket request metrics from traces as they arrive.

    The watermark trails the latest event time by ``lateness``; traces older
    than it are dropped and buckets behind it are final.  Every micro-batch
    upserts the buckets it changed into the metrics table, so the table holds
    finished buckets and the current values of open ones.

    Latencies are kept in state as a quantile sketch of fixed size: percentiles are exact
    in buckets of up to some hundred traces, and then off by well under 1% in rank.
    """
    store = store or TableStore.for_root(spark, root)
    table = f"live_metrics_{stream_id(root, 'm').split('-')[-1]}"
    traces = (spark.readStream.schema(TRACES).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_glob(root, "traces")))
    timed = traces.select(F.timestamp_millis("timestamp_ms").alias("event_time"), "execution_time_ms", "status",
                          F.col("response.usage.total_tokens").alias("tokens"))
    metrics = (timed.withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", width).alias("w"))
               .agg(F.count(F.lit(1)).alias("requests"), F.avg("execution_time_ms").alias("avg_latency_ms"),
                    F.kll_sketch_agg_bigint("execution_time_ms", SKETCH_SIZE).alias("sketch"), F.count("execution_time_ms").alias("timed"),
                    F.count_if(F.col("status") == "ERROR").alias("error_count"),
                    F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("token_throughput"))
               .select(F.col("w.start").alias("bucket_start"), "requests",
                       F.col("avg_latency_ms").cast("double"), percentile(0.5).alias("p50_latency_ms"),
                       percentile(0.95).alias("p95_latency_ms"), percentile(0.99).alias("p99_latency_ms"),
                       "error_count", "token_throughput"))
    query = (metrics.writeStream.outputMode("update")
             .foreachBatch(upsert_batches(store, table, ["bucket_start"]))
             .option("checkpointLocation", checkpoint_path(spark, root, "live_metrics", f"{store.location}/{table}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not store.recover(table):
        raise RuntimeError(f"stream over {root} has not produced {table} yet")
    return store.read(table)
