"""Per-customer web activity summary maintained from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.functions.columns import iso_local_timestamp, non_blank
from showroom.sources.schemas import WEB_EVENTS
from showroom.sources.tables import TableStore
from showroom.streaming.common import checkpoint_path, source_glob, stream_id, upsert_batches


def web_behavior_stream(spark: SparkSession, root: str, store: TableStore | None = None,
                        sketch_bits: int = 12, max_files_per_trigger: int = 100,
                        redelivery_window: str | None = None) -> DataFrame:
    """Event counts by type, approximate distinct sessions and vehicles, and the
    first and last event time per opportunity, updated batch by batch.

    Event ids already seen are remembered in the stream's state, so a
    redelivered event counts once even when it arrives in a later batch.
    With ``redelivery_window`` (e.g. "3 days") an id is remembered only that
    long after its arrival, which bounds the state for feeds whose copies
    always arrive within the window.  Distinct values are kept in state one by one
    while they are few, so small counts are exact; from some hundreds on they turn into
    a HyperLogLog sketch of ``2**sketch_bits`` registers (12: within 2% as a rule).
    """
    store = store or TableStore.for_root(spark, root)
    table = f"web_activity_{stream_id(root, 'w').split('-')[-1]}"
    events = (spark.readStream.schema(WEB_EVENTS).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_glob(root, "web_events"))
              .filter(F.col("sf_opportunity_id").isNotNull()))
    if redelivery_window:
        events = (events.withColumn("_arrived", F.current_timestamp())
                  .withWatermark("_arrived", redelivery_window)
                  .dropDuplicatesWithinWatermark(["event_id"]))
    else:
        events = events.dropDuplicates(["event_id"])
    ts = iso_local_timestamp("event_timestamp")

    def count_type(t):
        return F.count_if(F.col("event_type") == t).alias(f"{t}_count")

    def distinct(values):
        return F.hll_sketch_estimate(F.hll_sketch_agg(values, sketch_bits))

    summary = events.groupBy("sf_opportunity_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        distinct("session_id").alias("session_count"),
        count_type("search"), count_type("view"), count_type("click"), count_type("favorite"),
        distinct(F.when(non_blank("vehicle_key"), F.col("vehicle_key"))).alias("unique_vehicles_viewed"),
        F.min(ts).alias("first_event_at"), F.max(ts).alias("last_event_at"))
    query = (summary.writeStream.outputMode("update")
             .foreachBatch(upsert_batches(store, table, ["sf_opportunity_id"]))
             .option("checkpointLocation", checkpoint_path(spark, root, "web_activity", f"{store.location}/{table}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not store.recover(table):
        raise RuntimeError(f"stream over {root} has not produced {table} yet")
    return store.read(table)
