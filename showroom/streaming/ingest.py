"""Incremental bronze ingest of web-event files, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showroom.sources.schemas import WEB_EVENTS
from showroom.sources.tables import TableStore
from showroom.streaming.common import checkpoint_path, source_glob, stream_id


def bronze_incremental_ingest(spark: SparkSession, root: str, store: TableStore | None = None,
                              max_files_per_trigger: int = 100) -> DataFrame:
    """Append web-event files that arrived since the last run to the bronze table.

    The file source remembers which files it has read in the checkpoint and
    the Parquet sink commits each batch's files in its own log, so a run that
    stops at any point and restarts with the same checkpoint neither skips nor
    repeats a file.  Rows are appended unchanged (repeats stay) with the time of
    the append as ``_ingested_at``.  Returns the bronze table without that column.

    The full bronze load writes ``bz_web_events`` too.  Both hold every delivered row,
    and the table shows the one that ran last.
    """
    store = store or TableStore.for_root(spark, root)
    sink = f"{store.location}/bz_web_events/appended-{stream_id(root, 'bronze')}"
    events = (spark.readStream.schema(WEB_EVENTS).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_glob(root, "web_events"))
              .withColumn("_ingested_at", F.current_timestamp()))
    query = (events.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_path(spark, root, "bronze_web_events", sink))
             .option("path", sink).trigger(availableNow=True).start())
    query.awaitTermination()
    # Reading the sink folder goes through its commit log: only committed files count.
    stored = T.StructType(WEB_EVENTS.fields + [T.StructField("_ingested_at", T.TimestampType())])
    appended = spark.read.schema(stored).parquet(sink)
    if not appended.isEmpty():
        store.point("bz_web_events", [sink], comment="Website tracking events as delivered",
                    column_comments={"_ingested_at": "time of the append"})
    return appended.drop("_ingested_at")
