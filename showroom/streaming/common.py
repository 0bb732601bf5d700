"""Where streaming jobs keep their checkpoints and how they update keyed tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators.upsert import upsert
from showroom.session import checkpoint_root
from showroom.sources.tables import TableStore


def source_glob(root: str, feed: str) -> str:
    """Files of one feed landing in ``root``: ``<feed>*.parquet`` (new files join the stream)."""
    return f"{root.rstrip('/')}/{feed}*.parquet"


def stream_id(root: str, name: str) -> str:
    """Identity of one stream: the job name and its source folder.

    A checkpoint belongs to exactly one source, so two sources never share
    offsets or state.
    """
    return f"{name}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def checkpoint_path(spark: SparkSession, root: str, name: str, sink: str) -> str:
    """Checkpoint of one stream from ``root`` into ``sink``: a checkpoint only
    makes sense together with the output it has committed to."""
    return f"{checkpoint_root(spark)}/showroom-streams/{stream_id(root + '|' + sink, name)}"


def upsert_batches(store: TableStore, table: str, keys: Sequence[str], buckets: int = 32):
    """A ``foreachBatch`` function that upserts each micro-batch into ``table``.

    The table is kept in ``buckets`` by a hash of the keys, each in a folder of its own,
    and a batch reads and rewrites only the buckets that its keys fall into.  A table with
    many rows wants so many buckets that each is a file or a few.

    Replaying a batch after a failure writes the same rows again, which the upsert
    absorbs, so the table is updated exactly once per batch.
    """
    keys = list(keys)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice; the stream's state is updated by the first reading
        try:
            touched = {r[0] for r in batch.select(bucket).distinct().collect()}  # at most one row for each bucket
            if not touched:
                return
            folders = {int(f.rpartition("=")[2]): f for f in store.folders(table)}
            held = [folders[b] for b in touched & folders.keys()]
            current = store.spark.read.parquet(*held) if held else None
            path = store.new_folder(table)
            merged = upsert(current, batch, keys).withColumn("_bucket", bucket)
            merged.repartition(len(touched), "_bucket").write.partitionBy("_bucket").parquet(path)
        finally:
            batch.unpersist()
        folders |= {b: f"{path}/_bucket={b}" for b in touched}
        store.point(table, [folders[b] for b in sorted(folders)], keep_pointer=True,
                    comment=f"Maintained by a streaming job (last batch {batch_id})")

    return write
