"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from showroom.session import checkpoint_root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, as Parquet in shared storage, and read it back.

    Later steps neither recompute it nor depend on the executors that made it.
    Unlike ``checkpoint()`` it runs the plan a single time and keeps columns
    compressed.  The folder stays until its owner clears the checkpoint folder,
    because the returned frame is lazy."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def drawn(df: DataFrame, most: int, *keys: str, usable: Column | None = None) -> DataFrame:
    """At most ``most`` of the ``usable`` rows (default: all), the first by a hash of
    ``keys``, so that reruns agree.

    Rows far down that order are left out before they are tested or sorted, so however
    large ``df`` is, only few more rows than wanted are moved.  Where too few of those
    near the top are usable, the search goes on further down."""
    place = F.pmod(F.xxhash64(*keys), F.lit(1 << 40))
    reach = 2 * most / max(1, df.count())
    while True:
        near = df if reach >= 1 else df.filter(place < int(reach * (1 << 40)))
        near = near if usable is None else near.filter(usable)
        if reach >= 1 or near.count() >= most:
            return near.orderBy(place).limit(most)
        reach *= 8


def id_marks(ids: DataFrame, most_bits: int = 1 << 28) -> tuple[Callable[[str], Column], Callable[[pa.Array], np.ndarray]]:
    """Which rows may have one of ``ids`` (a single column): false is certain, true
    needs an exact join.  Rows that are ruled out need not be shuffled for it.

    The ids are marked in a bitmap of at most ``most_bits`` (32 MB).  Returns the
    column of a row's place in it, and the test of an Arrow column of places."""
    bits = max(1 << 15, min(most_bits, 1 << (16 * ids.count()).bit_length()))
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits)) + 1
    marked = ids.select(place(F.col(ids.columns[0])).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("marks"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in marked.toLocalIterator():
        bitmap[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(bytes(row.marks), np.uint8)

    def marked_at(places: pa.Array) -> np.ndarray:
        at = places.to_numpy(zero_copy_only=False) - 1
        return (bitmap[at >> 3] >> (at & 7) & 1).astype(bool)

    return place, marked_at


def may_be_among(column: str, ids: DataFrame) -> Column:
    """:func:`id_marks` as a boolean column."""
    place, marked_at = id_marks(ids)

    @arrow_udf("boolean")
    def test(places: pa.Array) -> pa.Array:
        return pa.array(marked_at(places))

    return test(place(F.col(column)))
