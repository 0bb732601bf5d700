"""As-of lookup: for each key, the entry with the largest key at or below it.

Spark has no range join, and a theta join ``right.key <= left.key`` emits all
pairs.  Here both sides are tagged, cut into fixed-width key bands, and sorted
within each band; a running ``last(..., ignorenulls)`` carries the latest
right entry forward.  Left keys whose band has no earlier right entry take the
last right entry of the nearest lower band, found with a window over the band
index, whose size depends on the key range and not on the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(keys: DataFrame, key: str, entries: DataFrame, entry_key: str,
                band_width: int) -> DataFrame:
    """Attach to each distinct ``key`` value the entry whose ``entry_key`` is the
    largest one ``<= key`` (null when none).

    ``entries`` must hold distinct ``entry_key`` values; all its other columns
    come back as the payload.  Returns ``key`` plus those columns.
    """
    payload_cols = [c for c in entries.columns if c != entry_key]
    payload = F.struct(*payload_cols)
    right = entries.select(F.col(entry_key).cast("long").alias("_k"), payload.alias("_p"))
    ptype = right.schema["_p"].dataType
    left = keys.select(F.col(key).cast("long").alias("_k")).filter(F.col("_k").isNotNull()).distinct()

    tagged = (right.withColumn("_side", F.lit(0))
              .unionByName(left.withColumn("_side", F.lit(1)).withColumn("_p", F.lit(None).cast(ptype)))
              .withColumn("_band", F.floor(F.col("_k") / F.lit(band_width))))
    # Within a band, entries sort before keys of equal value (at-or-below is inclusive).
    running = Window.partitionBy("_band").orderBy("_k", "_side").rowsBetween(Window.unboundedPreceding, 0)
    in_band = (tagged.withColumn("_hit", F.last("_p", ignorenulls=True).over(running))
               .filter(F.col("_side") == 1).select("_k", "_band", "_hit"))

    band_last = (right.withColumn("_band", F.floor(F.col("_k") / F.lit(band_width)))
                 .groupBy("_band").agg(F.max_by("_p", "_k").alias("_last")))
    bands = (left.select(F.floor(F.col("_k") / F.lit(band_width)).alias("_band"))
             .unionByName(band_last.select("_band")).distinct()
             .join(band_last, "_band", "left"))
    lower = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    carry = bands.select("_band", F.last("_last", ignorenulls=True).over(lower).alias("_carry"))

    found = (in_band.join(carry, "_band", "left")
             .select(F.col("_k").alias(key), F.coalesce("_hit", "_carry").alias("_p")))
    return found.select(key, *[F.col("_p")[c].alias(c) for c in payload_cols])
