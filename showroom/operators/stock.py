"""Top-k stock units at or under a price limit, for many limits at once.

Units are ordered by price descending, then vehicle_id ascending.  The units
priced at or under a limit are then a contiguous run of that order, starting
right after the units priced above the limit, so "the first k units that fit"
is a position range.  Each distinct limit finds its start position with an
as-of lookup over the distinct price levels and picks its units with an
equi-join on position: no limit x unit pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showroom.operators.asof import asof_lookup
from showroom.operators.ranking import numbered
from showroom.session import materialize

# Width of the price bands the as-of lookup sorts within (yen).
PRICE_BAND = 1_000_000


def rank_stock(inventory: DataFrame, price: str = "price") -> DataFrame:
    """Add ``pos`` (1.. by price desc, vehicle_id asc) and ``cheap_pos`` (1.. by price
    asc, vehicle_id asc) to the units; ``price`` must not be null.

    Units are numbered in ranges of the order, so neither all units nor those of a
    common price meet in one task.  Both orders run alike within a price, so the second
    position follows from the first and the numbers of dearer and cheaper units.  The
    lookups read the ranked stock several times, so it is checkpointed once.
    """
    ranked = numbered(inventory, [F.col(price).desc(), "vehicle_id"])
    levels = ranked.groupBy(price).agg(F.min("pos").alias("_above"), F.count(F.lit(1)).alias("_n"))
    cheaper = F.sum("_n").over(Window.orderBy(price).rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.select(price, "_above", F.coalesce(cheaper, F.lit(0)).alias("_below"))
    return materialize(ranked.join(levels, price).withColumn("cheap_pos", F.col("pos") - F.col("_above") + F.col("_below") + 1).withColumn(
        "pos", F.col("pos") + 1).select(*inventory.columns, F.col("pos").cast("long"), F.col("cheap_pos").cast("long")))


def first_fits(limits: DataFrame, limit: str, ranked: DataFrame, k: int,
               price: str = "price") -> DataFrame:
    """For each distinct ``limit`` value: ``(limit, rank, pos)`` of the first ``k`` units
    (in ranked order) priced at or under it; limits that nothing fits get no rows.

    Positions past the last unit are produced here and dropped by the caller's
    inner join on ``pos``.
    """
    starts = ranked.groupBy(price).agg(F.min("pos").alias("start"))
    found = asof_lookup(limits, limit, starts, price, PRICE_BAND).filter(F.col("start").isNotNull())
    picked = found.select(limit, F.posexplode(F.sequence(F.col("start"), F.col("start") + (k - 1))))
    return picked.select(limit, (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("col").alias("pos"))
