"""Positions of rows in an order over a whole table.

``row_number`` over a window without partition keys sends every row to one task.
Here the rows are dealt into ranges of the order, each range is numbered by itself,
and the number of rows in the ranges before is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showroom.session import materialize


def numbered(df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), name: str = "pos") -> DataFrame:
    """``df`` with the position of each row, from 0, in ``order`` among the rows that
    share the ``within`` columns.  ``order`` must be total for reruns to agree; rows
    that are equal in it stay in one task, so it should be nearly unique."""
    part = f"{name}_part"
    dealt = materialize(df.repartitionByRange(*within, *order).withColumn(part, F.spark_partition_id()))
    # One row for each range, and for each group in it.
    earlier = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*within, part).agg(F.count("*").alias(name)).select(
        *(F.col(c).alias(f"{name}_{c}") for c in (*within, part)), F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_start"))
    inside = Window.partitionBy(*within, part).orderBy(*order)
    same = [F.col(c).eqNullSafe(F.col(f"{name}_{c}")) for c in (*within, part)]
    return dealt.withColumn(name, F.row_number().over(inside) - 1).join(starts, same).select(
        *df.columns, (F.col(name) + F.col(f"{name}_start")).alias(name))
