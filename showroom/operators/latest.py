"""Picking one row per key by an ordering, without sorting whole key groups.

``max`` over a struct of the ordering columns is an aggregate, so Spark
merges partial results map-side: a key holding a large share of the rows does
not land whole in one task the way a ``row_number`` window partition would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (null components lowest).

    Ties on ``order`` go to the greatest row over all remaining columns, so
    the pick is deterministic.  Columns keep their names and order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranking = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                       *[F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)])
    picked = df.groupBy(*keys).agg(F.max(ranking).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[f"_r{i}"].alias(c) for i, c in enumerate(rest)]).select(*df.columns)
