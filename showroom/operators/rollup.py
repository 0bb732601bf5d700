"""Schema-driven collapses of result sets.

Which columns are summed or averaged is decided from the schema or from one
statistics pass, then a single generated aggregation does the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def dedupe_sum(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every non-numeric (label) column, summing the numeric ones."""
    nums = numeric_columns(df)
    labels = [c for c in df.columns if c not in nums]
    if not nums:
        return df.distinct()
    return df.groupBy(*labels).agg(*[F.sum(c).alias(c) for c in nums]).select(*df.columns)


RATE_WORDS = {"average", "percent", "percentage", "rate", "ratio", "share"}
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def rate_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Columns to average rather than sum.

    Whole-number columns count something and are summed, however small or large
    their values; fractional ones are rates.  A text column is a rate when its name
    says so or one of its numbers has a fraction."""
    kinds = {c: df.schema[c].dataType for c in candidates}
    texts = [c for c, kind in kinds.items() if not isinstance(kind, NUMERIC)]
    number = lambda c: F.expr(f"try_cast(`{c}` AS double)")
    found = df.agg(*[F.bool_or(number(c) != F.floor(number(c))) for c in texts]).first() if texts else ()
    fractional = {c for c, has in zip(texts, found) if has or not RATE_WORDS.isdisjoint(c.lower().split("_"))}
    return [c for c, kind in kinds.items() if c in fractional or isinstance(kind, NUMERIC) and not isinstance(kind, WHOLE)]


def rate_aware_rollup(df: DataFrame, label: str, value_columns: Sequence[str]) -> DataFrame:
    """Per ``label``: count-like columns summed, rate-like columns averaged, both
    to one decimal; cells that are not numbers are skipped."""
    rates = set(rate_columns(df, value_columns))
    aggs = []
    for c in value_columns:
        v = F.expr(f"try_cast(`{c}` AS double)")
        aggs.append(F.round(F.avg(v) if c in rates else F.sum(v), 1).alias(c))
    return df.groupBy(label).agg(*aggs)
