"""Key, reference and domain checks that report violating rows.

Every check returns a DataFrame ``(table, rule, row_key, value)`` so checks
can be unioned into one report; :func:`require_none` turns a report into a
gate that stops a publication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.sources.tables import CheckFailed

REPORT_COLUMNS = ("table", "rule", "row_key", "value")


def _report(df: DataFrame, table: str, rule: str, row_key: Column, value: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                     row_key.cast("string").alias("row_key"), value.cast("string").alias("value"))


def _key_text(keys: Sequence[str]) -> Column:
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def primary_key_violations(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Rows with a null key (``pk_null``) and every distinct row of a key held by
    more than one distinct row (``pk_duplicate``).  Identical repeated rows count once.
    """
    keys = list(keys)
    rows = df.distinct()
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    nulls = _report(rows.filter(any_null), table, "pk_null", F.lit(None), F.lit(None))
    keyed = rows.filter(~any_null)
    repeated = keyed.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    dups = keyed.join(repeated, keys, "left_semi")
    return nulls.unionByName(_report(dups, table, "pk_duplicate", _key_text(keys), _key_text(keys)))


def unique_violations(df: DataFrame, column: str, table: str) -> DataFrame:
    """Distinct rows whose ``column`` value is held by more than one distinct row."""
    rows = df.distinct().filter(F.col(column).isNotNull())
    repeated = rows.groupBy(column).count().filter(F.col("count") > 1).select(column)
    dups = rows.join(repeated, column, "left_semi")
    return _report(dups, table, f"unique_{column}", F.col(column), F.col(column))


def reference_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                         table: str, row_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` names no parent row (``fk_missing``)."""
    parents = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    # Repeats are removed among the few violators, not in the whole child table.
    missing = child.filter(F.col(column).isNotNull()).join(parents.distinct(), column, "left_anti").distinct()
    return _report(missing, table, "fk_missing", F.col(row_key), F.col(column))


def range_violations(df: DataFrame, columns: Sequence[str], low, high, table: str, rule: str,
                     row_key: str) -> DataFrame:
    """Rows where any of ``columns`` is not null and outside ``[low, high]``.

    One row per input row; ``value`` is the first offending value in column order.
    """
    outside = [F.when(F.col(c).isNotNull() & ~F.col(c).between(low, high), F.col(c).cast("string"))
               for c in columns]
    value = F.coalesce(*outside)
    bad = df.distinct().withColumn("_value", value).filter(F.col("_value").isNotNull())
    return _report(bad, table, rule, F.col(row_key), F.col("_value"))


def require_none(report: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` when the report has any row (reads at most one)."""
    first = report.limit(1).collect()
    if first:
        row = first[0]
        raise CheckFailed(f"{what}: {row['rule']} on {row['table']} (row {row['row_key']!r})")


def key_gate_violations(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Keys of a published table that are null or held by more than one row.

    Unlike :func:`primary_key_violations` (for raw feeds, where identical
    copies count once), any repeated key is a violation in a published table,
    so one grouping on the key columns suffices.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).count()
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    bad = counted.filter(any_null | (F.col("count") > 1))
    return _report(bad, table, "pk", _key_text(keys), F.col("count"))


def primary_key_check(keys: Sequence[str], table: str):
    """A publication check: the written data must have a non-null unique key."""
    def check(df: DataFrame) -> None:
        require_none(key_gate_violations(df, keys, table), f"primary key of {table}")
    return check


def not_null_check(column: str, table: str):
    """A publication check for keys that are unique by construction."""
    def check(df: DataFrame) -> None:
        require_none(_report(df.filter(F.col(column).isNull()), table, "pk", F.lit(None), F.lit(None)),
                     f"primary key of {table}")
    return check


def unique_check(column: str, table: str):
    def check(df: DataFrame) -> None:
        require_none(unique_violations(df, column, table), f"unique {column} of {table}")
    return check
