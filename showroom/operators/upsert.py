"""Upserts and slice replacement as set operations on DataFrames.

On table formats without MERGE these compute the next table contents; the
table store then publishes them as one atomic version switch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.sources.tables import CheckFailed


class DuplicateSourceKeys(CheckFailed):
    """The upsert source holds a key more than once (it would match a target row twice)."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str], what: str = "upsert source") -> None:
    """Fail when two source rows share a key; null keys never match, so they are ignored."""
    keys = list(keys)
    dup = (source.filter(F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1
                         else F.col(keys[0]).isNotNull())
           .groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateSourceKeys(f"{what}: key {tuple(dup[0][k] for k in keys)} appears "
                                  f"{dup[0]['count']} times")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` replace target rows with the same key; other target rows stay.

    Equivalent to MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED INSERT *,
    as one anti join and a union, so applying the same source twice gives the
    same result.  Source rows with a null key never match and are inserted.
    """
    keys = list(keys)
    if target is None:
        return source
    matched_keys = source.select(*keys).filter(
        F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1
        else F.col(keys[0]).isNotNull())
    kept = target.join(matched_keys, keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def replace_slices(target: DataFrame | None, source: DataFrame, slice_keys: Sequence[str],
                   slices: DataFrame | None = None) -> DataFrame:
    """Replace whole slices: every target row of a slice in ``slices`` is removed
    and the source rows are inserted.

    ``slices`` lists the slice keys being replaced (default: those present in
    ``source``), so a slice can be emptied by a source without rows for it.
    """
    slice_keys = list(slice_keys)
    if slices is None:
        slices = source.select(*slice_keys)
    if target is None:
        return source
    kept = target.join(slices.select(*slice_keys).distinct(), slice_keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))
