"""Small raw-feed folders built by tests: given rows for some feeds, empty
tables with the declared schema for the rest (written with Arrow, no Spark job)."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from showroom.sources.schemas import RAW


def _fix(value, dtype):
    if isinstance(dtype, pa.MapType) and isinstance(value, dict):
        return list(value.items())
    if isinstance(dtype, pa.StructType) and isinstance(value, dict):
        return {f.name: _fix(value.get(f.name), f.type) for f in dtype}
    if isinstance(dtype, pa.ListType) and isinstance(value, list):
        return [_fix(v, dtype.value_type) for v in value]
    return value


def make_root(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in RAW.items():
        arrow = to_arrow_schema(schema)
        rows = tables.get(name, [])
        cols = {f.name: [_fix(r.get(f.name), f.type) for r in rows] for f in arrow}
        pq.write_table(pa.table(cols, schema=arrow), f"{root}/{name}.parquet")
    return root


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
