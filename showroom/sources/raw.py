"""Reading the raw feeds: one Parquet dataset per feed under a root folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from showroom.sources.schemas import LOGS, RAW


class SchemaMismatch(ValueError):
    """A feed's files do not carry the declared schema."""


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw feed with its declared schema (no inference pass over the data)."""
    return spark.read.schema({**RAW, **LOGS}[name]).parquet(raw_path(root, name))


def _shape(dtype: T.DataType):
    """Type without nullability, for comparing a file schema with a declared one."""
    if isinstance(dtype, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return ("array", _shape(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return ("map", _shape(dtype.keyType), _shape(dtype.valueType))
    return dtype.simpleString()


def check_raw_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when any file of a feed does not have exactly its declared columns.

    Only Parquet footers are read.  Merging the files' schemas finds changed types and
    additional columns; a file that lacks a column is found by itself."""
    declared = _shape(RAW[name])
    files = spark.read.parquet(raw_path(root, name))
    try:
        found = spark.read.option("mergeSchema", True).parquet(raw_path(root, name)).schema
    except PySparkException as error:
        raise SchemaMismatch(f"{name}: the files' schemas contradict each other: {error}") from error
    wrong = found if _shape(found) != declared else None
    parts = files.inputFiles()
    if wrong is None and len(parts) > 1:
        with ThreadPoolExecutor(16) as pool:
            wrong = next((s for s in pool.map(lambda f: spark.read.parquet(f).schema, parts) if _shape(s) != declared), None)
    if wrong is not None:
        raise SchemaMismatch(f"{name}: file schema {wrong.simpleString()} differs from the declared {RAW[name].simpleString()}")


class Feeds:
    """Lazy access to the raw feeds of one root folder: ``feeds.sales_results``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW and name not in LOGS:
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)
