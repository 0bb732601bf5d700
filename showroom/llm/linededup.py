"""Lines that many documents share, such as notices and menus, kept in one document only.

Lines are compared by a normalised key.  Keys are hashed, so that only hashes and
places travel; the text itself is moved once, to meet the places of its lost lines.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from showroom.llm.scratch import stage, unused_name

BLANKS = " \t\n\v\f\r"


@arrow_udf(StringType())
def lower_ascii(texts: pa.Array) -> pa.Array:
    """A-Z in lower case; all other characters, also accented ones, stay."""
    return pc.ascii_lower(texts)


@arrow_udf(StringType())
def without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Texts without the lines at the given places; null places: the whole text."""
    out = []
    for text, gone in zip(texts, places):
        text = text.as_py()
        if gone.is_valid:
            gone = set(gone.as_py())
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pa.array(out, texts.type)


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, version, place and key (two hashes) of every line that is long enough.
    ``version`` tells texts apart that share a doc_id."""
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(lower_ascii("text"), "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).filter(F.char_length("line") >= min_chars)
    return lines.select("doc_id", "version", "place", F.xxhash64("line").alias("key1"), F.xxhash64(F.lit(1), "line").alias("key2"))


def deduplicate_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and two new columns, n_lines
    (before) and n_dropped, lengthened by ``_`` where ``docs`` has such columns.

    A line's key is the line without blanks at its ends and with A-Z in lower case.
    Keys of at least ``min_chars`` characters that stand in at least ``min_docs``
    documents stay only in the document with the largest doc_id among them, there as
    often as they stand.  All other lines stay, in order.

    A null text counts as an empty one, which has one empty line.  Rows that share a
    doc_id are one document in the count, and each loses its own lines.  Rows without
    a doc_id are not counted and stay whole."""
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = line_keys(whole, min_chars)
    common = stage(lines.groupBy("key1", "key2").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
                   .filter(F.col("documents") >= min_docs).select("key1", "key2", "keeper"), "common-lines")
    id_, version, places, n = (unused_name(docs, c) for c in ("line_doc", "line_version", "lost_places", "n_lines"))
    lost = lines.join(common, ["key1", "key2"]).filter("doc_id <> keeper") \
        .groupBy(F.col("doc_id").alias(id_), F.col("version").alias(version)).agg(F.collect_set("place").alias(places))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.withColumn("text", text).withColumn(id_, F.col("doc_id").cast("long")).withColumn(version, F.xxhash64("text")) \
        .join(lost, [id_, version], "left")
    kept: list[Column | str] = [without_lines("text", places).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return found.select(*kept, (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias(n),
                        F.when(F.col(places).isNull(), 0).otherwise(F.size(places)).cast("long").alias(unused_name(docs, "n_dropped")))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the digest of what stays, for the whole document table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return deduplicate_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
