"""Prepare a document table for language-model training.

``run`` takes the documents through all stages: repetitive documents go, one of
each group of near-duplicates stays, personal data is masked, sources are mixed to
their target weights, and the result is packed into sequences.  Each stage's result
is written to shared storage and read back by the next, so that a lost executor
never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showroom.llm.mixing import mixed_documents
from showroom.llm.neardup import one_of_each_group
from showroom.llm.packing import pack_documents
from showroom.llm.personal import mask_personal_data
from showroom.llm.repetition import keep_unrepetitive
from showroom.llm.scratch import stage


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the length and repetition rules."""
    return keep_unrepetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row for each piece of a document in them."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("personal_data", personal_data),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages.

    Null, empty and short texts go in the first stage, and of repeated rows one stays
    after the second.  An empty table gives no sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
