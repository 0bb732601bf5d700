"""Merkle manifest of a table: a digest for each row, one root for each group and one
for the whole table, and for each row the proof that it belongs to that root.

Leaves are numbered within their group and cut into aligned blocks of 512.  A block
keeps each of its levels as one string of 64-digit digests: parents are hashes of
fixed-width substrings, and a node's siblings are the two substrings beside it.  The
blocks' tops are the leaves of the next step, and the groups' roots those of a last
tree, so every step has 512 times fewer rows and no task holds more than a block.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm.scratch import stage
from showroom.operators.ranking import numbered

FANOUT = 8
LEVELS = 3  # that a block keeps below its top
DIGEST = 64  # hex digits
BLOCK = FANOUT ** LEVELS


def _hash(value: Column) -> Column:
    """SHA-256 in hex digits; bytes, because substrings of strings are slow to find."""
    return F.sha2(value, 256).cast("binary")


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its number of bytes, a colon and the value, or
    ``-`` where it is null."""
    text = [f.cast("string") for f in fields]
    return _hash(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)))


def _parents(level: Column) -> Column:
    run = FANOUT * DIGEST
    digests = F.transform(F.sequence(F.lit(0), F.ceil(F.octet_length(level) / run) - 1),
                          lambda i: F.sha2(F.substring(level, (i * run + 1).cast("int"), F.lit(run)), 256))
    return F.array_join(digests, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes (tree, pos, count, row): tree, block, count, rows in order, and
    the levels.  ``count`` is the tree's number of nodes; a level of one node is its
    root and gets no parent."""
    blocks = nodes.groupBy("tree", "count", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "row"))).alias("rows"))
    blocks = blocks.withColumn("rows", F.col("rows.row"))
    blocks = blocks.withColumn("level0", F.array_join(F.transform("rows", lambda r: r.node.cast("string")), "").cast("binary"))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("count") > FANOUT ** k, _parents(level)).otherwise(level))
    return blocks


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of each step, the leaves' first, and the root of each tree."""
    steps = []
    while True:
        blocks = stage(_blocks(nodes), "merkle-blocks")
        steps.append(blocks)
        tops = blocks.select("tree", F.ceil(F.col("count") / BLOCK).alias("count"), F.col("block").alias("pos"),
                             F.struct(F.col(f"level{LEVELS}").alias("node")).alias("row"))
        if (blocks.agg(F.max("count")).first()[0] or 0) <= BLOCK:
            return steps, tops.select("tree", F.col("row.node").alias("node"))
        nodes = tops


def _path(place: Column) -> Column:
    """What stands beside a node and beside each of its parents up to the root: (left,
    right) for each level, from the block's levels and the path of its top."""
    own = []
    for k in range(LEVELS):
        run = F.floor(place / FANOUT ** (k + 1)) * (FANOUT * DIGEST)
        at = F.floor(place / FANOUT ** k) * DIGEST
        part = lambda start, size: F.substring(F.col(f"level{k}"), (start + 1).cast("int"), size.cast("int"))
        own.append(F.when(F.col("count") > FANOUT ** k, F.struct(
            part(run, at - run).alias("left"), part(at + DIGEST, run + (FANOUT - 1) * DIGEST - at).alias("right"))))
    return F.concat(F.array_compact(F.array(*own)), F.col("path"))


def _beneath(steps: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The leaves' blocks with the path of their top, from the trees' (tree, path)."""
    paths = paths.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(steps[1:]):
        inner = F.transform("rows", lambda r, i: _path(i))
        paths = blocks.join(paths, ["tree", "block"]).select("tree", "block", F.posexplode(inner).alias("at", "path")).select(
            "tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), "path")
    return steps[0].join(paths, ["tree", "block"])


def manifest(rows: DataFrame, group: str, key: str, leaf: Column, shown: Column | None = None) -> DataFrame:
    """Manifest of ``rows``: one row for each, with ``key``, leaf, subroot (of its
    ``group``), root, proof_sha256 (hash of all siblings, from the leaf to the root),
    folded_root and verified.

    ``leaf`` is the row's digest (:func:`row_digest`).  ``shown`` is the digest of a copy
    that somebody shows, by default the row itself; it is folded with the siblings, and
    the copy is verified if that gives the root.

    Leaves stand in the order of ``key``, nulls first, and equal keys by digest, so that
    repeated rows have equal leaves at places of their own.  Groups stand in bytewise
    order, null first.  An empty table has an empty manifest."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stage(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("node"),
                               (leaf if shown is None else shown).alias("shown")), "merkle-leaves")
    placed = numbered(leaves, ["key", "node", "shown"], within=["tree"])
    counts = leaves.groupBy("tree").count()
    steps, subroots = _grow(placed.join(counts, "tree").select("tree", "pos", "count", F.struct("key", "node", "shown").alias("row")))

    groups = numbered(subroots, ["tree"])
    upper, root = _grow(groups.select(F.lit("").alias("tree"), "pos", F.lit(subroots.count()).cast("long").alias("count"), F.struct(
        "node", F.col("tree").alias("group")).alias("row")))
    nothing = F.array().cast("array<struct<left:binary,right:binary>>")
    tops = _beneath(upper, root.select("tree", nothing.alias("path")))
    tops = tops.select(F.inline(F.transform("rows", lambda r, i: F.struct(
        r.group.alias("tree"), r.node.alias("subroot"), _path(i).alias("path")))))
    whole = F.lit(next((r.node.decode() for r in root.collect()), None)).cast("string")  # a single digest

    found = _beneath(steps, tops.select("tree", "path")).select("tree", F.inline(F.transform("rows", lambda r, i: F.struct(
        r.key.alias("key"), r.node.alias("leaf"), r.shown.alias("shown"), _path(i).alias("path")))))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s.left, s.right).cast("string")), "")
    folded = F.aggregate("path", F.col("shown"), lambda below, s: _hash(F.concat(s.left, below, s.right)))
    found = found.select("tree", "key", "leaf", F.sha2(siblings, 256).alias("proof_sha256"), folded.cast("string").alias("folded_root"))
    return found.join(tops.select("tree", "subroot"), "tree").select(
        F.col("key").alias(key), F.col("leaf").cast("string").alias("leaf"), F.col("subroot").cast("string").alias("subroot"),
        whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, sf_dir: str, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Manifest of the whole document table by language.  As a drill, a third of the
    documents is shown in lower case; those that had capital letters must fail."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaf = row_digest(*(F.col(f) for f in fields))
    changed = row_digest(*(lower_ascii(F.col(f)) if f == "text" else F.col(f) for f in fields))
    drilled = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest(docs, "lang", "doc_id", leaf, F.when(drilled, changed).otherwise(leaf))
