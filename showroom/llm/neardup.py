"""Near-duplicate documents by b-bit MinHash.

The minima of many hash functions over a document's word shingles are kept twice:
hashed in bands, which bring similar documents into common buckets, and as their
low bits, packed into a short signature.  Counting equal fields of two signatures
and correcting for chance matches estimates their similarity, and only pairs with
a promising estimate are confirmed on their full shingle sets.

Buckets can hold thousands of near copies, so their pairs are not listed.  First
each member is compared with its bucket's smallest one.  Most members are then
known to belong together.  What is left are documents that look like some of
another component; each of these visits that component's members, and a task that
compares them returns a link only where it finds one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from showroom.llm.components import connected_components
from showroom.llm.scratch import id_marks, may_be_among, stage, unused_name
from showroom.llm.words import Words, mix, slices, split_words, text_order

# At a similarity of 0.8 a pair shares a band of five rows with probability 0.33;
# that all 48 bands miss it has a probability of 5e-9.
BANDS, ROWS = 48, 5
BITS = 4
# The estimate of a pair at 0.8 has a standard deviation of 0.027; this is four.
ESTIMATE_SLACK = 0.11
GROUP = 512  # documents that are compared with as many others in one go

_FIELDS = 64 // BITS
_random = np.random.default_rng(20240229)
_FACTORS = (_random.integers(0, 2**31, BANDS * ROWS) * 2 + 1).astype(np.uint32)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS).astype(np.uint32)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each text, and their bounds.
    A text with fewer words than ``size`` has its whole sequence as one shingle."""
    text = words.text_of()
    last, first = words.first[1:][text], words.first[:-1][text]
    at = np.arange(len(text))
    at = at[(at + size <= last) | (at == first)]
    value, last, text = words.hashes[at], last[at], text[at]
    for step in range(1, size):
        inside = at + step < last
        value[inside] = mix(value[inside] * np.uint64(3) + words.hashes[(at + step)[inside]])
    order = text_order(text, value)
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(len(words.first)))


def minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Least value of each hash function over each non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_FACTORS)), np.uint32)
    if len(starts):
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            out[:, k] = np.minimum.reduceat(x * factor + shift, starts)
    return out


def pack_signature(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, side by side in 64-bit words."""
    fields = (least & ((1 << BITS) - 1)).astype(np.uint64).reshape(len(least), -1, _FIELDS)
    return np.bitwise_or.reduce(fields << (np.arange(_FIELDS, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def band_keys(least: np.ndarray) -> np.ndarray:
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS))
    rows = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
    for r in range(ROWS):
        key = mix(key * np.uint64(3) + rows[:, :, r] + np.uint64(1))
    return key


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of signatures (last axis: words) from the share of equal fields,
    without the 1 in 2**BITS that agree by chance."""
    differ = a ^ b
    for shift in (1, 2):  # gather each field's bits in its lowest one
        differ = differ | (differ >> np.uint64(shift))
    lowest = np.uint64(sum(1 << (BITS * i) for i in range(_FIELDS)))
    unequal = np.bitwise_count(differ & lowest).sum(axis=-1, dtype=np.int64)
    chance = 1 / (1 << BITS)
    return (1 - unequal / (BANDS * ROWS) - chance) / (1 - chance)


def _lists(values: np.ndarray) -> pa.ListArray:
    width = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()),
                                    pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, bands and signature;
    the last four are null for documents without words."""
    names = ["doc_id", "n_shingles", "key1", "key2", "bands", "signature"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column("text")):
                shingles, bounds = shingle_sets(split_words(piece, lower=True), shingle_words)
                size = np.diff(bounds)
                full = size > 0
                least = minima(shingles, bounds)
                keys = [np.add.reduceat(mix(shingles ^ np.uint64(salt)), bounds[:-1][full]).view(np.int64)
                        if full.any() else np.zeros(0, np.int64) for salt in (0x51ED, 0xA3B1)]
                place = pa.array(np.cumsum(full) - 1, mask=~full)
                columns = [pa.array(keys[0]), pa.array(keys[1]), _lists(band_keys(least)), _lists(pack_signature(least))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(piece)), pa.array(size),
                                                  *(c.take(place) for c in columns)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(sketch, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, signature array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Whole shingle sets of the given documents."""
    place, marked_at = id_marks(nodes)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marked_at(batch.column("place"))))
            for start, piece in slices(batch.column("text")):
                shingles, bounds = shingle_sets(split_words(piece, lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("node").slice(start, len(piece)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))],
                    names=["node", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    return rows.withColumn("place", place("node")).mapInArrow(sets, "node long, shingles array<long>").join(
        nodes, "node", "left_semi")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are at least ``percent`` similar."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b").select(
        "a", "b", (F.size("sa") + F.size("sb")).alias("sizes"), F.size(F.array_intersect("sa", "sb")).alias("common"))
    return both.filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b").distinct()


def _in_groups(rows: DataFrame, keys: list[str], compare: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each key.  Rows arrive sorted, so a task
    holds one group and one batch at a time, however many small groups there are."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
            labels = np.stack([table[c].to_numpy().astype(np.int64) for c in keys])
            start = 0
            for edge in (np.flatnonzero((labels[:, 1:] != labels[:, :-1]).any(axis=0)) + 1).tolist():
                if edge - start > 1 and (out := compare(table.slice(start, edge - start))):
                    yield out
                start = edge
            held = table.slice(start)
        if held is not None and (out := compare(held)):
            yield out

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(runs, schema)


def _blocks(count: str) -> Column:
    return F.ceil(F.col(count) / GROUP).cast("int")


def _own_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def _every_block(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _visits(rows: DataFrame, least_estimate: float) -> DataFrame:
    """node and component: documents that share a bucket with a promising one of
    another component, from rows (key, node, component, signature, members).

    The component with fewer documents in the bucket visits the other one.  A large
    bucket is dealt into blocks, and each pair of blocks is compared by itself."""
    rows = rows.withColumn("own", _own_block(_blocks("members"))).withColumn("other", _every_block(_blocks("members"))) \
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component", "signature")
    schema = pa.schema([("node", pa.int64()), ("component", pa.int64())])

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        label, of, size = np.unique(group["component"].to_numpy(), return_inverse=True, return_counts=True)
        if len(label) == 1:
            return None
        place = np.argsort(np.argsort(size, kind="stable"))[of]
        node = group["node"].to_numpy()
        signature = _rows(group["signature"]).view(np.uint64)
        found = []
        for x in np.flatnonzero(place < len(label) - 1):
            near = np.flatnonzero(place > place[x])
            near = near[estimated_similarity(signature[near], signature[x]) >= least_estimate]
            found += [(node[x], c) for c in np.unique(label[of[near]])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema) if found else None

    return _in_groups(rows, ["key", "i", "j"], compare, "node long, component long").distinct()


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _links_of_visits(visits: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between visitors (node, component) and members (node, component) of the
    component they visit, on full sets: one link for each visitor and block of
    members is enough."""
    sizes = members.groupBy("component").agg(F.count("*").alias("m")).join(
        visits.groupBy("component").agg(F.count("*").alias("v")), "component")
    home = members.join(sizes, "component").select("component", "node", F.lit(False).alias("visits"), _own_block(_blocks("m")).alias("i"),
                                                   _every_block(_blocks("v")).alias("j"))
    guests = visits.join(sizes, "component").select("component", "node", F.lit(True), _every_block(_blocks("m")).alias("i"),
                                                    _own_block(_blocks("v")).alias("j"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        visitor = group["visits"].to_numpy()
        if visitor.all() or not visitor.any():
            return None
        node, shingles = group["node"].to_numpy(), group["shingles"].combine_chunks()
        values, bounds = shingles.flatten().to_numpy(), np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])
        at_home = np.flatnonzero(~visitor)
        owner = np.repeat(np.arange(len(node)), np.diff(bounds))
        theirs, owner = values[~visitor[owner]], owner[~visitor[owner]]
        size = np.diff(bounds)
        found = []
        for x in np.flatnonzero(visitor):
            own = np.sort(values[bounds[x]:bounds[x + 1]])
            equal = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.bincount(owner[equal], minlength=len(node))[at_home]
            similar = at_home[100 * common >= percent * (size[x] + size[at_home] - common)]
            if len(similar):
                found.append((node[x], node[similar[0]]))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema) if found else None

    return _in_groups(home.union(guests).join(sets, "node"), ["component", "i", "j"], compare, "a long, b long")


def duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id and kept.

    Documents whose shingle sets are at least ``percent`` similar are linked;
    ``component_id`` is the smallest doc_id reachable over links, and the document
    with that id is kept.  Documents without words, or with null text, are linked
    with nothing.  Rows that share a doc_id are one document, linked by any of its
    texts.  Rows without a doc_id have no component and are kept."""
    sketched = stage(sketches(docs, shingle_words), "sketches")
    worded = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one node, named by the smallest document that has it.
    nodes = worded.groupBy("key1", "key2").agg(F.min("doc_id").alias("node"), F.min_by(
        F.struct("bands", "signature"), "doc_id").alias("sketch"))
    nodes = stage(nodes.select("key1", "key2", "node", "sketch.*"), "nodes")
    signatures = nodes.select("node", "signature")

    banded = nodes.select("node", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("members")).filter("members > 1")
    shared = stage(banded.join(buckets, "key"), "buckets")

    least_estimate = percent / 100 - ESTIMATE_SLACK

    @arrow_udf("boolean")
    def promising(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (v.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(v), -1) for v in (a, b))
        return pa.array(estimated_similarity(x, y) >= least_estimate)

    first = shared.filter("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    first = first.join(signatures.toDF("a", "x"), "a").join(signatures.toDF("b", "y"), "b").filter(
        promising("x", "y")).select("a", "b")
    sets = stage(_full_sets(docs, stage(shared.select("node").distinct(), "nodes"), shingle_words), "shingle-sets")
    links = stage(_confirm(first, sets, percent), "links")

    known = connected_components(links)
    members = stage(shared.select("node").distinct().join(known, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")), "members")
    labelled = shared.join(members, "node")
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low <> high").select("key")
    visits = stage(_visits(labelled.join(mixed, "key").join(signatures, "node"), least_estimate), "visits")
    more = _links_of_visits(visits, members, sets, percent)
    named = sketched.select("doc_id", "n_shingles", "key1", "key2").join(
        nodes.select("key1", "key2", "node"), ["key1", "key2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
    several = named.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("high")).filter("a <> high")
    same_id = named.join(several, "doc_id").select("a", F.col("node").alias("b"))
    groups = connected_components(known.toDF("a", "b").union(more).union(same_id))
    component = F.coalesce("component", "node", "doc_id")
    return named.join(groups, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"), (
        F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with
    the smallest doc_id.  Of rows that repeat a doc_id one stays; those without an
    id all stay."""
    groups = stage(duplicate_groups(docs, shingle_words, percent).select("doc_id", "kept"), "groups")
    again = groups.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    gone = groups.filter("NOT kept").select("doc_id").distinct()
    touched = stage(gone.union(again), "touched")
    # Only rows that may be touched are moved for the joins.
    key, chance = unused_name(docs, "doc_key"), unused_name(docs, "may_go")
    keyed = docs.withColumn(key, F.col("doc_id").cast("long"))
    keyed = keyed.withColumn(chance, may_be_among(key, touched))
    unsure = keyed.filter(F.col(chance)).join(gone.toDF(key), key, "left_anti")
    parts = [keyed.filter(~F.col(chance)), unsure]
    if not again.isEmpty():
        parts[1:] = [unsure.join(again.toDF(key), key, "left_anti"),
                     unsure.join(again.toDF(key), key, "left_semi").dropDuplicates([key])]
    return reduce(DataFrame.union, (p.select(*docs.columns) for p in parts))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicates in the whole document table, on pairs of words."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
