"""Language-model scores from a class-based bigram model.

Exchange clustering puts words into classes so that a word's class says as much as
possible about the class of the next.  The probability of a token is that of its
class after the class before it, times that of the token within its class; both
are smoothed.  Clustering starts with the most frequent words and, for all others,
their endings.  Then every other word of the training text gets the class that fits
its own neighbours best; only words that training text lacks go by their ending.
Every count behind the model comes from all training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from showroom.llm.scratch import stage
from showroom.llm.words import Words, slices, split_words

WORD_UNITS, ENDING_UNITS, CLASSES = 384, 126, 64
BLOCK_TOKENS = 2_000_000
END = -1  # hash value that stands for the end of a document
_SMOOTH = 0.5


def endings(words: Words) -> np.ndarray:
    """The last three bytes of each word, as a number."""
    code = np.zeros(len(words.ends), np.int64)
    for back in (3, 2, 1):
        at = words.ends - back
        code = code * 256 + np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0)
    return code


@dataclass(frozen=True)
class Units:
    """Sorted hashes and endings that are units of their own; then follow one unit
    for all other words and one for the end of a document."""

    words: np.ndarray
    endings: np.ndarray

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, hashes: np.ndarray, ending: np.ndarray) -> np.ndarray:
        unit = np.full(len(hashes), len(self) - 2)
        for known, values, first in ((self.endings, ending, len(self.words)), (self.words, hashes, 0)):
            if len(known):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                unit = np.where(known[at] == values, at + first, unit)
        return np.where(hashes == END, len(self) - 1, unit)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, ends of documents among them, and the place
    behind each document's last token."""
    words = split_words(column, lower=True)
    hashes = words.hashes.view(np.int64)
    hashes = np.where(hashes == END, 0, hashes)
    stops = words.first[1:]
    return np.insert(hashes, stops, END), np.insert(endings(words), stops, 0), stops + np.arange(1, len(stops) + 1)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """Class of each unit, given counts of unit pairs.  The last unit keeps the last
    class for itself.

    Units move, one at a time, to the class that raises the likelihood of the class
    bigrams most, until none moves."""
    n, own = len(pairs), classes - 1
    order = np.argsort(-pairs.sum(axis=0)[:-1], kind="stable")
    label = np.empty(n, np.int64)
    label[order], label[-1] = np.arange(n - 1) % own, own
    one = np.eye(classes)[label]
    table = one.T @ pairs @ one
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = False
        for u in order:
            after, before, twice = pairs[u] @ one, one.T @ pairs[:, u], pairs[u, u]
            home = label[u]
            after[home] -= twice
            before[home] -= twice
            table[home] -= after
            table[:, home] -= before
            table[home, home] -= twice
            both = np.diag(table)
            gain = (f(table + after) - f(table)).sum(axis=1) + (f(table.T + before) - f(table.T)).sum(axis=1)
            gain += f(both + after + before + twice) - f(both + after) - f(both + before) + f(both)
            for total, more in ((table.sum(axis=1), after.sum() + twice), (table.sum(axis=0), before.sum() + twice)):
                gain -= f(total + more) - f(total)
            gain[own] = -np.inf
            best = int(gain.argmax())
            if gain[best] <= gain[home] + 1e-6:
                best = home
            moved |= best != home
            table[best] += after
            table[:, best] += before
            table[best, best] += twice
            one[u, home], one[u, best], label[u] = 0, 1, best
        if not moved:
            break
    return label


def neighbour_fit(pairs: np.ndarray, label: np.ndarray, classes: int) -> np.ndarray:
    """What one neighbour adds to a word's fit to each class (column): rows are the
    classes of the word before, then those of the word after.

    This is how the likelihood that :func:`exchange_classes` raises changes with a
    single word more in a class.  The last class takes no words."""
    one = np.eye(classes)[label]
    table = one.T @ pairs @ one + _SMOOTH
    fit = np.concatenate([np.log(table / table.sum(axis=0)), np.log(table / table.sum(axis=1, keepdims=True)).T])
    fit[:, -1] = -np.inf
    return fit


@dataclass(frozen=True)
class ClassModel:
    units: Units
    label: np.ndarray  # class of each unit
    size: np.ndarray  # tokens of each class
    types: np.ndarray  # distinct tokens of each class
    train_tokens: int
    train_types: int

    def emissions(self, column: pa.Array, known: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> dict[str, pa.Array]:
        """The classes of each text's tokens, as bytes, and the tokens' scores within
        these; ``known`` are sorted hashes with their training counts and classes."""
        hashes, ending, stops = tokens(column)
        count, label = np.zeros(len(hashes)), self.label[self.units.of(hashes, ending)]
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            seen = known[at] == hashes
            count, label = np.where(seen, counts[at], 0), np.where(seen, classes[at], label)
        # Each class keeps room for one unseen token; the last holds the end alone.
        within = np.log10((count + _SMOOTH) / (self.size[label] + _SMOOTH * (self.types[label] + 1)))
        base = np.log10((count + _SMOOTH) / (self.train_tokens + _SMOOTH * (self.train_types + 1)))
        starts = np.concatenate([[0], stops[:-1]])
        offsets = np.concatenate([[0], stops]).astype(np.int32)
        return {"n_tokens": pa.array(stops - starts), "n_known": pa.array(np.add.reduceat(count > 0, starts, dtype=np.int64)),
                "base_score": pa.array(np.add.reduceat(base, starts)),
                "within": pa.array(np.add.reduceat(np.where(hashes == END, 0.0, within), starts)),
                "classes": pa.Array.from_buffers(pa.binary(), len(stops), [
                    None, pa.py_buffer(offsets), pa.py_buffer(label.astype(np.uint8))])}


def _token_counts(texts: DataFrame) -> DataFrame:
    """hash, ending and count of every distinct token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            hashes, ending = (np.concatenate(c) for c in zip(*held))
            distinct, at, n = np.unique(hashes, return_index=True, return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(ending[at]), pa.array(n)],
                                              names=["hash", "ending", "n"])

        for batch in batches:
            for _, piece in slices(batch.column("text")):
                held.append(tokens(piece)[:2])
                size += len(held[-1][0])
                if size >= BLOCK_TOKENS // 2:
                    yield summed()
                    size = 0
        if held:
            yield summed()

    return texts.select("text").mapInArrow(count, "hash long, ending long, n long").groupBy("hash").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _unit_pairs(texts: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows another: a square of fixed size, summed in Spark."""
    n = len(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for batch in batches:
            for _, piece in slices(batch.column("text")):
                unit = units.of(*tokens(piece)[:2])
                total += np.bincount(np.concatenate([[n - 1], unit[:-1]]) * n + unit, minlength=n * n)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    table = np.zeros(n * n)
    found = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(n, n)


def _word_classes(texts: DataFrame, units: Units, label: np.ndarray, fit: np.ndarray) -> DataFrame:
    """hash, count and class of every distinct token.

    Frequent words keep the class of their unit.  The neighbours of all others are
    counted by class in Spark, where a word has one row for each of these at most."""
    classes = fit.shape[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            hashes, of = (np.concatenate(c) for c in zip(*held))
            held.clear()
            distinct, word = np.unique(hashes, return_inverse=True)
            # Every text ends with an end, so the first token follows one, too.
            before, after = np.concatenate([[classes - 1], of[:-1]]), np.concatenate([of[1:], [classes - 1]])
            code, n = np.unique(np.concatenate([word * 2 * classes + before, (word * 2 + 1) * classes + after]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(distinct[code // (2 * classes)]), pa.array((code % (2 * classes)).astype(np.int32)),
                                               pa.array(n)], names=["hash", "neighbour", "n"])

        for batch in batches:
            for _, piece in slices(batch.column("text")):
                hashes, ending, _ = tokens(piece)
                held.append((hashes, label[units.of(hashes, ending)]))
                size += len(hashes)
                if size >= BLOCK_TOKENS:
                    yield summed()
                    size = 0
        if held:
            yield summed()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, found = batch["hash"].to_numpy(), batch["found"]
            row = np.repeat(np.arange(len(hashes)), found.value_lengths().to_numpy())
            entries = found.flatten()
            near = np.zeros((len(hashes), 2 * classes))
            near[row, entries.field("neighbour").to_numpy()] = entries.field("n").to_numpy()
            best = (near @ fit[:, :-1]).argmax(axis=1)
            unit = units.of(hashes, np.zeros(len(hashes), np.int64))
            own = (unit < len(units.words)) | (hashes == END)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes), pa.array(near[:, :classes].sum(axis=1).astype(np.int64)),
                pa.array(np.where(own, label[unit], best).astype(np.int32))], names=["hash", "n", "class"])

    # Dealt by word once: both groupings then stay within their tasks.
    near = texts.select("text").mapInArrow(count, "hash long, neighbour int, n long").repartition("hash")
    found = near.groupBy("hash", "neighbour").agg(F.sum("n").alias("n")).groupBy("hash").agg(
        F.collect_list(F.struct("neighbour", "n")).alias("found"))
    return stage(found.mapInArrow(choose, "hash long, n long, class int"), "word-classes")


def fit_class_model(texts: DataFrame, word_units: int = WORD_UNITS, ending_units: int = ENDING_UNITS,
                    classes: int = CLASSES) -> tuple[ClassModel, DataFrame]:
    """Fit the model on all ``texts``; also returns hash, count and class of every
    distinct token."""
    top = lambda table, key, k: np.sort(np.array(
        [r[0] for r in table.orderBy(F.desc("n"), key).limit(k).collect()], np.int64))
    words = stage(_token_counts(texts), "token-counts").filter(F.col("hash") != END)
    units = Units(top(words.select("hash", "n"), "hash", word_units),
                  top(words.groupBy("ending").agg(F.sum("n").alias("n")), "ending", ending_units))
    pairs = _unit_pairs(texts, units)
    label = exchange_classes(pairs, classes)
    vocabulary = _word_classes(texts, units, label, neighbour_fit(pairs, label, classes))
    size, types = np.zeros(classes), np.zeros(classes)
    for row in vocabulary.groupBy("class").agg(F.sum("n").alias("size"), F.count("*").alias("types")).collect():
        size[row["class"]], types[row["class"]] = row["size"], row["types"]
    return ClassModel(units, label, size, types, int(size.sum()), int(types.sum())), vocabulary


def _class_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts' tokens after one another, and where each text starts."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.int64), offsets[:-1] - offsets[0]


def _steps(label: np.ndarray, classes: int) -> np.ndarray:
    """Each class with the one before it, as one number.  A text starts as if after
    the end of another."""
    return np.concatenate([[classes - 1], label[:-1]]) * classes + label


def class_steps(rows: DataFrame, size: np.ndarray) -> np.ndarray:
    """log10 probability of a class (column) after another (row), from the column
    ``classes`` of all training rows; ``size`` are the classes' tokens."""
    classes = len(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(_steps(_class_bytes(batch["classes"])[0], classes), minlength=len(total))
        step = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(total[step])], names=["step", "n"])

    table = np.zeros(classes * classes)
    found = rows.select("classes").mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    table[found["step"].to_numpy()] = found["n"].to_numpy()
    table = table.reshape(classes, classes)
    share = (size + _SMOOTH) / (size.sum() + _SMOOTH * classes)
    return np.log10((table + share) / (table.sum(axis=1, keepdims=True) + 1))


def score_documents(docs: DataFrame, held_out: Column, classes: int = CLASSES) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from the rows that
    are not ``held_out``.

    doc_id, held_out, n_tokens, n_known (seen in training), train_tokens,
    base_score (unigrams) and score (class model), both as log10 probabilities.
    A null text is empty and has the end alone; a null ``held_out`` is false.
    Repeated rows count and are scored each; without training rows every token is
    unseen.

    Texts are dealt into blocks; a block fetches the counts of its own distinct
    words, so that no task holds the whole vocabulary."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = docs.filter("NOT held_out")
    model, words = fit_class_model(texts, classes=classes)
    rows = docs.count()
    blocks = max(1, -(-model.train_tokens // BLOCK_TOKENS), -(-rows // 50_000))
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")) \
        .repartition(blocks, "block")

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["block"].to_numpy()
            for b in np.unique(block):
                column = batch["text"].filter(pa.array(block == b))
                hashes = np.unique(np.concatenate([np.unique(tokens(piece)[0]) for _, piece in slices(column)]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), b)), pa.array(hashes)],
                                                 names=["block", "hash"])

    # All columns go in, so that the dealt texts are the same as below and are written once.
    lookups = blocked.mapInArrow(vocabulary, "block int, hash long").join(words, "hash")
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("within", pa.float64()), ("classes", pa.binary())])

    def emit(texts: pa.Table, known: pa.Table) -> pa.Table:
        hashes, at = np.unique(known["hash"].to_numpy(), return_index=True)
        n, of = known["n"].to_numpy()[at], known["class"].to_numpy()[at]
        parts = [model.emissions(piece, hashes, n, of) for _, piece in slices(texts["text"].combine_chunks())] if len(texts) else []
        if not parts:
            return schema.empty_table()
        found = {k: pa.chunked_array([p[k] for p in parts]) for k in parts[0]}
        found |= {"doc_id": texts["doc_id"], "held_out": texts["held_out"]}
        return pa.table({f: found[f] for f in schema.names}, schema=schema)

    emitted = stage(blocked.groupBy("block").cogroup(lookups.groupBy("block")).applyInArrow(
        emit, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within double, classes binary"),
        "class-sequences")
    step = class_steps(emitted.filter("NOT held_out"), model.size).ravel()

    @arrow_udf("double")
    def stepped(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.float64())
        label, starts = _class_bytes(column)
        return pa.array(np.add.reduceat(step[_steps(label, classes)], starts))

    return emitted.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                          "base_score", (F.col("within") + stepped("classes")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the whole document table; a fifth of it, by a hash of the id, is held out."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
