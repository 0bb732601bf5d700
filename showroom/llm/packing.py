"""Packing documents into training sequences of equal length.

Best fit with conflicts: open sequences are ordered by the room left in them and
carry bitmaps of the sources and of the groups of copies they hold.  The search
starts at the tightest sequence that has room and goes on to its successors until
one is compatible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm.words import slices, split_words

SEQUENCE_WORDS = 2048
DOCS_PER_SOURCE = 4
BLOCK_BYTES = 8 << 20


class OpenSequences:
    """Sequences that can take more, found by the room left in them."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.rooms = 0  # bit r is set where a sequence has room for exactly r words
        self.by_room: dict[int, list[list]] = defaultdict(list)
        self.made = 0

    def place(self, words: int, source: int, copies: int) -> tuple[int, int]:
        """Sequence and position for a piece.  ``source`` and ``copies`` are bits:
        a sequence takes at most ``per_source`` pieces of a source and one of a
        group of copies (0: no copies)."""
        ahead = self.rooms >> words
        while ahead:
            low = ahead & -ahead
            room = words + low.bit_length() - 1
            for i, entry in enumerate(self.by_room[room]):
                if not entry[1][-1] & source and not entry[2] & copies:
                    self._take_out(room, i)
                    return self._fill(entry, room, words, source, copies)
            ahead ^= low
        self.made += 1
        return self._fill([self.made - 1, [0] * self.per_source, 0, 0], self.capacity, words, source, copies)

    def _take_out(self, room: int, i: int) -> None:
        entries = self.by_room[room]
        entries[i] = entries[-1]
        entries.pop()
        if not entries:
            self.rooms &= ~(1 << room)

    def _fill(self, entry: list, room: int, words: int, source: int, copies: int) -> tuple[int, int]:
        # The k-th bitmap tells which sources have more than k pieces here.
        for k, bits in enumerate(entry[1]):
            if not bits & source:
                entry[1][k] |= source
                break
        entry[2] |= copies
        entry[3] += 1
        if room > words:
            self.by_room[room - words].append(entry)
            self.rooms |= 1 << (room - words)
        return entry[0], entry[3] - 1


def _bits(values: list, shared_only: bool) -> list[int]:
    """A bit for each distinct value; with ``shared_only`` 0 for single ones."""
    count: dict = defaultdict(int)
    for v in values:
        count[v] += 1
    numbers = {v: i for i, v in enumerate(v for v, n in count.items() if n > 1 or not shared_only)}
    return [1 << numbers[v] if v in numbers else 0 for v in values]


SCHEMA = "sequence_id long, position int, doc_id long, source string, start_word long, n_words long, text string"
_ARROW = pa.schema([("sequence_id", pa.int64()), ("position", pa.int32()), ("doc_id", pa.int64()),
                    ("source", pa.string()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("text", pa.string())])


def pack_block(block: pa.Table, first_sequence: int, capacity: int, per_source: int) -> tuple[pa.RecordBatch, int]:
    """Pack the rows of one block, longest pieces first; returns the pieces and
    the number of sequences."""
    ids, sources = block["doc_id"].to_pylist(), block["source"].to_pylist()
    pieces, groups = [], []  # (words, row, first word, text)
    for start, column in slices(block["text"].combine_chunks()):
        words = split_words(column)
        raw = words.data.tobytes()
        for row, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist()), start):
            groups.append((hash(words.hashes[a:b].tobytes()), b - a))
            pieces += [(min(capacity, b - at), row, at - a,
                        raw[words.starts[at]:words.ends[min(at + capacity, b) - 1]].decode()) for at in range(a, b, capacity)]
            if a == b:
                pieces.append((0, row, 0, ""))
    source_bits, copy_bits = _bits(sources, False), _bits(groups, True)
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    open_sequences = OpenSequences(capacity, per_source)
    out = []
    for n, row, start_word, text in pieces:
        sequence, position = open_sequences.place(n, source_bits[row], copy_bits[row]) if n else (None, None)
        out.append((None if sequence is None else first_sequence + sequence, position, ids[row], sources[row],
                    start_word, n, text))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ARROW)], schema=_ARROW), \
        open_sequences.made


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS, per_source: int = DOCS_PER_SOURCE,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack whole texts of ``docs`` (doc_id, source, text) into sequences of at most
    ``capacity`` words.

    One row for each piece: its sequence and position there, the document, its
    first word and number of words in it, and the text.  A document longer than a
    sequence is cut into several pieces.  A sequence holds at most ``per_source``
    pieces of one source and one of documents with equal words.  Repeated rows are
    packed as often as they come; documents without words (or null) have no
    sequence.  Tasks pack blocks of about ``block_bytes`` of text where they lie,
    so nothing is shuffled and a task holds one block at a time."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, size
            out, made = pack_block(pa.Table.from_batches(held), sequence, capacity, per_source)
            sequence += made
            held.clear()
            size = 0
            return out

        for batch in batches:
            for start, piece in slices(batch.column("text"), block_bytes):
                held.append(batch.slice(start, len(piece)))
                size += piece.nbytes
                if size >= block_bytes:
                    yield packed()
        if held:
            yield packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("text").cast("string").alias("text")).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole document table."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
