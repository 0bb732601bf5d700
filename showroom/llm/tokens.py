"""Token ids in binary files with random access to every single token.

File format (little endian)
    magic ``TOKLEV01``; int64: documents ``D``, tokens, levels; then
    ``D`` int64 document ids, ``D`` bytes telling which of them are null, and
    ``D + 1`` int64 positions of the documents' first tokens.
    For each level: int64 count ``n``; ``n`` chunks of 8 bits; a bitmap of ``n``
    bits in bytes, least significant first, set where the id goes on in the next
    level; and an int64 rank directory, the set bits before every 512th.

An id is cut into 8-bit chunks, lowest first.  The place of its next chunk is the
rank of its continuation bit, so that any token is read with a few lookups and no
block has to be decoded.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showroom.llm.files import storage
from showroom.llm.scratch import scratch_dir, stage
from showroom.llm.words import slices, span_hashes, text_buffer

MAGIC = b"TOKLEV01"
RANK_BITS = 512
END_ID = 2
TOKENS_PER_FILE = 1 << 23


def pack_ids(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, continuation bitmap and rank directory of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        before = np.zeros(len(rest) // RANK_BITS + 1, np.int64)
        np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64)[:len(before) - 1],
                  out=before[1:]) if len(before) > 1 else None
        levels.append(((rest & 255).astype(np.uint8), bits, before))
        rest = rest[more] >> 8
    return levels


class TokenFile:
    """Reader of one file's bytes."""

    def __init__(self, raw: bytes):
        if raw[:8] != MAGIC:
            raise ValueError("not a token file")
        self._raw, self._at = raw, 8
        docs, self.n_tokens, levels = self._take(np.int64, 3)
        self.doc_ids, self.null_ids = self._take(np.int64, docs), self._take(np.bool_, docs)
        self.starts = self._take(np.int64, docs + 1)
        self.levels = []
        for _ in range(levels):
            n = int(self._take(np.int64, 1)[0])
            self.levels.append((self._take(np.uint8, n), self._take(np.uint8, (n + 7) // 8),
                                self._take(np.int64, n // RANK_BITS + 1)))

    def _take(self, kind, n: int) -> np.ndarray:
        out = np.frombuffer(self._raw, kind, int(n), self._at)
        self._at += out.nbytes
        return out

    def _rank(self, level: int, i: int) -> int:
        """Continuation bits set before place ``i``."""
        _, bits, before = self.levels[level]
        whole = i // RANK_BITS * RANK_BITS
        flags = np.unpackbits(bits[whole // 8:i // 8 + 1], bitorder="little")[:i - whole]
        return int(before[i // RANK_BITS]) + int(flags.sum())

    def token(self, i: int) -> int:
        """The i-th token of the file."""
        return int(self.tokens(i, i + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start:stop``, reading only their own chunks."""
        ids = np.zeros(stop - start, np.uint32)
        places = np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if not len(places):
                break
            ids[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(bits[first:(stop + 7) // 8], bitorder="little")[start - 8 * first:stop - 8 * first]
            if not more.any():
                break
            places, start = places[more.astype(bool)], self._rank(level, start)
            stop = start + len(places)
        return ids


def file_bytes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    levels = pack_ids(ids)
    starts = np.zeros(len(doc_ids) + 1, np.int64)
    np.cumsum(lengths, out=starts[1:])
    parts = [MAGIC, np.array([len(doc_ids), len(ids), len(levels)], np.int64),
             np.array([d or 0 for d in doc_ids], np.int64), np.array([d is None for d in doc_ids], np.bool_), starts]
    for chunks, bits, before in levels:
        parts += [np.array([len(chunks)], np.int64), chunks, bits, before]
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    A byte-level splitter always starts a new pre-token at a space that a visible
    character follows, at punctuation after a letter, and behind a single line
    break, so a text may be cut there without changing its ids.  Pieces repeat a
    lot; their ids are remembered, up to ``remember`` pieces."""

    # First bytes of UTF-8 characters that may be white space: no cut before them.
    _UNSURE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
    _VISIBLE = np.isin(np.arange(256), range(33, 127))
    _LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
    _POINT = _VISIBLE & ~_LETTER & ~np.isin(np.arange(256), range(48, 58))

    def __init__(self, tokenizer_file: str, remember: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used, self.begins, self.sizes = 0, np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    @staticmethod
    def _room(array: np.ndarray, n: int) -> np.ndarray:
        return array if n <= len(array) else np.concatenate([array, np.zeros(max(n - len(array), len(array)), array.dtype)])

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        known, total = len(self.index), int(sizes.sum())
        self.ids = self._room(self.ids, self.used + total)
        self.begins, self.sizes = (self._room(a, known + len(found)) for a in (self.begins, self.sizes))
        self.ids[self.used:self.used + total] = np.array([*chain.from_iterable(found)], np.uint32)
        self.sizes[known:known + len(found)] = sizes
        self.begins[known:known + len(found)] = self.used + np.cumsum(sizes) - sizes
        self.used += total
        self.index.update(zip(hashes, range(known, known + len(found))))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after one another, and each text's number of ids."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & ~self._UNSURE[data[1:]]
        letter, visible = self._LETTER[data], self._VISIBLE[data]
        cut[1:-1] |= letter[:-1] & (self._POINT[data[1:]] | (data[1:] == 10))
        cut[2:-1] |= visible[:-2] & (data[1:-1] == 10) & visible[2:]
        cut[offsets] = True  # a space that ends a text stays with the word before it
        last = offsets[1:-1] - 1
        last = last[(last >= 0) & ~np.isin(last, offsets)]
        cut[last] = False
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        distinct, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.index) + len(distinct) > self.remember:
            self._forget()
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.index]
        if new:
            raw = data.tobytes()
            self._learn([keys[i] for i in new], [raw[s:e].decode() for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        piece = np.fromiter(map(self.index.__getitem__, keys), np.int64, len(keys))[which]
        sizes = self.sizes[piece]
        reached = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=reached[1:])
        ids = self.ids[np.repeat(self.begins[piece] - reached[:-1], sizes) + np.arange(reached[-1])]
        return ids, np.diff(reached[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    """A Python worker's encoder, kept from one task to the next."""
    return PieceEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID,
                      tokens_per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Encode every whole text and write the ids to files in ascending doc_id
    order (null first; equal ids by text).  A null text is empty; every document
    ends with ``end_id``.

    Returns the files in order: path, documents, tokens and the number of tokens
    in all files before.  A retried task writes new files, and only those of the
    attempt that succeeded are listed."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        fs, path = storage(folder)
        fs.create_dir(path, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal number
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tok"
            flat = np.concatenate(ids)
            with fs.open_output_stream(f"{path}/{name}") as out:
                out.write(file_bytes(doc_ids, lengths, flat))
            row = {"part": [part], "number": [number], "path": [f"{folder}/{name}"], "documents": [len(doc_ids)],
                   "tokens": [len(flat)]}
            number += 1
            for held in (doc_ids, lengths, ids):
                held.clear()
            return pa.RecordBatch.from_pydict(row, schema)

        held = 0
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for start, piece in slices(batch.column("text"), 1 << 21):
                found, sizes = encoder.encode(piece)
                ends = np.cumsum(sizes)
                ids.append(np.insert(found, ends, end_id))
                doc_ids += keys[start:start + len(piece)]
                lengths += (sizes + 1).tolist()
                held += len(ids[-1])
                if held >= tokens_per_file:
                    yield close()
                    held = 0
        if doc_ids:
            yield close()

    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("path", pa.string()),
                        ("documents", pa.int64()), ("tokens", pa.int64())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = stage(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part long, number long, path string, documents long, tokens long"), "token-files")
    # One row for each file: the running total is over few rows.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document of the listed files: doc_id, start, n_tokens
    and the CRC-32 of its ids as little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = storage(row["path"])
                with fs.open_input_file(path) as source:
                    file = TokenFile(source.read())
                starts = file.starts.tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids, mask=file.null_ids), pa.array(file.starts[:-1] + row["start"]),
                    pa.array(np.diff(file.starts)),
                    pa.array([zlib.crc32(file.tokens(a, b).astype("<u4").tobytes()) for a, b in zip(starts, starts[1:])],
                             pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    return files.select("path", "start").repartition(tasks, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of the whole document table and read them back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, tokenizer_file, scratch_dir(spark, "tokens")))
