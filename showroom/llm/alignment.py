"""Which tokens of one tokenizer correspond to which of another.

Every distinct text is encoded by a byte-level BPE tokenizer (A) and a piece tokenizer
(B) and cut where tokens of both end.  Two tokens are linked where their bytes overlap.
The corpus-wide counts of linked id pairs show which B id stands best for an A id, for
instance to carry embeddings over to a new vocabulary.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.llm.scratch import stage
from showroom.llm.words import slices, span_hashes, text_buffer

COMMON_PAIRS = 1 << 20  # most pairs whose counts are sent to all executors
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_level_tokens(tokenizer) -> list[bytes]:
    """Bytes of each id of a byte-level tokenizer.  Its alphabet writes printable
    Latin-1 bytes as themselves and the others, in order, as characters from U+0100."""
    from tokenizers.pre_tokenizers import ByteLevel

    alphabet = sorted(ByteLevel.alphabet())
    byte_of = {c: ord(c) for c in alphabet if ord(c) < 256}
    byte_of |= dict(zip(alphabet[len(byte_of):], (b for b in range(256) if chr(b) not in byte_of)))
    return [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) if set(tokenizer.id_to_token(i)) <= byte_of.keys() else b""
            for i in range(tokenizer.get_vocab_size())]


def piece_tokens(pieces) -> list[bytes]:
    """Bytes of each id of a piece tokenizer; U+2581 stands for a space."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


class Vocabulary:
    """Bytes of all ids in one array, to join many tokens at once."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the next ``counts[i]`` ids, joined, are ``sizes[i]`` bytes of ``data`` from ``starts[i]``."""
        reached = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        good = np.diff(reached) == sizes
        ids = ids[np.repeat(good, counts)]
        unit = np.repeat(np.flatnonzero(good), sizes[good])
        same = _spans(self._data, self._starts[ids], self.sizes[ids]) == _spans(data, starts[good], sizes[good])
        good[unit[~same]] = False
        return good


def _spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Spans of ``data`` after one another."""
    return data[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def _written(a: np.ndarray, b: np.ndarray, is_a: np.ndarray, is_b: np.ndarray, links: np.ndarray) -> list[bytes]:
    """The groups of each unit as text: ids of A with commas, ``|``, ids of B with
    commas, ``;``.  ``is_a`` and ``is_b`` tell at each end which tokens end there."""
    both = is_a & is_b
    group = np.cumsum(both) - both
    of_a, of_b = group[is_a], group[is_b]
    place_a = np.arange(len(a)) + np.searchsorted(of_b, of_a)  # after the B tokens of earlier groups
    place_b = np.arange(len(b)) + np.searchsorted(of_a, of_b, "right")
    ids, signs = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    signs[place_a[both[is_a]]], signs[place_b[both[is_b]]] = ord("|"), ord(";")
    digits = 1 + sum((ids >= 10 ** k).astype(np.int64) for k in range(1, len(str(ids.max(initial=0)))))
    ends = np.cumsum(digits + 1)
    text = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    text[ends - 1] = signs
    for k in range(digits.max(initial=0)):  # the k-th digit from the right
        long = digits > k
        text[ends[long] - 2 - k] = ids[long] // 10 ** k % 10 + ord("0")
    # A unit's text ends with the sign of its last B token.
    tokens = np.cumsum(is_a.astype(np.int64) + is_b)
    last = np.cumsum(links)
    stops = np.concatenate([[0], ends])[np.concatenate([[0], tokens])[last]].tolist()
    raw = text.tobytes()
    return [raw[s:e] for s, e in zip([0, *stops], stops)]


class Aligner:
    """Aligns texts unit by unit, each distinct unit once.

    Both tokenizers start a new token at a single space before a visible character,
    so a unit, usually a word with its space, has the same tokens everywhere.  Units
    are remembered until they hold ``remember`` links."""

    # First bytes of UTF-8 characters that may be white space or U+2581.
    _UNSURE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])

    def __init__(self, file_a: str, file_b: str, remember: int = 1 << 22):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b)
        self.a.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        self.bytes_a, self.bytes_b = Vocabulary(byte_level_tokens(self.a)), Vocabulary(piece_tokens(self.b))
        if any("▁" in name.lstrip("▁") for name in map(self.b.id_to_piece, range(self.b.get_piece_size()))):
            raise ValueError("pieces that go on over a space can't be aligned unit by unit")
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.groups: list[bytes] = []  # ids of each unit's groups as text
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A, of B, groups, links; groups 0: not reproduced
        self.pairs = np.zeros(0, np.int64)
        self.begins = np.zeros(0, np.int64)

    def _learn(self, keys: list[int], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Align the units ``data[starts:ends]``, all in one go."""
        raw, sizes = data.tobytes(), ends - starts
        texts = [raw[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist())]
        a, n_a = _flat([e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        b, n_b = _flat(self.b.encode([t[1:] for t in texts], num_threads=1))  # adds the space again
        good = self.bytes_a.spell(a, n_a, data, starts, sizes) & self.bytes_b.spell(b, n_b, data, starts, sizes)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]

        # All good units after one another: which tokens end at each byte.
        sizes = sizes * good
        unit_ends = np.cumsum(sizes)
        ending = np.zeros(unit_ends[-1] + 1, np.uint8)
        ending[np.cumsum(self.bytes_a.sizes[a])] = 1
        ending[np.cumsum(self.bytes_b.sizes[b])] += 2
        at = np.flatnonzero(ending)
        is_a, is_b = ending[at] & 1, ending[at] >> 1
        # Between two neighbouring ends lies the common part of one pair of tokens.
        pairs = a[np.cumsum(is_a) - is_a] << 32 | b[np.cumsum(is_b) - is_b]
        cut = at[ending[at] == 3]
        of_unit = lambda places: np.diff(np.searchsorted(places, unit_ends, "right"), prepend=0)
        links = of_unit(at)
        self.groups += _written(a, b, is_a.astype(bool), is_b.astype(bool), links)
        self.index.update(zip(keys, range(len(self.index), len(self.index) + len(keys))))
        self.begins = np.concatenate([self.begins, len(self.pairs) + np.cumsum(links) - links])
        self.counts = np.concatenate([self.counts, np.stack([n_a * good, n_b * good, of_unit(cut), links], axis=1)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def _units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each unit of the texts, and each text's first unit."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & (data[:-2] != 32) & ~self._UNSURE[data[2:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        distinct, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.pairs) > self.remember:
            self._forget()
        new = [i for i, k in enumerate(keys) if k not in self.index]
        if new:
            self._learn([keys[i] for i in new], data, starts[at[new]], ends[at[new]])
        return np.fromiter(map(self.index.__getitem__, keys), np.int64, len(keys))[which], np.searchsorted(starts, offsets)

    def align(self, column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For texts that start with a space: counts of A tokens, B tokens, groups and
        links; the digest of the groups; and distinct linked pairs with how often each
        is linked, with the bounds of each text's pairs.  A text that one of the
        tokenizers doesn't reproduce has zeros, no digest and no pairs."""
        data, offsets = text_buffer(column)
        units, first = self._units(data, offsets)
        text_of = np.repeat(np.arange(len(column)), np.diff(first))
        good = np.bitwise_and.reduceat(self.counts[units, 2] > 0, first[:-1])
        counts = np.add.reduceat(self.counts[units], first[:-1]) * good[:, None]
        chosen, digests = units.tolist(), []
        for start, end, whole in zip(first[:-1].tolist(), first[1:].tolist(), good.tolist()):
            digests.append(hashlib.sha256(b"".join(map(self.groups.__getitem__, chosen[start:end]))[:-1]).hexdigest() if whole else "")
        units, text_of = units[good[text_of]], text_of[good[text_of]]
        sizes = self.counts[units, 3]
        pairs = self.pairs[np.repeat(self.begins[units] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        text_of = np.repeat(text_of, sizes)
        order = np.lexsort((pairs, text_of))
        pairs, text_of = pairs[order], text_of[order]
        new = np.ones(len(pairs), bool)
        new[1:] = (pairs[1:] != pairs[:-1]) | (text_of[1:] != text_of[:-1])
        at = np.flatnonzero(new)
        return counts, digests, pairs[at], np.diff(np.append(at, len(pairs))), np.searchsorted(text_of[at], np.arange(len(column) + 1))


@lru_cache(maxsize=1)
def _aligner(file_a: str, file_b: str) -> Aligner:
    """A Python worker's aligner, kept from one task to the next."""
    return Aligner(file_a, file_b)


def aligned_texts(texts: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Alignment of each text (key1, key2, copies, text): the keys and copies, n_a, n_b,
    n_groups, n_links, groups_sha256, and the distinct pairs with their times."""
    names = ["key1", "key2", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(file_a, file_b)
        for batch in batches:
            for start, piece in slices(batch.column("text")):
                counts, digests, pairs, times, bounds = aligner.align(piece)
                bounds = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(start, len(piece)) for c in names[:3]), *(pa.array(c) for c in counts.T), pa.array(digests),
                    pa.ListArray.from_arrays(bounds, pa.array(pairs)), pa.ListArray.from_arrays(bounds, pa.array(times))], names=names)

    return texts.select("key1", "key2", "copies", F.concat(F.lit(" "), "text").alias("text")).mapInArrow(
        align, "key1 long, key2 long, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair (A id, B id in the low 32 bits), n (links of all documents that hold it) and best: whether no other pair
    of the same B id has more."""
    pairs = stage(aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum(F.col("p.times") * F.col("copies")).alias("n")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)), "pairs")
    return pairs.join(pairs.groupBy("b").agg(F.max("n").alias("most")), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _common_from(pairs: DataFrame) -> int:
    """Least power of two such that at most ``COMMON_PAIRS`` pairs have that count."""
    sizes = {r.bits: r["count"] for r in pairs.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()}  # 64 rows at most
    held, bits = 0, 64
    while bits and held + sizes.get(bits, 0) <= COMMON_PAIRS:
        held += sizes.get(bits, 0)
        bits -= 1
    return 1 << bits


def align_documents(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_a, n_b (tokens), n_groups,
    n_links, n_best (links whose pair is the most frequent one of its B id, ties included),
    count_sum (corpus-wide counts of the pair of each link) and groups_sha256.

    Equal texts are encoded once and count as often
    as they stand.  Null and empty texts, and those that a tokenizer can't reproduce byte
    by byte, have no tokens: zeros and an empty digest."""
    keys = [F.xxhash64("text").alias("key1"), F.xxhash64(F.lit(1), "text").alias("key2")]
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stage(aligned_texts(texts.select(*keys, "copies", "text"), file_a, file_b), "aligned")
    pairs = stage(pair_counts(aligned), "pair-counts")

    least = _common_from(pairs)
    links = aligned.select("key1", "key2", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "key1", "key2", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    common = F.broadcast(pairs.filter(F.col("n") >= least))  # bounded by COMMON_PAIRS
    rare = pairs.filter(F.col("n") < least)
    measures = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    scores = links.join(common, "pair").groupBy("key1", "key2").agg(*measures)
    if not rare.isEmpty():
        rest = links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair").groupBy("key1", "key2").agg(*measures)
        scores = scores.union(rest).groupBy("key1", "key2").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = aligned.drop("pairs", "times", "copies").join(scores, ["key1", "key2"], "left")
    return docs.select("doc_id", *keys).join(found, ["key1", "key2"], "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, sf_dir: str, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Alignment of the whole document table between the two tokenizers in
    ``TOKENIZER_DIR``, or between the given files."""
    file_a = file_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    file_b = file_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), file_a, file_b)
