"""Quality rules over repetition inside each document.

A suffix array over a document's words, with the longest common prefix of
neighbouring suffixes, finds every maximal repeated substring.  Their spans are
united; a document is rejected when they cover too large a share of its words or
when one repeat is too long.  Two plain rules, a least length and a share of
words in repeated three-word windows, apply as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from showroom.llm.scratch import unused_name
from showroom.llm.words import Words, run_hashes, slices, span_hashes, split_words, text_order

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """Repeats shorter than ``min_repeat`` words are ordinary language.  A
    document fails when longer ones cover over ``max_covered`` of its words, or
    when the longest spans over ``max_longest`` of them."""

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 8
    max_covered: float = 0.4
    max_longest: float = 0.25


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, the length of the longest word sequence that starts there
    and starts at another place of the same document too (0 or 1: none of two
    words or more).

    Ranks of suffixes are refined by doubling the compared length.  After two
    words only suffixes that still share their rank are sorted again, so text
    without repeats costs two sorts.  Common prefixes are then measured by halving
    steps on hashes of word runs, so memory is a fixed multiple of the text's."""
    n = len(words.hashes)
    if n == 0:
        return np.zeros(0, np.int64)
    text = words.text_of()
    last = words.first[1:][text]  # end of the word's document
    order = text_order(text, words.hashes)
    h, t = words.hashes[order], text[order]
    fresh = np.ones(n, bool)
    fresh[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    small = np.int32 if n < 2**31 else np.int64
    rank = np.empty(n, small)
    # A rank is the place of its group's first member in sorted order.
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    del order, h, t, fresh
    width, shared = 1, np.arange(n, dtype=small)
    pairs = shared[:0]
    while True:
        size = np.bincount(rank[shared], minlength=n)
        shared = shared[size[rank[shared]] > 1]
        if width == 2:
            pairs = shared
        if not len(shared):
            break
        ahead = shared + width
        following = np.where(ahead < last[shared], rank[np.minimum(ahead, n - 1)], -1)
        order = np.argsort(rank[shared] * np.int64(n + 1) + following)
        group, following, members = rank[shared][order], following[order], shared[order]
        at = np.arange(len(members), dtype=small)
        new_group = np.ones(len(members), bool)
        new_group[1:] = group[1:] != group[:-1]
        new_part = new_group.copy()
        new_part[1:] |= following[1:] != following[:-1]
        begun = np.maximum.accumulate(np.where(new_group, at, 0))
        rank[members] = group + np.maximum.accumulate(np.where(new_part, at, 0)) - begun
        width *= 2
    reach = np.zeros(n, np.int64)
    if len(pairs):
        suffixes = pairs[np.argsort(rank[pairs])]
        left, right = suffixes[:-1], suffixes[1:]
        run, end = run_hashes(words.hashes), np.where(text[left] == text[right], np.minimum(last[left] - left, last[right] - right), 0)
        common = np.zeros(len(left), np.int64)
        while width:
            fits = np.flatnonzero(common + width <= end)
            a, b = (side[fits] + common[fits] for side in (left, right))
            common[fits[run(a, width) == run(b, width)]] += width
            width //= 2
        np.maximum.at(reach, left, common)
        np.maximum.at(reach, right, common)
    return reach


def covered(reach: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    starts = np.flatnonzero(reach >= least)
    change = np.bincount(starts, minlength=len(reach) + 1) \
        - np.bincount(starts + reach[starts], minlength=len(reach) + 1)
    return np.cumsum(change)[:-1] > 0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _repeated_lines(words: Words, inside: np.ndarray) -> np.ndarray:
    """Lines holding a word that equal an earlier line, for each text."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    texts = np.flatnonzero(np.diff(offsets))
    starts = np.sort(np.concatenate([offsets[:-1][texts], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:][texts], breaks]))
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=total[1:])
    # A text that ends in a line break has an empty last line, which has no word.
    full = (ends > starts)
    full[full] = total[ends[full]] > total[starts[full]]
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, "right") - 1
    line = span_hashes(data, starts, ends)
    order = text_order(text, line)
    again = (line[order][1:] == line[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(offsets) - 1)


FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64(), "covered_words": pa.int64(), "longest_repeat": pa.int64(),
          "base_failed": pa.bool_(), "kept": pa.bool_()}
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "covered_words long, longest_repeat long, base_failed boolean, kept boolean")


def measure(column: pa.Array, limits: RepetitionLimits = RepetitionLimits()) -> pa.StructArray:
    """Counts and verdict of each text of an Arrow column."""
    parts = []
    for _, piece in slices(column):
        words = split_words(piece)
        inside = np.zeros(len(words.data) + 1, np.int8)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        # Two texts can touch, so that one word ends where the next one starts.
        inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
        n = np.diff(words.first)
        reach = repeat_lengths(words)
        repeat_words = _per_text(covered(reach, 3), words.first)
        cover = _per_text(covered(reach, limits.min_repeat), words.first)
        longest = np.zeros(len(n), np.int64)
        np.maximum.at(longest, words.text_of(), np.where(reach >= limits.min_repeat, reach, 0))
        failed = (n < limits.min_words) | (100 * repeat_words > limits.max_window_percent * n)
        kept = ~failed & (cover <= limits.max_covered * n) & (longest <= limits.max_longest * n)
        parts.append([n, _per_text(inside & ((words.data & 0xC0) != 0x80), words.offsets),
                      _per_text(_IS_SYMBOL[words.data], words.offsets), _repeated_lines(words, inside),
                      repeat_words, cover, longest, failed, kept])
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [[]] * len(FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values(), strict=True)],
                                      names=list(FIELDS))


def repetition(text: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Struct column of :data:`FIELDS` for a text column."""

    @arrow_udf(f"struct<{', '.join(f.replace(' ', ':', 1) for f in SCHEMA.split(', '))}>")
    def report(column: pa.Array) -> pa.Array:
        return measure(column, limits)

    return report(text)


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), repeated rows included,
    with its counts and whether it is kept.

    A null text counts as empty; texts without enough words fail.  Nothing is
    shuffled, and other columns of ``docs`` play no part."""
    return docs.select("doc_id", repetition(F.col("text"), limits).alias("r")).select("doc_id", "r.*")


def keep_unrepetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Rows of ``docs`` that pass the quality rules, with all their columns."""
    verdict = unused_name(docs, "verdict")
    return docs.withColumn(verdict, repetition(F.col("text"), limits)["kept"]).filter(F.col(verdict)).drop(verdict)


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and verdicts of the whole document table."""
    return repetition_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
