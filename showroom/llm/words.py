"""Vectorised word splitting over Arrow text columns.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return, the pattern ``[^\\x20\\x09-\\x0D]+``.  The helpers
work on the UTF-8 buffer of a whole record batch at once, so that no Python
object is made for each word; memory is a fixed multiple of the batch's bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# An odd base keeps every power invertible modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """Words of a batch of texts: ``hashes[i]`` identifies the i-th word, which
    spans bytes ``starts[i]:ends[i]`` of ``data``; those of text ``d`` are
    ``first[d]:first[d + 1]``."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown as longer texts come."""
    if len(_tables.get("up", ())) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            table = np.full(size, np.uint64(base))
            table[0] = 1
            _tables[name] = np.multiply.accumulate(table)
    return _tables["up"], _tables["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, from one running sum over the buffer:
    equal spans have equal hashes wherever they stand."""
    up, down = _powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    terms = (data + np.uint16(1)).astype(np.uint64)
    terms *= up[:len(data)]
    np.cumsum(terms, out=running[1:])
    # Dividing by the power at the start makes the hash independent of place.
    return mix((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """Hashes of runs of ``values``: a function of their starts and common length, which
    needs memory for one running sum only, whatever the length."""
    up, down = _powers(len(values) + 1)
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=running[1:])
    return lambda starts, length: (running[starts + length] - running[starts]) * down[starts]


def text_order(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Order by text, then by 64-bit value: ``np.lexsort((values, text))``, but for the
    order of equal ones, in a single sort.

    The text's number stands before the value's upper bits.  Values that differ in the
    lower bits only are rare; then both keys are sorted."""
    bits = np.uint64(int(text.max(initial=0)).bit_length())
    if not bits:
        return np.argsort(values)
    key = (text.astype(np.uint64) << (np.uint64(64) - bits)) | (values >> bits)
    order = np.argsort(key)
    key, ordered = key[order], values[order]
    unsure = (key[1:] == key[:-1]) & (ordered[1:] != ordered[:-1])
    return np.lexsort((values, text)) if unsure.any() else order


def slices(column: pa.Array, max_bytes: int = 1 << 19):
    """Cut a column into ``(start, piece)`` runs of whole texts of about
    ``max_bytes`` each, so that work arrays stay in cache; a longer text is a
    run of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield start, column.slice(start, stop - start)
        start = stop


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_buffer(column)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    inside = ~blank
    begins = inside.copy()
    begins[1:] &= blank[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]  # a text's first byte starts a word of its own
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside
    stops[1:-1] &= blank[1:]
    after = offsets[1:]
    stops[after[after > 0]] = inside[after[after > 0] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, span_hashes(data, starts, ends), starts, ends,
                 np.searchsorted(starts, offsets).astype(np.int64), offsets)
