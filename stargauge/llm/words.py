"""Words and word shingles of whole Arrow text batches as 64-bit hashes, in numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Null texts have no words. Texts are scanned a
quarter of a megabyte at a time, so memory does not follow the size of a batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCAN_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True

# An odd base has an inverse modulo 2^64, so a word's polynomial hash is a difference of
# running sums shifted back to the word's start.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results per row stay small in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class Words(NamedTuple):
    """The words of rows ``first .. first + rows - 1`` of a batch.

    ``edges[i]:edges[i + 1]`` are the words of row ``first + i``; ``hashes``, ``starts`` and
    ``ends`` have one entry per word, positions counting in ``data`` (lower-cased bytes).
    """

    first: int
    rows: int
    edges: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SCAN_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each text (one more than texts) and the bytes of a string array."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return offsets, data


def row_spans(offsets: np.ndarray, limit: int = SCAN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes, or of one longer text."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def scan_words(texts: pa.Array) -> Iterator[Words]:
    """Hash every word of every text of the array."""
    offsets, raw = text_bytes(texts)
    for first, last in row_spans(offsets):
        low = offsets[first]
        data = _LOWER[raw[low:offsets[last]]]
        bounds = offsets[first:last + 1] - low
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_WHITE[data]
        # A word also ends where its text ends.
        begins = inside[1:] & ~inside[:-1]
        firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[firsts] = inside[1:][firsts]
        stops = inside[:-1] & ~inside[1:]
        lasts = bounds[1:][bounds[:-1] < bounds[1:]]
        stops[lasts] = inside[:-1][lasts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
        edges = np.searchsorted(starts, bounds)
        yield Words(first, last - first, edges, hashes, starts, ends, data)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the whole sequence as one when it is shorter."""
    size = min(size, len(hashes))
    if size == 0:
        return hashes[:0]
    last = len(hashes) - size + 1
    out = np.full(last, size, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x2545F4914F6CDD1D) + hashes[k:k + last]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text of the array, in row order."""
    for words in scan_words(texts):
        edges = words.edges
        for i in range(words.rows):
            found = shingle_hashes(words.hashes[edges[i]:edges[i + 1]], size)
            found.sort()
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield words.first + i, found
