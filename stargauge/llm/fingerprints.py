"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The hash picks a bin, and a bin keeps its smallest value.
Empty bins copy a full one, found by a fixed sequence of bins that is the same for all texts
(optimal densification), and the lowest bits of all bins are packed. The share of equal bins,
less what equal bits by chance add, estimates the Jaccard similarity of two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import mix, scan_words, shingle_hashes

WORDS = 5
BINS = 512
BITS = 4
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _donors(attempt: int) -> np.ndarray:
    """The bin that each bin would copy at an attempt."""
    bins = np.arange(BINS, dtype=np.uint64)
    return (mix(bins * np.uint64(0x100000001B3) + np.uint64(attempt + 1)) % np.uint64(BINS)).astype(np.int64)


def _filled(values: np.ndarray) -> np.ndarray:
    """Give every empty bin of texts with any shingle the value of its first full donor."""
    full = values != _EMPTY
    row, bin_ = np.nonzero(~full & full.any(axis=1)[:, None])
    out, attempt = values.copy(), 0
    while len(row):
        donor = _donors(attempt)[bin_]
        found = full[row, donor]
        out[row[found], bin_[found]] = values[row[found], donor[found]]
        row, bin_, attempt = row[~found], bin_[~found], attempt + 1
    return out


def pack_fingerprints(texts: pa.Array) -> Iterator[bytes]:
    """One fingerprint of BINS * BITS bits per text; all zero for a text without words."""
    for at in range(0, len(texts), 1000):
        for words in scan_words(texts.slice(at, 1000)):
            shingles = [shingle_hashes(words.hashes[a:b], WORDS) for a, b in zip(words.edges[:-1].tolist(), words.edges[1:].tolist())]
            hashed = np.concatenate([np.zeros(0, np.uint64), *shingles])
            row = np.repeat(np.arange(words.rows), list(map(len, shingles)))
            values = np.full(words.rows * BINS, _EMPTY)
            np.minimum.at(values, row * BINS + (hashed >> np.uint64(40)).astype(np.int64) % BINS, hashed & np.uint64((1 << 40) - 1))
            values = _filled(values.reshape(-1, BINS))
            low = np.where(values == _EMPTY, 0, values & np.uint64((1 << BITS) - 1)).astype(np.uint8)
            packed = low[:, ::2] << 4 | low[:, 1::2]
            some = (values != _EMPTY).any(axis=1)
            packed[some & ~packed.any(axis=1), 0] = 16  # all zero is kept for texts without words
            yield from map(bytes, packed)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text as binary; null and empty texts share that of no words."""

    @F.arrow_udf("binary")
    def build(texts: pa.Array) -> pa.Array:
        return pa.array(pack_fingerprints(texts), pa.binary())

    return build(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Two texts without words are alike; one such text is unlike any other. Null if either is null.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        known = [x is not None and y is not None for x, y in zip(a.to_pylist(), b.to_pylist())]
        none = bytes(BINS * BITS // 8)
        x, y = (np.frombuffer(b"".join(v or none for v in c.to_pylist()), np.uint8).reshape(-1, len(none)) for c in (a, b))
        differ = x ^ y
        equal = ((differ & 15) == 0).sum(axis=1) + ((differ >> 4) == 0).sum(axis=1)
        chance = 0.5 ** BITS
        found = np.clip((equal / BINS - chance) / (1 - chance), 0, 1)
        found[x.any(axis=1) != y.any(axis=1)] = 0
        return pa.array(found, pa.float64(), mask=~np.array(known, bool))

    return compare(a, b)
