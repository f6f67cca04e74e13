"""Words and word n-grams of a batch of texts, as 64-bit hashes in numpy arrays.

All work is on UTF-8 bytes, so a million words cost a few array operations. A word is
a maximal run of word bytes; A-Z count as a-z. Equal words have equal hashes in every
process; different words share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

# Anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# ASCII letters and digits, and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8, so that its powers have the longest period
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of consecutive texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offsets in ``data``
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def phrase(self, start: int, end: int) -> bytes:
        """Words ``start`` to ``end`` in lower case, joined by single spaces."""
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(start, end)).lower()


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A random-looking one-to-one mapping of 64-bit values."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = mix(np.arange(256, dtype=np.uint64), 1)
    codes[65:91] = codes[97:123]
    return codes


_LETTERS = _letters()


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about a megabyte and at most SLICE_ROWS texts, each with its first position.

    A longer text is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, done + SLICE_BYTES, "right"))))
        yield start, texts[start:end]
        start = end


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """All words of the texts; a NULL text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), none.astype(np.uint8))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    first_byte = np.zeros(len(data) + 1, bool)
    first_byte[offsets] = True  # a word never runs on into the next text
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first_byte[1:-1]
    stops[:-1] &= ~inside[1:] | first_byte[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive words; runs that cross into the next text are for the caller to skip."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    count = len(hashes) - n + 1
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:i + count]
    return mix(out, n)


def shingles(words: Words, text: int, grams: np.ndarray, n: int) -> np.ndarray:
    """The n-grams of one text in order, from those of the whole batch; a shorter text is one n-gram of all its words."""
    start, end = words.first[text], words.first[text + 1]
    if end - start >= n:
        return grams[start:end - n + 1]
    return ngrams(words.hashes[start:end], int(end - start)) if end > start else grams[:0]
