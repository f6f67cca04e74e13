"""Character n-grams of a batch of texts, as integer codes, and bounded training samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower case for A-Z; every ASCII character that is no letter is a space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] = _FOLDED[97:123]
_FOLDED[[*range(65), *range(91, 97), *range(123, 128)]] = 0x20


class Letters(NamedTuple):
    """Folded UTF-8 bytes of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each byte belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def fold(texts: pa.Array) -> Letters:
    """A NULL text counts as empty. Each text begins and ends with a space of its own."""
    end, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(end, pc.fill_null(texts.cast(pa.large_string()), ""), end, space)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _FOLDED[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    return Letters(data, offsets - offsets[0])


def grams(data: np.ndarray, smallest: int, largest: int) -> list[np.ndarray]:
    """For each size, the code of the n-gram that starts at each byte: its bytes as one number (8 bytes at most)."""
    first = data.astype(np.uint64)
    codes, out = first, []
    for n in range(1, largest + 1):
        if n > 1:
            codes = (codes[:-1] << np.uint64(8)) | first[n - 1:]
        if n >= smallest:
            out.append(codes)
    return out


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is kept out of training; one without id is not."""
    ids = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(ids.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of their doc_id; all rows of a label that has fewer.

    The choice depends on the rows alone, so it is the same in every run.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == value) & (draw < int(min(1.0, most / count) * (1 << 30))))
    return rows.filter(chosen)
