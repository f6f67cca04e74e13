"""Periodic runs of words: stretches of a text that repeat the same few words again and again.

A run with period q ends where its last square, w w with q words in w, can't go on. Such a square is
found in the suffix array: the texts that start at its two halves share exactly q words, so both
lie in one interval of suffixes with a common prefix of q words, but in different parts of it.
For each interval only the suffixes of its smaller parts are tested: is the suffix q words later, or q
earlier, in the interval too? That takes about n log n tests for n words. Each square is then moved
to the left as far as its period holds, and squares with the same extent are one run.

Texts are handled together in slices of about a megabyte, as arrays; no tree is built. Equal words
of different texts count as different, so nothing crosses from one text into the next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices

TESTED = 1 << 20  # suffixes tested at once


def _prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 4, ...: the rank of each suffix by so many symbols, until all ranks differ.

    Suffixes with equal ranks have the same symbols there. A rank is the place of the first such
    suffix in sorted order. An extra last element stands for the end.
    """
    n = len(symbols)
    counts = np.bincount(symbols)
    ranks = np.append((np.cumsum(counts) - counts)[symbols], -1)
    levels = [ranks]
    tied, length = np.flatnonzero(counts[symbols] > 1), 1
    while len(tied):
        key = ranks[tied] * (n + 1) + ranks[np.minimum(tied + length, n)] + 1
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        old, place = ranks[tied], np.arange(len(tied))
        first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        differs = np.append(True, key[1:] != key[:-1])
        ranks = ranks.copy()
        ranks[tied] = np.maximum.accumulate(np.where(differs, old + place - first, 0))
        levels.append(ranks)
        tied, length = tied[~(differs & np.append(differs[1:], True))], 2 * length
    return levels


def _next_smaller(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each value of 0 or more, the place of the next one that is smaller (or equal). The last value must be negative."""
    found = np.minimum(np.arange(1, len(values) + 1), len(values) - 1)
    stays = np.less_equal if or_equal else np.less
    open_ = np.flatnonzero(values >= 0)
    while len(open_):
        open_ = open_[~stays(values[found[open_]], values[open_])]
        found[open_] = found[found[open_]]
    return found


def _squares(symbols: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """End and half length of every square that doesn't go on with the same period."""
    n, rank = len(symbols), levels[-1]
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    # How many symbols neighbours in sorted order share; -1 before the first and after the last.
    shared = np.zeros(n + 1, np.int64)
    shared[[0, n]] = -1
    at = np.flatnonzero(symbols[suffixes[1:]] == symbols[suffixes[:-1]]) + 1
    one, other, length = suffixes[at - 1], suffixes[at], np.zeros(len(at), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        length += (ranks[np.minimum(one + length, n)] == ranks[np.minimum(other + length, n)]).astype(np.int64) << level
    shared[at] = length
    # Intervals and their parts: each place in ``at`` begins a part, and the first one of an interval also ends one.
    end, part_end = _next_smaller(shared, False)[at], _next_smaller(shared, True)[at]
    back = shared[::-1]
    start, part_before = n - _next_smaller(back, False)[n - at], n - _next_smaller(back, True)[n - at]
    first = part_before == start
    begins, ends = np.append(at, start[first]), np.append(part_end, at[first])
    start, end, depth = np.append(start, start[first]), np.append(end, end[first]), np.append(length, length[first])
    order = np.lexsort((ends - begins, end, start))
    largest = np.append((start[order][1:] != start[order][:-1]) | (end[order][1:] != end[order][:-1]), True)[:len(order)]
    small = order[~largest]
    sizes = (ends - begins)[small]
    total = np.cumsum(sizes)
    found = []
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, TESTED)), len(small)))
    for low, high in zip(np.append(0, cuts), cuts):
        part, size = small[low:high], sizes[low:high]
        offsets = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        part = np.repeat(part, size)
        suffix, half = suffixes[begins[part] + offsets], depth[part]
        for begin, twin in ((suffix, suffix + half), (suffix - half, suffix - half)):
            near = np.flatnonzero((twin >= 0) & (twin < n))
            near = near[(rank[twin[near]] >= start[part[near]]) & (rank[twin[near]] < end[part[near]])]
            stop = begin[near] + 2 * half[near]
            ended = np.append(symbols, -1)[stop] != symbols[stop - half[near]]
            found.append(stop[ended] * (n + 1) + half[near][ended])
    both = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return both // (n + 1), both % (n + 1)


def maximal_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every stretch that repeats its period at least twice and can't be extended.

    Symbols are numbers from 0 on. Runs come in order of start, then length.
    """
    if not len(symbols):
        return (np.zeros(0, np.int64),) * 3
    levels = _prefix_ranks(symbols)
    end, period = _squares(symbols, levels)
    start = end - 2 * period
    for level in range(len(levels) - 1, -1, -1):
        ranks, step = levels[level], 1 << level
        before = start - step
        same = (before >= 0) & (ranks[np.maximum(before, 0)] == ranks[np.maximum(before + period, 0)])
        start = np.where(same, before, start)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    return start[least], (end - start)[least], period[least]


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Per row: doc_id, its runs (start, length, period; in words from 0) and the text without their repeats.

    A run repeats its smallest period at least ``min_repeats`` (2 or more) times and has ``min_words``
    words or more; runs come in order of start, then period. The text keeps the first period of each run. Its words,
    runs of anything but ASCII white space, are joined by single spaces. A NULL, empty or blank text
    has no run and gives an empty text. Each row counts for itself, so repeated or missing
    ids don't matter. Columns other than doc_id and text are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in slices(batch.column("text")):
                words = [(text.as_py() or "").encode().split() for text in texts]
                numbers, symbols = count(), []
                for text in words:
                    known = defaultdict(numbers.__next__)
                    symbols.append(np.fromiter(map(known.__getitem__, text), np.int64, len(text)))
                first = np.cumsum([0, *map(len, words)])
                start, length, period = maximal_runs(np.concatenate(symbols))
                kept = (length >= min_repeats * period) & (length >= min_words)
                start, length, period = start[kept], length[kept], period[kept]
                order = np.lexsort((period, start))
                start, length, period = start[order], length[order], period[order]
                repeated = np.zeros(first[-1] + 1, np.int64)
                np.add.at(repeated, start + period, 1)
                np.add.at(repeated, start + length, -1)
                repeated = np.cumsum(repeated) > 0
                bounds = np.searchsorted(start, first)
                runs = pa.StructArray.from_arrays([pa.array(start - first[np.searchsorted(first, start, "right") - 1]),
                                                   pa.array(length), pa.array(period)], ["start", "length", "period"])
                plain = [b" ".join(text if low == high else [w for w, again in zip(text, repeated[begin:]) if not again]).decode()
                         for text, begin, low, high in zip(words, first, bounds, bounds[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(offset, len(texts)),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), "text": pa.array(plain, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row: the number of runs, the longest one, and digests of all runs and of the text without repeats.

    Of runs with the greatest length, the one that starts first counts, then the one with the smallest period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (find_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
