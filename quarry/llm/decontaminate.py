"""Find benchmark text inside training documents, and take it out.

The benchmark's word windows become a hash set that every task holds; documents are
scanned once, without a shuffle, and each hash hit is verified on the words themselves.
The hash set's size is bounded: a benchmark larger than ``BLOCK_BYTES`` is searched for
in several passes, each with one part of its items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, Words, ngrams, slices, split_words
from quarry.session import shared_dir

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20

_FOUND = "n_words long, spans array<struct<first_word:int,end_word:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))


class WindowIndex:
    """Hash set of the items' word windows, with the words and item ids behind each hash."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        for item_id, text in items:
            words = split_words(pa.array([text], pa.string()), ALPHANUMERIC)
            count = len(words.hashes)
            size = min(window, count)
            if size:
                hashes[size].append(ngrams(words.hashes, size))
                for i in range(count - size + 1):
                    self.items[words.phrase(i, i + size)].add(item_id)
        self.hashes = {size: np.unique(np.concatenate(found)) for size, found in hashes.items()}
        self.maybe = {}
        for size, found in self.hashes.items():
            self.maybe[size] = np.zeros(1 << 20, bool)
            self.maybe[size][found & np.uint64((1 << 20) - 1)] = True

    def hits(self, words: Words) -> dict[int, list[tuple[int, int, set[str]]]]:
        """By text: verified occurrences as (first word, end word, item ids)."""
        found = defaultdict(list)
        for size, known in self.hashes.items():
            grams = ngrams(words.hashes, size)
            at = np.flatnonzero(self.maybe[size][grams & np.uint64((1 << 20) - 1)])
            at = at[np.isin(grams[at], known)]
            texts = np.searchsorted(words.first, at, "right") - 1
            for start, text in zip(at.tolist(), texts.tolist()):
                if start + size <= words.first[text + 1]:
                    items = self.items.get(words.phrase(start, start + size))
                    if items:
                        offset = int(words.first[text])
                        found[text].append((start - offset, start - offset + size, items))
        return found


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint spans that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _parts(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The items in parts of about ``block_bytes`` of text; items without text are in none."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text") \
        .filter(F.col("text").isNotNull())
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [items.filter(part == i) for i in range(parts)]


def _share(items: DataFrame, window: int) -> Broadcast[WindowIndex]:
    index = WindowIndex(((r["item_id"], r["text"]) for r in items.toLocalIterator()), window)
    return items.sparkSession.sparkContext.broadcast(index)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, spans, items.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z. A
    window is ``window`` consecutive words of an item, or all words of a shorter item.
    ``spans`` holds the word ranges covered by windows, merged; ``items`` the ids of the
    items they come from, sorted as text. NULL and empty texts have no words; items that
    are empty or NULL match nothing; a NULL item id counts as the empty text. Repeated
    documents or items are each treated alike. Other columns of either table are ignored.
    """
    shared_dir(docs.sparkSession)
    rows, parts = docs.select("doc_id", "text"), _parts(benchmark, block_bytes)
    for i, items in enumerate(parts):
        last = i == len(parts) - 1
        schema = f"doc_id {dict(docs.dtypes)['doc_id']}, " + ("" if last else "text string, ") + _FOUND
        rows = rows.mapInArrow(_finder(_share(items, window), last), schema)
        if not last:  # so that a task never holds two parts
            rows = rows.checkpoint()
    return rows


def _finder(shared, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                part = batch.slice(start, len(texts))
                words = split_words(texts, ALPHANUMERIC)
                spans, items = [[]] * len(texts), [[]] * len(texts)
                if "spans" in part.schema.names:
                    spans = [[(s["first_word"], s["end_word"]) for s in x] for x in part.column("spans").to_pylist()]
                    items = part.column("items").to_pylist()
                for text, hits in index.hits(words).items():
                    spans[text] = merged([*spans[text], *((a, b) for a, b, _ in hits)])
                    items[text] = sorted(set(items[text]).union(*(ids for *_, ids in hits)))
                spans = [[{"first_word": a, "end_word": b} for a, b in x] for x in spans]
                columns = {"doc_id": part.column("doc_id")} | ({} if last else {"text": texts})
                yield pa.RecordBatch.from_pydict(columns | {
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "spans": pa.array(spans, _SPANS), "items": pa.array(items, pa.list_(pa.string()))})
    return scan


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without the words that benchmark windows cover; columns stay as they are.

    A text is cut until no window occurs in it, also none that a cut brought together.
    A document of which no word remains is dropped; one without any hit stays exactly as
    it is, NULL and empty texts included.
    """
    shared_dir(docs.sparkSession)
    parts = _parts(benchmark, block_bytes)
    if len(parts) == 1:
        return docs.mapInArrow(_remover(_share(parts[0], window)), docs.schema)
    turn = clean = 0  # a cut may bring together a window of any other part
    while clean < len(parts):
        cuts = docs.sparkSession.sparkContext.accumulator(0)
        docs = docs.mapInArrow(_remover(_share(parts[turn % len(parts)], window), cuts), docs.schema).checkpoint()
        turn, clean = turn + 1, 1 if cuts.value else clean + 1
    return docs


def cut(index: WindowIndex, text: str) -> str | None:
    """The text without any window of the index, or None if no word remains."""
    while True:
        words = split_words(pa.array([text], pa.string()), ALPHANUMERIC)
        hits = index.hits(words).get(0)
        if not hits:
            return text if len(words.hashes) else None
        data, kept, at = text.encode(), [], 0
        for first, end in merged((a, b) for a, b, _ in hits):
            kept.append(data[at:words.starts[first]])
            at = int(words.ends[end - 1])
        text = b"".join([*kept, data[at:]]).decode()


def _remover(shared, cuts=None):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            column = batch.schema.get_field_index("text")
            for start, texts in slices(batch.column(column)):
                part = batch.slice(start, len(texts))
                if hit := index.hits(split_words(texts, ALPHANUMERIC)):
                    if cuts is not None:
                        cuts.add(len(hit))
                    new = texts.to_pylist()
                    for text in hit:
                        new[text] = cut(index, new[text])
                    part = part.set_column(column, part.schema.field(column), pa.array(new, texts.type))
                    part = part.filter(pa.array([t not in hit or new[t] is not None for t in range(len(new))]))
                yield part
    return scan


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark windows, and from how many items."""
    found = find_benchmark_text(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
