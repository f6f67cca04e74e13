"""Store the token ids of a corpus so that any single id can be read directly.

Ids are cut into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1
the next chunk of those ids that need one, and so on. A bitmap at each level marks the ids
that continue, and a rank directory counts the marks before each block of 512, so the place
of an id's next chunk follows from one directory entry and one block of the bitmap. No other
id has to be decoded.

Documents are sorted by doc_id and written as segments of about a million ids: one row each
in a Parquet table, with the packed ids as binary and the directory of its documents.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import work_dir

SEGMENT_IDS = 1 << 20
BLOCK_BITS = 512
CACHE_BYTES = 192 << 20  # of words and their ids, in each worker process
WORD_OVERHEAD = 170  # bytes that a cached word takes besides its letters and ids


def pack_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as levels of chunks, bitmaps and rank directories."""
    out, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 0xFF
        bitmap = np.zeros(-(-len(rest) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
        bitmap[:-(-len(rest) // 8)] = np.packbits(more)
        ranks = np.cumsum(np.bitwise_count(bitmap).reshape(-1, BLOCK_BITS // 8).sum(axis=1), dtype=np.uint64)
        out.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes()
                   + bitmap.tobytes() + (ranks - np.diff(ranks, prepend=np.uint64(0))).astype("<u8").tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return struct.pack("<B", len(out)) + b"".join(out)


class PackedIds:
    """Read access to what pack_ids wrote."""

    def __init__(self, packed: bytes):
        self.levels, at = [], 1
        for _ in range(packed[0]):
            (count,), at = struct.unpack_from("<Q", packed, at), at + 8
            blocks = -(-count // BLOCK_BITS)
            parts = []
            for kind, size in ((np.uint8, count), (np.uint8, blocks * BLOCK_BITS // 8), ("<u8", blocks)):
                parts.append(np.frombuffer(packed, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """Id number i, from one chunk, one bit and one rank for each level it reaches."""
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bitmap[i >> 3] >> (7 - (i & 7)) & 1:
                break
            start = i // BLOCK_BITS * BLOCK_BITS // 8
            before = int(np.bitwise_count(bitmap[start:i >> 3]).sum()) + (int(bitmap[i >> 3]) >> (8 - (i & 7))).bit_count()
            i = int(ranks[i // BLOCK_BITS]) + before
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        below = None
        for chunks, bitmap, _ in reversed(self.levels):
            ids = chunks.astype("<u4")
            if below is not None:
                ids[np.unpackbits(bitmap, count=len(ids)).view(bool)] |= below << 8
            below = ids
        return below


class _Encoder:
    """Ids of whole texts, as bytes of unsigned 32-bit integers.

    Where the tokenizer drops white space and never joins what it separates, a text's ids
    are those of its words one after the other. Each word is then encoded once and looked up
    from there on; for other tokenizers every text is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = self.pieces("a b") == ["a", "b"]
        # A full stop or comma after a letter is encoded apart from the word.
        self.cuts_marks = self.pieces("a.") == ["a", "."] and self.pieces("a,") == ["a", ","]
        normalizer = self.tokenizer.normalizer
        self.lower = bool(normalizer) and normalizer.normalize_str("AZ") == "az"
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a piece
        if suffix:
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def pieces(self, text: str) -> list[str]:
        cut = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in cut.pre_tokenize_str(text)] if cut else [text]

    def add(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keep each word's ids; word i has those from ``ends[i]`` to ``ends[i + 1]``."""
        data, ends = ids.tobytes(), (ends * 4).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip(ends, ends[1:]))))
        self.size += len(data) + sum(map(len, words)) + WORD_OVERHEAD * len(words)

    def learn_plain(self, words: list[bytes]) -> bool:
        """Encode words of letters only in one text; each ends with the only id in it that can end a piece."""
        text = b" ".join(words).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            return False
        self.add(words, ids, np.concatenate(([0], ends)))
        return True

    def learn_any(self, words: list[bytes]) -> None:
        """Encode words in one text, and tell their ids apart by where they come from."""
        texts = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.offsets))
        self.add(words, np.array(found.ids, "<u4"), np.searchsorted(at, starts))

    def learn(self, words: set[bytes]) -> None:
        """Encode new words."""
        marked = [w for w in words if w[-1] in b".," and w[-2:-1].isalpha()] if self.cuts_marks else []
        words = words.difference(marked)
        words.update(w for w in (part for m in marked for part in (m[:-1], m[-1:])) if w not in self.known)
        # Latin letters below U+0130 stay single letters when a tokenizer normalizes them.
        plain = [w for w in words if (t := w.decode()).isalpha() and max(t) < "\u0130"] if self.last.any() else []
        if plain and self.learn_plain(plain):
            words.difference_update(plain)
        if words:
            self.learn_any(list(words))
        for w in marked:
            self.known[w] = self.known[w[:-1]] + self.known[w[-1:]]
            self.size += len(w) + len(self.known[w]) + WORD_OVERHEAD

    def folded(self, text: bytes) -> bytes:
        """The text in lower case if that can't change its ids: a special token may appear only as written."""
        if not self.lower:
            return text
        lower = text.lower()
        return text if any(token in lower for token in self.special) else lower

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [np.array(e.ids, "<u4").tobytes()
                    for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.size > CACHE_BYTES:
            self.known.clear()
            self.size = 0
        texts = [self.folded(t.encode()).split() for t in texts]
        ids = [list(map(self.known.get, words)) for words in texts]
        new = [(i, j) for i, row in enumerate(ids) for j, found in enumerate(row) if found is None]
        if new:
            self.learn({texts[i][j] for i, j in new})
            for i, j in new:
                ids[i][j] = self.known[texts[i][j]]
        return list(map(b"".join, ids))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """A worker process keeps its encoder, and with it the words it has met, from task to task."""
    return _Encoder(tokenizer_json)


def write_token_table(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text, add ``end_id`` to each, and write the ids by ascending doc_id.

    NULL texts count as empty; rows without doc_id come first. Rows that repeat a doc_id
    follow each other in the order of their texts. Other columns are ignored. No segment
    splits a document, so a task holds one segment and one document at most.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        end, number = np.array([end_id], "<u4").tobytes(), 0
        ids, doc_ids, counts, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()),
                "n_ids": pa.array([size], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "counts": pa.array([counts], pa.list_(pa.int64())),
                "packed": pa.array([pack_ids(np.frombuffer(b"".join(ids), "<u4"))], pa.binary())})

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                for doc_id, found in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += (found, end)
                    doc_ids.append(doc_id)
                    counts.append(len(found) // 4 + 1)
                    size += counts[-1]
                    if size >= SEGMENT_IDS:
                        yield segment()
                        ids, doc_ids, counts, size, number = [], [], [], 0, number + 1
        if size:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(segments, "part int, segment int, n_ids long, doc_ids array<long>, counts array<long>, packed binary")
     .write.parquet(path))


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per segment: part, segment, n_ids and ``start``, the number of ids before it. Reads no packed ids."""
    sizes = spark.read.parquet(path).select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return sizes.withColumn("inside", inside).join(before, "part").select(
        "part", "segment", "n_ids", (F.col("part_start") + F.col("inside")).alias("start"))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from the table: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers. Ids are decoded where they are read; only the
    documents' numbers move to be joined with the starts of their segments.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # a worker that reads ids back needs its table of words no longer
        for batch in batches:
            for i in range(batch.num_rows):
                ids = PackedIds(batch.column("packed")[i].as_py()).all()
                ends = np.cumsum(batch.column("counts")[i].values.to_numpy())
                starts = np.concatenate(([0], ends[:-1]))
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.repeat(batch.column("part")[i], len(ends)), "segment": pa.repeat(batch.column("segment")[i], len(ends)),
                    "doc_id": batch.column("doc_ids")[i].values, "inside": pa.array(starts),
                    "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(crc, pa.int64())})

    found = spark.read.parquet(path).select("part", "segment", "doc_ids", "counts", "packed").mapInArrow(
        decode, "part int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_at(spark: SparkSession, path: str, position: int) -> int | None:
    """The id at one position of the whole corpus, or None outside it; only its segment's packed ids are read."""
    place = segment_starts(spark, path).filter((F.col("start") <= position) & (F.col("start") + F.col("n_ids") > position)).first()
    if place is None:
        return None
    row = spark.read.parquet(path).filter((F.col("part") == place["part"]) & (F.col("segment") == place["segment"])) \
        .select("packed").first()
    return PackedIds(bytes(row["packed"]))[position - place["start"]]


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents' ids to a new table in the shared folder and describe them from it."""
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = f"{work_dir(spark, 'tokens')}/ids"
    write_token_table(docs, path, tokenizer_json, end_id)
    return stored_documents(spark, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the stored corpus, how many they are, and their checksum."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
