"""Near copies of documents by 64-bit similarity fingerprints.

A fingerprint bit is 1 if it is set in over half of the hashes of a text's word n-grams,
so similar texts differ in few bits. Two documents are linked when at most ``distance`` bits
differ. The search over all fingerprints is exact:

1. The bits are split into partitions, correlated bits together. Each partition i gets a
   threshold t_i. If the thresholds add up to ``distance - partitions + 1``, two linked
   fingerprints differ in at most t_i bits of some partition i (the generalised pigeonhole
   principle). A threshold of -1 leaves a partition out.
2. Thresholds are dealt out by dynamic programming, so that the estimated number of cells and
   candidates is least. Estimates use how often each bit is set; they never decide what is found.
3. A fingerprint is filed in the cells around its bits of a partition: those that differ from
   them in up to half of t_i bits. Fingerprints that meet in a cell are candidates, and those
   that differ in few enough bits of all 64 are links.
4. A large group of near copies meets in the same cells. A fingerprint with more candidates than
   there are cells around all its 64 bits is filed in the latter instead. All who meet there are
   linked, so one link to the cell's least member is enough, and pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import shared_dir

BITS = 64
SEED = 42
CANDIDATE_COST = 16  # of joining and comparing a candidate, in cells filed
_CHUNK = 1 << 16  # n-grams whose bits are unpacked at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    grams = map(joined.__getitem__, map(slice, starts, last))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, len(last)).astype(">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """(doc_id, fingerprint) of every row. N-grams are joined by single spaces, A-Z count as a-z.

    Repeated n-grams count each time; a text with fewer words is one n-gram of all of them.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, fingerprint long")


def _bit_pairs(known: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have both bits i and j set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            both, rows = both + bits.T @ bits, rows + len(bits)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(range(-1, BITS * BITS), pa.int32()),
                                          "n": pa.array([rows, *both.ravel().astype(np.int64)], pa.int64())})

    totals = np.zeros(BITS * BITS + 1)
    for pair, n in known.select("fingerprint").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        totals[pair + 1] = n
    return int(totals[0]), totals[1:].reshape(BITS, BITS)


def _correlated_groups(share: np.ndarray, groups: int) -> list[list[int]]:
    """The bits in groups of about equal size; each grows by the bit most correlated with it."""
    alone = np.diag(share)
    spread = np.sqrt(np.maximum(alone * (1 - alone), 1e-12))
    related = np.abs(share - np.outer(alone, alone)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, out = list(range(BITS)), []
    for i in range(groups):
        group = []
        while len(group) < (BITS + i) // groups:
            group.append(max(left, key=lambda bit: related[bit, group or left].sum()))
            left.remove(group[-1])
        out.append(group)
    return out


def _ball(bits: int, radius: int) -> int:
    """How many values differ from one of so many bits in at most ``radius`` of them."""
    return sum(comb(bits, i) for i in range(radius + 1))


def _costs(differ: np.ndarray, known: int, distance: int) -> list[float]:
    """What a fingerprint's cells and expected candidates in one partition cost, for thresholds -1 to ``distance``.

    ``differ`` holds for each of its bits how likely two fingerprints differ there.
    """
    chance = np.eye(1, distance + 1)[0]  # of differing in 0, 1, ... bits
    for p in differ:
        chance = chance * (1 - p) + np.append(0, chance[:-1]) * p
    within = np.cumsum(chance)
    return [0.0] + [_ball(len(differ), (t + 1) // 2) + CANDIDATE_COST * known * within[t] for t in range(distance + 1)]


def _thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``distance - partitions + 1``, and their cost."""
    best = {0: (0.0, [])}
    for partition in costs:
        options = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, distance - spent + 1):
                option = (cost + partition[t + 1], [*chosen, t])
                options[spent + t + 1] = min(option, options.get(spent + t + 1, option))
        best = options
    return best[distance + 1]


def plan_partitions(share: np.ndarray, known: int, distance: int) -> list[tuple[list[int], int]]:
    """Bits and threshold of each partition, for the number of partitions that costs least.

    ``share[i, j]`` is the share of the ``known`` fingerprints that have both bits i and j set.
    """
    plans = []
    for groups in range(1, distance + 2):
        bits = _correlated_groups(share, groups)
        costs = [_costs(2 * share[b, b] * (1 - share[b, b]), known, distance) for b in bits]
        cost, thresholds = _thresholds(costs, distance)
        plans.append((cost, [(b, t) for b, t in zip(bits, thresholds) if t >= 0]))
    return min(plans)[1]


def _signed(bits: Iterable[int]) -> int:
    """The number with these bits set, as a signed 64-bit one."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _cells(known: DataFrame, bits: list[int], threshold: int) -> DataFrame:
    """(fingerprint, cell, inner) such that fingerprints meet if these bits differ in at most ``threshold``.

    Of two that meet, one must be inner: then they differ in no more than the threshold.
    """
    flips = [_signed(chosen) for n in range((threshold + 1) // 2 + 1) for chosen in combinations(bits, n)]
    return (known.select("fingerprint", F.explode(F.array(*map(F.lit, flips)).cast("array<long>")).alias("flip"))
            .select("fingerprint", F.col("flip").bitwiseXOR(F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))).alias("cell"),
                    (F.bit_count("flip") <= threshold // 2).alias("inner")))


def _shared(cells: DataFrame) -> DataFrame:
    """The rows of cells in which an inner fingerprint meets another one, with the least inner one and their number."""
    # Dealt by cell once, for both the counts and the join. One cell gets at most a row for each fingerprint.
    cells = cells.repartition("cell")
    met = (cells.groupBy("cell").agg(F.count_if("inner").alias("candidates"), F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("least"),
                                     F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y"))
           .filter("candidates > 0 and x < y").select("cell", "candidates", "least"))
    return cells.join(met.hint("merge"), "cell")  # no side is small, whatever its estimate


def linked_fingerprints(known: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``distance`` bits.

    Not every pair is listed, but all that are near each other are connected.
    """
    total, both = _bit_pairs(known)
    plan = plan_partitions(both / max(1, total), total, distance)
    cells = reduce(DataFrame.union, (_cells(known, bits, threshold) for bits, threshold in plan))
    shared = _shared(cells).checkpoint()
    everywhere = _ball(BITS, (distance + 1) // 2)
    load = shared.groupBy("fingerprint").agg(F.sum("candidates").alias("load"))
    few = load.filter(F.col("load") <= everywhere).select("fingerprint")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = (shared.join(few, "fingerprint").select("cell", F.col("fingerprint").alias("a"))
             .join(shared.filter("inner").select("cell", F.col("fingerprint").alias("b")), "cell")
             .filter((F.col("a") != F.col("b")) & near).select("a", "b"))
    many = load.filter(F.col("load") > everywhere).select("fingerprint").checkpoint()
    crowds = (_shared(_cells(many, list(range(BITS)), distance))
              .select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).filter("a <> b"))
    return pairs.union(crowds).distinct()


def similar_fingerprint_groups(docs: DataFrame, shingle_words: int = 5, distance: int = 4) -> DataFrame:
    """Per row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable by links.

    A NULL, empty or blank text has fingerprint zero and is linked like any other. A row without
    doc_id has a fingerprint, but is linked with nothing, and its component is NULL. Rows that repeat
    a doc_id are texts of their own. Columns other than doc_id and text are ignored.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    known = marked.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(linked_fingerprints(known, distance)).withColumnRenamed("node", "fingerprint")
    joined = known.join(parts, "fingerprint").checkpoint()
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = (known.join(joined.join(least, "component").select("fingerprint", "component_id"), "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return (marked.join(groups, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word n-grams differ in at most four bits."""
    return similar_fingerprint_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)
