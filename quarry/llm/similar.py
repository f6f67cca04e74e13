"""Exact similarity join of documents on their word n-grams.

A document is the set of its n-grams. Two documents are linked when the Jaccard
similarity of their sets reaches the threshold. The join loses no link and compares few
pairs:

1. The n-grams are hashed into groups, and the counts per group are the document's point.
   The overlap of two sets is at most the summed minima of their points' coordinates. Over
   many more groups, more still for long texts, only the counts' parities are kept, one bit
   each: where they differ, the sets do too.
2. Points are reached through cells. Linked sets must share one of the first
   ``n - ceil(threshold * n) + 1`` n-grams in any fixed order, so each of these is a cell.
   The order puts n-grams of rarely used groups first, by the group totals of the whole
   corpus, so passages that many documents quote seldom become cells.
3. In each cell every set is compared with the cell's smallest one. Only sets that
   are still in different components are then compared with each other. A cell of
   thousands of near copies thus costs as many comparisons as it has members.
4. Pairs that pass the bound are verified on their whole n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.texts import texts_of
from quarry.llm.words import ngrams, shingles, slices, split_words
from quarry.session import shared_dir

COORDINATES = 64
PARITIES = 1024
ORDER_GROUPS = 1 << 14


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each run of rows with the sorted n-gram set of every text."""
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            words = split_words(texts)
            grams = ngrams(words.hashes, n)
            yield batch.slice(start, len(texts)), [np.unique(shingles(words, i, grams, n)) for i in range(len(texts))]


def _group(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(ORDER_GROUPS)).astype(np.int64)


def _parities(grams: np.ndarray, groups: int) -> np.ndarray:
    """Whether each of so many groups holds an odd number of n-grams, 64 groups in a number."""
    odd = np.bincount((grams >> np.uint64(40) & np.uint64(groups - 1)).astype(np.int64), minlength=groups) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _group_totals(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of the ORDER_GROUPS groups."""
    def count(batches):
        totals = np.zeros(ORDER_GROUPS, np.int64)
        for _, sets in _sets(batches, n):
            totals += np.bincount(_group(np.concatenate(sets)), minlength=ORDER_GROUPS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"group": pa.array(used, pa.int32()), "total": pa.array(totals[used])})

    totals = np.zeros(ORDER_GROUPS, np.int64)
    for row in docs.select("text").mapInArrow(count, "group int, total long").groupBy("group").agg(F.sum("total")).collect():
        totals[row[0]] = row[1]
    return totals


def _required(size: int, threshold: Fraction) -> int:
    """Least overlap of a set of this size with any set it is linked to."""
    return math.ceil(threshold * size)


def _points(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Per document: the size of its set, its point and its cells."""
    totals = docs.sparkSession.sparkContext.broadcast(_group_totals(docs, n))

    def describe(batches):
        for rows, sets in _sets(batches, n):
            points, cells, parities, wide = [], [], [], []
            for grams in sets:
                points.append(np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=COORDINATES))
                parities.append(_parities(grams, PARITIES))
                # Half as many groups as n-grams tell sets of any size apart.
                groups = 1 << max(0, len(grams) // 2 - 1).bit_length()
                wide.append(_parities(grams, groups) if groups > PARITIES else [])
                order = np.lexsort((grams, totals.value[_group(grams)]))
                cells.append(grams[order[:len(grams) - _required(len(grams), threshold) + 1]].view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_shingles": pa.array([len(g) for g in sets], pa.int64()),
                "point": pa.array(points, pa.list_(pa.int32())), "parity": pa.array(parities, pa.list_(pa.int64())),
                "wide": pa.array(wide, pa.list_(pa.int64())),
                "cells": pa.array(cells, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, point array<int>, parity array<long>, "
                  "wide array<long>, cells array<long>")


def _sizes_and_parities_fit(threshold: Fraction) -> str:
    """SQL: sets a and b may reach the threshold by their sizes and by the parities that differ."""
    up, down = threshold.numerator, threshold.denominator
    differing = " + ".join(f"bit_count(a_parity[{i}] ^ b_parity[{i}])" for i in range(PARITIES // 64))
    return (f"{down} * least(a_size, b_size) >= {up} * greatest(a_size, b_size) "
            f"and {down + up} * (a_size + b_size - ({differing})) >= {2 * up} * (a_size + b_size)")


def _wide_parities_fit(threshold: Fraction) -> str:
    """SQL: the same for long texts. Twice as many groups on one side are folded to those of the other."""
    up, down = threshold.numerator, threshold.denominator
    size = "least(size(a_wide), size(b_wide))"
    folded = [f"if(size({x}_wide) = {size}, {x}_wide, zip_with(slice({x}_wide, 1, {size}), "
              f"slice({x}_wide, {size} + 1, {size}), (x, y) -> x ^ y))" for x in ("a", "b")]
    differing = f"aggregate(zip_with({', '.join(folded)}, (x, y) -> bit_count(x ^ y)), 0L, (s, x) -> s + x)"
    return f"{size} = 0 or {down + up} * (a_size + b_size - {differing}) >= {2 * up} * (a_size + b_size)"


def _minima_fit(threshold: Fraction) -> str:
    """SQL: the summed minima of points a and b still allow the threshold."""
    up, down = threshold.numerator, threshold.denominator
    least = "aggregate(zip_with(a_point, b_point, (x, y) -> least(x, y)), 0L, (s, x) -> s + x)"
    return f"{down + up} * {least} >= {up} * (a_size + b_size)"


def _verified(pairs: DataFrame, docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Those pairs (a, b) whose whole n-gram sets reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for i in range(batch.num_rows):
                words = split_words(pa.concat_arrays([batch.column(x)[i:i + 1] for x in ("a_text", "b_text")]))
                grams = ngrams(words.hashes, n)
                both = np.concatenate([np.unique(shingles(words, x, grams, n)) for x in (0, 1)])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(common * threshold.denominator >= (len(both) - common) * threshold.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    texts = texts_of(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
    side = {x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab"}
    return (pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "a_text", "b_text")
            .mapInArrow(compare, "a long, b long").distinct().checkpoint())


def similar_groups(docs: DataFrame, shingle_words: int = 5, threshold: float | Fraction = 0.8) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Words are runs of anything but ASCII white space; A-Z count as a-z. A text with fewer
    words than ``shingle_words`` is one shingle of all of them. A NULL, empty or blank text
    has no shingle and is linked with nothing; neither is a row without doc_id, whose
    component is NULL. Rows that repeat a doc_id are one document, linked through any of
    their texts, and each keeps its own row. Columns other than doc_id and text are ignored.
    """
    shared_dir(docs.sparkSession)
    threshold = Fraction(str(threshold))
    points = _points(docs, shingle_words, threshold).checkpoint()
    usable = points.filter("n_shingles > 0 and doc_id is not null")
    members = usable.select("doc_id", F.explode("cells").alias("cell"))
    # The table of one row per cell is checkpointed before it is joined: the join then has
    # exchanges of its own, whose partitions Spark can split where one cell has very many rows.
    cells = members.groupBy("cell").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .filter("first_id < last_id").select("cell", "first_id").checkpoint()
    shared = members.join(cells, "cell").checkpoint()

    def sets(x: str, *columns: str) -> DataFrame:
        return points.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"{x}_size"),
                             *(F.col(c).alias(f"{x}_{c}") for c in columns))

    def plausible(pairs: DataFrame) -> DataFrame:
        """Pairs whose points allow a link."""
        columns = ("point", "parity", "wide")
        return (pairs.join(sets("a", *columns), "a").join(sets("b", *columns), "b")
                .filter(_sizes_and_parities_fit(threshold)).filter(_wide_parities_fit(threshold)).filter(_minima_fit(threshold))
                .select("a", "b").distinct().checkpoint())

    to_first = shared.filter("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).distinct()
    candidates = plausible(to_first)
    links = _verified(candidates, docs, shingle_words, threshold)

    # What shares a cell but is not connected yet is compared pair by pair.
    so_far = connected_components(links)
    labelled = (shared.join(so_far.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    open_cells = labelled.groupBy("cell").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .filter("x < y").select("cell")
    rest = labelled.join(open_cells, "cell", "left_semi").checkpoint()
    first = rest.filter("doc_id = first_id").select("cell", F.col("component").alias("first_component")).distinct()
    apart = rest.join(first, "cell").withColumn("apart", F.col("component") != F.col("first_component"))
    side = {x: apart.join(sets("doc_id", "parity"), "doc_id").select(
        "cell", F.col("doc_id").alias(x), F.col("component").alias(f"{x}_component"), F.col("apart").alias(f"{x}_apart"),
        F.col("doc_id_size").alias(f"{x}_size"), F.col("doc_id_parity").alias(f"{x}_parity")) for x in "ab"}
    others = side["a"].filter("a_apart").join(side["b"], "cell") \
        .filter(f"a_component <> b_component and (a < b or not b_apart) and {_sizes_and_parities_fit(threshold)}") \
        .select("a", "b").distinct().join(candidates, ["a", "b"], "left_anti")
    more = _verified(plausible(others), docs, shingle_words, threshold)

    groups = connected_components(links.union(more)).withColumnRenamed("node", "doc_id")
    return (points.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, threshold: float | Fraction = 0.8) -> DataFrame:
    """The documents without near copies: of each linked group, the one with the smallest doc_id stays.

    Documents without words and rows without doc_id stay; of rows that repeat a kept doc_id, all stay.
    """
    groups = similar_groups(docs, shingle_words, threshold)
    dropped = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, threshold=0.85)
