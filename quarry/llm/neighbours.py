"""Nearest neighbours through low-dimensional projections.

Vectors are projected to a few dimensions with random Gaussian directions. The squared
projected distance of two vectors, divided by their squared distance, then follows a
chi-square distribution. So once a query has ten neighbours within distance d, a vector
whose projection lies further away than the distribution allows for d is nearer than d only
with a small, chosen chance, and the search stops there.

A kd-tree over the projections, fitted on a bounded sample, cuts all vectors into cells. A
query first searches its own cell, then every cell that the test cannot rule out. In a cell,
vectors are verified in the order of their projected distance until the test holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir

DIRECTIONS = 8
CONFIDENCE = 0.97
CELL_ROWS = 4096  # vectors in one group; a cell of more is searched in parts
QUERY_ROWS = 2048  # queries in one group
SAMPLE_ROWS = 1 << 15  # vectors that the tree is fitted on
MOST_CELLS = 1 << 12
_STEP = 64
_ROUNDING = 1 + 1e-6


def chi_square_limit(confidence: float = CONFIDENCE, degrees: int = DIRECTIONS) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 4
        below = 1 - math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (low, x * 2) if below > confidence else (x * 2, high)
    return low


class Tree(NamedTuple):
    """Cells of a kd-tree as boxes in the projected space, and the directions projected on."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("ij,jk->ik", vectors, self.directions)  # the same sums for equal vectors in any batch

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each cell: 0 inside."""
        out = np.zeros((len(points), len(self.low)))
        for i in range(points.shape[1]):
            x = points[:, i, None]
            out += np.maximum(0, np.maximum(self.low[:, i] - x, x - self.high[:, i])) ** 2
        return out


def fit_tree(sample: np.ndarray, dimensions: int, cells: int) -> Tree:
    """Halve the sample at the median of its widest direction until there are so many cells."""
    directions = np.random.default_rng(11).standard_normal((dimensions, DIRECTIONS))
    tree = Tree(directions, np.full((1, DIRECTIONS), -np.inf), np.full((1, DIRECTIONS), np.inf))
    parts = [(tree.project(sample), tree.low[0], tree.high[0])]
    while len(parts) < cells:
        parts.sort(key=lambda p: len(p[0]))
        points, low, high = parts.pop()
        spread = np.ptp(points, axis=0) if len(points) else np.zeros(DIRECTIONS)
        if not spread.any():
            parts.append((points, low, high))
            break
        i = int(spread.argmax())
        cut = (points[:, i].min() + points[:, i].max()) / 2 if np.median(points[:, i]) == points[:, i].max() else np.median(points[:, i])
        lower, upper = high.copy(), low.copy()
        lower[i] = upper[i] = cut
        parts += [(points[points[:, i] <= cut], low, lower), (points[points[:, i] > cut], upper, high)]
    return Tree(directions, np.array([p[1] for p in parts]), np.array([p[2] for p in parts]))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, embedding) of finite vectors other than zero, all of the most frequent length, and that length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .filter(finite & F.exists("embedding", lambda x: x != 0)))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("embedding") == (length["length"] if length else 0)), length["length"] if length else 0


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank, vec_id, score (Euclidean distance).

    ``is_query`` is an SQL condition on vec_id. Every vector is indexed and can be found;
    each true neighbour is missed with a chance of at most about ``1 - confidence``. Ties go
    to the smaller vec_id. Vectors that are NULL, zero, of an unusual length, or hold a NULL
    or non-finite component take no part, nor do rows without vec_id. A query with fewer
    than k candidates gets them all. Rows that repeat a vec_id are candidates of their own,
    but never of a query with that id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows, length = _usable(vectors)
    total = rows.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / max(1, total)) * (1 << 30))
    sample = rows.filter(chosen).select("embedding").toArrow().column("embedding")
    tree = fit_tree(_matrix(sample) if len(sample) else np.zeros((0, length)), length, min(MOST_CELLS, 1 + total // CELL_ROWS))
    shared, limit = spark.sparkContext.broadcast(tree), chi_square_limit(confidence)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = shared.value.distances(shared.value.project(_matrix(batch.column("embedding")))).argmin(axis=1)
                yield batch.append_column("cell", pa.array(cell, pa.int32()))

    def to_other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = shared.value.distances(shared.value.project(_matrix(batch.column("embedding"))))
                reach = batch.column("bound").to_numpy(zero_copy_only=False)[:, None] ** 2 * limit * _ROUNDING
                home = batch.column("cell").to_numpy(zero_copy_only=False)
                query, cell = np.nonzero((away <= reach) & (np.arange(away.shape[1]) != home[:, None]))
                yield batch.take(pa.array(query)).set_column(batch.schema.get_field_index("cell"), "cell", pa.array(cell, pa.int32()))

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if points.num_rows and queries.num_rows:
            ids, data = points.column("vec_id").to_numpy(), _matrix(points.column("embedding"))
            projected, wanted = shared.value.project(data), _matrix(queries.column("query"))
            for query_id, bound, q, p in zip(queries.column("query_id").to_pylist(), queries.column("bound").to_pylist(),
                                             wanted, shared.value.project(wanted)):
                away = ((projected - p) ** 2).sum(axis=1)
                order = np.argsort(away, kind="stable")
                order = order[ids[order] != query_id]
                best_d, best_id, at, step = np.zeros(0), np.zeros(0, np.int64), 0, _STEP
                while at < len(order) and away[order[at]] <= bound ** 2 * limit * _ROUNDING + 1e-18:
                    now = order[at:at + step]
                    best_d = np.concatenate((best_d, np.sqrt(((data[now] - q) ** 2).sum(axis=1))))
                    best_id = np.concatenate((best_id, ids[now]))
                    keep = np.lexsort((best_id, best_d))[:k]
                    best_d, best_id = best_d[keep], best_id[keep]
                    bound = min(bound, best_d[-1]) if len(keep) == k else bound
                    at, step = at + step, step * 2
                found.append((query_id, best_id, best_d))
        return pa.table({"query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                         "vec_id": pa.array(np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)])),
                         "score": pa.array(np.concatenate([f[2] for f in found] or [np.zeros(0)]))})

    indexed = rows.mapInArrow(to_cells, "vec_id long, embedding array<double>, cell int").checkpoint()
    cells = indexed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts"))

    def searched(queries: DataFrame) -> DataFrame:
        """Every query against all vectors of its cell, in groups of bounded size."""
        groups = cells.join(queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks")), "cell")
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        points = (indexed.join(groups, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
                  .withColumn("block", each("blocks")).select("cell", "part", "block", "vec_id", "embedding"))
        asked = (queries.join(groups, "cell").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks"))
                 .withColumn("part", each("parts"))
                 .selectExpr("cell as to_cell", "part as to_part", "block as to_block", "query_id", "embedding as query", "bound"))
        return points.groupBy("cell", "part", "block").cogroup(asked.groupBy("to_cell", "to_part", "to_block")).applyInArrow(search, "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        """A query has at most k rows from each group it visited."""
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    queries = indexed.filter(is_query).select(F.col("vec_id").alias("query_id"), "embedding", "cell",
                                              F.lit(float("inf")).alias("bound"))
    near = best(searched(queries)).checkpoint()
    bounds = near.filter(F.col("rank") == k).select("query_id", F.col("score").alias("known"))
    again = (queries.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("known", "bound")).drop("known")
             .mapInArrow(to_other_cells, queries.schema))
    return best(near.drop("rank").union(searched(again.checkpoint()))).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 100 = 0")
