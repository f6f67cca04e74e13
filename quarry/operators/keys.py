"""Gap-free surrogate keys without a single-partition sort.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort key (Spark samples the
key to pick boundaries, and equal keys land in one range), sorted within each
range, and frozen with a reliable checkpoint so that the ranges and positions
cannot change between the two passes below. The first pass counts rows per
range; those counts, one per partition, are the only thing that reaches the
driver. The second pass adds each range's offset, broadcast as a table with one
row per partition, to the row's position inside its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in its lower 33 bits


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_surrogate_key(df: DataFrame, name: str, order: Sequence[str | Column],
                         partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N without gaps in ``order`` (ascending, NULLs first by default).

    The key column comes first in the result. Rows equal in every ``order``
    column receive consecutive numbers in an unspecified order.
    """
    return number_rows(df, name, order, partitions)[0]


def quantile_groups(df: DataFrame, name: str, order: Sequence[str | Column], groups: int,
                    partitions: int | None = None) -> DataFrame:
    """Split the rows, sorted by ``order``, into ``groups`` numbered groups (like ``ntile``).

    Group sizes differ by at most one and earlier groups are the larger ones.
    The position of each row comes from the distributed numbering above, so no
    single task ever sees all rows.
    """
    numbered, total = number_rows(df, "_position_in_order", order, partitions)
    size, larger = divmod(total, groups)
    pos = F.col("_position_in_order")
    in_larger = larger * (size + 1)
    first_groups = ((pos - 1) / F.lit(size + 1)).cast("long") + 1
    if size:
        rest = F.lit(larger) + ((pos - F.lit(in_larger) - 1) / F.lit(size)).cast("long") + 1
    else:
        rest = F.lit(None)
    group = F.when(pos <= F.lit(in_larger), first_groups).otherwise(rest).cast("int")
    return numbered.withColumn(name, group).drop("_position_in_order")


def number_rows(df: DataFrame, name: str, order: Sequence[str | Column],
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Rows numbered 1..N in ``order`` (first column), and N; see the module notes."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order)
    bucket = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(bucket.cast("long"), _ROW_BITS)
    frozen = (df.repartitionByRange(n, *cols)
              .sortWithinPartitions(*cols)
              .withColumns({"_bucket": bucket, "_position": position})
              .checkpoint(eager=True))
    counts = frozen.groupBy("_bucket").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_bucket"]):
        offsets.append((row["_bucket"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_bucket int, _offset long")
    keyed = frozen.join(F.broadcast(offset_df), "_bucket")
    key = (F.col("_offset") + F.col("_position") + F.lit(1)).cast("long").alias(name)
    return keyed.select(key, *[F.col(c) for c in df.columns]), running


def rank_within(df: DataFrame, name: str, group: str, value: str, descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """``rank()`` of ``value`` within each ``group`` (1 + rows of the group ranked strictly before).

    Rows are numbered once in global (group, value) order with the distributed
    numbering above; a row's rank is the first position of its tie group minus
    the first position of its group, plus one. Both first positions come from
    aggregations, so no task ever holds a whole group, however large one group
    is. NULL groups form one group, as in a window.
    """
    value_order = F.col(value).desc() if descending else F.col(value).asc()
    numbered, _ = number_rows(df, "_global_position", [F.col(group).asc_nulls_first(), value_order],
                               partitions)
    tie_start = numbered.groupBy(F.col(group).alias("_tie_group"), F.col(value).alias("_tie_value")).agg(
        F.min("_global_position").alias("_tie_start"))
    group_start = numbered.groupBy(F.col(group).alias("_start_group")).agg(
        F.min("_global_position").alias("_group_start"))
    ranked = (numbered
              .join(tie_start, F.col(group).eqNullSafe(F.col("_tie_group"))
                    & F.col(value).eqNullSafe(F.col("_tie_value")))
              .join(group_start, F.col(group).eqNullSafe(F.col("_start_group"))))
    rank = (F.col("_tie_start") - F.col("_group_start") + 1).cast("int").alias(name)
    return ranked.select(*[F.col(c) for c in df.columns], rank)
