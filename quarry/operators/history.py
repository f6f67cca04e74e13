"""Version history: newest record per key, and validity periods of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.keys import number_rows


def _descending_sort_value(c: Column, data_type: T.DataType) -> Column:
    """A value that sorts ascending exactly when ``c`` sorts descending."""
    if isinstance(data_type, T.DateType):
        return -F.unix_date(c)
    if isinstance(data_type, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(data_type, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", c, epoch)
    if isinstance(data_type, T.NumericType):
        return -c
    raise TypeError(f"cannot order {data_type} descending")


def latest_record(df: DataFrame, latest: str, tiebreak: Sequence[str]) -> Column:
    """An aggregate picking the newest row of a group as a struct of all columns.

    Rows compare by ``latest`` descending with NULLs last, then by the
    ``tiebreak`` columns ascending with NULLs first. Because the choice is a
    ``min`` over a struct it is associative and commutative: Spark combines it
    map-side before the shuffle, a hot key costs one row per task, and merging
    batches in any order or twice gives the same winner.
    """
    field = df.schema[latest]
    order = [F.col(latest).isNull().alias("_missing"),
             _descending_sort_value(F.col(latest), field.dataType).alias("_newest")]
    order += [F.col(c) for c in tiebreak]
    payload = [F.col(c).alias(f"_v_{c}") for c in df.columns]
    return F.min(F.struct(*order, *payload))


def keep_latest(df: DataFrame, keys: Sequence[str], latest: str,
                tiebreak: Sequence[str] | None = None) -> DataFrame:
    """The newest row per key (top one per group), all columns kept in their order.

    Ties on ``latest`` are broken by ``tiebreak``, by default every other
    column in schema order, so the result never depends on row order.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != latest]
    best = (df.groupBy(*keys)
            .agg(latest_record(df, latest, tiebreak).alias("_best")))
    return best.select(*[F.col(f"_best._v_{c}").alias(c) for c in df.columns])


def with_neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  columns: dict[str, str], offset: int) -> DataFrame:
    """Add values of the next (``offset`` 1) or previous (-1) row of the same key in ``order``.

    Rows are numbered once in global (keys, order) order with the distributed
    numbering of ``quarry.operators.keys``; a row then meets its neighbour
    through an equi-join on the position, which is unique, so no task ever
    holds all rows of one key (NULL keys form one key, as in a window). The
    neighbour's values are NULL where it belongs to another key or does not
    exist. Rows tied in every order column are ordered arbitrarily.
    """
    full_order = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered, _ = number_rows(df, "_position", full_order, None)
    neighbor = numbered.select(
        (F.col("_position") - F.lit(offset)).alias("_neighbor_position"),
        *[F.col(k).alias(f"_neighbor_key_{i}") for i, k in enumerate(keys)],
        *[F.col(src).alias(f"_neighbor_{name}") for name, src in columns.items()])
    joined = numbered.join(neighbor, F.col("_position") == F.col("_neighbor_position"), "left")
    same = F.col("_neighbor_position").isNotNull()
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_neighbor_key_{i}"))
    return joined.select(*[F.col(c) for c in df.columns if c not in columns],
                         *[F.when(same, F.col(f"_neighbor_{name}")).alias(name) for name in columns],
                         same.alias("_has_neighbor"))


def derive_end_dates(df: DataFrame, keys: Sequence[str], start: str, end: str,
                     tiebreak: Sequence[str] = ()) -> DataFrame:
    """A version ends where the next version of the same key starts; the last stays open.

    Versions are ordered by ``start`` ascending with NULLs first, then
    ``tiebreak``. The exported end value is replaced. Intervals are half-open:
    no day is subtracted. Columns keep their order.
    """
    order = [F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    with_next = with_neighbor(df, keys, order, {end: start}, 1)
    return with_next.select(*df.columns)

