"""Data-quality operators.

Row checks return the offending rows. Summaries fold many checks of one table
into a single aggregation of ``count_if`` expressions, so a table is scanned
once however many checks run on it, and each task combines its counts before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import load_date, match_key

CHECK_COLUMNS = ("table_name", "check_name", "violations", "passed")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeats and NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return _union_all(parts)


def distinct_values(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Each exact value of each column with its frequency; NULL counts as a value."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values on two or more rows, with the number of rows as ``dupes``; NULL is one value."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dupes"))
            .where(F.col("dupes") > 1))


def count_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key, and all rows; always exactly one row."""
    return df.agg(F.count_if(F.col(key).isNull()).alias("null_rows"),
                  F.count(F.lit(1)).alias("rows"))


def untrimmed(c: str | Column) -> Column:
    """A non-NULL value with leading or trailing space characters."""
    v = F.col(c) if isinstance(c, str) else c
    return v != F.trim(v)


def check_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = F.col(c).isNull()
        cond = e if cond is None else cond | e
    return df.where(cond)


def check_trimmed(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = untrimmed(c)
        cond = e if cond is None else cond | e
    return df.where(cond)


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows starting after they end; a NULL on either side passes."""
    return df.where(F.col(start) > F.col(end))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows with a negative or NULL value; zero passes."""
    return df.where(F.col(column).isNull() | (F.col(column) < 0))


def bad_measures(sales: str = "sls_sales", qty: str = "sls_quantity", price: str = "sls_price") -> Column:
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return s.isNull() | q.isNull() | p.isNull() | (s < 0) | (p <= 0) | (q <= 0)


def check_sales_measures(df: DataFrame) -> DataFrame:
    """Lines with a missing measure, a negative amount, or a quantity or price not above 0."""
    return df.where(bad_measures())


def after_load_date(c: str, as_of: str) -> Column:
    return F.col(c) > load_date(as_of)


def check_not_future(df: DataFrame, column: str, as_of: str) -> DataFrame:
    return df.where(after_load_date(column, as_of))


def outside(c: str, allowed: Sequence[str]) -> Column:
    """A non-NULL value that is not one of ``allowed`` exactly."""
    return F.col(c).isNotNull() & ~F.col(c).isin(*allowed)


def check_allowed_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    return df.where(outside(column, allowed))


def summarize(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """Violation counts of several row checks over one scan of ``df``."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                      for name, cond in checks.items()])
    return check_rows(counts, table_name)


def check_rows(counts: DataFrame, table_name: str) -> DataFrame:
    """A report row for each column of ``counts``, whose only row holds the violations of the check named like the column."""
    long = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("violations"))
        for name in counts.columns])))
    return long.select(F.lit(table_name).alias("table_name"), "check_name", "violations",
                       (F.col("violations") == 0).alias("passed"))


def single_check(table_name: str, check_name: str, offending: DataFrame) -> DataFrame:
    """A check whose violations are the rows of ``offending``."""
    return offending.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"), "violations",
        (F.col("violations") == 0).alias("passed"))


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    parents = parent.select(match_key(parent_key).alias("_parent_key")).where("_parent_key is not null")
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, match_key(child_key) == F.col("_parent_key"), "left_anti"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, non-NULL values, exact distinct non-NULL values, longest text.

    Each column is profiled by its own aggregation over a scan that reads only
    that column, and the results are unioned into one job. Exact distinct
    counts of several columns in one aggregation would copy every row once per
    column before the shuffle; here each shuffle carries only one column's
    distinct values, already de-duplicated map-side.
    """
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    parts = []
    for c in df.columns:
        longest = F.max(F.char_length(F.col(c))) if c in text else F.lit(None)
        parts.append(df.select(c).agg(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"), F.count(F.col(c)).alias("non_null"),
            F.count_distinct(F.col(c)).alias("distinct_values"), longest.cast("int").alias("max_length")))
    return _union_all(parts)


def text_length_violations(df: DataFrame, table_name: str, limit: int) -> DataFrame:
    """Text columns with values longer than ``limit`` characters: how many rows, and the longest."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not text:
        return _empty_lengths(df)
    aggs = []
    for c in text:
        n = F.char_length(F.col(c))
        aggs += [F.count_if(n > limit).alias(f"{c}__v"), F.max(n).alias(f"{c}__m")]
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__v").cast("long").alias("violations"),
                 F.col(f"{c}__m").cast("int").alias("max_length")) for c in text])))
    return (long.where(F.col("violations") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "violations", "max_length"))


def _empty_lengths(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table_name string, column_name string, violations bigint, max_length int")


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


union_all = _union_all


def bag_digest(columns: Sequence[str]) -> Column:
    """An aggregate that is equal for two groups of rows only if both hold the same bag of rows.

    It adds up two 64-bit hashes of each row, so no row is shuffled to compute it.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("string") for seed in (0, 1)]
    return F.concat_ws("/", *sums)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same bag of rows (repeats counted), compared in parallel.

    Only tables whose digests differ are compared row by row: equal values of different types differ in their digests.
    """
    cols = a.columns
    b = b.select(*cols)
    digests = {df.agg(bag_digest(cols)).first()[0] for df in (a, b)}
    return len(digests) == 1 or (a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty())
