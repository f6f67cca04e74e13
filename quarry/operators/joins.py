"""Join operators of the warehouse.

Joins name no algorithm: with adaptive execution on, Spark broadcasts a side
only after measuring it below the broadcast threshold at run time, and
otherwise sort-merges, splitting skewed partitions of a hot key into several
tasks. String keys are compared in their :func:`match_key` form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import match_key


def key_equals(left: Column, right: Column) -> Column:
    """Text keys equal when upper-cased with trailing spaces removed; NULL never matches."""
    return match_key(left) == match_key(right)


def enrich_left(base: DataFrame, base_key: str,
                lookups: Sequence[tuple[DataFrame, str, dict[str, str]]]) -> DataFrame:
    """Chained left joins adding columns from lookups keyed by a text id.

    Each lookup is ``(df, key column, {new name: lookup column})``. Unmatched
    rows get NULLs; a lookup key occurring twice multiplies the base row.
    """
    out = base
    for i, (df, key, columns) in enumerate(lookups):
        alias = f"_k{i}"
        side = df.select(match_key(key).alias(alias),
                         *[F.col(src).alias(name) for name, src in columns.items()])
        out = out.join(side, match_key(base_key) == F.col(alias), "left").drop(alias)
    return out


def join_categories(products: DataFrame, categories: DataFrame, product_key: str = "cat_id",
                    category_key: str = "id") -> DataFrame:
    """Inner join of products to their category; products of an unknown category drop out.

    A category id occurring twice in the master gives the product twice.
    """
    cats = categories.withColumn("_category_match", match_key(category_key))
    return (products.join(cats, match_key(product_key) == F.col("_category_match"), "inner")
            .drop("_category_match"))


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (anti-join).

    NULL parent keys neither match nor hide other orphans, unlike ``NOT IN``.
    """
    parents = parent.select(match_key(parent_key).alias("_parent_key")).where("_parent_key is not null")
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, match_key(child_key) == F.col("_parent_key"), "left_anti"))


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Left-join a fact to dimensions on surrogate keys, adding the named attributes."""
    out = fact
    for dim, key, attributes in dims:
        out = out.join(dim.select(key, *attributes), key, "left")
    return out
