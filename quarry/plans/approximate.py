"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use Spark's HyperLogLog++ and quantiles its Greenwald-Khanna
style percentile sketch, both merged map-side. Heavy hitters use its
frequent-items sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import month_start
from quarry.plans.gold import STAR_CUSTOMER_COLUMNS, STAR_PRODUCT_COLUMNS, fact_sales, gold_from_extracts
from quarry.plans.reports import order_summary
from quarry.plans.silver import read_silver, silver_sales
from quarry.session import load_time
from quarry.sources.extracts import read_extract

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_monthly(sales: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Exact lines and estimated distinct customers per order month (HyperLogLog++)."""
    rows = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return rows.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", relative_error).alias("customers_est"))


def approx_order_value_quantiles(orders: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of order revenue per order year; rank error about 1/accuracy."""
    per_year = (orders.where(F.col("order_date").isNotNull())
                .groupBy(F.year("order_date").cast("int").alias("year"))
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.percentile_approx("revenue", list(quantiles), accuracy).alias("_values")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("_values").alias("value"))
    return per_year.select("year", "orders", F.inline(pairs)).select(
        "year", F.col("q").cast("double"), "orders", F.col("value").cast("long"))


def approx_top_products(sales: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products with a large share of all sales lines, lines without a product included, in one pass.

    Reported are products whose estimated lines reach 3/4 of ``min_share``. Spark's
    frequent-items sketch tracks ``tracked`` items in each task and is off by a few
    lines in ``tracked`` at most, so all products at ``min_share`` are reported and
    none below half of it.
    """
    most = math.ceil(2 / min_share)
    top = sales.agg(F.expr(f"approx_top_k(sls_prd_key, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("lines"))
    return (top.select("lines", F.inline("top")).where(F.col("item").isNotNull())
            .where(F.col("count") >= F.lit(0.75 * min_share) * F.col("lines"))
            .select(F.col("item").alias("sls_prd_key"), F.col("count").alias("lines_est")))


_DRAW_BUCKETS = 1 << 30
# Where a sales line is stored, which tells equal lines apart.
ROW_PLACE = ("_file", "_row")


def sales_sample_by_category(star: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly for a seed.

    ``star`` also has the columns ROW_PLACE. A row is drawn by a hash of the seed, its place
    and its surrogate keys, so nothing is shuffled, equal rows are drawn one by one, and
    the same stored input gives the same sample under any partitioning.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *ROW_PLACE, "customer_key", "product_key"), F.lit(_DRAW_BUCKETS))
    return star.where(drawn < int(fraction * _DRAW_BUCKETS)).drop(*ROW_PLACE)


def approx_distinct_customers_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_monthly(read_silver(spark, source_dir)["crm_sales_details"])


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(order_summary(read_silver(spark, source_dir)["crm_sales_details"]))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products(read_extract(spark, source_dir, "crm_sales_details", ["sls_prd_key"]))


def sales_sample_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    placed = read_extract(spark, source_dir, "crm_sales_details").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    gold = gold_from_extracts(spark, source_dir)
    star = fact_sales(silver_sales(placed, load_time(spark)), gold.dim_customers, gold.dim_products,
                      STAR_CUSTOMER_COLUMNS, STAR_PRODUCT_COLUMNS, ROW_PLACE)
    return sales_sample_by_category(star)
