"""Gold layer: the customer and product dimensions and the sales fact.

The dimensions carry gap-free surrogate keys (see ``quarry.operators.keys``),
which freezes each dimension once in the shared folder, so everything built
from one :class:`Gold` sees the same keys. The fact replaces natural keys by
surrogate keys with two inner joins; the sales side is the large one and goes
first, so the dimensions are the build sides.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import NOT_AVAILABLE, match_key
from quarry.operators.cleanse import current_versions, resolve_by_precedence
from quarry.operators.joins import enrich_left, join_categories
from quarry.operators.keys import assign_surrogate_key
from quarry.plans.silver import read_silver
from quarry.session import load_time

GOLD_TABLE_NAMES = ("dim_customers", "dim_products", "fact_sales")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "ship_date",
                "due_date", "quantity", "sales_amount", "price")
STAR_CUSTOMER_COLUMNS = ("customer_number", "country", "gender")
STAR_PRODUCT_COLUMNS = ("product_number", "category", "sub_category", "product_line")
# Up to so many current products are sent to every executor, about 100 bytes each.
PRODUCTS_SENT = 1_000_000


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, country and fallback gender."""
    merged = enrich_left(customers, "cst_key", [
        (demographics, "cid", {"_bdate": "bdate", "_erp_gen": "gen"}),
        (locations, "cid", {"_cntry": "cntry"}),
    ])
    shaped = merged.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"),
        F.col("cst_lastname").alias("lastname"),
        F.col("_bdate").alias("birthdate"),
        F.col("_cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        resolve_by_precedence("cst_gndr", "_erp_gen", NOT_AVAILABLE).alias("gender"),
        F.col("cst_create_date").alias("create_date"),
    )
    return assign_surrogate_key(shaped, "customer_key",
                                ["customer_id", "birthdate", "country", "gender"])


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category; products of unknown categories drop out."""
    current = current_versions(products, "prd_end_dt")
    joined = join_categories(current, categories.select("id", "cat", "subcat", "maintenance"))
    shaped = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("id").alias("category_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("starting_date"),
        F.col("prd_end_dt").alias("end_date"),
        F.col("maintenance"),
    )
    # Columns after the product id only order rows otherwise tied
    # (a product under two categories), so reruns number them the same way.
    return assign_surrogate_key(shaped, "product_key",
                                ["starting_date", "product_number", "product_id", "category_id",
                                 "category", "sub_category", "maintenance"])


def send_products(products: DataFrame, most: int | None = None) -> DataFrame:
    """Products as the build side of a join with sales: sent to every executor if they are few enough, else hashed by key."""
    return products.hint("broadcast" if products.count() <= (PRODUCTS_SENT if most is None else most) else "shuffle_hash")


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
               extra_customer: tuple[str, ...] = (), extra_product: tuple[str, ...] = (),
               extra_sales: tuple[str, ...] = (), products_sent: int | None = None) -> DataFrame:
    """Sales lines with surrogate keys; sales of unknown customers or products drop out.

    The current product version is used whatever the order date. The sales lines are
    shuffled once, to their customers; products are few enough to be sent to
    every executor, up to ``PRODUCTS_SENT``. Each shuffle serves only its join, so adaptive
    execution splits a customer or product that holds a large share of the lines over several
    tasks. The dimensions are hashed and the sales lines stream past them unsorted, so a task's
    memory depends on its share of a dimension, not on how often a customer buys. Further columns
    named in ``extra_*`` are carried through the same joins, which
    gives the wide star rows without joining the fact back to the dimensions.
    """
    cust = customers.select(F.col("customer_id").alias("_customer_id"), "customer_key",
                            *extra_customer).hint("shuffle_hash")
    prod = products.select(match_key("product_number").alias("_product_match"), "product_key",
                           *extra_product)
    with_customer = sales.join(cust, F.col("sls_cust_id") == F.col("_customer_id"))
    joined = with_customer.join(send_products(prod, products_sent), match_key("sls_prd_key") == F.col("_product_match"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_price").alias("price"),
        *extra_customer, *extra_product, *extra_sales,
    )


@dataclass
class Gold:
    """The star schema built from one set of silver tables."""

    silver: Mapping[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame

    @property
    def sales(self) -> DataFrame:
        return self.silver["crm_sales_details"]

    def fact(self, products_sent: int | None = None) -> DataFrame:
        return fact_sales(self.sales, self.dim_customers, self.dim_products, products_sent=products_sent)

    def fact_with(self, customer_columns: tuple[str, ...] = (),
                  product_columns: tuple[str, ...] = ()) -> DataFrame:
        """The fact with further dimension attributes carried through its joins."""
        return fact_sales(self.sales, self.dim_customers, self.dim_products,
                          customer_columns, product_columns)

    def star(self) -> DataFrame:
        """One wide row per fact row: the fact plus the reporting attributes of both dimensions."""
        return fact_sales(self.sales, self.dim_customers, self.dim_products,
                          STAR_CUSTOMER_COLUMNS, STAR_PRODUCT_COLUMNS)


def build_gold(silver: Mapping[str, DataFrame]) -> Gold:
    dc = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return Gold(silver, dc, dp)


def gold_from_extracts(spark: SparkSession, source_dir: str) -> Gold:
    return build_gold(read_silver(spark, source_dir, load_time(spark)))


def dim_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_from_extracts(spark, source_dir).fact()


def star_sales_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_from_extracts(spark, source_dir).star()


def category_cost_summary(products: DataFrame) -> DataFrame:
    """Current products and their cost per category and sub-category."""
    return (products.groupBy("category", "sub_category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum(F.col("cost").cast("long")).alias("total_cost"))
            .withColumn("avg_cost", F.col("total_cost") / F.col("products")))


def category_cost_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_cost_summary(dim_products_job(spark, source_dir))


def sales_product_version_as_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with the product version valid on its order date (a range join).

    The equality on the product number is the join key, so Spark hash- or
    sort-merge-partitions on it and applies the date range as a condition
    within each key; no pair outside a key is ever formed. Sales without a
    valid version keep one row with NULL version columns.
    """
    versions = products.select(match_key("prd_key").alias("_version_key"), "prd_id", "cat_id",
                               "prd_cost", "prd_start_dt", F.col("prd_end_dt").alias("_end"))
    cond = ((match_key("sls_prd_key") == F.col("_version_key"))
            & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
            & (F.col("_end").isNull() | (F.col("sls_order_dt") < F.col("_end"))))
    joined = sales.join(versions, cond, "left")
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity",
        "prd_id", "cat_id", "prd_cost", "prd_start_dt",
        (F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col("prd_cost"))
        .alias("margin"),
    )


def sales_product_version_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return sales_product_version_as_of(s["crm_sales_details"], s["crm_prd_info"])
