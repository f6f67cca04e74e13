"""Data-quality jobs: checks of the raw extracts, of silver and of gold.

The raw checks show what cleansing has to absorb; the silver and gold reports
verify that it did. Every report states true counts: a check passes only when
it found nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import match_key
from quarry.operators.cleanse import GENDER_LABELS, MARITAL_LABELS, PRODUCT_LINE_LABELS
from quarry.operators.quality import (after_load_date, bad_measures, check_date_order,
                                      check_non_negative, check_not_future, check_rows, check_sales_measures,
                                      column_profile, distinct_values, duplicate_keys, orphan_keys,
                                      outside, row_counts, single_check, summarize,
                                      text_length_violations, union_all, untrimmed)
from quarry.plans.gold import Gold, gold_from_extracts, send_products
from quarry.plans.silver import read_silver
from quarry.session import load_time, work_dir
from quarry.sources.extracts import read_extract, read_extracts
from quarry.sources.schemas import BUSINESS_KEYS, CODED_COLUMNS, EXTRACTS, TEXT_LIMIT
from quarry.sources.tables import Warehouse, namespaces_of

# Raw gender values accepted as they are, compared upper-cased without trailing spaces.
ACCEPTED_RAW_GENDERS = ("FEMALE", "MALE", "N/A")


# Checks of the raw extracts.

def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers.select("cst_id"), ["cst_id"])


def null_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a NULL business key per table and key column, with the table's row count."""
    parts = []
    for table, keys in BUSINESS_KEYS.items():
        df = tables[table]
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("column_name"),
                     F.col(k).cast("long").alias("null_rows"), F.col("rows").alias("rows"))
            for k in keys]))))
    return union_all(parts)


def distinct_code_values(tables: dict[str, DataFrame]) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for table, column in CODED_COLUMNS:
        by_table.setdefault(table, []).append(column)
    return union_all([distinct_values(tables[t], t, cols) for t, cols in by_table.items()])


def untrimmed_names(customers: DataFrame) -> DataFrame:
    """Each raw first or last name with leading or trailing spaces, one row per name."""
    names = customers.select("cst_id", "cst_key", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("cst_firstname", "cst_lastname")])))
    return names.where(untrimmed("value"))


def product_date_order_violations(products: DataFrame) -> DataFrame:
    return check_date_order(products, "prd_start_dt", "prd_end_dt").select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def bad_product_costs(products: DataFrame) -> DataFrame:
    return check_non_negative(products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def future_birthdates(demographics: DataFrame, as_of: str) -> DataFrame:
    return check_not_future(demographics, "bdate", as_of).select("cid", "bdate")


def gender_domain_violations(demographics: DataFrame) -> DataFrame:
    """Exact raw gender values the normalization has to translate, with their frequency."""
    gen = F.col("gen")
    bad = gen.isNotNull() & ~match_key(gen).isin(*ACCEPTED_RAW_GENDERS)
    return demographics.where(bad).groupBy("gen").agg(F.count(F.lit(1)).alias("rows"))


def profile_extracts(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([column_profile(tables[t], t) for t in EXTRACTS])


def text_length_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([text_length_violations(tables[t], t, TEXT_LIMIT) for t in EXTRACTS])


# Checks over silver.

def bad_sales_measures(sales: DataFrame) -> DataFrame:
    return check_sales_measures(sales).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price")


def orphan_locations(locations: DataFrame, customers: DataFrame) -> DataFrame:
    return orphan_keys(locations, customers, "cid", "cst_key").select("cid", "cntry")


def orphan_demographics(demographics: DataFrame, customers: DataFrame) -> DataFrame:
    return orphan_keys(demographics, customers, "cid", "cst_key").select("cid", "bdate", "gen")


def duplicate_erp_keys(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer ids on two or more rows of an ERP table, with how many distinct rows they carry."""
    parts = []
    for table, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = variants.groupBy("cid").agg(F.sum("_n").cast("long").alias("dupes"),
                                             F.count(F.lit(1)).alias("variants"))
        parts.append(per_id.where(F.col("dupes") >= 2)
                     .select(F.lit(table).alias("table_name"), "cid", "dupes", "variants"))
    return union_all(parts)


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(match_key("id").alias("_cat_key")).where("_cat_key is not null")
    lost = products.join(cats, match_key("cat_id") == F.col("_cat_key"), "left_anti")
    return lost.select("prd_id", "cat_id", "prd_key", F.col("prd_end_dt").isNull().alias("is_current"))


def customer_dedup_summary(raw_customers: DataFrame) -> DataFrame:
    """How the newest-record rule reduced each customer's raw rows.

    The kept record has the latest non-NULL create date (or NULL when the
    customer has no dated row), so its date and whether it was tied follow
    from per-date counts of distinct raw rows, without re-running the rule.
    """
    raw = raw_customers.where(F.col("cst_id").isNotNull())
    variants = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_date = variants.groupBy("cst_id", "cst_create_date").agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_copies"))
    per_id = per_date.groupBy("cst_id").agg(
        F.sum("_copies").cast("long").alias("raw_rows"),
        F.sum("_variants").cast("long").alias("distinct_rows"),
        F.min("cst_create_date").alias("first_create_date"),
        F.max("cst_create_date").alias("last_create_date"),
        F.max_by("_variants", "cst_create_date").alias("_at_latest"),
        F.sum(F.when(F.col("cst_create_date").isNull(), F.col("_variants"))).alias("_undated"))
    return per_id.select(
        "cst_id", "raw_rows", "distinct_rows", "first_create_date", "last_create_date",
        F.col("last_create_date").alias("kept_create_date"),
        (F.when(F.col("last_create_date").isNotNull(), F.col("_at_latest"))
         .otherwise(F.col("_undated")) >= 2).alias("tied"))


def silver_quality_report(silver: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """The sixteen silver checks, one row each, with true violation counts."""
    cust, prd = silver["crm_cust_info"], silver["crm_prd_info"]
    sales, demo, loc = silver["crm_sales_details"], silver["erp_cust_az12"], silver["erp_loc_a101"]
    dup_ids = duplicate_keys(cust.select("cst_id"), ["cst_id"])
    parts = [
        single_check("crm_cust_info", "duplicate_id", dup_ids),
        summarize(cust, "crm_cust_info", {
            "null_id": F.col("cst_id").isNull(),
            "untrimmed_firstname": untrimmed("cst_firstname"),
            "untrimmed_lastname": untrimmed("cst_lastname"),
            "marital_status_domain": outside("cst_material_status", MARITAL_LABELS),
            "gender_domain": outside("cst_gndr", GENDER_LABELS),
        }),
        summarize(prd, "crm_prd_info", {
            "null_prd_line": F.col("prd_line").isNull(),
            "null_prd_id": F.col("prd_id").isNull(),
            "product_line_domain": outside("prd_line", PRODUCT_LINE_LABELS),
            "start_after_end": F.col("prd_start_dt") > F.col("prd_end_dt"),
            "untrimmed_prd_line": untrimmed("prd_line"),
            "bad_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
        }),
        summarize(sales, "crm_sales_details", {"bad_measures": bad_measures()}),
        summarize(demo, "erp_cust_az12", {
            "future_bdate": after_load_date("bdate", as_of),
            "gender_domain": outside("gen", GENDER_LABELS),
        }),
        single_check("erp_loc_a101", "orphan_cid", orphan_keys(loc, cust, "cid", "cst_key")),
    ]
    return union_all(parts)


# Checks over gold.

def null_order_numbers(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_number").isNull())


def gold_quality_report(gold: Gold, fact: DataFrame | None = None) -> DataFrame:
    """Gender labels, missing order numbers, and fact keys that resolve in no dimension.

    The fact's lines are counted per customer before they meet the customers, so the lines themselves aren't shuffled.
    """
    fact = gold.fact() if fact is None else fact
    customers, products = (dim.select(key, F.lit(True).alias("_known")) for dim, key in
                           ((gold.dim_customers, "customer_key"), (gold.dim_products, "product_key")))
    per_customer = fact.join(send_products(products), "product_key", "left").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("order_number").isNull()).alias("null_order_number"),
        F.count_if(F.col("_known").isNull()).alias("unmatched_product_key"))
    unmatched = F.when(F.col("_known").isNull(), F.col("_lines"))
    counts = per_customer.join(customers, "customer_key", "left").agg(*(
        F.coalesce(F.sum(violations), F.lit(0)).alias(name) for name, violations in (
            ("null_order_number", F.col("null_order_number")), ("unmatched_customer_key", unmatched),
            ("unmatched_product_key", F.col("unmatched_product_key")))))
    return union_all([
        summarize(gold.dim_customers, "dim_customers",
                  {"gender_domain": outside("gender", GENDER_LABELS)}),
        check_rows(counts, "fact_sales"),
    ])


def reconcile_sales(gold: Gold, fact: DataFrame | None = None) -> DataFrame:
    """Rows and revenue in silver and gold, and what the fact's inner joins lost."""
    fact = gold.fact() if fact is None else fact
    known_customers = (gold.dim_customers.select(F.col("customer_id").alias("_cid")).distinct()
                       .withColumn("_known_customer", F.lit(True)))
    known_products = (gold.dim_products.select(match_key("product_number").alias("_pkey"))
                      .where("_pkey is not null").distinct()
                      .withColumn("_known_product", F.lit(True)))
    s, q, p = (F.col(c).cast("long") for c in ("sls_sales", "sls_quantity", "sls_price"))
    # Summed per customer and product first, so a bulk account is no hot key in the joins.
    sold = gold.sales.groupBy("sls_cust_id", match_key("sls_prd_key").alias("_product")).agg(
        F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum(s), F.lit(0)).alias("_revenue"),
        F.count_if(s != q * p).alias("_mismatches"))
    flagged = (sold.join(known_customers, F.col("sls_cust_id") == F.col("_cid"), "left")
               .join(known_products, F.col("_product") == F.col("_pkey"), "left"))
    unknown_c = F.col("_known_customer").isNull()
    unknown_p = F.col("_known_product").isNull()
    total = lambda c, cond=F.lit(True): F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))
    silver_side = flagged.agg(
        total("_rows").alias("silver_rows"), total("_revenue").alias("silver_revenue"),
        total("_rows", unknown_c).alias("unknown_customer_rows"),
        total("_rows", unknown_p).alias("unknown_product_rows"),
        total("_revenue", unknown_c | unknown_p).alias("lost_revenue"),
        total("_mismatches").alias("mismatch_rows"))
    gold_side = fact.agg(F.count(F.lit(1)).alias("gold_rows"),
                         F.coalesce(F.sum(F.col("sales_amount").cast("long")), F.lit(0)).alias("gold_revenue")
                         ).first()
    return silver_side.select(
        *[F.col(c).cast("long").alias(c) for c in ("silver_rows", "silver_revenue")],
        F.lit(gold_side["gold_rows"]).cast("long").alias("gold_rows"),
        F.lit(gold_side["gold_revenue"]).cast("long").alias("gold_revenue"),
        *[F.col(c).cast("long").alias(c) for c in (
            "unknown_customer_rows", "unknown_product_rows", "lost_revenue", "mismatch_rows")])


# Jobs over a folder of raw extracts.

def duplicate_customer_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_customer_ids(read_extract(spark, source_dir, "crm_cust_info"))


def null_key_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_key_counts(read_extracts(spark, source_dir))


def distinct_code_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_code_values(read_extracts(spark, source_dir))


def untrimmed_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return untrimmed_names(read_extract(spark, source_dir, "crm_cust_info"))


def product_date_order_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_date_order_violations(read_extract(spark, source_dir, "crm_prd_info"))


def bad_product_costs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bad_product_costs(read_extract(spark, source_dir, "crm_prd_info"))


def future_birthdates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return future_birthdates(read_extract(spark, source_dir, "erp_cust_az12"), load_time(spark))


def gender_domain_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_domain_violations(read_extract(spark, source_dir, "erp_cust_az12"))


def column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_extracts(read_extracts(spark, source_dir))


def text_length_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_length_report(read_extracts(spark, source_dir))


def row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the six extracts and of the delivered feed lines."""
    return row_counts(read_extracts(spark, source_dir, EXTRACTS + ("feed_lines",)))


def bad_sales_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bad_sales_measures(read_silver(spark, source_dir)["crm_sales_details"])


def orphan_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return orphan_locations(s["erp_loc_a101"], s["crm_cust_info"])


def orphan_demographics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return orphan_demographics(s["erp_cust_az12"], s["crm_cust_info"])


def duplicate_erp_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return duplicate_erp_keys(s["erp_cust_az12"], s["erp_loc_a101"])


def products_without_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return products_without_category(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def customer_dedup_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_dedup_summary(read_extract(spark, source_dir, "crm_cust_info"))


def _stored(spark: SparkSession, report: DataFrame, layer: str, purpose: str) -> DataFrame:
    """Store a report as ``<layer>.quality_report`` in a new warehouse and read it back."""
    root = work_dir(spark, purpose)
    warehouse = Warehouse(spark, root, namespaces_of(root))
    warehouse.full_refresh(report, layer, "quality_report")
    return warehouse.table(layer, "quality_report")


def silver_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    as_of = load_time(spark)
    return _stored(spark, silver_quality_report(read_silver(spark, source_dir, as_of), as_of),
                   "silver", "silver-checks")


def null_order_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_order_numbers(gold_from_extracts(spark, source_dir).fact())


def gold_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, gold_quality_report(gold_from_extracts(spark, source_dir)), "gold", "gold-checks")


def reconcile_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_sales(gold_from_extracts(spark, source_dir))
