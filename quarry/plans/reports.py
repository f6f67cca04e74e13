"""Reports over the star schema and the cleaned sales lines.

Aggregations group on their report keys and let Spark combine partial sums
map-side, so a hot customer or product costs one partial row per task before
the shuffle. Windows run only over already-aggregated rows (per customer, per
product, per month), never over raw sales lines, and top-k rankings keep the
``row_number() <= k`` shape, which Spark turns into a group limit applied on
both sides of the shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import days_between, load_date, match_key, month_start, whole_years_between
from quarry.operators.history import with_neighbor
from quarry.operators.keys import quantile_groups, rank_within
from quarry.plans.gold import gold_from_extracts
from quarry.plans.silver import read_silver
from quarry.session import load_time, shared_dir


def _sum0(c: str | Column) -> Column:
    """Sum of the non-NULL values as bigint, 0 when there are none."""
    v = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(v.cast("long")), F.lit(0).cast("long"))


def _sum(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


def _distinct(c: str) -> Column:
    return F.count_distinct(F.col(c))


def _lines() -> Column:
    return F.count(F.lit(1))


def _even_shares(fact: DataFrame) -> DataFrame:
    """The same lines in pieces of bounded size, before distinct values are counted.

    Counting distinct values first collects a task's lines in memory. Behind the joins that
    build the fact, a task may hold all lines of a much-sold product.
    """
    return fact.hint("rebalance", "order_number")


# Customer, product and trend reports.

def report_customers(fact: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    per_customer = fact.groupBy("customer_key").agg(
        _distinct("order_number").alias("orders"),
        _distinct("product_key").alias("products"),
        _sum0("sales_amount").alias("revenue"),
        _sum0("quantity").alias("units"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    dims = customers.select("customer_key", "customer_number", "country")
    return per_customer.join(dims, "customer_key", "left").select(
        "customer_key", "customer_number", "country", "orders", "products", "revenue", "units",
        "first_order", "last_order",
        days_between("last_order", load_date(as_of)).alias("days_since_last"),
        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).alias("avg_order_value"))


def product_sums(fact: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue of each sold product."""
    return _even_shares(fact).groupBy("product_key").agg(
        _distinct("order_number").alias("orders"),
        _distinct("customer_key").alias("customers"),
        _sum0("quantity").alias("units"),
        _sum0("sales_amount").alias("revenue"))


def report_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: orders, customers, units, revenue, margin, and rank and share in its category.

    The rank uses the distributed ``rank_within`` and the share a per-category
    total joined back, so a category holding most products is not ranked in
    one task.
    """
    dims = products.select("product_key", "product_number", "category", "cost")
    joined = product_sums(fact).join(dims, "product_key", "left")
    ranked = rank_within(joined, "category_rank", "category", "revenue", descending=True)
    totals = ranked.groupBy(F.col("category").alias("_total_category")).agg(
        F.sum("revenue").alias("_category_revenue"))
    with_total = ranked.join(totals, F.col("category").eqNullSafe(F.col("_total_category")))
    total = F.col("_category_revenue")
    return with_total.select(
        "product_key", "product_number", "category", "orders", "customers", "units", "revenue",
        (F.col("revenue") - F.col("units") * F.col("cost")).alias("margin"),
        "category_rank",
        F.when(total != 0, F.col("revenue") / total).alias("category_share"))


def report_sales_monthly(fact: DataFrame) -> DataFrame:
    """Monthly totals, a running total and the change from the previous month with sales.

    The window runs over the monthly rows only: one row per calendar month.
    """
    monthly = (_even_shares(fact.where(F.col("order_date").isNotNull()))
               .groupBy(month_start("order_date").alias("month"))
               .agg(_sum0("sales_amount").alias("revenue"), _sum0("quantity").alias("units"),
                    _distinct("order_number").alias("orders"),
                    _distinct("customer_key").alias("customers")))
    by_month = Window.orderBy("month")
    return monthly.select(
        "month", "revenue", "units", "orders", "customers",
        F.sum("revenue").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
        .cast("long").alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(by_month)).alias("revenue_change"))


def top_customers_by_country(star: DataFrame, k: int = 10) -> DataFrame:
    per_customer = star.groupBy("country", "customer_key", "customer_number").agg(
        _sum0("sales_amount").alias("revenue"))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("customer_key").asc())
    return (per_customer.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int"), "customer_key", "customer_number", "revenue"))


def top_products_per_category(star: DataFrame, k: int = 3) -> DataFrame:
    per_product = star.groupBy("category", "product_key", "product_number").agg(
        _sum0("sales_amount").alias("revenue"), _sum0("quantity").alias("units"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    return (per_product.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "product_key", "product_number",
                    "revenue", "units"))


def customer_rfm_scores(customer_report: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 is best) of customers with a dated order."""
    base = customer_report.where(F.col("last_order").isNotNull()).select(
        "customer_key", F.col("days_since_last").alias("recency"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"))
    key = F.col("customer_key").asc()
    scored = quantile_groups(base, "r_score", [F.col("recency").desc(), key], 5)
    scored = quantile_groups(scored, "f_score", [F.col("frequency").asc(), key], 5)
    scored = quantile_groups(scored, "m_score", [F.col("monetary").asc(), key], 5)
    return scored.select(
        "customer_key", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm"))


def _months_between(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    active = (fact.where(F.col("order_date").isNotNull())
              .select("customer_key", month_start("order_date").alias("month")).distinct())
    first = Window.partitionBy("customer_key")
    with_cohort = active.withColumn("cohort", F.min("month").over(first))
    counts = (with_cohort.groupBy("cohort", _months_between(F.col("cohort"), F.col("month")).alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "month_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_vs_returning_monthly(fact: DataFrame) -> DataFrame:
    per_month = (fact.where(F.col("order_date").isNotNull())
                 .groupBy("customer_key", month_start("order_date").alias("month"))
                 .agg(_sum0("sales_amount").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    flagged = per_month.withColumn("is_new", F.col("month") == first)
    new, rev = F.col("is_new"), F.col("revenue")
    return flagged.groupBy("month").agg(
        F.count_if(new).alias("new_customers"),
        F.count_if(~new).alias("returning_customers"),
        _sum0(F.when(new, rev)).alias("new_revenue"),
        _sum0(F.when(~new, rev)).alias("returning_revenue"))


def customer_order_gaps(fact: DataFrame) -> DataFrame:
    """Gaps in days between a customer's consecutive distinct order dates.

    A customer has at most one row per calendar day here, so the window per
    customer is bounded by the calendar however many lines the customer has.
    """
    days = fact.where(F.col("order_date").isNotNull()).select("customer_key", "order_date").distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("gap", days_between(F.lag("order_date").over(w), F.col("order_date")))
    return gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"),
        F.avg("gap").alias("avg_gap"),
        F.max_by("gap", "order_date").alias("last_gap")).where(F.col("order_days") >= 2)


def revenue_by_country_category(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "category").agg(
        _sum("sales_amount").alias("revenue"), _sum("quantity").alias("units"),
        _distinct("order_number").alias("orders"))


def revenue_rollup_country_category(star: DataFrame) -> DataFrame:
    """Revenue per (country, category), per country, and in total, with explicit level flags."""
    rolled = star.rollup("country", "category").agg(
        _sum0("sales_amount").alias("revenue"), _sum0("quantity").alias("units"),
        _lines().alias("lines"),
        F.grouping("country").alias("_gc"), F.grouping("category").alias("_gk"))
    return rolled.select(
        "country", "category", (F.col("_gc") == 0).alias("country_level"),
        (F.col("_gk") == 0).alias("category_level"), "revenue", "units", "lines")


PIVOT_YEARS = tuple(range(2019, 2026))


def sales_pivot_category_year(star: DataFrame, years: tuple[int, ...] = PIVOT_YEARS) -> DataFrame:
    """Revenue per category with one column per order year, in one pass."""
    year = F.year("order_date")
    return star.groupBy("category").agg(
        *[_sum0(F.when(year == y, F.col("sales_amount"))).alias(f"y{y}") for y in years],
        _sum0("sales_amount").alias("total"))


def sales_by_product_line_year(star: DataFrame) -> DataFrame:
    return (star.where(F.col("order_date").isNotNull())
            .groupBy("product_line", F.year("order_date").cast("int").alias("year"))
            .agg(_sum0("sales_amount").alias("revenue"), _sum0("quantity").alias("units"),
                 _lines().alias("lines"), F.avg("price").alias("avg_price")))


AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def age_band(birthdate: str, at: str) -> Column:
    age = whole_years_between(birthdate, at)
    expr = F.when(F.col(birthdate).isNull() | F.col(at).isNull() | (age < 0), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def revenue_by_age_gender(fact_with_customer: DataFrame) -> DataFrame:
    """Revenue and buyers per age band at order time and gender (fact rows carrying birthdate and gender)."""
    return (fact_with_customer.groupBy(age_band("birthdate", "order_date").alias("age_band"), "gender")
            .agg(_sum0("sales_amount").alias("revenue"), _lines().alias("lines"),
                 _distinct("customer_key").alias("customers")))


# Reports over cleaned sales lines.

def order_summary(sales: DataFrame) -> DataFrame:
    """Lines, products, customers, sums and dates of each order.

    Orders are so small that partial sums save nothing, while a task reading a large, dense file
    would hold all its orders. The lines are therefore dealt evenly before they are summed.
    """
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sales.repartition(tasks, "sls_ord_num", "sls_prd_key", "sls_cust_id")
    return (dealt.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        _lines().alias("lines"), _distinct("sls_prd_key").alias("distinct_products"),
        _sum0("sls_quantity").alias("units"), _sum0("sls_sales").alias("revenue"),
        _distinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"), F.max("sls_ship_dt").alias("last_ship_date")))


def late_shipments(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("sls_ship_dt") > F.col("sls_due_dt"))
            .select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                    "sls_due_dt", days_between("sls_due_dt", "sls_ship_dt").alias("days_late")))


def fulfillment_times_monthly(sales: DataFrame) -> DataFrame:
    days = days_between("sls_order_dt", "sls_ship_dt")
    return (sales.where(F.col("sls_order_dt").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("month"))
            .agg(_lines().alias("lines"), F.count("sls_ship_dt").alias("shipped"),
                 F.avg(days).alias("avg_days_to_ship"), F.max(days).alias("max_days_to_ship"),
                 F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late"),
                 F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("shipped_before_order")))


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Cost change from each product version to the next, in rebuilt version order.

    Each version meets its predecessor through ``with_neighbor`` (a join on a
    distributed numbering), not a window, so a product with very many versions
    is not ordered in one task.
    """
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in ("prd_cost", "prd_nm", "prd_line", "prd_end_dt")]]
    prev = with_neighbor(products.withColumns({"_id": F.col("prd_id"), "_cost": F.col("prd_cost"),
                                               "_start": F.col("prd_start_dt")}),
                         ["cat_id", "prd_key"], order,
                         {"prev_prd_id": "_id", "prev_cost": "_cost", "_prev_start": "_start"}, -1)
    return prev.where(F.col("_has_neighbor")).select(
        "cat_id", "prd_key", "prd_id", "prev_prd_id", "prd_start_dt", "prev_cost",
        F.col("prd_cost").alias("cost"),
        (F.col("prd_cost") - F.col("prev_cost")).alias("cost_change"),
        days_between("_prev_start", "prd_start_dt").alias("days_valid_before"))


def current_product_versions(products: DataFrame) -> DataFrame:
    """Per product number and category id: versions, first start, and the open (current) version.

    With several open versions the smallest product id is reported as current
    (a NULL id only when no open version has one).
    """
    is_open = F.col("prd_end_dt").isNull()
    per_product = products.groupBy("prd_key", "cat_id").agg(
        _lines().alias("versions"),
        F.min("prd_start_dt").alias("first_start"),
        F.min(F.when(is_open, F.struct(F.col("prd_id").isNull().alias("_no_id"), "prd_id", "prd_cost")))
        .alias("_current"),
        F.count_if(is_open).alias("open_versions"))
    return per_product.select(
        "prd_key", "cat_id", "versions", "first_start",
        F.col("_current.prd_id").alias("current_prd_id"), F.col("_current.prd_cost").alias("current_cost"),
        "open_versions")


def price_changes_by_product(sales: DataFrame) -> DataFrame:
    """Days on which a product's lowest charged price differs from its previous sales day."""
    daily = (sales.where(F.col("sls_prd_key").isNotNull() & F.col("sls_order_dt").isNotNull()
                         & F.col("sls_price").isNotNull())
             .groupBy("sls_prd_key", "sls_order_dt").agg(F.min("sls_price").alias("new_price")))
    w = Window.partitionBy("sls_prd_key").orderBy("sls_order_dt")
    with_prev = daily.withColumn("old_price", F.lag("new_price").over(w))
    return (with_prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
            .select("sls_prd_key", "sls_order_dt", "old_price", "new_price"))


def basket_pairs(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products bought in the same order, in at least ``min_orders`` orders.

    A pair can reach ``min_orders`` only if each of its products does, so
    products in fewer orders are pruned before pairs are formed (the a-priori
    rule). Pairs are then formed per order by an equi-join on the order
    number; with adaptive execution a very large order's partition is split
    across tasks, and pair counts are combined map-side. The distinct baskets
    are built once and checkpointed.
    """
    shared_dir(sales.sparkSession)
    baskets = (sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
               .select("sls_ord_num", match_key("sls_prd_key").alias("product")).distinct().checkpoint())
    total_orders = baskets.select("sls_ord_num").distinct().count()
    frequent = (baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_orders"))
                .where(F.col("_orders") >= min_orders).select("product"))
    kept = baskets.join(frequent, "product", "left_semi")
    a = kept.select("sls_ord_num", F.col("product").alias("product_a"))
    b = kept.select("sls_ord_num", F.col("product").alias("product_b"))
    pairs = a.join(b, "sls_ord_num").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return (counted.where(F.col("orders") >= min_orders)
            .withColumn("support", F.col("orders") / F.lit(float(total_orders) if total_orders else None)))


def hot_customer_share(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all sales lines, with their shares."""
    totals = sales.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("sls_sales").cast("long")).alias("s")).first()
    all_rows, all_revenue = totals["n"], totals["s"]
    share = Fraction(str(min_share))
    per_customer = (sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id")
                    .agg(_lines().alias("lines"), _sum0("sls_sales").alias("revenue")))
    revenue_share = (F.col("revenue") / F.lit(float(all_revenue))) if all_revenue else F.lit(None)
    return (per_customer.where(F.col("lines") * F.lit(share.denominator) >= F.lit(share.numerator * all_rows))
            .select("sls_cust_id", "lines", (F.col("lines") / F.lit(float(all_rows))).alias("line_share"),
                    "revenue", revenue_share.cast("double").alias("revenue_share")))


def category_margin_monthly(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per category, each sale costed at its valid product version.

    Every dated sale counts once. Where several versions are valid on a day, the one
    that started last is used, then the one with the largest id, category id and cost. A
    category id that occurs several times has its smallest name. Sales without a valid
    version, or whose category id is not in the master, form the NULL category. Cost
    counts only lines with a known quantity. Sales are summed per product and day before
    they meet the versions, so a much-sold product is no hot key.
    """
    daily = (sales.where(F.col("sls_order_dt").isNotNull())
             .groupBy(match_key("sls_prd_key").alias("_product"), F.col("sls_order_dt").alias("_day"))
             .agg(_lines().alias("_lines"), _sum("sls_sales").alias("_revenue"), _sum("sls_quantity").alias("_units")))
    versions = products.select(match_key("prd_key").alias("_version_of"), F.col("prd_end_dt").alias("_end"), F.struct(
        "prd_start_dt", "prd_id", "cat_id", F.col("prd_cost").cast("long").alias("cost")).alias("_version"))
    valid = ((F.col("_product") == F.col("_version_of")) & (F.col("_version.prd_start_dt") <= F.col("_day"))
             & (F.col("_end").isNull() | (F.col("_day") < F.col("_end"))))
    costed = (daily.join(versions, valid, "left").groupBy("_product", "_day", "_lines", "_revenue", "_units")
              .agg(F.max("_version").alias("_version")))
    names = (categories.where(F.col("id").isNotNull()).groupBy(match_key("id").alias("_category_id"))
             .agg(F.min("cat").alias("category")))
    per_month = (costed.join(names, match_key(F.col("_version.cat_id")) == F.col("_category_id"), "left")
                 .groupBy("category", month_start("_day").alias("month")).agg(
                     F.sum("_lines").alias("lines"),
                     _sum0(F.when(F.col("_version").isNotNull(), F.col("_lines"))).alias("costed_lines"),
                     _sum0("_revenue").alias("revenue"), _sum0(F.col("_units") * F.col("_version.cost")).alias("cost")))
    return per_month.withColumn("margin", F.col("revenue") - F.col("cost"))


def late_shipment_rate_by_product_line(star: DataFrame) -> DataFrame:
    """Per product line and order month: lines with both dates known, lines shipped late, and the rate."""
    known = F.col("ship_date").isNotNull() & F.col("due_date").isNotNull()
    late = known & (F.col("ship_date") > F.col("due_date"))
    per_month = (star.where(F.col("order_date").isNotNull())
                 .groupBy("product_line", month_start("order_date").alias("month"))
                 .agg(F.count_if(known).alias("lines_with_dates"), F.count_if(late).alias("late_lines")))
    return per_month.withColumn(
        "late_rate", F.when(F.col("lines_with_dates") > 0, F.col("late_lines") / F.col("lines_with_dates")))


# Jobs over a folder of raw extracts.

def report_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_from_extracts(spark, source_dir)
    return report_customers(g.fact(), g.dim_customers, load_time(spark))


def report_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_from_extracts(spark, source_dir)
    return report_products(g.fact(), g.dim_products)


def report_sales_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_sales_monthly(gold_from_extracts(spark, source_dir).fact())


def top_customers_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_country(gold_from_extracts(spark, source_dir).star())


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_per_category(gold_from_extracts(spark, source_dir).star())


def customer_rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm_scores(report_customers_job(spark, source_dir))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(gold_from_extracts(spark, source_dir).fact())


def new_vs_returning_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning_monthly(gold_from_extracts(spark, source_dir).fact())


def customer_order_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_gaps(gold_from_extracts(spark, source_dir).fact())


def revenue_by_country_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_country_category(gold_from_extracts(spark, source_dir).star())


def revenue_rollup_country_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_rollup_country_category(gold_from_extracts(spark, source_dir).star())


def sales_pivot_category_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_pivot_category_year(gold_from_extracts(spark, source_dir).star())


def sales_by_product_line_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_product_line_year(gold_from_extracts(spark, source_dir).star())


def revenue_by_age_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_from_extracts(spark, source_dir)
    return revenue_by_age_gender(g.fact_with(("birthdate", "gender")))


def order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary(read_silver(spark, source_dir)["crm_sales_details"])


def late_shipments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_shipments(read_silver(spark, source_dir)["crm_sales_details"])


def fulfillment_times_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfillment_times_monthly(read_silver(spark, source_dir)["crm_sales_details"])


def product_cost_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_changes(read_silver(spark, source_dir)["crm_prd_info"])


def current_product_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_product_versions(read_silver(spark, source_dir)["crm_prd_info"])


def price_changes_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_changes_by_product(read_silver(spark, source_dir)["crm_sales_details"])


def basket_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_pairs(read_silver(spark, source_dir)["crm_sales_details"])


def category_margin_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_silver(spark, source_dir)
    return category_margin_monthly(s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"])


def late_shipment_rate_by_product_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_shipment_rate_by_product_line(gold_from_extracts(spark, source_dir).star())


def hot_customer_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hot_customer_share(read_silver(spark, source_dir)["crm_sales_details"])


def revenue_change_drivers(star: DataFrame) -> DataFrame:
    """Each category's revenue change from year to year, split into new products, dropped products, units and prices.

    A product's sums of a year count once for that year and once as the previous ones of the next, so both
    years meet in one aggregation. The units' effect is what the change in units would have earned at the previous
    year's revenue per unit; what remains of a continued product's change is the effect of prices.
    """
    shared_dir(star.sparkSession)
    yearly = (star.where(F.col("order_date").isNotNull())
              .groupBy("category", "product_key", F.year("order_date").alias("year"))
              .agg(_sum0("sales_amount").alias("revenue"), _sum0("quantity").alias("units")).checkpoint())
    first, last = yearly.agg(F.min("year"), F.max("year")).first()
    now = yearly.select("category", "product_key", "year", "revenue", "units", F.lit(None).cast("long").alias("previous_revenue"),
                        F.lit(None).cast("long").alias("previous_units"))
    before = yearly.select("category", "product_key", F.col("year") + 1, F.lit(None).cast("long"), F.lit(None).cast("long"),
                           "revenue", "units")
    sums = ("revenue", "units", "previous_revenue", "previous_units")
    # One row per product and pair of years; a side without sales stays NULL.
    pairs = (now.union(before).where(F.col("year").between((first or 0) + 1, last or 0))
             .groupBy("category", "year", "product_key").agg(*(F.sum(c).alias(c) for c in sums)))
    continued = F.col("revenue").isNotNull() & F.col("previous_revenue").isNotNull()
    earned = F.expr("cast(units - previous_units as decimal(19, 0)) * cast(previous_revenue as decimal(19, 0)) "
                    "div nullif(previous_units, 0)")
    parts = pairs.select(
        "category", "year", "revenue", "previous_revenue",
        F.when(F.col("previous_revenue").isNull(), F.col("revenue")).alias("new_products"),
        F.when(F.col("revenue").isNull(), -F.col("previous_revenue")).alias("dropped_products"),
        F.when(continued, earned).alias("volume_effect"))
    totals = parts.groupBy("category", "year").agg(*(_sum0(c).alias(c) for c in parts.columns[2:]))
    change = F.col("revenue") - F.col("previous_revenue")
    return totals.select("category", "year", "revenue", "previous_revenue", change.alias("revenue_change"), "new_products",
                         "dropped_products", "volume_effect",
                         (change - F.col("new_products") - F.col("dropped_products") - F.col("volume_effect")).alias("price_effect"))


def revenue_change_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_change_drivers(gold_from_extracts(spark, source_dir).fact_with(product_columns=("category",)))
