"""What customers are likely to buy next, and what they are worth over the next year.

Both models are learned from grouped sums over all purchases. Each is also tested on later
purchases that it didn't see; the test is stored as a table beside the run's other tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.gold import gold_from_extracts
from quarry.plans.loaders import new_warehouse
from quarry.plans.silver import read_silver
from quarry.session import load_time, shared_dir

# Buyers of average taste that are added to each group, so that products few of its members know are not ranked by chance.
AVERAGE_BUYERS = 20
HELD_OUT_DAYS = 90


def _day(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def _years_later(day: dt.date, years: int) -> dt.date:
    """The same day of another year; 28 February for a leap day."""
    return day.replace(year=day.year + years, day=28 if (day.month, day.day) == (2, 29) else day.day)


# Product recommendations.

def recommend_products(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products each customer is most likely to buy among those not bought yet: customer_key, rank, product_key, score.

    Customers form a group by the category of which they bought most products. A product's score is the
    share of the group that bought it, drawn towards the share of all customers where the group is small. Every
    product gets a place in every group's list. A customer with n products finds ``k`` new
    ones, or all there are, among the first n + k of the list: the first ``k`` places there that none of its products takes.
    ``purchases`` holds customer_key and product_key, repeats allowed; ``products`` gives each product_key a category.
    """
    shared_dir(purchases.sparkSession)
    bought = purchases.select("customer_key", "product_key").distinct().checkpoint()
    categories = products.select("product_key", F.coalesce("category", F.lit("")).alias("taste"))
    tastes = bought.join(categories, "product_key").groupBy("customer_key", "taste").agg(F.count(F.lit(1)).alias("n"))
    customers = (tastes.groupBy("customer_key").agg(F.sum("n").alias("products"), F.min(F.struct(-F.col("n"), "taste")).alias("most"))
                 .select("customer_key", "products", "most.taste").checkpoint())
    members = {r["taste"]: r["count"] for r in customers.groupBy("taste").count().collect()}  # as many as categories
    groups = F.create_map(*(F.lit(x) for pair in members.items() for x in pair)).cast("map<string, long>")
    overall = (bought.groupBy("product_key").agg((F.count(F.lit(1)) / max(1, sum(members.values()))).alias("overall"))
               .select("*", F.explode(groups).alias("taste", "members")))
    tasted = bought.join(customers, "customer_key").checkpoint()
    known = tasted.groupBy("taste", "product_key").agg(F.count(F.lit(1)).alias("buyers"))
    scored = (overall.join(known, ["taste", "product_key"], "left")
              .withColumn("score", (F.coalesce("buyers", F.lit(0)) + AVERAGE_BUYERS * F.col("overall")) / (F.col("members") + AVERAGE_BUYERS)))
    order = Window.partitionBy("taste").orderBy(F.desc("score"), "product_key")
    lists = scored.select("taste", "product_key", "score", F.row_number().over(order).alias("place")).checkpoint()
    reach = (F.col("products") + k).cast("int")
    taken = (tasted.join(lists.drop("score"), ["taste", "product_key"]).groupBy("customer_key", "taste", "products")
             .agg(F.collect_list(F.when(F.col("place") <= reach, F.col("place"))).alias("taken")))
    free = F.slice(F.array_except(F.sequence(F.lit(1), reach), "taken"), 1, k)
    return (taken.select("customer_key", "taste", F.posexplode(free).alias("before", "place")).join(lists, ["taste", "place"])
            .select("customer_key", (F.col("before") + 1).alias("rank"), "product_key", "score"))


def recommendation_hits(fact: DataFrame, products: DataFrame, cutoff: dt.date, k: int = 10) -> DataFrame:
    """How often recommendations learned from purchases before ``cutoff`` were bought from then on.

    One row: customers who bought something new from then on, those of them who bought a recommended product, and their share.
    """
    before = fact.where(F.col("order_date") < _day(cutoff)).select("customer_key", "product_key").distinct()
    later = (fact.where(F.col("order_date") >= _day(cutoff)).select("customer_key", "product_key").distinct()
             .join(before, ["customer_key", "product_key"], "left_anti").join(before.select("customer_key").distinct(), "customer_key"))
    found = later.join(recommend_products(before, products, k).select("customer_key", "product_key", F.lit(1).alias("hit")),
                       ["customer_key", "product_key"], "left")
    return (found.groupBy("customer_key").agg(F.max("hit").alias("hit"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count("hit").alias("hits"))
            .withColumn("hit_rate", F.try_divide("hits", "customers")))


def product_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer; the test on later purchases is stored as gold.recommendation_hits."""
    shared_dir(spark)
    gold = gold_from_extracts(spark, source_dir)
    fact = gold.fact().select("customer_key", "product_key", "order_date").checkpoint()
    cutoff = dt.date.fromisoformat(load_time(spark)[:10]) - dt.timedelta(days=HELD_OUT_DAYS)
    new_warehouse(spark, "recommendations").full_refresh(recommendation_hits(fact, gold.dim_products, cutoff), "gold", "recommendation_hits")
    products = gold.dim_products.select("product_key", "product_number", "category")
    return (recommend_products(fact, products).join(products, "product_key")
            .select("customer_key", "rank", "product_key", "product_number", "category", "score"))


# Customer lifetime value.

def _histories(sales: DataFrame, until: dt.date) -> DataFrame:
    """Per customer, from sales before ``until``: orders, revenue, first and last order, yearly pace and class.

    The pace spreads all orders and revenue over the time since the first order, one year at least. The class says how
    long ago the last order was, in quarters up to a year, and how many years the customer is known, up to three.
    """
    past = sales.where(F.col("sls_order_dt") < _day(until)).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count_distinct("sls_ord_num").alias("orders"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("revenue"),
        F.min("sls_order_dt").alias("first_order"), F.max("sls_order_dt").alias("last_order"))
    known, quiet = (F.datediff(_day(until), day) for day in ("first_order", "last_order"))
    years = F.greatest(known / 365.25, F.lit(1.0))
    return past.select("*", (F.col("orders") / years).alias("order_pace"),
                       (F.greatest("revenue", F.lit(0)) / years).alias("revenue_pace"),
                       F.least(F.floor(quiet / 91), F.lit(4)).alias("quiet"), F.least(F.floor(known / 365), F.lit(3)).alias("known"))


def lifetime_values(sales: DataFrame, start: dt.date) -> DataFrame:
    """Expected orders and revenue of each customer in the year from ``start``, from the sales before.

    Customers keep their own pace times what was left of it, over the year before ``start``, among customers then in the
    same class. So many who have been quiet for long have dropped out, and the sums are right where sales are steady.
    """
    learned_at = _years_later(start, -1)
    earlier = _histories(sales, learned_at)
    year = (sales.where(F.col("sls_order_dt").between(_day(learned_at), F.date_sub(_day(start), 1)))
            .groupBy(F.col("sls_cust_id").alias("customer_id"))
            .agg(F.count_distinct("sls_ord_num").alias("later_orders"), F.greatest(F.sum("sls_sales"), F.lit(0)).alias("later_revenue")))

    def left(later: str, pace: str) -> Column:
        return F.coalesce(F.sum(later) / F.nullif(F.sum(pace), F.lit(0.0)), F.lit(0.0))

    classes = earlier.join(year, "customer_id", "left").groupBy("quiet", "known").agg(
        left("later_orders", "order_pace").alias("orders_left"), left("later_revenue", "revenue_pace").alias("revenue_left"))
    # A class that nobody was in a year ago, as in the first year of sales, keeps its pace.
    factor = lambda c: F.coalesce(c, F.lit(1.0))
    return _histories(sales, start).join(classes, ["quiet", "known"], "left").select(
        "customer_id", "orders", "revenue", "first_order", "last_order",
        (F.col("order_pace") * factor("orders_left")).alias("expected_orders"),
        (F.col("revenue_pace") * factor("revenue_left")).alias("expected_revenue"))


def lifetime_value_errors(sales: DataFrame, start: dt.date) -> DataFrame:
    """The estimate for the year from ``start`` against what its customers really spent: totals, and the mean error per customer."""
    real = (sales.where(F.col("sls_order_dt").between(_day(start), F.date_sub(_day(_years_later(start, 1)), 1)))
            .groupBy(F.col("sls_cust_id").alias("customer_id")).agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("actual")))
    both = lifetime_values(sales, start).join(real, "customer_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    return both.agg(F.count(F.lit(1)).alias("customers"), F.sum("actual").alias("actual_revenue"), F.sum("expected_revenue").alias("expected_revenue"),
                    F.avg(F.abs(F.col("actual") - F.col("expected_revenue"))).alias("mean_error"))


def customer_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next year's orders and revenue of every known customer; the test on the year before is stored as gold.lifetime_value_errors."""
    shared_dir(spark)
    silver = read_silver(spark, source_dir)
    known = silver["crm_cust_info"].select(F.col("cst_id").alias("sls_cust_id"))
    sales = silver["crm_sales_details"].select("sls_cust_id", "sls_ord_num", "sls_order_dt", "sls_sales").join(known, "sls_cust_id").checkpoint()
    start = dt.date.fromisoformat(load_time(spark)[:10])
    new_warehouse(spark, "lifetime-value").full_refresh(
        lifetime_value_errors(sales, _years_later(start, -1)), "gold", "lifetime_value_errors")
    return lifetime_values(sales, start)
