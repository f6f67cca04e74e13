"""Successive full deliveries of the extract files, applied to stored tables one after another.

Every delivery holds complete extracts, of which most rows are known from the one before. The jobs
here find what a delivery changes and store only that: sales by order month, customers as versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.cleanse import drop_null_keys
from quarry.operators.history import keep_latest
from quarry.operators.keys import number_rows
from quarry.operators.quality import bag_digest
from quarry.plans.loaders import load_bronze_and_silver, new_warehouse, silver_quality_trend
from quarry.plans.silver import CUSTOMER_TIEBREAK, clean_customer_rows, silver_sales
from quarry.session import shared_dir
from quarry.sources.feeds import FeedLoad, parse_feed_lines
from quarry.sources.parts import PartTable
from quarry.sources.schemas import EXTRACT_SCHEMAS
from quarry.sources.tables import Warehouse

SALES, CUSTOMERS = "crm_sales_details", "crm_cust_info"
NO_MONTH = "none"  # the part of sales without an order date
SILVER_SALES_SCHEMA = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
    "sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz")
CUSTOMER_RECORD_SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in EXTRACT_SCHEMAS[CUSTOMERS]),
                                    "customer_key bigint", "valid_from date"])


def read_delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/delivery_lines.parquet")


def delivery_dates(lines: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in lines.select("delivery_date").distinct().collect())


def parse_delivery(lines: DataFrame, delivery_date: dt.date, feed: str) -> FeedLoad:
    """The lines of one delivery that feed one table, parsed once."""
    shared_dir(lines.sparkSession)
    return parse_feed_lines(lines.where(F.col("delivery_date") == delivery_date), schemas={feed: EXTRACT_SCHEMAS[feed]}, freeze=True)


def silver_quality_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery through bronze and silver; how the silver checks developed."""
    warehouse, lines = new_warehouse(spark, "quality-trend"), read_delivery_lines(spark, source_dir)
    for delivery_date in delivery_dates(lines):
        load_bronze_and_silver(warehouse, lines.where(F.col("delivery_date") == delivery_date), f"{delivery_date} 00:00:00")
    return silver_quality_trend(warehouse).withColumn("as_of", F.to_date("as_of")).withColumnRenamed("as_of", "delivery_date")


# Sales by order month.

def sales_by_month(warehouse: Warehouse) -> PartTable:
    """Stored silver sales, a part for each order month, with what each delivery changed in it."""
    return PartTable(warehouse, "silver", "sales_by_month", SILVER_SALES_SCHEMA,
                     "delivery_date date, order_month date, lines_added bigint, lines_removed bigint, lines_stored bigint, "
                     "revenue bigint, revenue_change bigint, digest string")


def _order_month() -> Column:
    return F.trunc("sls_order_dt", "month")


def _part_of(month: Column) -> Column:
    return F.coalesce(F.date_format(month, "yyyy-MM"), F.lit(NO_MONTH))


def _months(sales: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Per month: its rows, revenue and a digest that equals another one only if both hold the same bag of rows."""
    found = sales.groupBy(_order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines_stored"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("revenue"),
        bag_digest(columns).alias("digest")).withColumn("part", _part_of(F.col("order_month")))
    return {r["part"]: r.asDict() for r in found.collect()}


def refresh_sales(warehouse: Warehouse, lines: DataFrame, delivery_date: dt.date) -> None:
    """Bring the stored silver sales up to date with one delivery, rewriting only the months it changes.

    A delivery without a sales file, with a failed one, or older than one already applied changes nothing, nor does one applied again.
    """
    stored = sales_by_month(warehouse)
    before = stored.parts()
    if any(entry["delivery_date"] > delivery_date for entry in before.values()):
        return
    parsed = parse_delivery(lines, delivery_date, SALES)
    files = parsed.file_stats().where(F.col("feed") == SALES).select("status").collect()
    if not files or any(f["status"] == "failed" for f in files):
        return
    sales = silver_sales(parsed.accepted(SALES), f"{delivery_date} 00:00:00")
    columns = [c for c in stored.columns if c != "dwh_create_date"]
    nothing = {"lines_stored": 0, "revenue": 0, "digest": None}
    now = _months(sales, columns)
    then = {part: entry.asDict() for part, entry in before.items()}
    changed = [part for part in now.keys() | then.keys()
               if now.get(part, nothing)["digest"] != then.get(part, nothing)["digest"]]
    if not changed:
        return

    # Copies of a row in the month now, less its copies before.
    rows = sales.withColumn("part", _part_of(_order_month())).where(F.col("part").isin(changed))
    old = stored.read(changed).withColumn("part", _part_of(_order_month()))
    excess = (rows.select("part", *columns, F.lit(1).alias("n")).union(old.select("part", *columns, F.lit(-1).alias("n")))
              .groupBy("part", *columns).agg(F.sum("n").alias("n")))
    counts = {r["part"]: r for r in excess.groupBy("part").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed")).collect()}
    folder = stored.write(rows, "part")
    entries = []
    for part in sorted(changed):
        month, last = now.get(part, nothing), then.get(part, nothing)
        entries.append({**month, "part": part, "folder": stored.folder_of(folder, part) if part in now else None,
                        "delivery_date": delivery_date, "order_month": (month if part in now else last)["order_month"],
                        "lines_added": counts[part]["added"], "lines_removed": counts[part]["removed"],
                        "revenue_change": month["revenue"] - last["revenue"]})
    stored.publish(entries)


def incremental_sales_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all deliveries to stored silver sales; what each one changed in which order month."""
    warehouse, lines = new_warehouse(spark, "sales-by-month"), read_delivery_lines(spark, source_dir)
    for delivery_date in delivery_dates(lines):
        refresh_sales(warehouse, lines, delivery_date)
    return sales_by_month(warehouse).log().select(
        "delivery_date", "order_month", "lines_added", "lines_removed", "lines_stored", "revenue_change")


# Customer versions.

def customer_records(warehouse: Warehouse) -> PartTable:
    """Stored customer records, a part for each delivery that brought any.

    A record is kept if it was the newest of its customer when it came. It has a customer_key if it began
    a version, that is, if it changed the customer's cleaned record.
    """
    return PartTable(warehouse, "silver", "customer_records", CUSTOMER_RECORD_SCHEMA, "last_key bigint")


def extend_customer_history(warehouse: Warehouse, lines: DataFrame, delivery_date: dt.date) -> None:
    """Add the customer versions that a delivery begins. Stored versions and their keys never change.

    Customers missing from the delivery stay as they are, and records older than the known ones are ignored.
    A delivery applied again adds nothing.
    """
    stored = customer_records(warehouse)
    raw = EXTRACT_SCHEMAS[CUSTOMERS].fieldNames()
    newest = lambda df, *last: keep_latest(df, ["cst_id"], "cst_create_date", [*CUSTOMER_TIEBREAK, *last])
    known = newest(stored.read().select(*raw))
    coming = drop_null_keys(parse_delivery(lines, delivery_date, CUSTOMERS).accepted(CUSTOMERS), ["cst_id"])
    # Of equal records the known one wins, so only real news is left.
    news = newest(known.withColumn("is_new", F.lit(0)).unionByName(newest(coming).withColumn("is_new", F.lit(1))), "is_new").where("is_new = 1")
    cleaned = {name: clean_customer_rows(df.select(*raw)).select("cst_id", F.struct(*raw).alias(name))
               for name, df in (("now", news), ("then", known))}
    changes = (news.select(*raw).join(cleaned["now"].join(cleaned["then"], "cst_id", "left"), "cst_id")
               .withColumn("begins", ~F.col("now").eqNullSafe(F.col("then"))).select(*raw, "begins").checkpoint())
    if changes.isEmpty():
        return
    last_key = max((entry["last_key"] for entry in stored.parts().values()), default=0)
    versions, count = number_rows(changes.where("begins"), "customer_key", ["cst_id"])
    rows = (versions.withColumn("customer_key", F.col("customer_key") + F.lit(last_key))
            .unionByName(changes.where("not begins").withColumn("customer_key", F.lit(None).cast("long")))
            .withColumn("valid_from", F.lit(delivery_date)))
    stored.publish([{"part": f"{delivery_date}", "folder": stored.write(rows), "last_key": last_key + count}])


def customer_history(warehouse: Warehouse) -> DataFrame:
    """One row per customer version with its validity period; the current version's valid_to is NULL.

    A customer has at most one version for each delivery.
    """
    versions = clean_customer_rows(customer_records(warehouse).read().where(F.col("customer_key").isNotNull()))
    following = Window.partitionBy("cst_id").orderBy("valid_from")
    return versions.select(
        "customer_key", F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("firstname"), F.col("cst_lastname").alias("lastname"),
        F.col("cst_material_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("create_date"), "valid_from", F.lead("valid_from").over(following).alias("valid_to"))


def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer across all deliveries."""
    warehouse, lines = new_warehouse(spark, "customer-history"), read_delivery_lines(spark, source_dir)
    for delivery_date in delivery_dates(lines):
        extend_customer_history(warehouse, lines, delivery_date)
    return customer_history(warehouse)
