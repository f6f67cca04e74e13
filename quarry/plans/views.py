"""The star schema as named views for SQL users, always current with silver.

A view keeps no rows: it is computed from the silver tables whenever it is read, surrogate keys
included. Keys count rows in the dimension's sort order. To number them without sorting a
dimension in one task, rows are dealt into buckets that follow this order: a row's key is its place in its bucket plus the
rows of all earlier buckets. Only the buckets' sizes meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.loaders import load_silver, new_warehouse, stage_extracts_as_bronze
from quarry.session import load_time
from quarry.sources.tables import Warehouse

# Customer ids in a bucket.
IDS = 50_000
# Leading characters of a product number that share a bucket, among products starting on the same day.
PREFIX = 7

CUSTOMER_ROWS = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname, c.cst_lastname AS lastname,
  d.bdate AS birthdate, l.cntry AS country, c.cst_material_status AS marital_status,
  coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, c.cst_create_date AS create_date
FROM {silver}.crm_cust_info c
LEFT JOIN {silver}.erp_cust_az12 d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
LEFT JOIN {silver}.erp_loc_a101 l ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))"""

PRODUCT_ROWS = """
SELECT p.prd_id AS product_id, g.id AS category_id, p.prd_key AS product_number, p.prd_nm AS product_name,
  g.cat AS category, g.subcat AS sub_category, p.prd_cost AS cost, p.prd_line AS product_line,
  p.prd_start_dt AS starting_date, p.prd_end_dt AS end_date, g.maintenance
FROM {silver}.crm_prd_info p
JOIN {silver}.erp_px_cat_g1v2 g ON upper(rtrim(g.id)) = upper(rtrim(p.cat_id))
WHERE p.prd_end_dt IS NULL"""

NUMBERED = """
WITH dealt AS (SELECT *, {bucket} AS bucket FROM ({rows})),
sizes AS (SELECT bucket, count(*) AS size FROM dealt GROUP BY bucket),
earlier AS (SELECT bucket, sum(size) OVER (ORDER BY bucket) - size AS before FROM sizes)
SELECT before + row_number() OVER (PARTITION BY dealt.bucket ORDER BY {order}) AS {key}, {columns}
FROM dealt JOIN earlier ON dealt.bucket = earlier.bucket"""

# The dimensions are hashed, so that no task sorts all lines of a customer who buys very often.
SALES_ROWS = """
SELECT /*+ SHUFFLE_HASH(c, p) */ s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date,
  s.sls_due_dt AS due_date, s.sls_quantity AS quantity, s.sls_sales AS sales_amount, s.sls_price AS price
FROM {silver}.crm_sales_details s
JOIN {gold}.dim_customers c ON c.customer_id = s.sls_cust_id
JOIN {gold}.dim_products p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))"""

CUSTOMER_COLUMNS = ("customer_id, customer_number, firstname, lastname, birthdate, country, marital_status, gender, create_date")
PRODUCT_COLUMNS = ("product_id, category_id, product_number, product_name, category, sub_category, cost, product_line, "
                   "starting_date, end_date, maintenance")

# In the order in which they build on each other. Columns at the end of an order only settle ties, so that all readers see the same keys.
VIEWS = {
    "dim_customers": NUMBERED.format(
        rows=CUSTOMER_ROWS, key="customer_key", columns=CUSTOMER_COLUMNS, bucket=f"floor(customer_id / {IDS}.0)",
        order="customer_id, birthdate, country, gender"),
    "dim_products": NUMBERED.format(
        rows=PRODUCT_ROWS, key="product_key", columns=PRODUCT_COLUMNS, bucket=f"struct(starting_date, left(product_number, {PREFIX}))",
        order="starting_date, product_number, product_id, category_id, category, sub_category, maintenance, product_name, cost, product_line"),
    "fact_sales": SALES_ROWS,
}


def views_namespace(warehouse: Warehouse) -> str:
    """Where the views are: beside the gold tables of the same names, not among them."""
    return f"{warehouse.namespaces['gold']}_views"


def publish_gold_views(warehouse: Warehouse) -> None:
    """Create or replace the three views over the warehouse's silver tables."""
    places = {"silver": f"`{warehouse.namespaces['silver']}`", "gold": f"`{views_namespace(warehouse)}`"}
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {places['gold']}")
    for name, query in VIEWS.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {places['gold']}.{name} AS {query.format(**places)}")


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Per view and column: position, type, the rows of the view, and those with a value in the column."""
    parts = []
    for name in VIEWS:
        view = warehouse.spark.table(f"`{views_namespace(warehouse)}`.{name}")
        counted = view.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in view.columns))
        columns = [F.struct(F.lit(i).alias("position"), F.lit(field.name).alias("column_name"),
                            F.lit(field.dataType.simpleString()).alias("column_type"), F.col(field.name).alias("filled"))
                   for i, field in enumerate(view.schema, 1)]
        parts.append(counted.select("rows", F.inline(F.array(*columns)))
                     .select(F.lit(name).alias("view_name"), "position", "column_name", "column_type", "rows", "filled"))
    return parts[0].union(parts[1]).union(parts[2])


def publish_gold_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, publish the views over it, and list what each one offers."""
    warehouse = new_warehouse(spark, "gold-views")
    stage_extracts_as_bronze(warehouse, spark, source_dir)
    load_silver(warehouse, load_time(spark))
    publish_gold_views(warehouse)
    return describe_views(warehouse)
