"""What readers get to see: views that follow silver, tables within their text limit, checks of all loads."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import same_rows
from quarry.plans import loaders, views
from quarry.plans.gold import build_gold
from quarry.plans.silver import read_silver

AS_OF = "2026-01-01 00:00:00"


@pytest.mark.parametrize("ids, prefix", [(views.IDS, views.PREFIX), (7, 2)])
def test_views_show_the_star_schema_of_the_present_silver_tables(spark, odd, ids, prefix, monkeypatch):
    for name in ("dim_customers", "dim_products"):  # with buckets of the usual size, and with many small ones
        small = views.VIEWS[name].replace(f"{views.IDS}.0", f"{ids}.0").replace(f"number, {views.PREFIX})", f"number, {prefix})")
        monkeypatch.setitem(views.VIEWS, name, small)
    wh = loaders.new_warehouse(spark, "views")
    silver = read_silver(spark, odd, AS_OF)
    for name, table in silver.items():
        wh.full_refresh(table, "silver", name)
    views.publish_gold_views(wh)
    read = lambda name: spark.sql(f"SELECT * FROM {views.views_namespace(wh)}.{name}")
    expected = build_gold(silver)
    assert same_rows(read("dim_customers"), expected.dim_customers)
    assert same_rows(read("dim_products").drop("product_key"), expected.dim_products.drop("product_key"))
    for dimension, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        keys = sorted(r[0] for r in read(dimension).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
        assert read("fact_sales").join(read(dimension), key, "left_anti").isEmpty()
    assert read("fact_sales").count() == expected.fact().count()
    sales = read("fact_sales")._jdf.queryExecution().optimizedPlan().toString()
    assert sales.count("strategy=shuffle_hash") == 2  # no task sorts all lines of a customer
    # The next read shows a replaced table.
    wh.full_refresh(silver["crm_cust_info"].where("cst_id % 2 = 0"), "silver", "crm_cust_info")
    assert read("dim_customers").where("customer_id % 2 <> 0").isEmpty()
    assert read("dim_customers").count() == read("dim_customers").agg(F.max("customer_key")).first()[0]


def test_a_table_with_a_long_text_is_refused_whole(spark):
    wh = loaders.new_warehouse(spark, "limits")
    old = spark.createDataFrame([(1, "old")], "id long, name string")
    wh.full_refresh(old, "silver", "names")
    offered = spark.createDataFrame([(1, "ä" * 50), (2, "ä" * 51), (3, None), (4, "x" * 50 + " ")], "id long, name string")
    rows, report = loaders.store_within_limit(wh, offered, "silver", "names")
    assert report == ("silver", "names", 4, 2, False) and same_rows(rows, offered)
    assert same_rows(wh.table("silver", "names"), old)
    _, report = loaders.store_within_limit(wh, offered.where("id in (1, 3)"), "silver", "names")
    assert report == ("silver", "names", 2, 0, True) and wh.table("silver", "names").count() == 2


def test_checks_of_all_loads_are_kept_once(spark):
    # Made-up sales: one of them stays without a price.
    def lines(*sales):
        files = [("source_crm/sales_details_0000.csv", i + 1, line) for i, line in enumerate(["header", *sales])]
        return spark.createDataFrame(files, "file_name string, line_no long, line string")

    good, bad = "SO1,P-1,1,20250101,20250101,20250101,10,1,10", "SO2,P-1,1,20250101,20250101,20250101,,,"
    wh = loaders.new_warehouse(spark, "trend")
    for day, content in (("05", [bad]), ("12", [good, bad, bad]), ("12", [good, good, bad, bad])):
        loaders.load_bronze_and_silver(wh, lines(*content), f"2026-01-{day} 00:00:00")
    trend = loaders.silver_quality_trend(wh)
    assert trend.count() == 2 * 16
    got = sorted((r.as_of.day, r.violations, r.rows_checked, r.previous_violations, r.change)
                 for r in trend.where("check_name = 'bad_measures'").collect())
    assert got == [(5, 1, 1, None, None), (12, 2, 4, 1, 1)]


def test_failed_loads_keep_class_and_state_of_the_error(spark):
    wh = loaders.new_warehouse(spark, "errors")
    with pytest.raises(LookupError):
        loaders.load_silver(wh, AS_OF)
    wh.full_refresh(spark.range(1), "bronze", "crm_cust_info")
    with pytest.raises(Exception):
        loaders.load_silver(wh, AS_OF)
    errors = {(r.error_class, r.error_state) for r in wh.table("audit", "load_audit").collect()}
    assert ("LookupError", None) in errors and any(state == "42703" for _, state in errors)
