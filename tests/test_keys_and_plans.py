"""Surrogate keys are 1..N in order under any partitioning, and plans stay distributed and JVM-side."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.keys import assign_surrogate_key, quantile_groups, rank_within
from quarry.operators.quality import same_rows
from quarry.plans.checks import gold_quality_report
from quarry.plans import gold, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_keys_are_gap_free_and_ordered(spark, partitions):
    rows = [(i % 17, None if i % 5 == 0 else f"v{i % 7}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(partitions)
    keyed = assign_surrogate_key(df, "k", ["a", "b", "c"], partitions=partitions)
    got = [(r.k, r.a, r.b, r.c) for r in keyed.collect()]
    assert sorted(r[0] for r in got) == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or ""), r[2]))
    assert [r[1:] for r in sorted(got)] == expected


def test_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_surrogate_key(df, "k", ["a"]).count() == 0


def test_quantile_groups_match_ntile(spark):
    for n in (1, 3, 5, 13, 101):
        df = spark.createDataFrame([(i, (i * 7) % 11) for i in range(n)], "id int, v int")
        got = {r.id: r.g for r in quantile_groups(df, "g", [F.col("v").desc(), "id"], 5).collect()}
        order = sorted(range(n), key=lambda i: (-((i * 7) % 11), i))
        size, larger = divmod(n, 5)
        expected, pos = {}, 0
        for group in range(1, 6):
            for _ in range(size + (1 if group <= larger else 0)):
                expected[order[pos]] = group
                pos += 1
        assert got == expected


def test_fact_plan_has_no_python_and_no_single_partition(spark, tiny):
    g = gold.gold_from_extracts(spark, tiny)
    for df in (g.fact(), g.star(), reports.report_customers(g.fact(), g.dim_customers, "2026-01-01 00:00:00")):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, tiny):
    from quarry.plans.checks import bad_product_costs_job
    df = bad_product_costs_job(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan
    assert "PushedFilters" in plan


def test_rank_within_matches_window_rank(spark):
    from pyspark.sql import Window
    rows = [(None if i % 13 == 0 else f"g{i % 4}", (i * 7) % 9 if i % 11 else None, i) for i in range(300)]
    rows += [("g0", 5, -1)] * 50
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = sorted((r.id, r.g, r.v, r.rk) for r in rank_within(df, "rk", "g", "v").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    expected = sorted((r.id, r.g, r.v, r.rk) for r in df.withColumn("rk", F.rank().over(w)).collect())
    assert got == expected


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def small_skew_limits(spark):
    """Limits at which a few thousand rows of one key count as skewed."""
    before = {name: spark.conf.get(name, None) for name in SKEW_SETTINGS}
    for name, value in SKEW_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_hot_keys_are_split(spark, small_skew_limits):
    # Half of the lines belong to one customer and one product.
    line = lambda i: (f"SO{i}", "P-0" if i % 2 else f"P-{i % 97}", 0 if i % 2 else i % 89, 5, 1, 5)
    sales = spark.createDataFrame([line(i) for i in range(20_000)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_sales int, sls_quantity int, sls_price int") \
        .withColumns({c: F.lit("2020-05-01").cast("date") for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")}).repartition(8)
    customers = spark.range(89).select(F.col("id").cast("int").alias("customer_id"), F.col("id").alias("customer_key"))
    products = spark.range(97).select(F.concat(F.lit("P-"), "id").alias("product_number"), F.col("id").alias("product_key"))
    versions = spark.range(97).select(
        F.col("id").alias("prd_id"), F.lit("AC").alias("cat_id"), F.concat(F.lit("P-"), "id").alias("prd_key"), F.lit(3).alias("prd_cost"),
        F.lit("2020-01-01").cast("date").alias("prd_start_dt"), F.lit(None).cast("date").alias("prd_end_dt"))
    for joined in (gold.fact_sales(sales, customers, products), gold.sales_product_version_as_of(sales, versions)):
        assert len(joined.collect()) == 20_000
        assert "skew=true" in _plan(joined)


def test_sales_are_not_sorted_to_find_their_dimensions(spark, tiny):
    plan = _plan(gold.fact_sales_job(spark, tiny))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_sales_are_not_shuffled_to_few_products(spark, tiny, monkeypatch):
    shuffled = lambda: any("hashpartitioning" in line and "sls_prd_key" in line for line in _plan(gold.fact_sales_job(spark, tiny)).splitlines())
    assert not shuffled()
    monkeypatch.setattr(gold, "PRODUCTS_SENT", 0)
    assert shuffled()


def test_equal_tables_are_told_by_their_digests(spark, monkeypatch):
    rows = spark.createDataFrame([(1, None), (None, 1), (1, None), (2, 3)], "a int, b int")
    assert not same_rows(rows, rows.distinct()) and not same_rows(rows, rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
    assert same_rows(rows, rows.select(F.col("a").cast("long"), "b"))
    monkeypatch.setattr(type(rows), "exceptAll", None)
    assert same_rows(rows, rows.repartition(3))


def test_gold_checks_count_lines_of_unknown_keys(spark):
    customers = spark.createDataFrame([(1, "Male"), (2, "?")], "customer_key long, gender string")
    products = spark.createDataFrame([(1,)], "product_key long")
    fact = spark.createDataFrame([("A", 1, 1), (None, 1, 1), ("B", 3, 1), ("B", 3, 1), ("C", None, 9), ("D", 2, None)],
                                 "order_number string, customer_key long, product_key long")
    report = gold_quality_report(gold.Gold({}, customers, products), fact)
    assert {r.check_name: r.violations for r in report.collect()} == {
        "gender_domain": 1, "null_order_number": 1, "unmatched_customer_key": 3, "unmatched_product_key": 2}
    assert "hashpartitioning(order_number" not in _plan(report)


def test_order_lines_are_dealt_before_they_are_summed(spark, tiny):
    assert "REPARTITION_BY_NUM" in _plan(reports.order_summary_job(spark, tiny))


def test_product_sums_deal_the_lines_first(spark, tiny):
    assert "REBALANCE_PARTITIONS_BY_COL" in _plan(reports.product_sums(gold.fact_sales_job(spark, tiny)))


def test_monthly_sales_deal_the_lines_first(spark, tiny):
    assert "REBALANCE_PARTITIONS_BY_COL" in _plan(reports.report_sales_monthly_job(spark, tiny))


def test_margin_counts_each_sale_once(spark):
    day = lambda c: F.col(c).cast("date").alias(c)
    sales = spark.createDataFrame([("P1", "2020-05-03", 10, 2), ("P1", "2020-05-03", 10, None), ("P2", "2020-05-09", 7, 1),
                                   (None, "2020-05-09", 1, 1), ("P1", None, 99, 1)],
                                  "sls_prd_key string, sls_order_dt string, sls_sales int, sls_quantity int") \
        .select("sls_prd_key", day("sls_order_dt"), "sls_sales", "sls_quantity")
    # Two versions of P1 are valid in May: the later one costs 4.
    products = spark.createDataFrame([(1, "P1", "AC", 3, "2020-01-01", None), (2, "p1 ", "AC", 4, "2020-02-01", None),
                                      (3, "P2", "XX", 5, "2020-06-01", None)],
                                     "prd_id int, prd_key string, cat_id string, prd_cost int, prd_start_dt string, prd_end_dt string") \
        .select("prd_id", "prd_key", "cat_id", "prd_cost", day("prd_start_dt"), day("prd_end_dt"))
    categories = spark.createDataFrame([("AC", "Bikes"), ("AC", "Accessories"), (None, "None")], "id string, cat string")
    got = {r.category: tuple(r)[2:] for r in reports.category_margin_monthly(sales, products, categories).collect()}
    assert got == {"Accessories": (2, 2, 20, 8, 12), None: (2, 0, 8, 0, 8)}
