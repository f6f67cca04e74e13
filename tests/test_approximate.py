"""Approximate answers checked against brute-force exact answers on built inputs."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from quarry.plans.approximate import (approx_distinct_customers_monthly, approx_order_value_quantiles,
                                      approx_top_products, sales_sample_by_category,
                                      sales_sample_by_category_job)
from quarry.plans.gold import star_sales_wide_job


def test_distinct_customers_within_five_percent(spark):
    rng = random.Random(1)
    rows = []
    for month in range(1, 7):
        customers = [rng.randrange(10 ** 6) for _ in range(month * 700)]
        rows += [(dt.date(2024, month, rng.randrange(1, 28)), c) for c in customers for _ in range(2)]
    rows += [(None, 5), (dt.date(2024, 1, 2), None)]
    df = spark.createDataFrame(rows, "sls_order_dt date, sls_cust_id long")
    got = {r.month: (r.lines, r.customers_est) for r in approx_distinct_customers_monthly(df).collect()}
    exact = (df.where("sls_order_dt is not null and sls_cust_id is not null")
             .groupBy(F.trunc("sls_order_dt", "month").alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sls_cust_id").alias("d")).collect())
    for r in exact:
        lines, est = got[r.m]
        assert lines == r.n
        assert abs(est - r.d) <= max(1, 0.05 * r.d)


def test_quantiles_respect_rank_error(spark):
    rng = random.Random(2)
    rows = [(dt.date(2020 + i % 3, 1, 1), int(rng.lognormvariate(5, 1))) for i in range(6000)]
    rows.append((None, 10))
    df = spark.createDataFrame(rows, "order_date date, revenue long")
    for r in approx_order_value_quantiles(df).collect():
        values = [v for d, v in rows if d is not None and d.year == r.year]
        n = len(values)
        assert r.orders == n
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    weights = {"hot": 0.2, "warm": 0.012, "edge": 0.007, "cool": 0.004}
    keys = []
    for k, w in weights.items():
        keys += [k] * int(w * 50000)
    keys += [f"p{rng.randrange(20000)}" for _ in range(50000 - len(keys))]
    keys += [None] * 25000
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "sls_prd_key string").repartition(7)
    got = {r.sls_prd_key: r.lines_est for r in approx_top_products(df, tracked=2048).collect()}
    n = len(keys)  # lines without a product count too
    exact = {k: keys.count(k) for k in weights}
    assert "hot" in got and "warm" in got and "cool" not in got
    for k, est in got.items():
        true = exact.get(k, keys.count(k))
        assert true >= 0.005 * n
        assert abs(est - true) <= 0.0025 * n


def test_sample_is_reproducible_and_sized(spark):
    # A third of the rows are copies of one row, in category c0; only their places differ.
    rows = [(i, f"c{i % 3}") for i in range(40000)] + [(-1, "c0")] * 20000
    df = spark.createDataFrame([("part-0", place, 1, 2, *row) for place, row in enumerate(rows)],
                               "_file string, _row long, customer_key long, product_key long, id long, category string")
    a = sales_sample_by_category(df, seed=5)
    assert a.columns == ["customer_key", "product_key", "id", "category"]
    assert "Exchange" not in a._jdf.queryExecution().executedPlan().toString()
    b = sales_sample_by_category(df.repartition(9), seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {"c0": 13334 + 20000, "c1": 13333, "c2": 13333}
    for r in a.groupBy("category").count().collect():
        n = sizes[r.category]
        assert abs(r["count"] - n / 100) <= 4 * math.sqrt(0.0099 * n) + 1
    copies = a.where("id = -1").count()
    assert abs(copies - 200) <= 4 * math.sqrt(0.0099 * 20000) + 1 and copies <= 20000
    assert sorted(sales_sample_by_category(df, seed=6).collect()) != sorted(a.collect())


def test_sampled_sales_are_star_rows(spark, odd):
    sample = sales_sample_by_category_job(spark, odd)
    star = star_sales_wide_job(spark, odd)
    assert sample.schema == star.schema
    assert sample.exceptAll(star).isEmpty()
    assert sorted(map(str, sample.collect())) == sorted(map(str, sales_sample_by_category_job(spark, odd).collect()))
