"""Models checked against brute force, exact recovery, or held-out accuracy on built inputs."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from quarry.plans.models import customer_segments, monthly_revenue_forecast, repurchase_propensity


def test_segments_assign_each_customer_to_a_compact_group(spark):
    rng = random.Random(4)
    rows = []
    for key in range(1, 401):
        group = key % 4
        rows.append((key, dt.date(2025, 12, 1), int(5 + 80 * group + rng.random() * 5), 2 + 10 * group,
                     100 * (group + 1) ** 3))
    df = spark.createDataFrame(rows, "customer_key long, last_order date, days_since_last int, orders long, "
                                     "revenue long")
    seg = customer_segments(df, k=4).collect()
    by_group = {}
    for r in seg:
        by_group.setdefault(r.customer_key % 4, set()).add(r.segment)
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 4


def test_forecast_recovers_trend_and_season(spark):
    rows = []
    for m in range(36):
        month = dt.date(2022 + m // 12, m % 12 + 1, 15)
        revenue = 1000 + 10 * m + (200 if m % 12 == 0 else 0) - (200 / 11 if m % 12 else 0)
        rows.append(("Bikes", month, int(round(revenue))))
    star = spark.createDataFrame(rows, "category string, order_date date, sales_amount int")
    got = {r.month: r.forecast_revenue for r in monthly_revenue_forecast(star, horizon=2).collect()}
    assert set(got) == {dt.date(2025, 1, 1), dt.date(2025, 2, 1)}
    assert abs(got[dt.date(2025, 1, 1)] - (1000 + 10 * 36 + 200)) < 3
    assert abs(got[dt.date(2025, 2, 1)] - (1000 + 10 * 37 - 200 / 11)) < 3


def test_propensity_beats_chance_on_held_out_customers(spark):
    rng = random.Random(5)
    rows = []
    start = dt.date(2023, 1, 1)
    for key in range(600):
        # Made-up buying habits: regulars order every few weeks, the rest rarely.
        gap = 20 if key % 2 == 0 else 400
        day = start + dt.timedelta(days=rng.randrange(60))
        while day < dt.date(2026, 1, 1):
            rows.append((key, day, 50))
            day += dt.timedelta(days=max(1, int(rng.gauss(gap, gap / 4))))
    fact = spark.createDataFrame(rows, "customer_key long, order_date date, sales_amount int")
    scores, auc = repurchase_propensity(fact, "2026-01-01 00:00:00")
    assert auc > 0.8
    regular = scores.where(F.col("customer_key") % 2 == 0).agg(F.avg("propensity")).first()[0]
    rare = scores.where(F.col("customer_key") % 2 == 1).agg(F.avg("propensity")).first()[0]
    assert regular > rare


def test_propensity_builds_the_sales_fact_once(spark):
    rows = [(key, dt.date(2025, 1 + (key + i) % 12, 3), 10) for key in range(40) for i in range(5)]
    folder = f"{tempfile.mkdtemp(prefix='fact-')}/fact"
    spark.createDataFrame(rows, "customer_key long, order_date date, sales_amount int").write.parquet(folder)
    scores, _ = repurchase_propensity(spark.read.parquet(folder), "2026-01-01 00:00:00")
    assert not scores.inputFiles() and scores.count() == 40


def test_segments_compute_the_customer_report_once(spark):
    rows = [(key, dt.date(2025, 12, 1), key, key % 7, 10 * key) for key in range(1, 41)]
    folder = f"{tempfile.mkdtemp(prefix='report-')}/report"
    spark.createDataFrame(rows, "customer_key long, last_order date, days_since_last int, orders long, revenue long").write.parquet(folder)
    segments = customer_segments(spark.read.parquet(folder))
    assert not segments.inputFiles() and segments.count() == 40
