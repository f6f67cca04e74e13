"""Recommendations and customer values on made-up purchases whose answers are plain."""

import datetime as dt

import pytest

from quarry.plans import predictions

START = dt.date(2026, 1, 1)


def test_each_customer_gets_the_likeliest_new_products(spark):
    products = spark.createDataFrame([(p, "Tents" if p < 8 else "Boots" if p < 16 else None) for p in range(17)], "product_key long, category string")
    bought = {c: {p for p in range(8) if (c + p) % 3} | {8} for c in range(60)}  # fond of tents
    bought |= {c: {p for p in range(8, 16) if (c + p) % 3} for c in range(60, 120)}  # fond of boots
    bought |= {200: {0}, 201: set(range(17)), 202: set(range(17)) - {5}}
    purchases = spark.createDataFrame([(c, p) for c, ps in bought.items() for p in ps] * 2, "customer_key long, product_key long")
    found = {}
    for r in sorted(predictions.recommend_products(purchases, products, 4).collect(), key=lambda r: (r.customer_key, r.rank)):
        found.setdefault(r.customer_key, []).append(r)
    for customer, have in bought.items():
        rows = found.get(customer, [])
        assert [r.rank for r in rows] == list(range(1, min(4, 17 - len(have)) + 1))
        assert len({r.product_key for r in rows} - have) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert all(r.product_key < 9 for r in found[200]) and [r.product_key for r in found[202]] == [5]
    assert predictions.recommend_products(purchases.limit(0), products).count() == 0


def test_only_recommended_places_become_rows(spark):
    """A customer's purchases are set aside within the customer's own row, not joined to a row for each place of the list."""
    products = spark.range(300).selectExpr("id as product_key", "'Tents' as category")
    purchases = spark.range(299).selectExpr("1L as customer_key", "id as product_key").union(spark.sql("select 2L, 299L"))
    found = predictions.recommend_products(purchases, products, 4)
    assert [r.product_key for r in found.where("customer_key = 1").collect()] == [299]
    assert sorted(r.product_key for r in found.where("customer_key = 2").collect()) == [0, 1, 2, 3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "row_number" not in plan


def test_hits_count_customers_who_bought_what_was_recommended(spark):
    old, new = dt.date(2025, 1, 1), dt.date(2025, 12, 1)
    rows = [(c, p, old) for c in range(30) for p in range(3) if c or p] + [(0, 0, new), (1, 1, new), (2, 9, new), (99, 0, new)]
    fact = spark.createDataFrame(rows, "customer_key long, product_key long, order_date date")
    products = spark.createDataFrame([(p, "Tents") for p in range(10)], "product_key long, category string")
    assert tuple(predictions.recommendation_hits(fact, products, new).first()) == (2, 1, 0.5)


def test_customers_keep_their_pace_unless_they_dropped_out(spark):
    rows = []
    for c in range(1, 61):  # two orders of 50 a year since 2020, each third customer until 2023 or so only
        for month in range(0, (48 if c % 3 == 0 else 72) - c % 2, 6):
            day = dt.date(2020 + month // 12, month % 12 + 1, 10)
            rows.append((c, f"SO{c}-{month}", day, 50))
    rows += [(100, None, dt.date(2025, 5, 5), None), (101, "SO9", None, 70), (102, "SO8", dt.date(2026, 2, 1), 70)]
    sales = spark.createDataFrame(rows, "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_sales int")
    values = {r.customer_id: r for r in predictions.lifetime_values(sales, START).collect()}
    assert set(values) == {*range(1, 61), 100}
    assert values[1].expected_revenue == pytest.approx(100, rel=0.1) and values[1].expected_orders == pytest.approx(2, rel=0.1)
    assert values[3].expected_revenue < 10
    assert values[1][1:] == values[7][1:]
    assert (values[100].orders, values[100].revenue, values[100].expected_revenue) == (0, 0, 0)
    errors = predictions.lifetime_value_errors(sales, dt.date(2025, 1, 1)).first()
    assert errors.actual_revenue == 4000 and errors.expected_revenue == pytest.approx(4000, rel=0.3)
