"""Deliveries applied one after another: only what changed is stored, replays and stops change nothing."""

import datetime as dt

import pytest

from quarry.operators.quality import same_rows
from quarry.plans import deliveries
from quarry.plans.loaders import new_warehouse
from quarry.plans.silver import silver_customers, silver_sales
from quarry.sources.schemas import EXTRACT_SCHEMAS

DAYS = [dt.date(2026, 1, day) for day in (5, 12, 19, 26)]


def delivered(spark, files):
    """Lines of made-up deliveries: one dict of file names and data lines for each day."""
    rows = [(day, name, i + 1, line) for day, content in zip(DAYS, files) for name, lines in content.items()
            for i, line in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, "delivery_date date, file_name string, line_no long, line string")


def sale(order, date, amount, customer=1):
    return f"SO{order},P-1,{customer},{date},{date},{date},{amount},1,{amount}"


def test_only_changed_sales_months_are_rewritten(spark, monkeypatch):
    one, two = "source_crm/sales_details_0000.csv", "source_crm/sales_details_0001.csv"
    january, february, undated = sale(1, 20250105, 10), sale(2, 20250210, 20), sale(3, 0, 5)
    lines = delivered(spark, [
        {one: [january, january, february], two: [undated]},
        {one: [january, february, sale(4, 20250228, 7)], two: [undated + "\r"]},  # a copy withdrawn, a sale added
        {one: ["no sale"] * 11, two: [january]},  # a failed file
        {one: [january, sale(2, 20250210, 25), sale(4, 20250228, 7)]}])  # another amount, the undated sale withdrawn
    wh = new_warehouse(spark, "sales-test")
    table = deliveries.sales_by_month(wh)
    expected = {DAYS[0]: {("2025-01", 2, 0, 2, 20), ("2025-02", 1, 0, 1, 20), ("none", 1, 0, 1, 5)},
                DAYS[1]: {("2025-01", 0, 1, 1, -10), ("2025-02", 1, 0, 2, 7)},
                DAYS[3]: {("2025-02", 1, 1, 2, 5), ("none", 0, 1, 0, -5)}}
    for day in DAYS:
        before = table.parts()
        if day == DAYS[3]:  # a stop after the new files are written, before they are published
            with monkeypatch.context() as m:
                m.setattr(deliveries.PartTable, "publish", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    deliveries.refresh_sales(wh, lines, day)
            assert table.parts() == before
        deliveries.refresh_sales(wh, lines, day)
        changed = {r["part"] for r in table.log().where(f"delivery_date = '{day}'").collect()}
        assert {part for part, entry in table.parts().items() if before.get(part) != entry} == changed
        if day in expected:
            raw = deliveries.parse_delivery(lines, day, "crm_sales_details").accepted("crm_sales_details")
            now = silver_sales(raw, "2026-01-01 00:00:00").drop("dwh_create_date")
            assert same_rows(table.read().drop("dwh_create_date"), now)
    log = table.log().collect()
    assert {day: {(r["part"], r["lines_added"], r["lines_removed"], r["lines_stored"], r["revenue_change"])
                  for r in log if r["delivery_date"] == day} for day in expected} == expected
    for day in (DAYS[3], DAYS[0]):  # again, and an old one
        deliveries.refresh_sales(wh, lines, day)
    assert table.log().count() == len(log)


def test_customer_versions_keep_their_keys(spark):
    name = "source_crm/cust_info_0000.csv"
    ann, bob, carl = "1,AW1,Ann,Li,S,F,2025-01-01", "2,AW2,Bob,Li,M,M,2025-01-01", "3,AW3,Carl,Li,M,M,"
    lines = delivered(spark, [
        {name: [ann, bob, ann]},
        {name: ["1,AW1,Ann,Oz,M,F,2025-06-01", carl, ",AW9,Nobody,X,M,M,2025-01-01"]},  # Bob is missing
        {name: ["1,AW1,Ann,Old,S,F,2024-01-01", "2,AW2, Bob,Li,m,m,2025-01-01"]},  # an older record, and one that cleans to the same
        {name: ["3,AW3,Carl,Li,S,M,2025-02-01"]}])
    wh = new_warehouse(spark, "customers-test")
    keys = {}
    for day in [*DAYS, DAYS[3]]:
        deliveries.extend_customer_history(wh, lines, day)
        now = {(r.customer_id, r.valid_from): r.customer_key for r in deliveries.customer_history(wh).collect()}
        assert keys.items() <= now.items()
        keys = now
    assert sorted(keys.values()) == [1, 2, 3, 4, 5]
    got = sorted((r.customer_id, r.lastname, r.marital_status, r.valid_from, r.valid_to) for r in deliveries.customer_history(wh).collect())
    assert got == [(1, "Li", "Single", DAYS[0], DAYS[1]), (1, "Oz", "Married", DAYS[1], None), (2, "Li", "Married", DAYS[0], None),
                   (3, "Li", "Married", DAYS[1], DAYS[3]), (3, "Li", "Single", DAYS[3], None)]


def test_current_versions_equal_the_customers_of_all_deliveries(spark, tiny):
    lines = deliveries.read_delivery_lines(spark, tiny)
    accepted = [deliveries.parse_delivery(lines, day, "crm_cust_info").accepted("crm_cust_info")
                for day in deliveries.delivery_dates(lines)]
    raw = accepted[0]
    for more in accepted[1:]:
        raw = raw.union(more)
    expected = silver_customers(raw, "2026-01-01 00:00:00").drop("dwh_create_date")
    current = deliveries.customer_history_job(spark, tiny).where("valid_to is null").drop("customer_key", "valid_from", "valid_to")
    assert same_rows(current.toDF(*EXTRACT_SCHEMAS["crm_cust_info"].fieldNames()), expected)
