"""Loads replace tables atomically, are idempotent, audit every table and resume after a stop."""

import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import same_rows
from quarry.plans import loaders
from quarry.plans.silver import read_silver
from quarry.sources.extracts import read_extract
from quarry.sources.tables import Warehouse

AS_OF = "2026-01-01 00:00:00"


def _warehouse(spark, tag):
    suffix = tempfile.mkdtemp(prefix=f"wh-{tag}-")
    names = {layer: f"{layer}_{tag}" for layer in ("bronze", "silver", "gold", "audit")}
    return Warehouse(spark, suffix, names)


def test_full_refresh_replaces_and_keeps_old_on_failure(spark, tiny):
    wh = _warehouse(spark, "refresh")
    sales = read_extract(spark, tiny, "crm_sales_details")
    assert wh.full_refresh(sales, "bronze", "sales") == sales.count()
    assert wh.full_refresh(sales, "bronze", "sales") == sales.count()
    assert same_rows(wh.table("bronze", "sales"), sales)
    failing = sales.withColumn("sls_sales", F.raise_error(F.lit("boom")).cast("int"))
    with pytest.raises(Exception):
        wh.full_refresh(failing, "bronze", "sales")
    assert same_rows(wh.table("bronze", "sales"), sales)


def test_silver_and_gold_load_twice_gives_same_tables(spark, tiny):
    wh = _warehouse(spark, "twice")
    loaders.stage_extracts_as_bronze(wh, spark, tiny)
    first = loaders.load_silver_and_gold(wh, AS_OF)
    before = {(layer, name): wh.table(layer, name).collect() for layer, name, _ in first.written}
    loaders.load_silver_and_gold(wh, AS_OF)
    for (layer, name), rows in before.items():
        assert same_rows(wh.table(layer, name), spark.createDataFrame(rows, wh.table(layer, name).schema))
    silver = read_silver(spark, tiny, AS_OF)
    assert same_rows(wh.table("silver", "crm_cust_info"), silver["crm_cust_info"])
    fact_keys = wh.table("gold", "fact_sales").select("customer_key").distinct()
    assert fact_keys.join(wh.table("gold", "dim_customers"), "customer_key", "left_anti").isEmpty()


class Stop(Exception):
    pass


def test_resume_after_stop_matches_uninterrupted_run(spark, tiny):
    wh = _warehouse(spark, "resume")
    loaders.stage_extracts_as_bronze(wh, spark, tiny)
    calls = []

    def stop_after_three(layer, name):
        calls.append(name)
        if len(calls) == 3:
            raise Stop()

    with pytest.raises(Stop):
        loaders.load_silver_and_gold(wh, AS_OF, run_id="r1", on_written=stop_after_three)
    audit = wh.table("audit", "load_audit").where("run_id = 'r1'")
    assert audit.count() == 3 and audit.where("status = 'ok'").count() == 3
    resumed = loaders.load_silver_and_gold(wh, AS_OF, run_id="r1", resume=True)
    assert len(resumed.written) == 9
    ref = _warehouse(spark, "uninterrupted")
    loaders.stage_extracts_as_bronze(ref, spark, tiny)
    loaders.load_silver_and_gold(ref, AS_OF)
    for layer, name, _ in resumed.written:
        assert same_rows(wh.table(layer, name), ref.table(layer, name)), (layer, name)


def test_failed_table_is_audited_and_raised(spark, tiny):
    wh = _warehouse(spark, "failing")
    loaders.stage_extracts_as_bronze(wh, spark, tiny)
    wh.full_refresh(wh.table("bronze", "crm_prd_info").drop("prd_line"), "bronze", "crm_prd_info")
    with pytest.raises(Exception):
        loaders.load_silver_and_gold(wh, AS_OF, run_id="bad")
    rows = {(r.table_name, r.status) for r in wh.table("audit", "load_audit").where("run_id = 'bad'").collect()}
    assert ("crm_cust_info", "ok") in rows and ("crm_prd_info", "failed") in rows
    assert not any(t == "crm_sales_details" for t, _ in rows)


def test_merge_customers_any_split_and_replay(spark, odd):
    raw = read_extract(spark, odd, "crm_cust_info")
    expected = read_silver(spark, odd, AS_OF)["crm_cust_info"]
    wh = _warehouse(spark, "merge")
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in (parts[2], parts[0], parts[1], parts[0]):
        before = loaders.customer_changes(wh).parts()
        loaders.merge_customers(wh, part)
        assert before.items() <= loaders.customer_changes(wh).parts().items()  # nothing stored is written again
    assert same_rows(loaders.merged_customers(wh, AS_OF), expected)
    loaders.compact_customers(wh)
    assert len(loaders.customer_changes(wh).parts()) == 1
    loaders.merge_customers(wh, parts[1])
    loaders.merge_customers(wh, raw.limit(0))
    assert same_rows(loaders.merged_customers(wh, AS_OF), expected)


def test_warehouses_in_one_session_do_not_see_each_other(spark, data_root, tiny):
    larger = loaders.upsert_customers_job(spark, f"{data_root}/sf0.01").count()
    expected = read_silver(spark, tiny, AS_OF)["crm_cust_info"].count()
    assert loaders.upsert_customers_job(spark, tiny).count() == expected < larger


def test_table_of_another_warehouse_is_refused(spark):
    one, other = _warehouse(spark, "mine"), _warehouse(spark, "mine")
    one.full_refresh(spark.range(3), "silver", "numbers")
    for step in (lambda: other.table("silver", "numbers"), lambda: other.full_refresh(spark.range(5), "silver", "numbers")):
        with pytest.raises(RuntimeError):
            step()
    assert one.table("silver", "numbers").count() == 3


def test_refresh_with_other_columns_can_be_stopped_anywhere(spark):
    wh = _warehouse(spark, "columns")
    wh.full_refresh(spark.range(3), "silver", "numbers")
    wh.full_refresh(spark.range(4).withColumnRenamed("id", "n"), "silver", "numbers")
    assert wh.table("silver", "numbers").columns == ["n"]
    spark.sql("ALTER TABLE silver_columns.numbers RENAME TO silver_columns.numbers__previous")  # as a stop would leave it
    assert wh.table("silver", "numbers").count() == 4
