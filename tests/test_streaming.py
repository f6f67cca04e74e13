"""Streaming jobs end equal to their batch counterparts, across a restart between two arrivals."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from quarry.operators.quality import same_rows
from quarry.plans.loaders import merged_customers
from quarry.plans.silver import silver_customers, silver_sales
from quarry.sources.tables import Warehouse
from quarry.streaming.customers import start_customer_changes
from quarry.streaming.files import read_feed_file_report, read_ingested, start_feed_file_ingest
from quarry.streaming.sales import (SALES_SCHEMA, read_daily_revenue, start_daily_revenue, start_sales_dedup,
                                    start_sales_to_silver)

AS_OF = "2026-01-01 00:00:00"


def _two_waves(spark, df, run):
    """Land ``df`` as files of consecutive rows in two waves, running the query after each wave."""
    root = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(root, "staged")
    (df.withColumn("_seq", F.monotonically_increasing_id()).repartitionByRange(4, "_seq")
     .sortWithinPartitions("_seq").drop("_seq").write.parquet(staged))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for wave in (files[:2], files[2:]):
        for f in wave:
            shutil.move(os.path.join(staged, f), os.path.join(landing, f))
            os.utime(os.path.join(landing, f), (1e9 + files.index(f), 1e9 + files.index(f)))
        for q in run(landing, root):
            q.awaitTermination()
    return root


def test_sales_streams(spark, odd):
    raw = spark.read.parquet(f"{odd}/crm_sales_details.parquet")
    root = _two_waves(spark, raw, lambda landing, root: [
        start_sales_to_silver(spark, landing, f"{root}/silver", f"{root}/ck1", AS_OF, files_per_batch=1),
        start_sales_dedup(spark, landing, f"{root}/distinct", f"{root}/ck2", files_per_batch=1),
        *start_daily_revenue(spark, landing, f"{root}/daily", f"{root}/ck3", AS_OF, files_per_batch=1)])
    expected = silver_sales(raw, AS_OF)
    assert same_rows(spark.read.parquet(f"{root}/silver"), expected)
    assert same_rows(spark.read.parquet(f"{root}/distinct"), raw.distinct())
    daily = (expected.where("sls_order_dt is not null").groupBy(F.col("sls_order_dt").alias("order_date"))
             .agg(F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("revenue"),
                  F.sum(F.col("sls_quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("lines"),
                  F.count_distinct("sls_ord_num").alias("orders")))
    assert same_rows(read_daily_revenue(spark, f"{root}/daily"), daily)


def test_customer_change_stream(spark, odd):
    raw = spark.read.parquet(f"{odd}/crm_cust_info.parquet")
    holder = {}

    def run(landing, root):
        wh = holder.setdefault("wh", Warehouse(spark, f"{root}/wh", {k: f"{k}_stream" for k in
                                                                    ("bronze", "silver", "gold", "audit")}))
        return [start_customer_changes(spark, landing, wh, f"{root}/ck", files_per_batch=1)]

    _two_waves(spark, raw, run)
    assert same_rows(merged_customers(holder["wh"], AS_OF), silver_customers(raw, AS_OF))


def test_feed_file_stream(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    landing = os.path.join(root, "landing")
    os.makedirs(os.path.join(landing, "source_erp"))
    # Made-up location extracts: one clean file and one with a bad line.
    files = {"LOC_A101_0000.csv": "CID,CNTRY\r\nAW-1,DE\r\nAW-2,US\r\n",
             "LOC_A101_0001.csv": "cid,cntry\nAW-3,FR,extra\nAW-4,\n\n"}
    for i, (name, text) in enumerate(files.items()):
        with open(os.path.join(landing, "source_erp", name), "w", newline="") as f:
            f.write(text)
        start_feed_file_ingest(spark, landing, f"{root}/bronze", f"{root}/ck").awaitTermination()
    start_feed_file_ingest(spark, landing, f"{root}/bronze", f"{root}/ck").awaitTermination()
    report = sorted(tuple(r) for r in read_feed_file_report(spark, f"{root}/bronze").collect())
    assert report == [("source_erp/LOC_A101_0000.csv", "erp_loc_a101", 2, 0, "ok"),
                      ("source_erp/LOC_A101_0001.csv", "erp_loc_a101", 1, 1, "ok")]
    assert sorted(tuple(r) for r in read_ingested(spark, f"{root}/bronze", "erp_loc_a101").collect()) == \
        [("AW-1", "DE"), ("AW-2", "US"), ("AW-4", None)]
    assert not os.path.exists(f"{root}/bronze/crm_sales_details")  # only feeds that arrived are written


def test_seen_lines_are_kept_on_disk(spark):
    root = tempfile.mkdtemp(prefix="state-")
    spark.createDataFrame([("SO1", "P1", 1, 20200101, 20200102, 20200103, 5, 1, 5)] * 2, SALES_SCHEMA).write.parquet(f"{root}/landing")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    start_sales_dedup(spark, f"{root}/landing", f"{root}/distinct", f"{root}/ck").awaitTermination()
    assert spark.read.parquet(f"{root}/distinct").count() == 1
    with open(f"{root}/ck/offsets/0") as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
