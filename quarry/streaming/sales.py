"""Sales lines as a stream: silver upkeep, daily revenue, and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.silver import silver_sales
from quarry.sources.schemas import EXTRACT_SCHEMAS
from quarry.streaming.common import latest_snapshot, read_parquet_stream, start, state_on_disk

SALES_SCHEMA = EXTRACT_SCHEMAS["crm_sales_details"]


def start_sales_to_silver(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                          as_of: str, files_per_batch: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Clean arriving sales lines by the silver rules and append them to a Parquet table.

    The file sink records each committed batch in its log, so a restart neither
    loses nor repeats a batch; readers of ``target_dir`` see committed batches only.
    """
    cleaned = silver_sales(read_parquet_stream(spark, source_dir, SALES_SCHEMA, files_per_batch), as_of)
    writer = cleaned.writeStream.format("parquet").option("path", target_dir).outputMode("append")
    return start(writer, checkpoint_dir, trigger, "sales_to_silver")


def start_daily_revenue(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                        as_of: str, files_per_batch: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Maintain revenue, units, lines and distinct orders per order date.

    Two stateful queries share the source. One sums per date; its state is one
    row per calendar day, so late lines always reach their own date. The other
    counts distinct orders per date after dropping repeated (date, order)
    keys, whose set is its state. That state keeps every key, so the counts are
    exact however late a line arrives. Each query writes its complete per-date
    result every batch.
    """
    def cleaned() -> DataFrame:
        rows = silver_sales(read_parquet_stream(spark, source_dir, SALES_SCHEMA, files_per_batch), as_of)
        return rows.where(F.col("sls_order_dt").isNotNull())

    totals = cleaned().groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("revenue"),
        F.sum(F.col("sls_quantity").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("lines"))
    keyed = (cleaned().where(F.col("sls_ord_num").isNotNull())
             .withColumn("_event", F.col("sls_order_dt").cast("timestamp")))
    orders = (keyed.dropDuplicates(["_event", "sls_ord_num"])
              .groupBy(F.col("sls_order_dt").alias("order_date"))
              .agg(F.count(F.lit(1)).alias("orders")))
    queries = []
    for name, df in (("totals", totals), ("orders", orders)):
        out = f"{target_dir.rstrip('/')}/{name}"
        writer = df.writeStream.outputMode("complete").foreachBatch(
            lambda batch, batch_id, out=out: batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        with state_on_disk(spark):
            queries.append(start(writer, f"{checkpoint_dir.rstrip('/')}/{name}", trigger, f"daily_revenue_{name}"))
    return queries


def read_daily_revenue(spark: SparkSession, target_dir: str) -> DataFrame:
    totals = latest_snapshot(spark, f"{target_dir.rstrip('/')}/totals",
                             "order_date date, revenue bigint, units bigint, lines bigint")
    orders = latest_snapshot(spark, f"{target_dir.rstrip('/')}/orders", "order_date date, orders bigint")
    return (totals.join(orders, "order_date", "left")
            .select("order_date", "revenue", "units", "lines",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders")))


def start_sales_dedup(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Deliver each distinct raw sales line once, however often it arrives.

    The set of lines already delivered is the query's state in the checkpoint,
    so it survives restarts; NULLs compare equal.
    """
    stream = read_parquet_stream(spark, source_dir, SALES_SCHEMA, files_per_batch)
    writer = (stream.dropDuplicates(list(SALES_SCHEMA.fieldNames()))
              .writeStream.format("parquet").option("path", target_dir).outputMode("append"))
    with state_on_disk(spark):
        return start(writer, checkpoint_dir, trigger, "sales_dedup")
