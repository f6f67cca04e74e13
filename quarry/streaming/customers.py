"""Customer change records as a stream, merged into the stored customers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.loaders import merge_customers
from quarry.sources.schemas import EXTRACT_SCHEMAS
from quarry.sources.tables import Warehouse
from quarry.streaming.common import read_parquet_stream, start


def start_customer_changes(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of change records into the warehouse's customers, read by ``merged_customers``.

    A batch costs in proportion to its own records. The newest record per id wins, so a batch replayed after a restart
    changes nothing, and a record arriving after a newer one never overwrites it.
    ``compact_customers`` keeps reading fast and can run at any time between two batches.
    """
    stream = read_parquet_stream(spark, source_dir, EXTRACT_SCHEMAS["crm_cust_info"], files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge_customers(warehouse, batch))
    return start(writer, checkpoint_dir, trigger, "customer_changes")
