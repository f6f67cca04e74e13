"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Process what has arrived, then stop; pass {"processingTime": "1 minute"} to keep running.
RUN_AVAILABLE = {"availableNow": True}

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on local disk instead of the executors' heap.

    The state may then hold every line ever seen. Each batch opens and commits every state partition, so there are
    at most two per core. A query keeps the settings of its start, and a restarted one those of its checkpoint.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
        f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_parquet_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start(writer: DataStreamWriter, checkpoint_dir: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or RUN_AVAILABLE))
            .queryName(name).start())


def write_batch_output(df: DataFrame, target_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/batch_id={batch_id}")


def read_batch_outputs(spark: SparkSession, target_dir: str, schema) -> DataFrame:
    """All rows written batch by batch, without the batch column."""
    try:
        return spark.read.parquet(target_dir).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_snapshot(spark: SparkSession, target_dir: str, schema: str) -> DataFrame:
    """The newest complete snapshot written by a complete-mode query."""
    all_batches = spark.read.parquet(target_dir)
    newest = all_batches.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    return all_batches.where(F.col("batch_id") == newest).drop("batch_id")
