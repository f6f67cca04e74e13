"""Delivered CSV files picked up as they land, each loaded into bronze once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.feeds import FILE_REPORT_SCHEMA, MAX_ERRORS, feed_name, number_lines, parse_feed_lines
from quarry.sources.schemas import EXTRACT_SCHEMAS
from quarry.streaming.common import read_batch_outputs, start, write_batch_output


def start_feed_file_ingest(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                           max_errors: int = MAX_ERRORS, files_per_batch: int | None = 1,
                           trigger: dict | None = None) -> StreamingQuery:
    """Parse and check each newly landed CSV file by the bronze rules and append its results.

    Per batch: accepted rows of files that did not fail go to
    ``target_dir/<feed>``, rejected lines to ``target_dir/feed_rejects`` and one
    report row per file to ``target_dir/feed_file_report``. Each batch writes
    its own folders, so a batch replayed after a restart overwrites its earlier
    attempt and every file lands exactly once. A batch's lines are parsed
    once, and only the feeds that arrived are written.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.text(landing_dir).select("value", "_metadata")

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch)
        arrived = {r["feed"] for r in lines.select(feed_name("file_name").alias("feed")).distinct().collect()}
        feeds = {feed: schema for feed, schema in EXTRACT_SCHEMAS.items() if feed in arrived}
        parsed = parse_feed_lines(lines, max_errors, feeds or EXTRACT_SCHEMAS)
        parsed.parsed = {feed: df.persist() for feed, df in parsed.parsed.items()}
        root = target_dir.rstrip("/")
        try:
            write_batch_output(parsed.file_stats(), f"{root}/feed_file_report", batch_id)
            write_batch_output(parsed.rejects(), f"{root}/feed_rejects", batch_id)
            for feed in feeds:
                write_batch_output(parsed.accepted(feed), f"{root}/{feed}", batch_id)
        finally:
            for df in parsed.parsed.values():
                df.unpersist()

    return start(stream.writeStream.foreachBatch(load), checkpoint_dir, trigger, "feed_file_ingest")


def read_feed_file_report(spark: SparkSession, target_dir: str) -> DataFrame:
    return read_batch_outputs(spark, f"{target_dir.rstrip('/')}/feed_file_report", FILE_REPORT_SCHEMA)


def read_ingested(spark: SparkSession, target_dir: str, feed: str) -> DataFrame:
    return read_batch_outputs(spark, f"{target_dir.rstrip('/')}/{feed}", EXTRACT_SCHEMAS[feed])
