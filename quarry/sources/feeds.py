"""Delivered CSV extracts: reading landed files and checking each line.

A feed file is comma-separated with one header line. Fields bind to the
extract's columns by position; quotes are ordinary characters; an empty field
is NULL; text keeps its spaces while numbers and dates ignore surrounding
spaces. A line is rejected when its field count is wrong, a field does not
convert to its column's type, or a text value is longer than the table
allows. A file with more than ``max_errors`` rejected lines fails and loads
nothing.

Parsing is plain Spark expressions over a DataFrame of lines, so every line is
parsed in parallel with no Python in the data path, and a file's rejects are
counted with the same pass that types its rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.schemas import EXTRACT_SCHEMAS, TEXT_LIMIT

MAX_ERRORS = 10
LINE_COLUMNS = ("file_name", "line_no", "line")
FILE_REPORT_SCHEMA = "file_name string, feed string, rows_loaded bigint, rows_rejected bigint, status string"

_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def feed_name(file_name: str | Column) -> Column:
    """The extract a file feeds: ``source_erp/CUST_AZ12_0003.csv`` feeds ``erp_cust_az12``."""
    path = F.col(file_name) if isinstance(file_name, str) else file_name
    folder = F.regexp_extract(path, r"(?:^|/)source_([^/]+)/[^/]*$", 1)
    stem = F.regexp_extract(path, r"([^/]*)_[^_/]*$", 1)
    return F.concat(folder, F.lit("_"), F.lower(stem))


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The lines of every CSV file under ``landing_dir`` with file name and 1-based line number."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
           .text(landing_dir))
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of text files read by Spark's text source.

    Files are read in splits like any large file, and the rows of one split
    arrive in file order with consecutive ids. A line's number is therefore its
    distance from its split's first id plus the lines of the file's earlier
    splits. Only the splits' first ids and counts are joined back, so no line is
    shuffled and no file is ever held whole by one task. ``file_name`` is the
    file's path below its system folder, e.g. ``source_crm/cust_info_0000.csv``.
    """
    tagged = raw.select(
        F.col("value").alias("line"),
        F.substring_index(F.col("_metadata.file_path"), "/", -2).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    blocks = tagged.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first"))
                            .alias("_shift"))
    return (tagged.join(F.broadcast(offsets), ["file_name", "_block"])
            .select("file_name", (F.col("_seq") + F.col("_shift")).cast("long").alias("line_no"), "line"))


def _convert(field: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """The typed value of one text field and whether it failed to convert."""
    if isinstance(data_type, T.StringType):
        value = F.when(field != "", field)
        return value, F.lit(False)
    text = F.trim(field)
    present = text != ""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        name = "int" if isinstance(data_type, T.IntegerType) else "bigint"
        typed = F.when(text.rlike(_INTEGER), text.try_cast(name))
    elif isinstance(data_type, T.DateType):
        typed = F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    elif isinstance(data_type, T.TimestampNTZType):
        full = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
        valid = text.rlike(_TIMESTAMP) & F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
        typed = F.when(valid, F.to_timestamp_ntz(full, F.lit("yyyy-MM-dd HH:mm:ss")))
    else:
        raise TypeError(f"no feed conversion for {data_type}")
    value = F.when(present, typed)
    return value, present & typed.isNull()


def parse_feed(lines: DataFrame, feed: str, schema: T.StructType,
               text_limit: int = TEXT_LIMIT) -> DataFrame:
    """Type the data lines of one feed and give each a reason when it cannot be loaded.

    Output: file_name, line_no, line (without a trailing carriage return),
    reason (NULL for an accepted line), then the typed columns of ``schema``.
    Header lines (line 1) and empty lines are dropped here.
    """
    clean = F.regexp_replace(F.col("line"), r"\r$", "")
    data = (lines.where(F.col("_feed") == feed)
            .select("file_name", "line_no", clean.alias("line"))
            .where((F.col("line_no") > 1) & (F.col("line") != "")))
    fields = F.split(F.col("line"), ",", -1)
    data = data.withColumn("_fields", fields)
    typed, bad, long = [], [], []
    for i, f in enumerate(schema.fields):
        value, failed = _convert(F.get(F.col("_fields"), i), f.dataType)
        typed.append(value.cast(f.dataType).alias(f.name))
        bad.append(failed)
        if isinstance(f.dataType, T.StringType):
            long.append(F.coalesce(F.char_length(value) > text_limit, F.lit(False)))
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | F.coalesce(b, F.lit(False))
    any_long = F.lit(False)
    for x in long:
        any_long = any_long | x
    reason = (F.when(F.size("_fields") != len(schema.fields), F.lit("field_count"))
              .when(any_bad, F.lit("bad_value"))
              .when(any_long, F.lit("too_long")))
    return data.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


@dataclass
class FeedLoad:
    """The outcome of parsing delivered lines: typed rows, rejects and a report per file."""

    parsed: dict[str, DataFrame]
    max_errors: int
    files: DataFrame

    def rejects(self) -> DataFrame:
        """Every line that cannot be loaded, with its reason; lines of failed files included."""
        parts = [df.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
                 for df in self.parsed.values()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def file_stats(self) -> DataFrame:
        """Per file: feed, accepted and rejected lines, and status."""
        parts = []
        for feed, df in self.parsed.items():
            parts.append(df.groupBy("file_name").agg(
                F.count_if(F.col("reason").isNull()).alias("_accepted"),
                F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"))
                .withColumn("feed", F.lit(feed)))
        stats = parts[0]
        for p in parts[1:]:
            stats = stats.unionByName(p)
        # Files holding only a header or empty lines still get a row.
        # So do files of no known feed, whose lines cannot be parsed.
        stats = (self.files.join(stats.drop("feed"), "file_name", "left")
                 .fillna(0, subset=["_accepted", "rows_rejected"]))
        known = F.coalesce(F.col("feed").isin(*self.parsed), F.lit(False))
        failed = (F.col("rows_rejected") > self.max_errors) | ~known
        return stats.select(
            "file_name", "feed",
            F.when(failed, F.lit(0)).otherwise(F.col("_accepted")).cast("long").alias("rows_loaded"),
            F.col("rows_rejected").cast("long"),
            F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"))

    def accepted(self, feed: str) -> DataFrame:
        """The typed accepted rows of one feed from files that did not fail."""
        df = self.parsed[feed]
        bad_files = (df.groupBy("file_name").agg(F.count_if(F.col("reason").isNotNull()).alias("_rej"))
                     .where(F.col("_rej") > self.max_errors).select("file_name"))
        ok = df.where(F.col("reason").isNull()).join(F.broadcast(bad_files), "file_name", "left_anti")
        return ok.select(*EXTRACT_SCHEMAS[feed].fieldNames())


def parse_feed_lines(lines: DataFrame, max_errors: int = MAX_ERRORS,
                schemas: dict[str, T.StructType] = EXTRACT_SCHEMAS, freeze: bool = False) -> FeedLoad:
    """Parse delivered lines (file_name, line_no, line) against every feed's schema.

    Files whose name maps to no known extract are reported as failed. With ``freeze`` the
    parsed lines of each feed are checkpointed once, so that the report, the
    rejects and the accepted rows read the parsed result instead of parsing
    the lines again.
    """
    tagged = lines.select(*LINE_COLUMNS, feed_name("file_name").alias("_feed"))
    files = tagged.select("file_name", F.col("_feed").alias("feed")).distinct()
    parsed = {feed: parse_feed(tagged, feed, schema) for feed, schema in schemas.items()}
    if freeze:
        parsed = {feed: df.checkpoint(eager=True) for feed, df in parsed.items()}
        files = files.checkpoint(eager=True)
    return FeedLoad(parsed, max_errors, files)


def bulk_load(spark: SparkSession, landing_dir: str, max_errors: int = MAX_ERRORS,
              schemas: dict[str, T.StructType] = EXTRACT_SCHEMAS) -> FeedLoad:
    """Read every CSV file under ``landing_dir`` and parse it by position against its feed's schema.

    ``FeedLoad.accepted(feed)`` gives a feed's typed rows, ``rejects()`` the
    quarantined lines and ``file_stats()`` the per-file report.
    """
    return parse_feed_lines(read_landed_lines(spark, landing_dir), max_errors, schemas)
