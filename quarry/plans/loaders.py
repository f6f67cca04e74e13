"""Loaders: bronze from delivered files, silver from bronze, gold from silver.

Every table write is a full refresh through :class:`Warehouse` (staged, then
switched atomically), timed and counted into one :class:`LoadAudit` row. A
failing table is audited and its error raised; the run stops there and later
layers are not touched. A run can be resumed: tables that an earlier attempt
with the same run id already wrote successfully are kept, because the same
inputs and load time give the same content.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import longer_than
from quarry.operators.cleanse import drop_null_keys
from quarry.operators.history import keep_latest
from quarry.plans.checks import gold_quality_report, silver_quality_report
from quarry.plans.gold import Gold, dim_customers, dim_products, fact_sales
from quarry.plans.silver import CUSTOMER_TIEBREAK, SILVER_TRANSFORMS, silver_customers
from quarry.session import load_time, shared_dir, work_dir
from quarry.sources.audit import AUDIT_COLUMNS, LoadAudit
from quarry.sources.extracts import read_extract, read_extracts
from quarry.sources.feeds import MAX_ERRORS, parse_feed_lines
from quarry.sources.parts import PartTable
from quarry.sources.schemas import EXTRACT_SCHEMAS, EXTRACTS, TEXT_LIMIT, conform_to_schema
from quarry.sources.tables import Warehouse, namespaces_of

SALES = "crm_sales_details"
WrittenHook = Callable[[str, str], None]


def _completed(warehouse: Warehouse, run_id: str | None) -> set[tuple[str, str]]:
    """Tables an earlier attempt of this run already wrote successfully."""
    if run_id is None or not warehouse.exists("audit", "load_audit"):
        return set()
    rows = (warehouse.table("audit", "load_audit")
            .where((F.col("run_id") == run_id) & (F.col("status") == "ok"))
            .select("layer", "table_name").distinct().collect())
    return {(r["layer"], r["table_name"]) for r in rows}


class Loader:
    """One warehouse run: a load time, an audit, and the tables written so far."""

    def __init__(self, warehouse: Warehouse, as_of: str, run_id: str | None = None,
                 on_written: WrittenHook | None = None, resume: bool = False):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.as_of = as_of
        self.run_id = run_id or uuid.uuid4().hex
        self.audit = LoadAudit(self.run_id, as_of)
        self.on_written = on_written
        self.done = _completed(warehouse, self.run_id) if resume else set()
        self.written: list[tuple[str, str, int]] = []

    def _write(self, build: Callable[[], DataFrame], layer: str, name: str, rejects: int = 0) -> int:
        """Build and store one table; errors in building the plan are audited like write errors."""
        if (layer, name) in self.done and self.warehouse.exists(layer, name):
            rows = self.warehouse.table(layer, name).count()
            self.written.append((layer, name, rows))
            return rows
        with self.audit.table(layer, name) as row:
            row.rejects = rejects
            row.rows = self.warehouse.full_refresh(build(), layer, name)
        self.written.append((layer, name, row.rows))
        if self.on_written is not None:
            self.on_written(layer, name)
        return row.rows

    def flush_audit(self) -> None:
        if self.audit.rows:
            self.warehouse.append(self.audit.to_df(self.spark), "audit", "load_audit")
            self.audit.rows = []

    def written_df(self, layers: tuple[str, ...]) -> DataFrame:
        data = [(layer, name, rows) for layer, name, rows in self.written if layer in layers]
        return self.spark.createDataFrame(data, "layer string, table_name string, rows bigint")

    # Layers.

    def load_bronze(self, lines: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
        """Parse delivered lines, refresh the six bronze tables, keep the rejects and a file report."""
        shared_dir(self.spark)
        parsed = parse_feed_lines(lines, max_errors, freeze=True)
        self.warehouse.full_refresh(parsed.file_stats(), "bronze", "feed_file_report")
        report = self.warehouse.table("bronze", "feed_file_report")
        rejects = {r["feed"]: r["rejects"] for r in
                   report.groupBy("feed").agg(F.sum("rows_rejected").alias("rejects")).collect()}
        self.warehouse.full_refresh(parsed.rejects(), "bronze", "feed_rejects")
        for feed in EXTRACTS:
            self._write(lambda feed=feed: conform_to_schema(parsed.accepted(feed), EXTRACT_SCHEMAS[feed]),
                        "bronze", feed, int(rejects.get(feed) or 0))
        return report

    def load_silver(self) -> DataFrame:
        """Refresh the six silver tables from bronze with one load time, then store the checks."""
        for name, transform in SILVER_TRANSFORMS.items():
            self._write(lambda name=name, transform=transform: transform(
                self.warehouse.table("bronze", name), self.as_of), "silver", name)
        stored = {name: self.warehouse.table("silver", name) for name in SILVER_TRANSFORMS}
        self.warehouse.full_refresh(silver_quality_report(stored, self.as_of), "silver", "quality_report")
        self._keep_report(self.warehouse.table("silver", "quality_report"))
        return self.written_df(("silver",)).select("table_name", F.col("rows").alias("rows_written"))

    def _keep_report(self, report: DataFrame) -> None:
        """Keep the silver checks beside those of other load times; a load repeated replaces its own."""
        reports = quality_reports(self.warehouse)
        rows = report.select(F.lit(self.run_id).alias("run_id"), F.lit(self.as_of).cast("timestamp_ntz").alias("as_of"), "*")
        reports.publish([{"part": self.as_of, "folder": reports.write(rows), "run_id": self.run_id}])

    def load_gold(self) -> DataFrame:
        """Store both dimensions, then the fact built from the stored dimensions, then the checks."""
        silver = {name: self.warehouse.table("silver", name) for name in SILVER_TRANSFORMS}
        self._write(lambda: dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                                          silver["erp_loc_a101"]), "gold", "dim_customers")
        self._write(lambda: dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]), "gold", "dim_products")
        gold = Gold(silver, self.warehouse.table("gold", "dim_customers"),
                    self.warehouse.table("gold", "dim_products"))
        self._write(lambda: fact_sales(gold.sales, gold.dim_customers, gold.dim_products), "gold", "fact_sales")
        report = gold_quality_report(gold, self.warehouse.table("gold", "fact_sales"))
        self.warehouse.full_refresh(report, "gold", "quality_report")
        return self.written_df(("gold",)).select("table_name", F.col("rows").alias("rows_written"))


def quality_reports(warehouse: Warehouse) -> PartTable:
    """The silver check results of all loads, a part for each load time."""
    return PartTable(warehouse, "silver", "quality_reports", "run_id string, as_of timestamp_ntz, table_name string, "
                     "check_name string, violations bigint, passed boolean", "run_id string")


def silver_quality_trend(warehouse: Warehouse) -> DataFrame:
    """The silver checks of successive loads, each beside the load before, from stored reports and the audit.

    ``rows_checked`` is what the same load wrote to the table. The first load has nothing to compare with.
    """
    written = (warehouse.table("audit", "load_audit").where("layer = 'silver' and status = 'ok'")
               .groupBy("run_id", "table_name").agg(F.max("rows").alias("rows_checked")))
    before = F.lag("violations").over(Window.partitionBy("table_name", "check_name").orderBy("as_of"))
    return (quality_reports(warehouse).read().withColumn("previous_violations", before)
            .join(written, ["run_id", "table_name"], "left")
            .select("as_of", "table_name", "check_name", "violations", "rows_checked", "previous_violations",
                    (F.col("violations") - F.col("previous_violations")).alias("change")))


def _audited(loader: Loader, step: Callable[[], DataFrame]) -> DataFrame:
    try:
        return step()
    finally:
        loader.flush_audit()


def load_bronze(warehouse: Warehouse, lines: DataFrame, as_of: str,
                max_errors: int = MAX_ERRORS) -> DataFrame:
    loader = Loader(warehouse, as_of)
    return _audited(loader, lambda: loader.load_bronze(lines, max_errors))


def load_silver(warehouse: Warehouse, as_of: str, **kwargs) -> DataFrame:
    loader = Loader(warehouse, as_of, **kwargs)
    return _audited(loader, loader.load_silver)


def load_gold(warehouse: Warehouse, as_of: str, **kwargs) -> DataFrame:
    loader = Loader(warehouse, as_of, **kwargs)
    return _audited(loader, loader.load_gold)


def load_silver_and_gold(warehouse: Warehouse, as_of: str, **kwargs) -> Loader:
    """Silver then gold in one run; the loader it returns knows every table written."""
    loader = Loader(warehouse, as_of, **kwargs)

    def both() -> DataFrame:
        loader.load_silver()
        return loader.load_gold()

    _audited(loader, both)
    return loader


def load_bronze_and_silver(warehouse: Warehouse, lines: DataFrame, as_of: str, **kwargs) -> Loader:
    """Delivered lines through bronze and silver in one run."""
    loader = Loader(warehouse, as_of, **kwargs)

    def both() -> DataFrame:
        loader.load_bronze(lines)
        return loader.load_silver()

    _audited(loader, both)
    return loader


def run_warehouse(warehouse: Warehouse, lines: DataFrame, as_of: str,
                  max_errors: int = MAX_ERRORS, **kwargs) -> Loader:
    """Delivered lines through bronze, silver and gold with one load time.

    The run stops at the first failing layer; the audit is stored either way.
    """
    warehouse.ensure_namespaces()
    loader = Loader(warehouse, as_of, **kwargs)

    def everything() -> DataFrame:
        loader.load_bronze(lines, max_errors)
        loader.load_silver()
        return loader.load_gold()

    _audited(loader, everything)
    return loader


def store_within_limit(warehouse: Warehouse, df: DataFrame, layer: str, name: str,
                       limit: int = TEXT_LIMIT) -> tuple[DataFrame, tuple[str, str, int, int, bool]]:
    """Store a table only if no text in it is longer than ``limit`` characters.

    The new version is written first and judged as it would be stored. If it is refused, the table keeps its
    content. Returns the rows offered, whether stored or not, and a report: layer, table, rows, rows with a longer text, stored.
    """
    staged = warehouse.stage(df, layer, name)
    texts = [f.name for f in df.schema if f.dataType.typeName() == "string"]
    longer = F.greatest(F.lit(False), F.lit(False), *(F.coalesce(longer_than(c, limit), F.lit(False)) for c in texts))
    rows, violations = staged.rows.agg(F.count(F.lit(1)), F.count_if(longer)).first()
    if not violations:
        warehouse.publish(staged)
    return staged.rows, (layer, name, rows, violations, not violations)


def load_within_limits(warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """Rebuild silver and gold from raw extracts, storing only tables that keep the text limit; one report row per table.

    A refused table stops no other one: gold is built from all the new silver rows.
    """
    silver, reports = {}, []

    def store(df: DataFrame, layer: str, name: str) -> DataFrame:
        rows, report = store_within_limit(warehouse, df, layer, name)
        reports.append(report)
        return rows

    for name, transform in SILVER_TRANSFORMS.items():
        silver[name] = store(transform(raw[name], as_of), "silver", name)
    customers = store(dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]), "gold", "dim_customers")
    products = store(dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]), "gold", "dim_products")
    store(fact_sales(silver["crm_sales_details"], customers, products), "gold", "fact_sales")
    return warehouse.spark.createDataFrame(reports, "layer string, table_name string, rows bigint, violations bigint, stored boolean")


def stage_extracts_as_bronze(warehouse: Warehouse, spark: SparkSession, source_dir: str) -> None:
    """Refresh the bronze tables from typed extracts that were already loaded elsewhere."""
    for name in EXTRACTS:
        warehouse.full_refresh(read_extract(spark, source_dir, name), "bronze", name)


# Incremental merge of customer records.

def customer_changes(warehouse: Warehouse) -> PartTable:
    """The raw customer records of all merged batches, a part for each batch since the last compaction."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXTRACT_SCHEMAS["crm_cust_info"])
    return PartTable(warehouse, "silver", "customer_changes", columns, "records bigint")


def _newest_customers(records: DataFrame) -> DataFrame:
    return keep_latest(drop_null_keys(records, ["cst_id"]), ["cst_id"], "cst_create_date", list(CUSTOMER_TIEBREAK))


def merge_customers(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a batch of raw customer records into the stored ones.

    Only the batch's newest record per customer is written; what was stored before is neither read nor
    written. Readers merge the batches: the newest record of all wins, so splitting the records
    in another way or order, or merging a batch twice, gives the same customers.
    """
    stored = customer_changes(warehouse)
    folder = stored.write(_newest_customers(batch))
    records = warehouse.spark.read.schema(stored.schema).parquet(folder).count()
    if records:
        stored.publish([{"part": uuid.uuid4().hex, "folder": folder, "records": records}])


def merged_customers(warehouse: Warehouse, as_of: str) -> DataFrame:
    """The cleaned newest record of every customer merged so far."""
    return silver_customers(customer_changes(warehouse).read(), as_of)


def compact_customers(warehouse: Warehouse) -> None:
    """Replace the merged batches by one part, so that readers have less to merge. Changes no customer."""
    stored = customer_changes(warehouse)
    folder = stored.write(_newest_customers(stored.read()))
    records = warehouse.spark.read.schema(stored.schema).parquet(folder).count()
    stored.publish([{"part": uuid.uuid4().hex, "folder": folder, "records": records}], keep_log=False)


# Jobs over a folder of raw extracts; each writes into a new warehouse in the shared folder.

def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse of its own, in a new folder and with namespaces that no other one uses."""
    root = work_dir(spark, purpose)
    return Warehouse(spark, root, namespaces_of(root))


def load_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered feed lines into bronze; one report row per file."""
    wh = new_warehouse(spark, "load-bronze")
    lines = read_extract(spark, source_dir, "feed_lines")
    return load_bronze(wh, lines, load_time(spark))


def csv_bulk_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales rows from the delivered sales files, by position, rejects counted."""
    lines = read_extract(spark, source_dir, "feed_lines")
    sales_files = lines.where(F.col("file_name").startswith("source_crm/sales_details_"))
    shared_dir(spark)
    return parse_feed_lines(sales_files, schemas={SALES: EXTRACT_SCHEMAS[SALES]}, freeze=True).accepted(SALES)


def feed_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered line that cannot be loaded, stored as the quarantine table."""
    wh = new_warehouse(spark, "feed-rejects")
    parsed = parse_feed_lines(read_extract(spark, source_dir, "feed_lines"))
    wh.full_refresh(parsed.rejects(), "bronze", "feed_rejects")
    return wh.table("bronze", "feed_rejects")


def load_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "load-silver")
    stage_extracts_as_bronze(wh, spark, source_dir)
    return load_silver(wh, load_time(spark))


def load_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "load-gold")
    stage_extracts_as_bronze(wh, spark, source_dir)
    loader = load_silver_and_gold(wh, load_time(spark))
    return loader.written_df(("gold",)).select("table_name", F.col("rows").alias("rows_written"))


def enforce_text_limits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer all silver and gold tables for storage; which ones keep the text limit and were stored."""
    return load_within_limits(new_warehouse(spark, "text-limits"), read_extracts(spark, source_dir), load_time(spark))


def run_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "warehouse")
    loader = run_warehouse(wh, read_extract(spark, source_dir, "feed_lines"), load_time(spark))
    return loader.written_df(("bronze", "silver", "gold"))


def load_audit_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "audited-warehouse")
    loader = run_warehouse(wh, read_extract(spark, source_dir, "feed_lines"), load_time(spark))
    return (wh.table("audit", "load_audit").where(F.col("run_id") == loader.run_id)
            .select(*AUDIT_COLUMNS))


def full_refresh_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales extract to bronze twice; the table reads back equal to the input."""
    wh = new_warehouse(spark, "full-refresh")
    sales = read_extract(spark, source_dir, "crm_sales_details")
    wh.full_refresh(sales, "bronze", "crm_sales_details")
    wh.full_refresh(sales, "bronze", "crm_sales_details")
    return wh.table("bronze", "crm_sales_details")


def upsert_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the customer extract in batches by create year, newest year first, into silver."""
    wh = new_warehouse(spark, "upsert-customers")
    raw = read_extract(spark, source_dir, "crm_cust_info")
    as_of = load_time(spark)
    batch_key = F.coalesce(F.year("cst_create_date"), F.lit(0))
    years = sorted((r[0] for r in raw.select(batch_key).distinct().collect()), reverse=True)
    for year in years:
        merge_customers(wh, raw.where(batch_key == year))
    return merged_customers(wh, as_of)
