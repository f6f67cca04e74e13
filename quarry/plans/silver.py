"""Silver layer: one cleaned table per raw extract.

Every transform is a pure ``DataFrame -> DataFrame`` function reading one raw
table. Sales, demographics, locations and categories are single projections
(no shuffle). Customers shuffle once, combining map-side; products shuffle once
on the raw product key for the validity window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.functions import int_to_date
from quarry.operators.cleanse import (decode_gender, decode_marital_status, decode_product_line,
                                      drop_null_keys, fill_null_measure, normalize_country,
                                      normalize_gender, null_future_dates, remove_key_separator,
                                      repair_measures, split_product_key, stamp_load_time,
                                      strip_key_prefix, timestamps_to_dates, trim_columns)
from quarry.operators.history import derive_end_dates, keep_latest
from quarry.session import load_time
from quarry.sources.extracts import read_extract

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")


def clean_customer_rows(raw: DataFrame) -> DataFrame:
    """Row-level customer rules: trimmed names, decoded marital status and gender."""
    df = trim_columns(raw, ["cst_firstname", "cst_lastname"])
    df = decode_marital_status(df, "cst_material_status")
    return decode_gender(df, "cst_gndr")


def silver_customers(raw: DataFrame, as_of: str) -> DataFrame:
    """Newest raw record per non-NULL customer id, then cleaned.

    The winner is chosen on the raw values: latest create date (NULL last), then
    key, names, marital status and gender ascending with NULLs first.
    """
    newest = keep_latest(drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date",
                         list(CUSTOMER_TIEBREAK))
    return stamp_load_time(clean_customer_rows(newest), as_of)


def silver_products(raw: DataFrame, as_of: str, as_written: bool = False) -> DataFrame:
    """Product versions with category id, product number, cost, line and rebuilt validity.

    Validity is computed on the full raw key before the key is split. With
    ``as_written`` the product number is cut to the length of the product name.
    """
    # Columns after prd_id only order versions that are otherwise tied, so reruns agree.
    df = derive_end_dates(raw, ["prd_key"], "prd_start_dt", "prd_end_dt",
                          ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"])
    df = split_product_key(df, "prd_key", "cat_id", "prd_nm" if as_written else None)
    df = fill_null_measure(df, "prd_cost", 0)
    df = decode_product_line(df, "prd_line")
    df = timestamps_to_dates(df, ["prd_start_dt", "prd_end_dt"])
    df = stamp_load_time(df, as_of)
    return df.select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                     "prd_start_dt", "prd_end_dt", "dwh_create_date")


def silver_sales(raw: DataFrame, as_of: str, as_written: bool = False) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price; no line is dropped.

    With ``as_written`` the repaired price lands in ``sls_sales`` and the
    repaired amount in ``sls_price``.
    """
    df = raw.withColumns({c: int_to_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")})
    df = repair_measures(df, "sls_sales", "sls_quantity", "sls_price", swap_outputs=as_written)
    return stamp_load_time(df, as_of)


def silver_demographics(raw: DataFrame, as_of: str, as_written: bool = False) -> DataFrame:
    """ERP demographics with CRM-aligned ids, no future birth dates, and normalized gender.

    Ids keep their value when they start with 'AW' (or 'AW000' with
    ``as_written``) and otherwise lose their first three characters.
    """
    df = strip_key_prefix(raw, "cid", "AW000" if as_written else "AW", 3)
    df = null_future_dates(df, "bdate", as_of)
    df = normalize_gender(df, "gen")
    return stamp_load_time(df, as_of)


def silver_locations(raw: DataFrame, as_of: str) -> DataFrame:
    df = remove_key_separator(raw, "cid", "-")
    df = normalize_country(df, "cntry")
    return stamp_load_time(df, as_of)


def silver_categories(raw: DataFrame, as_of: str) -> DataFrame:
    return stamp_load_time(raw.select("id", "cat", "subcat", "maintenance"), as_of)


SILVER_TRANSFORMS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


class SilverTables(Mapping[str, DataFrame]):
    """The six silver tables under the raw tables' names, each built on first use.

    Building a table can start Spark work (product validity freezes a
    numbering), so a job that needs only sales never pays for products.
    """

    def __init__(self, raw: Callable[[str], DataFrame], as_of: str):
        self._raw = raw
        self._as_of = as_of
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = SILVER_TRANSFORMS[name](self._raw(name), self._as_of)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SILVER_TRANSFORMS)

    def __len__(self) -> int:
        return len(SILVER_TRANSFORMS)


def build_silver(raw: Mapping[str, DataFrame], as_of: str) -> SilverTables:
    """All six silver tables from the six raw tables, under the raw tables' names."""
    return SilverTables(lambda name: raw[name], as_of)


def read_silver(spark: SparkSession, source_dir: str, as_of: str | None = None) -> SilverTables:
    return SilverTables(lambda name: read_extract(spark, source_dir, name), as_of or load_time(spark))


# Jobs over a folder of raw extracts, at the session's load time.

def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_customers(read_extract(spark, source_dir, "crm_cust_info"), load_time(spark))


def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_products(read_extract(spark, source_dir, "crm_prd_info"), load_time(spark))


def silver_products_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_products(read_extract(spark, source_dir, "crm_prd_info"), load_time(spark),
                           as_written=True)


def silver_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_sales(read_extract(spark, source_dir, "crm_sales_details"), load_time(spark))


def silver_sales_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_sales(read_extract(spark, source_dir, "crm_sales_details"), load_time(spark),
                        as_written=True)


def silver_demographics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_demographics(read_extract(spark, source_dir, "erp_cust_az12"), load_time(spark))


def silver_demographics_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_demographics(read_extract(spark, source_dir, "erp_cust_az12"), load_time(spark),
                               as_written=True)


def silver_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_locations(read_extract(spark, source_dir, "erp_loc_a101"), load_time(spark))


def silver_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_categories(read_extract(spark, source_dir, "erp_px_cat_g1v2"), load_time(spark))

