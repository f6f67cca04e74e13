"""Table definitions of the raw extracts.

Each extract has a fixed column order (CSV fields bind to it by position), a
type per column, and a limit of 50 characters on every text value. Nothing is
inferred: readers apply these schemas explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_LIMIT = 50

# Column names and types of the six extracts, in file order.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_material_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

EXTRACTS = tuple(EXTRACT_SCHEMAS)

# The delivered CSV files, one row per text line.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
STORED_SCHEMAS: dict[str, T.StructType] = {**EXTRACT_SCHEMAS, "feed_lines": FEED_LINES_SCHEMA}

# Business keys whose absence makes a raw row unusable, per extract.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "crm_cust_info": ("cst_id",),
    "crm_prd_info": ("prd_id", "prd_key"),
    "crm_sales_details": ("sls_ord_num", "sls_cust_id", "sls_prd_key"),
    "erp_cust_az12": ("cid",),
    "erp_loc_a101": ("cid",),
    "erp_px_cat_g1v2": ("id",),
}

# Raw coded columns the silver decoders translate.
CODED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("crm_cust_info", "cst_material_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
)


def conform_to_schema(df, schema: T.StructType, text_limit: int = TEXT_LIMIT):
    """Cast ``df`` to ``schema`` by column name, failing the write on text over ``text_limit``.

    The check is an expression evaluated as rows are written, so a table is
    never stored with an over-long value and no separate pass is needed.
    """
    from pyspark.sql import functions as F

    columns = []
    for f in schema.fields:
        value = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            value = F.when(F.char_length(value) > text_limit, F.raise_error(F.concat(
                F.lit(f"{f.name} longer than {text_limit} characters: "), value)).cast("string")
            ).otherwise(value)
        columns.append(value.alias(f.name))
    return df.select(*columns)


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def feed_of_file(file_name: str) -> str:
    """The extract a delivered file feeds: ``source_erp/CUST_AZ12_0003.csv`` feeds ``erp_cust_az12``.

    The folder after ``source_`` gives the prefix, the lower-cased file name
    before its last ``_`` the rest.
    """
    folder, _, base = file_name.replace("\\", "/").rpartition("/")
    system = folder.rsplit("/", 1)[-1].removeprefix("source_")
    stem = base.rsplit("_", 1)[0].lower()
    return f"{system}_{stem}"
