"""Row-level cleansing operators.

Each operator takes and returns a DataFrame and only adds or replaces columns
through built-in expressions, so a chain of them compiles to one projection:
no shuffle, no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import (NOT_AVAILABLE, code_of, decode, int_to_date, load_date,
                              load_timestamp, repaired_price, repaired_sales, strip_spaces)

# Label -> raw codes, matched after trimming spaces and upper-casing.
MARITAL_STATUS_CODES = {"Single": "S", "Married": "M"}
CRM_GENDER_CODES = {"Female": "F", "Male": "M"}
PRODUCT_LINE_CODES = {"Road": "R", "Mountain": "M", "Other Sales": "S", "Touring": "T"}
ERP_GENDER_CODES = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY_CODES = {"United States": ("US", "USA", "UNITED STATES"), "Germany": ("DE",)}

GENDER_LABELS = ("Female", "Male", NOT_AVAILABLE)
MARITAL_LABELS = ("Single", "Married", NOT_AVAILABLE)
PRODUCT_LINE_LABELS = ("Road", "Mountain", "Other Sales", "Touring", NOT_AVAILABLE)


def select_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Pick and order columns under new names: ``{new_name: source column}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                       for name, src in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (not tabs); NULL stays NULL."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def decode_marital_status(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, decode(column, MARITAL_STATUS_CODES))


def decode_gender(df: DataFrame, column: str) -> DataFrame:
    """CRM gender codes F and M; the full word 'Female' is not a code and gives n/a."""
    return df.withColumn(column, decode(column, CRM_GENDER_CODES))


def decode_product_line(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, decode(column, PRODUCT_LINE_CODES))


def normalize_gender(df: DataFrame, column: str) -> DataFrame:
    """ERP gender: codes and full words in any case and padding."""
    return df.withColumn(column, decode(column, ERP_GENDER_CODES))


def country_label(c: str | Column) -> Column:
    raw = F.col(c) if isinstance(c, str) else c
    blank = raw.isNull() | (code_of(raw) == F.lit(""))
    return F.when(blank, F.lit(NOT_AVAILABLE)).otherwise(decode(raw, COUNTRY_CODES, default=raw))


def normalize_country(df: DataFrame, column: str) -> DataFrame:
    """Country synonyms to one name; blank to n/a; anything else untouched, padding included."""
    return df.withColumn(column, country_label(column))


def category_id_of(c: str | Column) -> Column:
    """The category id in a raw product key: its first five characters, '-' as '_'."""
    raw = F.col(c) if isinstance(c, str) else c
    return F.replace(F.substring(raw, 1, 5), F.lit("-"), F.lit("_"))


def product_number_of(c: str | Column, name: str | Column | None = None) -> Column:
    """The product number in a raw product key: the text from its seventh character.

    With ``name`` the number is cut to the length of that text ignoring
    trailing spaces, the way the original load cut it.
    """
    raw = F.col(c) if isinstance(c, str) else c
    if name is None:
        return F.substr(raw, F.lit(7))
    nm = F.col(name) if isinstance(name, str) else name
    return F.substr(raw, F.lit(7), F.char_length(F.rtrim(nm)))


def split_product_key(df: DataFrame, column: str, category_column: str = "cat_id",
                      name_column: str | None = None) -> DataFrame:
    """Add the category id and replace the key with the product number."""
    return df.withColumns({
        category_column: category_id_of(column),
        column: product_number_of(column, name_column),
    })


def fill_null_measure(df: DataFrame, column: str, value: int = 0) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def timestamps_to_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    return df.withColumns({c: int_to_date(c, strict) for c in cols})


def repair_measures(df: DataFrame, sales: str, qty: str, price: str,
                    swap_outputs: bool = False) -> DataFrame:
    """Repair amount and unit price together, both from the raw values.

    ``swap_outputs`` stores the repaired price under the amount's name and the
    repaired amount under the price's name, as a load binding by position did.
    """
    new_sales = repaired_sales(sales, qty, price)
    new_price = repaired_price(sales, qty, price)
    if swap_outputs:
        new_sales, new_price = new_price, new_sales
    return df.withColumns({sales: new_sales, price: new_price})


def strip_key_prefix(df: DataFrame, column: str, keep_prefix: str = "AW", n: int = 3) -> DataFrame:
    """Drop the first ``n`` characters of ids that do not start with ``keep_prefix``.

    The test uses the trimmed, upper-cased id; the cut applies to the value as delivered.
    """
    raw = F.col(column)
    return df.withColumn(column, F.when(code_of(raw).startswith(keep_prefix), raw)
                         .otherwise(F.substr(raw, F.lit(n + 1))))


def remove_key_separator(df: DataFrame, column: str, sep: str = "-") -> DataFrame:
    return df.withColumn(column, F.replace(F.col(column), F.lit(sep), F.lit("")))


def null_future_dates(df: DataFrame, column: str, as_of: str) -> DataFrame:
    """Dates after the load date become NULL; there is no lower bound."""
    c = F.col(column)
    return df.withColumn(column, F.when(~(c > load_date(as_of)) | c.isNull(), c))


def resolve_by_precedence(first: str | Column, second: str | Column,
                          unknown: str = NOT_AVAILABLE) -> Column:
    """Survivorship: ``first`` unless it is unknown or NULL, then ``second``, then unknown."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(second) if isinstance(second, str) else second
    return F.coalesce(F.nullif(a, F.lit(unknown)), b, F.lit(unknown))


def current_versions(df: DataFrame, end_column: str) -> DataFrame:
    """Versions that are still open (derived end date NULL)."""
    return df.where(F.col(end_column).isNull())


def stamp_load_time(df: DataFrame, as_of: str, column: str = "dwh_create_date") -> DataFrame:
    return df.withColumn(column, load_timestamp(as_of))
