"""Column expressions: the scalar rules the operators are built from."""

from quarry.functions.dates import (days_between, int_to_date, load_date, load_timestamp,
                                    month_start, normalize_as_of, whole_years_between)
from quarry.functions.measures import expected_amount, repaired_price, repaired_sales
from quarry.functions.text import (NOT_AVAILABLE, code_of, decode, longer_than, match_key,
                                   strip_spaces)

__all__ = [
    "NOT_AVAILABLE", "code_of", "days_between", "decode", "expected_amount", "int_to_date",
    "load_date", "load_timestamp", "longer_than", "match_key", "month_start",
    "normalize_as_of", "repaired_price", "repaired_sales", "strip_spaces",
    "whole_years_between",
]
