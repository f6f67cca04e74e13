"""Text expressions shared by the cleansing rules, joins and checks.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Leading and trailing space characters removed; tabs and other white space stay."""
    return F.trim(col(c))


def code_of(c: str | Column) -> Column:
    """The form a code is compared in: spaces trimmed, upper-cased."""
    return F.upper(F.trim(col(c)))


def match_key(c: str | Column) -> Column:
    """The form a text key is joined on: upper-cased, trailing spaces removed.

    Source systems pad and re-case identifiers, so string keys are compared
    case-insensitively and without trailing blanks.
    """
    return F.upper(F.rtrim(col(c)))


def decode(c: str | Column, mapping: Mapping[str, Iterable[str] | str],
           default: str | Column | None = NOT_AVAILABLE) -> Column:
    """Map a coded column to labels.

    ``mapping`` sends each label to the code (or codes) that produce it; codes
    are matched on :func:`code_of`. Values matching no code, NULL included, get
    ``default``: a literal label, or a column (pass ``c`` itself to let unknown
    values through unchanged).
    """
    key = code_of(c)
    expr = None
    for label, codes in mapping.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = key.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def longer_than(c: str | Column, limit: int) -> Column:
    """True when a text value has more than ``limit`` Unicode characters."""
    return F.char_length(col(c)) > F.lit(limit)
