"""Repairs of the sales measures.

Both repairs read the raw amount, quantity and price only, so they must be
evaluated side by side in one projection, never one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col


def repaired_price(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Unit price: positive as is, negative made positive, missing or zero derived.

    A NULL or zero price becomes the amount divided by the quantity, truncated
    toward zero; that is NULL when the amount or quantity is NULL or the
    quantity is 0.
    """
    s, q, p = col(sales), col(qty), col(price)
    divisor = F.nullif(q, F.lit(0))
    # The remainder takes the dividend's sign, so subtracting it first makes the
    # quotient exact and truncated toward zero, as integer division is.
    derived = (s - s % divisor) / divisor
    return (F.when(p > 0, p)
            .when(p < 0, -p)
            .otherwise(derived.cast("int")))


def expected_amount(qty: str | Column, price: str | Column) -> Column:
    """Quantity times the absolute unit price (NULL if either is NULL)."""
    return col(qty) * F.abs(col(price))


def repaired_sales(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Line amount: replaced by quantity times |price| when missing, not positive or inconsistent.

    When that product is unknown (NULL quantity or price) a positive amount is kept.
    """
    s = col(sales)
    expected = expected_amount(qty, price)
    needs_repair = s.isNull() | (s <= 0) | (expected.isNotNull() & (s != expected))
    return F.when(needs_repair, expected).otherwise(s)
