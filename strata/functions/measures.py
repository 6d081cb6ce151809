"""Column expressions for the sales measures: amount, quantity and unit price.

Both repair rules read only the raw values of the row, so they must be
applied in one projection; chaining them would let the price rule see the
repaired amount. Products are computed as ``long`` so only a stored value
can overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncating_div(a: str | Column, b: str | Column) -> Column:
    """Integer division truncating toward zero; a zero divisor gives NULL."""
    num, den = _col(a).cast("long"), _col(b).cast("long")
    return F.when(den != 0, F.call_function("div", num, den))


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Quantity times absolute price when the amount is NULL, not positive or
    differs from that product; a NULL product keeps a positive amount."""
    a, q, p = _col(amount), _col(qty), _col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    return F.when(a.isNull() | (a <= 0) | (a.cast("long") != expected), expected).otherwise(a).try_cast("int")


def repaired_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Amount divided by quantity, truncated toward zero, when the price is
    NULL or not positive; zero quantity gives NULL."""
    a, q, p = _col(amount), _col(qty), _col(price)
    return F.when(p.isNull() | (p <= 0), truncating_div(a, q)).otherwise(p.cast("long")).try_cast("int")


def measures_inconsistent(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """True when amount differs from quantity times price, or any of the three
    is NULL or not positive."""
    a, q, p = _col(amount), _col(qty), _col(price)
    return F.coalesce(
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("long") != q.cast("long") * p.cast("long")),
        F.lit(True),
    )
