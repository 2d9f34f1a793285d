"""Gross merchandise value of an item line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def item_gmv(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price; NULL if either is NULL."""
    return _c(quantity) * _c(price)


def exact_sum(amount: Column | str) -> Column:
    """Sum of money held as doubles, added as decimals.

    The result does not depend on the order of the rows, so the same purchases
    always give the same total. Amounts that no decimal holds count as NULL.
    """
    return F.sum(_c(amount).try_cast("decimal(28,6)")).cast("double")


def item_gmv_zero_filled(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price with each NULL read as 0; never NULL."""
    return F.coalesce(_c(quantity), F.lit(0)) * F.coalesce(_c(price), F.lit(0.0))
