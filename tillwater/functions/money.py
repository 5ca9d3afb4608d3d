"""Exact decimal arithmetic for prices and tax. Monetary amounts never use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

# Sales tax rate, applied to the order total after discount.
TAX_RATE = Decimal("0.08")


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return the order line total in a type wide enough for any quantity."""
    return quantity * unit_price


def order_tax(total: Column, discount: Column) -> Column:
    """Return the tax rounded to cents (HALF_UP). Negative if the discount exceeds the total."""
    return F.round((total - discount) * lit(TAX_RATE), 2)


def to_money(amount: Column | str, precision: int) -> Column:
    """Cast an amount to ``decimal(precision, 2)``, replacing null (e.g. an empty sum) with 0."""
    return zeroifnull(amount).cast(f"decimal({precision},2)")


def apply_sign(amount: str, sign: Column) -> Column:
    """Negate ``amount`` if ``sign`` is negative. Multiplying would give a wider, slower decimal."""
    return when(sign < 0, -col(amount)).otherwise(col(amount))
