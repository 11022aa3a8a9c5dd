"""Monetary calculations and null-safe arithmetic. Amounts are whole currency units, computed as 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    try_divide,
    when,
)


def divide_whole(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return try_divide(numerator, greatest(denominator, lit(0)))


def reconcile_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``quantity * abs(price)``. If that is null, fall back to ``amount`` provided it is positive."""
    return coalesce(quantity * F.abs(price.cast("bigint")), when(amount > 0, amount))


def derive_unit_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``abs(price)``, or derive the price from the amount and quantity if it is null or zero."""
    derived_price = divide_whole(amount.cast("bigint"), when(quantity != 0, quantity))
    return when(price != 0, F.abs(price.cast("bigint"))).otherwise(derived_price)
