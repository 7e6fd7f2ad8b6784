"""Exact decimal arithmetic on prices and discounts.

Results are rounded once, half away from zero. Spark's ``avg`` and wide decimal multiplication
round implicitly, and rounding a second time can be off by a cent, so the operations here are
ordered to avoid precision loss before the final step.
"""

from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class DiscountUnit(StrEnum):
    """The unit of a discount: 10% off is 10 as a percent and 0.1 as a fraction."""

    PERCENT = "percent"
    FRACTION = "fraction"

    @property
    def digits(self) -> int:
        """The number of decimal places to shift when converting a fraction to this unit."""
        return 2 if self is DiscountUnit.PERCENT else 0

    @property
    def whole(self) -> int:
        """The value of a 100% discount in this unit."""
        return 10**self.digits


def divide_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, exact for any count; null if the count is zero.

    Subtracting the remainder first makes the division exact and truncates the quotient to three
    decimal places. Only the third place affects the rounding.
    """
    remainder = F.try_mod(total, count * Decimal("0.001"))
    return F.round(F.try_divide(total - remainder, count), 2)


def exact_mean(amount: Column | str) -> Column:
    """Aggregate: return the mean of the non-null amounts, rounded to two decimal places."""
    return divide_to_cents(F.sum(amount), F.count(amount))


def net_price(
    price: Column, discount: Column, unit: DiscountUnit, places: int = 2
) -> Column:
    """Return the price after the discount."""
    scaled_price = F.round(price * (unit.whole - discount), places - unit.digits)
    return scaled_price * Decimal(1).scaleb(-unit.digits)


def mean_net_price(price: Column, discount: Column, unit: DiscountUnit) -> Column:
    """Aggregate: return the mean net price, ignoring rows with a null price or discount."""
    scaled_price = price * (unit.whole - discount)
    return divide_to_cents(F.sum(scaled_price), F.count(scaled_price) * unit.whole)


def list_price(price: Column, discount: Column, unit: DiscountUnit) -> Column:
    """Return the unrounded price before the discount; null if the discount is 100% or more."""
    return F.when(discount < unit.whole, price * unit.whole / (unit.whole - discount))


def list_price_in_cents(price: Column, discount: Column, unit: DiscountUnit) -> Column:
    """Return the list price rounded to cents. Rounding ``list_price`` could be off by a cent."""
    original_price = divide_to_cents(price * unit.whole, unit.whole - discount)
    return F.when(discount < unit.whole, original_price)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
