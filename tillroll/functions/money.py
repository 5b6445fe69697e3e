"""Exact money arithmetic.

Revenue is computed in decimals, never doubles: rounding a double gives a
different cent on a few percent of rows and makes totals engine-dependent.
Ratios are computed in integer units so rounding is exact and half away from
zero, whatever the magnitude of the numerator or denominator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import (
    DISCOUNT_TYPE,
    LARGE_DISCOUNT_TYPE,
    LARGE_PRICE_TYPE,
    LARGE_QUANTITY_TYPE,
    MONEY_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
    SMALL_QUANTITY_TYPE,
)

_INT_UNITS = "decimal(38,0)"


def line_revenue(
    price: Column,
    quantity: Column,
    discount: Column | None = None,
    kind: str = "fraction",
) -> Column:
    """Revenue of one sale line, rounded half away from zero to 2 places.

    With ``kind="fraction"`` the discount is a share of price:
    price x (1 - discount) x quantity. With ``kind="amount"`` it is subtracted
    per unit: (price - discount) x quantity. Without a discount column the
    revenue is price x quantity. The product is exact (price to 4 places,
    discount to 6, quantity to 3), for prices of 10 billion and more with whole
    quantities below a million. It is NULL when any input is NULL or NaN; a
    revenue too large for the money type stops the job with an error.
    """
    if kind not in ("fraction", "amount"):
        raise ValueError(f"unknown discount kind {kind!r}; use 'fraction' or 'amount'")

    def product(price_type: T.DecimalType, quantity_type: T.DecimalType, discount_type: T.DecimalType) -> Column:
        unit = price.try_cast(price_type)
        if discount is not None and kind == "fraction":
            unit = unit * (F.lit(Decimal(1)) - discount.try_cast(discount_type))
        elif discount is not None:
            unit = unit - discount.try_cast(discount_type)
        return F.round(unit * quantity.try_cast(quantity_type), 2).try_cast(MONEY_TYPE)

    exact = product(PRICE_TYPE, QUANTITY_TYPE, DISCOUNT_TYPE)
    is_small = quantity.try_cast(SMALL_QUANTITY_TYPE) == quantity
    exact_large = F.when(is_small, product(LARGE_PRICE_TYPE, SMALL_QUANTITY_TYPE, DISCOUNT_TYPE))
    large = product(LARGE_PRICE_TYPE, LARGE_QUANTITY_TYPE, LARGE_DISCOUNT_TYPE)
    inputs = [price, quantity] if discount is None else [price, quantity, discount]
    known = F.lit(True)
    for value in inputs:
        known = known & value.isNotNull() & ~F.isnan(value.try_cast("double"))
    too_large = F.raise_error(F.concat(F.lit("revenue exceeds decimal(18,2): "), F.concat_ws(" x ", *[v.cast("string") for v in inputs])))
    return F.coalesce(exact, F.when(known, F.coalesce(exact_large, large, too_large.cast(MONEY_TYPE))))


def money_sum(c: Column) -> Column:
    """Exact sum of a money column, as money."""
    return F.sum(c).cast(MONEY_TYPE)


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, for integer-valued inputs.

    Uses only integer division, so the result is exact. NULL when the
    denominator is zero or either input is NULL.
    """
    n = numerator.cast(_INT_UNITS)
    d = denominator.cast(_INT_UNITS)
    magnitude = F.call_function("div", (F.abs(n) * 2 + F.abs(d)).cast(_INT_UNITS), (F.abs(d) * 2).cast(_INT_UNITS))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, magnitude.cast(_INT_UNITS) * sign)


def _cents(money: Column) -> Column:
    return (money * 100).cast(_INT_UNITS)


def _from_cents(units: Column) -> Column:
    return (units.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def exact_ratio(money: Column, count: Column) -> Column:
    """money / count as money, exact and rounded half away from zero; NULL when count is 0."""
    return _from_cents(rounded_quotient(_cents(money), count))


def percent_change(current: Column, previous: Column) -> Column:
    """100 x (current - previous) / previous to 2 places, exact; NULL when previous is NULL or 0."""
    # In hundredths of a percent: 10000 x (current - previous) / previous, both in cents.
    return _from_cents(rounded_quotient(_cents(current - previous) * 10000, _cents(previous)))
