"""Exact money arithmetic on Spark columns.

Prices arrive as binary doubles. A line total is computed on their shortest
decimal text (Spark's double-to-decimal cast goes through that text), multiplied
exactly and rounded half away from zero to cents. Sums and averages run on
``decimal`` so that totals are exact to the cent however many rows are added;
results are returned as doubles. All expressions are built-in and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantity as an exact integer decimal; int always fits.
_QTY = "decimal(10,0)"
# Prices below a bound, with room for all 17 digits that a double's text can have. The
# product of each type and the quantity's has 38 digits, so the multiplication loses nothing.
_PRICES = [(1.0, "decimal(27,27)"), (1e10, "decimal(27,17)"), (1e21, "decimal(27,6)"), (1e27, "decimal(27,0)")]
# The same for quantities with up to six decimals, of at most ten digits before them.
_PART_QTY = "decimal(16,6)"
_PART_PRICES = [
    (1.0, "decimal(21,21)"), (1e4, "decimal(21,17)"), (1e8, "decimal(21,13)"), (1e12, "decimal(21,9)"),
    (1e16, "decimal(21,5)"), (1e21, "decimal(21,0)"),
]
# Bounds within which quantity times price in whole cents is exact in a double.
_FEW, _CHEAP = 1e6, 1e7
# A rounded amount in cents; sums of it widen to decimal(38,2).
_CENTS = "decimal(28,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_total(quantity: Column, price: Column, kinds: list[tuple[float, str]]) -> Column:
    """The rounded product of decimals, the price's type depending on its size; doubles beyond the last bound."""
    size = F.abs(price)
    total = None
    for bound, kind in kinds:
        exact = F.round(quantity * price.try_cast(kind), 2).cast("double")
        total = F.when(size < bound, exact) if total is None else total.when(size < bound, exact)
    return total.when(size < float("inf"), quantity.cast("double") * price)


def line_total(quantity="quantity", price="unit_price") -> Column:
    """quantity * price as exact decimals, rounded half away from zero to 2 places.

    Null when either factor is null, or when the price is NaN or infinite.
    ``try_cast`` keeps a bad value from failing the query under ANSI mode. Prices in whole
    cents, nearly all of them, are multiplied as integers, which gives the same totals faster.
    """
    amount = _col(price).try_cast("double")
    units, cents = _col(quantity).try_cast("long"), F.rint(amount * 100)
    whole = (F.abs(amount) < _CHEAP) & (cents / 100 == amount)
    whole = whole & (F.abs(units) < _FEW) & (units == _col(quantity).try_cast("double"))
    exact = _exact_total(_col(quantity).try_cast(_QTY), amount, _PRICES)
    return F.when(whole, units * cents / 100 + 0.0).otherwise(exact)


def fractional_total(quantity, price) -> Column:
    """As ``line_total`` for quantities that may have decimals.

    The product is exact for quantities of up to six decimals below ten thousand million.
    """
    number, amount = _col(quantity).try_cast("double"), _col(price).try_cast("double")
    part = number.try_cast(_PART_QTY)
    fits = part.cast("double") == number
    return (
        F.when(number == F.floor(number), line_total(number, amount))
        .when(fits, _exact_total(part, amount, _PART_PRICES))
        .when(F.abs(amount) < float("inf"), F.coalesce(round_money(number * amount), number * amount))
    )


def finer_than_cent(price) -> Column:
    """Whether the price's shortest decimal text has more than two decimals."""
    size = F.abs(_col(price))
    finer = [p != F.round(p, 2) for p in (_col(price).try_cast(kind) for _, kind in _PRICES[:2])]
    return F.when(size < 1, finer[0]).when(size < 1e10, finer[1]).otherwise(_col(price).try_cast("decimal(27,6)") != F.round(_col(price).try_cast("decimal(27,6)"), 2))


def as_cents(amount) -> Column:
    """An amount as an exact ``decimal(28,2)``; null for NaN, infinity or overflow."""
    return _col(amount).try_cast(_CENTS)


def money_sum(amount) -> Column:
    """Exact sum to the cent of the non-null amounts, as a double (null if none)."""
    return F.sum(as_cents(amount)).cast("double")


def money_sum_or_zero(amount) -> Column:
    """As ``money_sum`` but 0 when every amount is null."""
    return F.coalesce(F.sum(as_cents(amount)), F.lit(0).cast(_CENTS)).cast("double")


def half_up_avg(amount) -> Column:
    """Exact mean of the non-null amounts, rounded half away from zero to cents.

    Computed in whole cents, however many: sign(S) * floor((2|S| + n) / 2n) / 100, where S is
    the sum in cents and n the count, so no intermediate rounding can occur.
    """
    cents = as_cents(amount)
    total = (F.sum(cents) * 100).cast("decimal(38,0)")
    n = F.count(cents).cast("decimal(18,0)")
    doubled = (F.abs(total) * 2 + n).cast("decimal(38,0)")
    quotient = (doubled - doubled % (n * 2)) / (n * 2)
    return F.when(n > 0, F.signum(total) * quotient.cast("double") / 100)


def round_money(amount) -> Column:
    """Round a double amount half away from zero to cents, exactly."""
    return F.round(_col(amount).try_cast("decimal(38,10)"), 2).cast("double")
