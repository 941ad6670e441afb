"""Rounding and arithmetic that match the report's number semantics.

Reports round the exact binary value of a double half-to-even, so 0.125 -> 0.12,
1.005 -> 1.00 and 2.675 -> 2.67.  Spark's ``round`` rounds half-up on the decimal
expansion and ``bround`` rounds the shortest decimal form, so neither agrees on such
ties.  ``format_number`` formats through ``java.text.DecimalFormat``, which rounds
the exact binary value half-to-even; its text, without the grouping commas, is the
rounded number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_text(col: Column | str, digits: int) -> Column:
    """``col`` as text with ``digits`` decimals, rounded from the exact double, no grouping."""
    return F.regexp_replace(F.format_number(F.col(col) if isinstance(col, str) else col, digits), ",", "")


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals as its exact binary value rounds, ties to even.

    Away from a half-way point, ``rint(x * 10**digits) / 10**digits`` already gives
    that result (the scaled product is off by far less than the distance to the
    boundary), so the exact but slower text path runs only for values within 1e-7
    of a half-way point.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    scale = float(10 ** digits)
    scaled = c * F.lit(scale)
    near_tie = F.abs(scaled - F.floor(scaled) - F.lit(0.5)) < F.lit(1e-7)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(near_tie, fixed_text(c, digits).cast("double"))
            .otherwise(F.rint(scaled) / F.lit(scale)))


def round_scaled_even(col: Column | str, digits: int = 2) -> Column:
    """Round as ``rint(x * 10**digits) / 10**digits`` in double arithmetic.

    The top-products sheet rounds this way: the product with the scale factor is
    itself rounded to a double before the nearest-even step.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def money(col: Column | str) -> Column:
    """A money amount as a double (sources may hold decimals)."""
    return (F.col(col) if isinstance(col, str) else col).cast("double")


# Money is summed exactly as whole micro-units (1e-6 of the currency unit): nearly every
# price in the store has at most six decimals, so a line's value is an integer
# number of micro-units and any sum of lines is exact, whatever the order or the
# partitioning of the rows.  Converting back divides once, in double arithmetic.
MICROS = 1_000_000


def line_micros(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price in whole micro-units (a long)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return F.round(p.cast("double") * F.lit(float(MICROS))).cast("long") * q.cast("long")


def line_rest(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """What :func:`line_micros` leaves out: exactly 0.0 for prices of up to six decimals."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = (F.col(unit_price) if isinstance(unit_price, str) else unit_price).cast("double")
    return (p - F.round(p * F.lit(float(MICROS))) / F.lit(float(MICROS))) * q.cast("double")


def from_micros(total: Column | str, rest: Column | str | None = None) -> Column:
    """A sum of micro-units, and of the lines' rests, as a money double."""
    t = F.col(total) if isinstance(total, str) else total
    amount = t.cast("double") / F.lit(float(MICROS))
    return amount if rest is None else amount + (F.col(rest) if isinstance(rest, str) else rest)


def exact_moments(n: Column, s1: Column, s2: Column, scale: float = 1.0) -> tuple[Column, Column]:
    """Mean and sample standard deviation from exact sums of integer values.

    ``n`` is the count, ``s1`` the sum and ``s2`` the sum of squares (as decimals);
    ``scale`` divides the integer values back to their unit (1e6 for micro-units).
    The spread ``n*s2 - s1^2`` is exact, so the variance has a single rounding.
    """
    nd = n.cast("decimal(38,0)")
    spread = nd * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    mean = s1.cast("double") / F.lit(scale) / n.cast("double")
    var = spread.cast("double") / (n.cast("double") * (n - F.lit(1)).cast("double"))
    return mean, F.sqrt(var) / F.lit(scale)
