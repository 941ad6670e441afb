"""Text rendering for anomaly details, digests and alert lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.numeric import fixed_text


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def grouped_money(col: Column | str) -> Column:
    """Thousands-separated amount with 2 decimals: 1234.5 -> '1,234.50'."""
    return F.format_number(_c(col).cast("double"), 2)


def pad_right(col: Column | str, width: int) -> Column:
    """Pad with spaces to at least ``width`` code points; longer text is kept whole.

    ``rpad`` would cut long names and ``format_string`` counts UTF-16 units, so the
    padding is built from the code-point length.
    """
    c = _c(col)
    return F.concat(c, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(c))))


def python_str(col: Column | str) -> Column:
    """Text as a Python f-string shows it: a null becomes 'None'."""
    return F.coalesce(_c(col).cast("string"), F.lit("None"))


def quantity_detail(quantity: Column, mean: Column, std: Column, z: Column) -> Column:
    """'qty=500 (μ=20.5, σ=90.6, z=5.29)'."""
    return F.concat(F.lit("qty="), quantity.cast("string"), F.lit(" (μ="), fixed_text(mean, 1),
                    F.lit(", σ="), fixed_text(std, 1), F.lit(", z="), fixed_text(z, 2), F.lit(")"))


def revenue_detail(revenue: Column, mean: Column, std: Column, z: Column) -> Column:
    """'revenue=$44995.00 (μ=$1847.79, σ=$8149.21, z=5.29)'."""
    return F.concat(F.lit("revenue=$"), fixed_text(revenue, 2), F.lit(" (μ=$"), fixed_text(mean, 2),
                    F.lit(", σ=$"), fixed_text(std, 2), F.lit(", z="), fixed_text(z, 2), F.lit(")"))


def stock_detail(stock: Column) -> Column:
    """'stock=-3 (must be ≥ 0)'."""
    return F.concat(F.lit("stock="), stock.cast("string"), F.lit(" (must be ≥ 0)"))
