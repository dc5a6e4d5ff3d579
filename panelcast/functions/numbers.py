"""Small numeric column helpers shared by features, forecasts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, else 0 (NULL counts as not holding)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def round2_half_even(x: Column) -> Column:
    """Round to two decimals, halves to even on the exact binary value.

    2.675 is stored as 2.67499999..., so it becomes 2.67; 0.125 is exact and
    becomes 0.12. Java's decimal formatting works on the exact binary value,
    unlike ``bround``, which first turns the double into its shortest text.
    """
    return F.call_function("format_number", x.cast("double"), F.lit("0.00")).cast("double")


def finite(x: Column) -> Column:
    """True when ``x`` is a real number: not NULL, not NaN and not infinite."""
    d = x.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
