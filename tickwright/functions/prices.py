"""Price expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fallback(primary: Column, alternate: Column) -> Column:
    """``primary`` unless it is null or zero, else ``alternate`` (a zero there is kept)."""
    return F.coalesce(F.nullif(primary, F.lit(0)), alternate)


def pct_change(first: Column, last: Column) -> Column:
    """``(last - first) / first * 100``; null when ``first`` is zero or null."""
    return F.try_divide(last - first, first) * F.lit(100)


def usable_price(price: Column) -> Column:
    """Whether a price is a finite number above 0 (false or null for others)."""
    return (price > 0) & (price < float("inf"))  # NaN counts as greater than infinity
