"""Exact money arithmetic: cents as decimals, means as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import MONEY, MONEY_SUM


def money(col: Column | str) -> Column:
    """A double amount as exact cents, decimal(18,2), rounded half up; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: Column | str, zero_if_empty: bool = True) -> Column:
    """Sum of non-NULL cents as decimal(28,2); 0 instead of NULL when there is nothing to sum."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c).cast(MONEY_SUM)
    return F.coalesce(total, F.lit(0).cast(MONEY_SUM)) if zero_if_empty else total


def mean_of(total: Column, count: Column) -> Column:
    """Mean as a double: total / count, NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))
