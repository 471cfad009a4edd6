"""Two-valued logic: a comparison with a missing value counts as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """True only where ``condition`` is true; NULL becomes false, so masks never go NULL."""
    return F.coalesce(condition, F.lit(False))
