"""Label normalisation for category codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LABEL = "unknown"


def normalize_label(col: Column | str, unknown: str = UNKNOWN_LABEL) -> Column:
    """Trim, lower-case and turn each run of spaces, hyphens or underscores into one underscore.

    NULL or empty text becomes ``unknown``.  Applying the rule twice changes nothing.
    Only spaces are trimmed at the ends; the run rule then folds inner separators.
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.regexp_replace(F.lower(F.trim(c)), r"[ _-]+", "_")
    return F.when(c.isNull() | (cleaned == ""), F.lit(unknown)).otherwise(cleaned)
