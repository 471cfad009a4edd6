"""Column expressions shared by the jobs; all are built-in Spark functions (no UDFs)."""

from orderlens.functions.money import mean_of, money, money_sum
from orderlens.functions.nulls import is_true
from orderlens.functions.text import normalize_label
from orderlens.functions.timestamps import (
    EXPORT_LAYOUT,
    floor_days_between,
    lenient_timestamp,
    parse_export_timestamp,
    timestamp_flag,
)

__all__ = [
    "EXPORT_LAYOUT", "floor_days_between", "is_true", "lenient_timestamp", "mean_of", "money",
    "money_sum", "normalize_label", "parse_export_timestamp", "timestamp_flag",
]
