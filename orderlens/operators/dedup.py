"""Keep-first deduplication.

"First" is defined by explicit ordering columns, never by storage order after a
shuffle.  The operator is an aggregation (``min`` over a struct that leads with the
ordering columns), so Spark combines rows map-side before the shuffle: a key with
millions of copies collapses to one row per map task instead of landing whole in one
task, as it would with a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__keep_first"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per value of ``keys``: the row with the smallest ``order_by`` values.

    Remaining ties are broken by the other columns, so the result is deterministic.
    NULL key values form a group of their own.  Column order is preserved.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    picked = df.groupBy(*keys).agg(F.min(packed).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` values."""
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    picked = df.groupBy(*keys).agg(F.max(packed).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in order_by + rest]).select(*df.columns)
