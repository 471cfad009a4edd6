"""Null-aware anti-join counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                 null_matches_null: bool = True) -> DataFrame:
    """One row (child_rows, orphan_rows): child rows whose key equals no parent key.

    With ``null_matches_null`` a NULL child key matches a NULL parent key, as a membership
    test does; otherwise NULL equals nothing.  Both sides are reduced to one row per key
    before the join (child keys with their row counts, combined map-side; parent keys
    distinct), so a hot child key never lands whole in one join task and a repeated
    parent key can never multiply child rows.
    """
    keys = parent.select(F.col(parent_key).alias("__pk")).distinct().withColumn("__hit", F.lit(True))
    c = child.groupBy(F.col(child_key).alias("__ck")).agg(F.count(F.lit(1)).alias("__n"))
    if null_matches_null:
        cond = c["__ck"].eqNullSafe(keys["__pk"])
    else:
        cond = c["__ck"] == keys["__pk"]
    joined = c.join(keys, cond, "left")
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("orphan_rows"))
