"""Where each value stands among all rows, for tables too large to sort in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize


def rows_below(df: DataFrame, col: str) -> DataFrame:
    """(``value``, ``rows``, ``below``) for each distinct value of ``col``: how many rows have it
    and how many have a smaller one.  NULL is a value, smaller than all others.

    Values are counted before they are dealt out in ranges, so a value that most rows share is
    one row here.  Each range then numbers its own values, starting from the total of the
    ranges before it; only those totals, one for each range, meet in one task.
    """
    counted = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranges = materialize(counted.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranges.groupBy("range").agg(F.sum("rows").alias("held"))
              .select("range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")))
    smaller = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(totals, "range").select(
        "value", "rows", (F.col("before") + F.coalesce(F.sum("rows").over(smaller), F.lit(0))).alias("below"))


def equal_groups(df: DataFrame, col: str, groups: int) -> list:
    """The smallest value of each group but the first, when rows are dealt by ``col`` into
    ``groups`` groups of as equal a size as equal values allow.

    A value with b of n rows below it belongs to group 1 + floor(groups * b / n); a group that no
    value falls into begins with the next one, or is None at the end.
    """
    below, n = rows_below(df, col), df.count()
    firsts = [F.min(F.when(F.col("below") * groups >= F.lit(i) * n, F.col("value"))) for i in range(1, groups)]
    return list(below.agg(*[first.alias(f"g{i}") for i, first in enumerate(firsts)]).first())


def running_totals(df: DataFrame, order: Sequence[Column], amount: str) -> DataFrame:
    """``df`` with each row's ``position`` (from 1) in ``order``, the ``total_before`` of ``amount`` over the
    rows before it, and the ``grand_total``.

    ``order`` must leave no ties and ``amount`` no NULLs.  Rows are dealt out in ranges that each task
    sorts by itself; only the number of rows and the total of each range meet in one task.
    """
    kind = df.schema[amount].dataType
    ranges = materialize(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ordered-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranges.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast(kind).alias("held"))
              .select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.coalesce(F.sum("held").over(earlier), F.lit(0)).cast(kind).alias("held_before"),
                      F.sum("held").over(Window.partitionBy()).cast(kind).alias("grand_total")))
    within = Window.partitionBy("range").orderBy(*order)
    before = F.coalesce(F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return ranges.join(totals, "range").select(
        *df.columns, (F.col("rows_before") + F.row_number().over(within)).alias("position"),
        (F.col("held_before") + before).cast(kind).alias("total_before"), "grand_total")
