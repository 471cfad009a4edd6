"""Exact and approximate quantiles that stay distributed.

The exact method is the same at every size.  Equal values are counted first, and the
(value, count) rows are range-partitioned, so that each partition holds a run of
neighbouring values.  The totals of the partitions tell which of them hold the wanted
ranks, and only those are looked through.  Nothing but the answer leaves Spark.

Interpolation is linear between closest ranks: for n sorted values x[0..n-1] and
h = q * (n - 1), the result is x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)]).
NULL (and NaN) values are skipped; no values gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize


def _values(df: DataFrame, col: str):
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def grouped_exact_percentile(df: DataFrame, group_cols: Sequence[str], col: str, q: float,
                             out: str = "percentile", weight: str | None = None) -> DataFrame:
    """Exact ``q`` quantile of ``col`` per group, as a DataFrame (group_cols..., out, n).

    A row counts ``weight`` times when that column is given.  Groups with a NULL key and
    groups without values are left out.
    """
    g = list(group_cols)
    counted = (df.select(*g, _values(df, col).alias("__v"), (F.col(weight) if weight else F.lit(1)).alias("__w"))
               .dropna(subset=[*g, "__v"]).groupBy(*g, "__v").agg(F.sum("__w").alias("__n")))
    runs = materialize(counted.repartitionByRange(*g, "__v").withColumn("__run", F.spark_partition_id()), "value-counts")

    group = Window.partitionBy(*g)
    earlier = group.orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (runs.groupBy(*g, "__run").agg(F.sum("__n").alias("__held"))
              .withColumns({"__before": F.coalesce(F.sum("__held").over(earlier), F.lit(0)), "n": F.sum("__held").over(group)})
              .withColumn("__h", F.lit(q) * (F.col("n") - 1))
              .withColumns({"__low": F.floor("__h"), "__high": F.ceil("__h")})
              .where("__before <= __high and __before + __held > __low"))
    upto = Window.partitionBy(*g, "__run").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (runs.join(wanted, [*g, "__run"]).withColumn("__end", F.col("__before") + F.sum("__n").over(upto))
              .withColumn("__start", F.col("__end") - F.col("__n")))

    def at(rank: str):
        return F.max(F.when((F.col("__start") <= F.col(rank)) & (F.col(rank) < F.col("__end")), F.col("__v")))

    return (placed.groupBy(*g, "n", "__h", "__low").agg(at("__low").alias("__a"), at("__high").alias("__b"))
            .select(*g, (F.col("__a") + (F.col("__h") - F.col("__low")) * (F.col("__b") - F.col("__a"))).alias(out), "n"))


def exact_percentiles(df: DataFrame, columns: Sequence[str], q: float, weight: str | None = None) -> dict[str, float | None]:
    """Exact ``q`` quantile of each column over all rows of ``df``, as plain floats."""
    entries = F.array(*[F.struct(F.lit(i).alias("i"), _values(df, c).alias("v")) for i, c in enumerate(columns)])
    stacked = df.select(F.explode(entries).alias("p"), (F.col(weight) if weight else F.lit(1)).alias("w")).select("p.i", "p.v", "w")
    found = {r["i"]: r["percentile"] for r in grouped_exact_percentile(stacked, ["i"], "v", q, weight="w").collect()}
    return {c: found.get(i) for i, c in enumerate(columns)}


def approx_percentiles(df: DataFrame, columns: Sequence[str], q: float,
                       accuracy: int = 10_000) -> DataFrame:
    """One-row DataFrame of approximate ``q`` quantiles (values present in the column).

    The rank of each result lies within ``n / accuracy`` of ``q * n``; the default keeps
    it within 0.001 * n with margin.  One pass, bounded memory per task.
    """
    return df.agg(*[F.percentile_approx(_values(df, c), q, accuracy).alias(c) for c in columns])
