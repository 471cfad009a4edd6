"""Table profiling: shape, types, NULLs, duplicate rows, key verdicts and previews.

Each profile is one aggregation per table (all columns at once), and results are long
DataFrames (one row per table and column) so they can be stored and compared.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.DoubleType, T.FloatType)


def missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, _FLOATS):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count) for each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    return union_all(parts)


def column_types(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, ordinal, column_name, data_type) from the schemas; reads no rows."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, ordinal, column_name, null_count): NULLs (and NaN in float columns) per column."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
        rows = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                                  F.col(f"c{i}").alias("null_count")) for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(rows)))
    return union_all(parts)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows over all columns, NULL equal to NULL."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, duplicate_rows) per table."""
    return union_all([duplicate_row_count(df).select(F.lit(name).alias("table_name"), "duplicate_rows")
                   for name, df in tables.items()])


def leading_key_probe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For tables whose first column name contains 'id': is that column unique (NULL a value)?"""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        if "id" not in first:
            continue
        groups = df.groupBy(first).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg((F.count_if(F.col("__n") > 1) == 0).alias("is_unique"))
                     .select(F.lit(name).alias("table_name"), F.lit(first).alias("first_column"), "is_unique"))
    if not parts:
        raise ValueError("no table has an id-like first column")
    return union_all(parts)


def top_null_columns(nulls: DataFrame, k: int = 10) -> DataFrame:
    """Per table, the k columns with most NULLs (ties by ordinal), with rank 1..k.

    The window is partitioned by table over one row per column, so it is tiny.
    """
    w = Window.partitionBy("table_name").orderBy(F.desc("null_count"), F.asc("ordinal"))
    return (nulls.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("table_name", F.col("rank").cast("int").alias("rank"), "column_name", "null_count"))


def first_rows(df: DataFrame, order_by: Sequence[str], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n, the feature here) with their rank 1..n.

    Spark plans ``orderBy().limit()`` as a per-task top-n; the ranking window then runs
    over at most ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("bigint").alias(rank_col), *df.columns)


STORAGE_ORDER = ["__file", "__block", "__row"]


def with_storage_order(df: DataFrame) -> DataFrame:
    """Add the columns of STORAGE_ORDER: file path, start of the block, position within it.

    A task reads the rows of a block in their order, so its running row number orders them in
    any file format.
    """
    return df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__row"))


def leading_files(df: DataFrame, n: int) -> DataFrame:
    """``df``, a table read from files, cut down to its first files by path that together hold
    ``n`` rows.  Only these are counted and read."""
    # Rows name their file without the empty host that the list of files has.
    files = sorted(file.replace(":///", ":/", 1) for file in df.inputFiles())
    held, taken, step, path = 0, 0, 1, F.col("_metadata.file_path")
    while held < n and taken < len(files):
        held += df.where(path.isin(files[taken:taken + step])).count()
        taken, step = taken + step, 2 * step
    return df if held < n else df.where(path.isin(files[:taken]))


def leading_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """``df`` without rows that are too large in ``col`` to be among its first ``n``, NULLs first.

    The bound is found from that column alone, so that the other columns are read only for
    the blocks of a file that hold a row within it.
    """
    bound = df.select(col).orderBy(col).limit(n).agg(F.max(col)).first()[0]
    return df.where(F.col(col).isNull() | (F.col(col) <= F.lit(bound)))


def sketchable(df: DataFrame, c: str):
    """A column in a type the HLL sketch accepts, with equal values mapping to equal inputs."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.ShortType, T.ByteType)):
        return col.cast("int")
    if isinstance(dtype, _FLOATS):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)  # -0.0 and 0.0 are one value
    return col.cast("string")


def approx_distinct_counts(tables: Mapping[str, DataFrame], lg_config_k: int = 14,
                           exact_below: int = 1000) -> DataFrame:
    """(table_name, column_name, approx_distinct): HyperLogLog sketch estimates of distinct non-NULL values.

    One pass per table with one mergeable sketch per column (``2 ** lg_config_k``
    buckets: about 0.8% relative standard error at the default).  Columns whose
    estimate is under ``exact_below`` are counted exactly in a second pass (their
    distinct sets are small, so that pass is cheap); so small counts are exact.
    """
    parts = []
    for name, df in tables.items():
        est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(df, c), lg_config_k)).alias(f"c{i}")
                       for i, c in enumerate(df.columns)]).first()
        small = [c for i, c in enumerate(df.columns) if (est[f"c{i}"] or 0) < exact_below]
        exact = {}
        if small:
            got = df.agg(*[F.count_distinct(c).alias(f"e{i}") for i, c in enumerate(small)]).first()
            exact = {c: got[f"e{i}"] for i, c in enumerate(small)}
        parts.append([(name, c, int(exact.get(c, est[f"c{i}"] or 0))) for i, c in enumerate(df.columns)])
    spark = next(iter(tables.values())).sparkSession
    rows = [r for p in parts for r in p]
    return spark.createDataFrame(rows, "table_name string, column_name string, approx_distinct bigint")


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
