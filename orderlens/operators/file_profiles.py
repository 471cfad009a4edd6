"""Profiles of growing tables that read each file once.

Every file gets a small profile of its own: rows, missing values and a sketch of the distinct
values of each column.  Such profiles can be merged, so the profile of a table is that of its
files, and files that were profiled before need not be read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.profile import missing, sketchable
from orderlens.sources.raw import is_missing_path

_STORED = "file string, column_name string, row_count long, null_count long, distinct binary"


def _stored(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(_STORED).parquet(store)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], _STORED)


def profile_files(df: DataFrame, precision: int = 14) -> DataFrame:
    """The profile of each column in each file of ``df``; sketches have 2 ** ``precision`` buckets."""
    facts = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(missing(df, c)).alias("null_count"),
                      F.hll_sketch_agg(sketchable(df, c), precision).alias("distinct")) for c in df.columns]
    return (df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.array(*facts).alias("facts"))
            .select("file", F.inline("facts")))


def profile_growing_table(df: DataFrame, store: str) -> DataFrame:
    """(``column_name``, ``row_count``, ``null_count``, ``approx_distinct``) of ``df``, a table read from files.

    Reads only files without a profile under ``store`` and adds theirs there.  Files are known by
    path and must not change; those that are gone no longer count.  A run that stops half-way adds
    nothing.  One run at a time may use a store.
    """
    spark = df.sparkSession
    # Rows name their file without the empty host that the list of files has.
    files = spark.createDataFrame([(f.replace(":///", ":/", 1),) for f in df.inputFiles()], "file string")
    seen = _stored(spark, store).select("file").distinct()
    fresh = [r["file"] for r in files.join(seen, "file", "left_anti").collect()]
    if fresh:
        profile_files(df.where(F.col("_metadata.file_path").isin(fresh))).write.mode("append").parquet(store)
    return (_stored(spark, store).join(files, "file", "left_semi").groupBy("column_name")
            .agg(F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct")))
