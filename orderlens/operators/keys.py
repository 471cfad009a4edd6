"""Key checks: uniqueness verdicts, surplus rows, repeated keys and violation lists.

Four notions of "duplicate" are kept apart on purpose.  On keys a, a, a, NULL:
``single_key_verdict`` finds 1 distinct non-NULL value (so not a key);
``distinct_keys`` (NULL an ordinary value) finds 2; ``surplus_rows`` finds 2 rows
too many; ``repeated_keys`` finds 1 key on several rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key(cols: Sequence[str]):
    return F.struct(*[F.col(c) for c in cols])


def single_key_verdict(df: DataFrame, col: str) -> DataFrame:
    """(is_unique, unique_count, total): distinct non-NULL values vs rows; any NULL fails it."""
    return (df.agg(F.count_distinct(F.col(col)).alias("unique_count"), F.count(F.lit(1)).alias("total"))
            .select((F.col("unique_count") == F.col("total")).alias("is_unique"), "unique_count", "total"))


def composite_key_verdict(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(is_unique, unique_count, total) with NULL an ordinary value of each key column."""
    return (df.agg(F.count_distinct(_key(cols)).alias("unique_count"), F.count(F.lit(1)).alias("total"))
            .select((F.col("unique_count") == F.col("total")).alias("is_unique"), "unique_count", "total"))


def key_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per key value (NULL parts are values): the shared shuffle behind the counts below."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))


def surplus_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: rows minus distinct key values (three copies of a key count two)."""
    return key_groups(df, cols).agg(
        F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"))


def repeated_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: number of key values on more than one row (three copies count one)."""
    return key_groups(df, cols).agg(F.count_if(F.col("row_count") > 1).alias("repeated_keys"))


def key_violations(df: DataFrame, col: str) -> DataFrame:
    """Values that break a primary key: (value, row_count, violation) with 'null' or 'repeated'."""
    return (key_groups(df, [col])
            .filter(F.col(col).isNull() | (F.col("row_count") > 1))
            .withColumn("violation", F.when(F.col(col).isNull(), F.lit("null")).otherwise(F.lit("repeated"))))


class KeyViolation(ValueError):
    """Raised when a key that must be unique (or non-NULL) is not."""


def assert_unique(df: DataFrame, col: str, label: str, allow_null: bool = True) -> None:
    """Fail, naming a few offending values, when ``col`` repeats (or is NULL, if not allowed).

    One aggregation job; only up to five offending values reach the driver.
    """
    bad = key_groups(df, [col])
    cond = F.col("row_count") > 1
    if not allow_null:
        cond = cond | F.col(col).isNull()
    sample = bad.filter(cond).limit(5).collect()
    if sample:
        shown = ", ".join(f"{r[col]!r} x{r['row_count']}" for r in sample)
        raise KeyViolation(f"{label} must be unique{'' if allow_null else ' and non-NULL'}; offending values: {shown}")


def unique_key_rows(df: DataFrame, col: str, label: str, allow_null: bool = True) -> int:
    """Fail like :func:`assert_unique` when ``col`` repeats; otherwise return the row count.

    One aggregation answers both questions, so a caller that also needs the size (for a
    broadcast decision) pays one job.
    """
    groups = key_groups(df, [col])
    bad = F.col("row_count") > 1
    if not allow_null:
        bad = bad | F.col(col).isNull()
    facts = groups.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows"), F.count_if(bad).alias("bad")).first()
    if facts["bad"]:
        assert_unique(df, col, label, allow_null)
    return int(facts["rows"])
