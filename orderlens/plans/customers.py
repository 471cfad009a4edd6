"""Customer cleaning and returning-buyer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import CLEAN_CUSTOMER_COLUMNS


def valid_customer_id(col: str = "customer_id"):
    """A customer id is valid when it is not NULL and not empty after trimming spaces."""
    return F.col(col).isNotNull() & (F.trim(F.col(col)) != F.lit(""))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop rows without a valid id, then collapse exact repeats; returning buyers stay.

    Values are copied unchanged.  Deduplication is a hash aggregation over all five
    columns with map-side combining, so a heavily repeated row costs little.
    """
    return customers.select(*CLEAN_CUSTOMER_COLUMNS).filter(valid_customer_id()).distinct()


def repeat_customers(customers: DataFrame) -> DataFrame:
    """Rows, distinct persons, surplus rows per person and persons on several rows."""
    per_person = customers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("customer_unique_id").isNotNull()
    return per_person.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(known).alias("distinct_persons"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(known & (F.col("n") > 1)).alias("persons_with_repeats"))
