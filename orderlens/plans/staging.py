"""Loading and checking the typed staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.joins import orphan_count
from orderlens.operators.keys import assert_unique, repeated_keys
from orderlens.operators.profile import union_all
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.catalog import (
    DEFAULT_DATABASE,
    STAGING_TABLES,
    create_staging_schema,
    qualified,
    replace_contents,
)


def staging_sources(customers: DataFrame, products: DataFrame, orders: DataFrame,
                    enriched: DataFrame) -> dict[str, DataFrame]:
    """Project cleaned and enriched frames onto the staging tables' columns."""
    return {
        "stg_customers": customers.withColumn("created_at", F.lit(None).cast("timestamp_ntz")),
        "stg_products": products,
        "stg_orders": orders,
        "stg_order_revenue": enriched.select(
            "order_id", "order_revenue", "total_freight",
            F.col("items_count").cast("int").alias("items_count"),
            F.col("average_item_price").alias("avg_item_price")),
    }


def load_staging(spark: SparkSession, customers: DataFrame, products: DataFrame, orders: DataFrame,
                 enriched: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Create the staging schema if needed, gate the revenue key, replace all four tables.

    The revenue load is refused (nothing is written to it) when an order_id is NULL or
    repeated.  Returns (table_name, row_count) read back from each table.
    """
    create_staging_schema(spark, database)
    sources = staging_sources(customers, products, orders, enriched)
    # Materialise the revenue rows once (in the session's checkpoint folder) so the key
    # gate and the load read the same rows and the enrichment is not computed twice.
    ensure_checkpoint_dir(spark)
    sources["stg_order_revenue"] = sources["stg_order_revenue"].checkpoint(eager=True)
    assert_unique(sources["stg_order_revenue"], "order_id", "stg_order_revenue.order_id", allow_null=False)
    for table, df in sources.items():
        replace_contents(df, database, table)
    return staging_row_counts(spark, database)


def staging_row_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """(table_name, row_count) of the four staging tables."""
    return union_all([spark.table(qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count") for t in STAGING_TABLES])


def staging_check_report(spark: SparkSession, database: str = DEFAULT_DATABASE, counts: DataFrame | None = None) -> DataFrame:
    """Nine (check_name, value) text rows over the staging tables.

    ``counts`` are the row counts that :func:`load_staging` returned; without them the tables are counted here.
    """
    t = {name: spark.table(qualified(database, name)) for name in STAGING_TABLES}
    revenue, orders, customers = t["stg_order_revenue"], t["stg_orders"], t["stg_customers"]
    checks = [spark.range(1).select(F.lit("current_database").alias("check_name"),
                                    F.lit(database).alias("value"))]
    counts = staging_row_counts(spark, database) if counts is None else counts
    checks.append(counts.select(F.concat("table_name", F.lit("_rows")).alias("check_name"),
                                F.col("row_count").cast("string").alias("value")))
    # As a filter, the condition reaches the files, and those without a missing id are passed over.
    checks.append(revenue.where("order_id is null").agg(F.count(F.lit(1)).cast("string").alias("value"))
                  .select(F.lit("missing_order_id").alias("check_name"), "value"))
    checks.append(repeated_keys(revenue, ["order_id"])
                  .select(F.lit("duplicate_order_ids_count").alias("check_name"),
                          F.col("repeated_keys").cast("string").alias("value")))
    checks.append(orphan_count(revenue, "order_id", orders, "order_id", null_matches_null=False)
                  .select(F.lit("revenue_not_in_orders").alias("check_name"),
                          F.col("orphan_rows").cast("string").alias("value")))
    ids = orders.select("customer_id").distinct()
    checks.append(orphan_count(ids, "customer_id", customers, "customer_id", null_matches_null=False)
                  .select(F.lit("orders_with_missing_customer").alias("check_name"),
                          F.col("orphan_rows").cast("string").alias("value")))
    return union_all(checks)


def revenue_summary(revenue: DataFrame) -> DataFrame:
    """One row: order count, total, min, max and mean order revenue (mean over all rows)."""
    return revenue.agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("order_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.min("order_revenue").cast("decimal(28,2)").alias("min_order_revenue"),
        F.max("order_revenue").cast("decimal(28,2)").alias("max_order_revenue"),
        F.try_divide(F.sum("order_revenue").cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("avg_order_revenue"))
