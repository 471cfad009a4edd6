"""Publishing: contract Parquet tables, CSV exports with read-back, raw samples for people."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.profile import STORAGE_ORDER, first_rows, leading_files, leading_values, union_all, with_storage_order
from orderlens.session import materialize
from orderlens.sources.files import read_csv, write_csv, write_parquet


def store_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table as Parquet under ``root/<name>``, replacing it; returns them read back."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    for name, df in tables.items():
        write_parquet(df, paths[name])
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in tables.items()])


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table as :func:`store_tables` does and count it read back."""
    return row_counts(store_tables(spark, tables, root))


def export_csv(spark: SparkSession, enriched: DataFrame, categories: DataFrame, root: str) -> DataFrame:
    """Write enriched orders and category insights as headed CSV; return enriched orders read back."""
    enriched_path = f"{root.rstrip('/')}/orders_enriched_csv"
    write_csv(enriched, enriched_path)
    write_csv(categories, f"{root.rstrip('/')}/category_revenue_insights_csv")
    return read_csv(spark, enriched_path, enriched.schema)


def sample_rows(df: DataFrame, n: int, order_by: Sequence[str] | None) -> DataFrame:
    """The first ``n`` rows by ``order_by``, or by storage order (file path, row position).

    Only files and blocks that can hold such rows are read in full.
    """
    if order_by:
        return first_rows(leading_values(df, order_by[0], n), list(order_by), n, "sample_row")
    return first_rows(with_storage_order(leading_files(df, n)), STORAGE_ORDER, n, "sample_row").drop(*STORAGE_ORDER)


def export_samples(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, n: int = 1000,
                   orderings: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Write the first ``n`` rows of each table as one headed CSV per table; return the paths.

    A sample is for people to read, so each is written as a single file.
    """
    orderings = orderings or {}
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}_sample"
        write_csv(sample_rows(df, n, orderings.get(name)).coalesce(1), path)
        paths[name] = path
    return paths


def linked_sample(raw: Mapping[str, DataFrame], n: int = 1000) -> dict[str, DataFrame]:
    """A small copy of the raw tables whose rows belong together, to develop joins on.

    It holds the ``n`` order ids with the smallest SHA-256 digests, so that the same ids come back
    after new orders arrive unless theirs are smaller, with all rows of these orders, their lines,
    customers and products, unchanged, and the translation table as a whole.
    """
    ids = raw["shop_orders"].select("order_id").dropna().distinct().orderBy(F.sha2("order_id", 256)).limit(n)
    ids = materialize(ids, "sampled-orders")

    def of(name: str, key: str, keys: DataFrame) -> DataFrame:
        return raw[name].join(keys.select(key).distinct(), key, "left_semi").select(*raw[name].columns)

    orders, lines = of("shop_orders", "order_id", ids), of("shop_order_items", "order_id", ids)
    return {"shop_customers": of("shop_customers", "customer_id", orders), "shop_orders": orders, "shop_order_items": lines,
            "shop_products": of("shop_products", "product_id", lines), "category_translation": raw["category_translation"]}


def export_linked_sample(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, n: int = 1000) -> DataFrame:
    """Write :func:`linked_sample` as one headed CSV per table under ``root`` and list what it holds:
    ``table_name``, ``record_id`` and ``row_count``."""
    listed = []
    for name, df in linked_sample(raw, n).items():
        path = f"{root.rstrip('/')}/{name}.csv"
        write_csv(df, path)
        key = {"shop_customers": "customer_id", "shop_products": "product_id"}.get(name, "order_id")
        if key in df.columns:
            listed.append(read_csv(spark, path, df.schema).groupBy(F.col(key).alias("record_id"))
                          .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "record_id", "row_count"))
    return union_all(listed)
