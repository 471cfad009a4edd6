"""Typed staging tables in the Spark catalog.

Tables are created once (``CREATE TABLE IF NOT EXISTS ... USING parquet``).  Every load
writes its rows to a folder of its own and then points the table there, so that whoever
still reads the earlier contents, in this session or another, finds their files in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.raw import is_missing_path

DEFAULT_DATABASE = "shop_staging"

# Column definitions of the four staging tables.
STAGING_TABLES: dict[str, str] = {
    "stg_customers": """
        customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix STRING,
        customer_city STRING, customer_state STRING, created_at TIMESTAMP_NTZ""",
    "stg_products": """
        product_id STRING, product_category_name STRING, product_name_lenght INT,
        product_description_lenght INT, product_photos_qty INT, product_weight_g DECIMAL(38,6),
        product_length_cm DECIMAL(38,6), product_height_cm DECIMAL(38,6), product_width_cm DECIMAL(38,6)""",
    "stg_orders": """
        order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP_NTZ,
        order_approved_at TIMESTAMP_NTZ, order_delivered_carrier_date TIMESTAMP_NTZ,
        order_delivered_customer_date TIMESTAMP_NTZ""",
    "stg_order_revenue": """
        order_id STRING, order_revenue DECIMAL(28,2), total_freight DECIMAL(28,2), items_count INT,
        avg_item_price DECIMAL(38,6)""",
}


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def _database_folder(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _loads(spark: SparkSession, database: str, table: str) -> str:
    return f"{_database_folder(spark, database)}/loads/{table}"


def _newest_load(spark: SparkSession, database: str, table: str) -> str | None:
    """Name of the last finished load of a table, None before the first."""
    try:
        return spark.read.parquet(_loads(spark, database, table)).agg(F.max("load")).first()[0]
    except AnalysisException as err:
        if not is_missing_path(err) and err.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a first load under way
            raise
        return None


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Folder of a staging table's newest contents; ``<database location>/<table>`` before its first load."""
    load = _newest_load(spark, database, table)
    return f"{_loads(spark, database, table)}/load={load}" if load else f"{_database_folder(spark, database)}/{table}"


def create_staging_schema(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create the database and the four typed tables if they are absent.

    Tables are declared at their newest contents under the database location.  A catalog
    that does not outlive its session (the default in-memory one) then re-attaches these
    in the next session instead of refusing to create over existing data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, columns in STAGING_TABLES.items():
        if spark.catalog.tableExists(qualified(database, table)):
            continue
        location = table_location(spark, database, table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({columns}) USING parquet "
                  f"LOCATION '{location}'")


def replace_contents(df: DataFrame, database: str, table: str) -> None:
    """Replace a staging table's contents with ``df``, cast to the table's column types by name."""
    target = df.sparkSession.table(qualified(database, table))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    number = int((_newest_load(df.sparkSession, database, table) or "n0").split("-")[0][1:]) + 1
    folder = f"{_loads(df.sparkSession, database, table)}/load=n{number:012d}-{uuid.uuid4().hex}"
    df.select(*cols).write.parquet(folder)
    df.sparkSession.sql(f"ALTER TABLE {qualified(database, table)} SET LOCATION '{folder}'")
    df.sparkSession.catalog.refreshTable(qualified(database, table))


def table_rows(spark: SparkSession, database: str, table: str) -> int:
    return spark.table(qualified(database, table)).count()
