"""Declared schemas of the raw shop tables and the column lists of the outputs.

Raw tables are always read under these schemas, by column name, so a file whose
columns come in another order still binds correctly and a type drift fails fast.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The five order time columns, in table order.
ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# The seven numeric product attributes; the first three are integer counts.
PRODUCT_INT_COLUMNS = ["product_name_lenght", "product_description_lenght", "product_photos_qty"]
PRODUCT_SIZE_COLUMNS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
PRODUCT_NUMERIC_COLUMNS = PRODUCT_INT_COLUMNS + PRODUCT_SIZE_COLUMNS

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "shop_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        *[(c, S) for c in ORDER_TIME_COLUMNS], ("ingest_line", L)),
    "shop_order_items": _struct(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "shop_products": _struct(
        ("product_id", S), ("product_category_name", S),
        *[(c, I) for c in PRODUCT_INT_COLUMNS], *[(c, D) for c in PRODUCT_SIZE_COLUMNS]),
    "category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
}

RAW_TABLES = list(RAW_SCHEMAS)

# Candidate keys of the raw tables.
TABLE_KEYS: dict[str, list[str]] = {
    "shop_customers": ["customer_id"],
    "shop_orders": ["order_id"],
    "shop_order_items": ["order_id", "order_item_id"],
    "shop_products": ["product_id"],
    "category_translation": ["product_category_name"],
}

# Money is held as exact cents; sums widen to 28 digits.
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

CLEAN_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS, "delivery_days", "ingest_line",
]

ORDER_METRIC_COLUMNS = [
    "order_revenue", "total_freight", "items_count", "average_item_price",
    "distinct_categories", "average_product_weight", "total_volume_cm3",
    "abnormal_items_count", "has_abnormal_item",
]

ENRICHED_ORDER_COLUMNS = CLEAN_ORDER_COLUMNS + ORDER_METRIC_COLUMNS

CLEAN_CUSTOMER_COLUMNS = [f.name for f in RAW_SCHEMAS["shop_customers"].fields]
CLEAN_PRODUCT_COLUMNS = [f.name for f in RAW_SCHEMAS["shop_products"].fields] + ["is_imputed"]

# The eight order statuses the shop defines, exactly as written.
ALLOWED_ORDER_STATUSES = [
    "created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable",
]
