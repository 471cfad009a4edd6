"""Plain-SQL statements of what the jobs return, over the raw tables as named views.

They are written for DuckDB and serve as independent statements of each job's result:
the tests run them over small tables (including rows with NULLs, repeats and repeated
keys) and compare with the Spark jobs.  Shared steps are SQL fragments composed below.
"""

# A time text parses when it is exactly 'yyyy-MM-dd HH:mm:ss' and a real date-time.
def _ts(col: str) -> str:
    return (f"CASE WHEN length({col}) = 19 AND regexp_full_match({col}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_cast({col} AS TIMESTAMP) END")


TIME_COLUMNS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date"]

TYPED_ORDERS_SQL = (
    "SELECT ingest_line, order_id, customer_id, order_status, "
    + ", ".join(f"{_ts(c)} AS {c}" for c in TIME_COLUMNS)
    + " FROM shop_orders")

# Surviving rows: parsed, not delivered before purchase, with floored delivery days.
SURVIVING_ORDERS_SQL = f"""
SELECT *, CAST(floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400) AS BIGINT)
          AS delivery_days
FROM ({TYPED_ORDERS_SQL}) t
WHERE NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)"""

CLEAN_ORDER_COLS = ("order_id, customer_id, order_status, " + ", ".join(TIME_COLUMNS)
                    + ", delivery_days, ingest_line")

CLEAN_ORDERS_SQL = f"""
SELECT {CLEAN_ORDER_COLS} FROM ({SURVIVING_ORDERS_SQL}) s
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_line) = 1"""

REPAIRED_ORDERS_SQL = f"""
WITH s AS ({SURVIVING_ORDERS_SQL}),
r AS (
  SELECT * REPLACE (
      CASE WHEN sw THEN order_delivered_customer_date ELSE order_delivered_carrier_date END
        AS order_delivered_carrier_date,
      CASE WHEN sw THEN order_delivered_carrier_date ELSE order_delivered_customer_date END
        AS order_delivered_customer_date)
  FROM (SELECT *, coalesce(order_delivered_carrier_date > order_delivered_customer_date, false) AS sw FROM s) x)
SELECT order_id, customer_id, order_status, {", ".join(TIME_COLUMNS)},
       CAST(floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400) AS BIGINT)
         AS delivery_days, ingest_line, sw AS dates_swapped
FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_line) = 1"""

CARRIER_AFTER_DELIVERY_SQL = f"""
SELECT count(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date)
       AS carrier_after_customer
FROM ({SURVIVING_ORDERS_SQL}) s"""

DELIVERY_ANOMALIES_SQL = f"""
SELECT count(*) FILTER (WHERE delivery_days < 0) AS negative_days,
       count(*) FILTER (WHERE delivery_days > 365) AS very_long_days
FROM ({SURVIVING_ORDERS_SQL}) s"""

CLEANING_SUMMARY_SQL = f"""
WITH t AS ({TYPED_ORDERS_SQL}), s AS ({SURVIVING_ORDERS_SQL}), c AS ({CLEAN_ORDERS_SQL})
SELECT * FROM (VALUES
  ('rows_input', (SELECT count(*) FROM t)),
  ('rows_dropped', (SELECT count(*) FROM t) - (SELECT count(*) FROM s)),
  ('rows_kept', (SELECT count(*) FROM c)),
  ('rows_processed', (SELECT count(*) FROM c) + (SELECT count(*) FROM t) - (SELECT count(*) FROM s)),
  ('carrier_after_customer',
     (SELECT count(*) FROM s WHERE order_delivered_carrier_date > order_delivered_customer_date)),
  ('negative_delivery_days', (SELECT count(*) FROM s WHERE delivery_days < 0)),
  ('very_long_delivery_days', (SELECT count(*) FROM s WHERE delivery_days > 365)),
  ('duplicate_order_ids_remaining', (SELECT count(*) - count(DISTINCT order_id) FROM c))
) v(measure, value)"""

TIMESTAMP_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_ts(c)} IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_ts(c)} IS NULL) AS malformed FROM shop_orders"
    for c in TIME_COLUMNS)


def _flag(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'missing' WHEN {_ts(c)} IS NOT NULL THEN 'ok' ELSE 'malformed' END"


TIMESTAMP_REVIEW_FLAGS_SQL = (
    "SELECT ingest_line, order_id, " + ", ".join(f"{_flag(c)} AS {c}_flag" for c in TIME_COLUMNS)
    + ", (" + " OR ".join(f"{_flag(c)} <> 'ok'" for c in TIME_COLUMNS) + ") AS needs_review FROM shop_orders")

STATUS_COUNTS_SQL = "SELECT order_status, count(*) AS row_count FROM shop_orders GROUP BY order_status"

UNKNOWN_STATUSES_SQL = """
SELECT DISTINCT order_status FROM shop_orders
WHERE order_status IS NOT NULL AND order_status NOT IN
  ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')"""

UNDELIVERED_BY_STATUS_SQL = f"""
SELECT order_status, count(*) AS orders FROM ({CLEAN_ORDERS_SQL}) c
WHERE order_delivered_customer_date IS NULL GROUP BY order_status"""

DELIVERY_DAYS_HISTOGRAM_SQL = f"""
SELECT delivery_days, count(*) AS orders FROM ({CLEAN_ORDERS_SQL}) c GROUP BY delivery_days"""

CLEAN_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM shop_customers WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''"""

REPEAT_CUSTOMERS_SQL = """
SELECT count(*) AS rows, count(DISTINCT customer_unique_id) AS distinct_persons,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_unique_id FROM shop_customers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS persons_with_repeats
FROM shop_customers"""


def _norm(c: str) -> str:
    inner = f"regexp_replace(lower(trim({c}, ' ')), '[ _-]+', '_', 'g')"
    return f"CASE WHEN {c} IS NULL OR {inner} = '' THEN 'unknown' ELSE {inner} END"


NORMALIZE_CATEGORIES_SQL = f"""
SELECT product_category_name AS raw_category, {_norm('product_category_name')} AS normalized_category,
       count(*) AS products
FROM shop_products GROUP BY product_category_name"""

_INT_COLS = ["product_name_lenght", "product_description_lenght", "product_photos_qty"]
_SIZE_COLS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]

PRODUCT_MEDIANS_SQL = "SELECT " + ", ".join(
    [f"CAST(round(quantile_cont({c}, 0.5)) AS INTEGER) AS {c}" for c in _INT_COLS]
    + [f"quantile_cont({c}, 0.5) AS {c}" for c in _SIZE_COLS]) + " FROM shop_products"

CLEAN_PRODUCTS_SQL = f"""
SELECT p.product_id, {_norm('p.product_category_name')} AS product_category_name,
  {", ".join(f"coalesce(p.{c}, m.{c}) AS {c}" for c in _INT_COLS + _SIZE_COLS)},
  ({" OR ".join(f"p.{c} IS NULL" for c in _INT_COLS + _SIZE_COLS)}) AS is_imputed
FROM shop_products p, ({PRODUCT_MEDIANS_SQL}) m"""

PRODUCT_IMPUTATION_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST((SELECT {c} FROM ({PRODUCT_MEDIANS_SQL})) AS DOUBLE) AS fill_value, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS imputed_rows FROM shop_products" for c in _INT_COLS + _SIZE_COLS]
    + ["SELECT 'any', CAST(NULL AS DOUBLE), count(*) FILTER (WHERE "
       + " OR ".join(f"{c} IS NULL" for c in _INT_COLS + _SIZE_COLS) + ") FROM shop_products"])

TRANSLATE_CATEGORIES_SQL = f"""
SELECT c.product_category_name, count(*) AS products,
       coalesce(any_value(t.product_category_name_english), c.product_category_name) AS product_category_name_english,
       any_value(t.product_category_name_english) IS NOT NULL AS translated
FROM ({CLEAN_PRODUCTS_SQL}) c LEFT JOIN category_translation t USING (product_category_name)
GROUP BY c.product_category_name"""

ORDER_REVENUE_SQL = """
SELECT order_id,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS order_revenue,
       CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS total_freight,
       count(order_item_id) AS items_count,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS average_item_price
FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY order_id"""

GROSS_ORDER_REVENUE_SQL = """
SELECT order_id, item_revenue, freight, CAST(item_revenue + freight AS DECIMAL(28,2)) AS gross_revenue FROM (
  SELECT order_id,
         CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS item_revenue,
         CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS freight
  FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY order_id) g"""

SELLER_REVENUE_SQL = """
SELECT seller_id, count(*) AS lines,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS item_revenue,
       CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS freight,
       count(DISTINCT order_id) AS orders
FROM shop_order_items GROUP BY seller_id"""

AMOUNT_VIOLATIONS_SQL = """
SELECT count(*) FILTER (WHERE price <= 0) AS price_not_positive,
       count(*) FILTER (WHERE freight_value < 0) AS freight_negative
FROM shop_order_items"""

NULL_KEYS_SQL = """
SELECT 'shop_customers.customer_id' AS key_column, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows
  FROM shop_customers
UNION ALL SELECT 'shop_orders.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_order_items.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_order_items
UNION ALL SELECT 'shop_products.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM shop_products"""


def _orphans(child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"(SELECT count(*) FROM {child} c WHERE NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} IS NOT DISTINCT FROM c.{ccol}))")


_LINKS = [("shop_orders", "customer_id", "shop_customers", "customer_id"),
          ("shop_order_items", "order_id", "shop_orders", "order_id"),
          ("shop_order_items", "product_id", "shop_products", "product_id")]

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc} -> {p}.{pc}' AS link, (SELECT count(*) FROM {c}) AS child_rows, "
    f"{_orphans(c, cc, p, pc)} AS orphan_rows" for c, cc, p, pc in _LINKS)

_KEYS = [("shop_customers", "customer_id"), ("shop_orders", "order_id"),
         ("shop_order_items", "order_id, order_item_id"), ("shop_products", "product_id")]

DUPLICATE_KEY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_columns, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS surplus_rows"
    for t, k in _KEYS)

DUPLICATE_KEY_GROUPS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_columns, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys"
    for t, k in _KEYS)

PRIMARY_KEY_GATE_SQL = """
SELECT order_id, count(*) AS row_count, CASE WHEN order_id IS NULL THEN 'null' ELSE 'repeated' END AS violation
FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1"""

JOIN_CARDINALITY_SQL = """
SELECT 'shop_products.product_id' AS side, product_id AS key_value, count(*) AS row_count
FROM shop_products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders.order_id', order_id, count(*) FROM shop_orders GROUP BY order_id HAVING count(*) > 1"""

RAW_VALIDATION_SQL = f"""
SELECT 'orders_missing_customer' AS check_name, {_orphans(*_LINKS[0])} AS value
UNION ALL SELECT 'items_missing_order', {_orphans(*_LINKS[1])}
UNION ALL SELECT 'items_missing_product', {_orphans(*_LINKS[2])}
UNION ALL SELECT 'customers_duplicate_customer_id',
  (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers))
UNION ALL SELECT 'orders_duplicate_order_id',
  (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders))
UNION ALL SELECT 'items_duplicate_order_item', (SELECT count(*) FROM shop_order_items)
  - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM shop_order_items))
UNION ALL SELECT 'items_price_not_positive', (SELECT count(*) FROM shop_order_items WHERE price <= 0)
UNION ALL SELECT 'items_freight_negative', (SELECT count(*) FROM shop_order_items WHERE freight_value < 0)
""" + "".join(
    f"UNION ALL SELECT '{c}_parse_failures', (SELECT count(*) FROM shop_orders WHERE {_ts(c)} IS NULL)\n"
    for c in TIME_COLUMNS)

KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS key_column, count(DISTINCT {c}) = count(*) AS is_unique, "
    f"count(DISTINCT {c}) AS unique_count, count(*) AS total FROM {t}"
    for t, c in [("shop_customers", "customer_id"), ("shop_orders", "order_id"), ("shop_products", "product_id")])

COMPOSITE_KEY_CHECK_SQL = """
SELECT 'shop_order_items' AS table_name, 'order_id, order_item_id' AS key_columns,
       u = n AS is_unique, u AS unique_count, n AS total
FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM shop_order_items)) AS u,
             (SELECT count(*) FROM shop_order_items) AS n)"""

_RAW_TABLES = ["shop_customers", "shop_orders", "shop_order_items", "shop_products", "category_translation"]

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
    f" AS duplicate_rows" for t in _RAW_TABLES)

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}" for t in _RAW_TABLES)

UNMATCHED_PRODUCTS_SQL = """
SELECT missing_product + missing_category AS null_category_lines, missing_product, missing_category FROM (
  SELECT count(*) FILTER (WHERE p.product_id IS NULL) AS missing_product,
         count(*) FILTER (WHERE p.product_id IS NOT NULL AND p.product_category_name IS NULL) AS missing_category
  FROM shop_order_items i LEFT JOIN shop_products p ON i.product_id = p.product_id)"""

REVENUE_WITHOUT_ORDER_SQL = f"""
SELECT count(*) AS revenue_rows,
       count(*) FILTER (WHERE c.order_id IS NULL) AS revenue_not_in_orders
FROM ({ORDER_REVENUE_SQL}) r LEFT JOIN ({CLEAN_ORDERS_SQL}) c ON r.order_id = c.order_id"""

ORPHAN_KEYS_SQL = f"""
SELECT count(*) AS missing_customer_ids FROM (SELECT DISTINCT customer_id FROM ({CLEAN_ORDERS_SQL})) o
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS_SQL}) c WHERE c.customer_id = o.customer_id)"""

DELIVERY_DAYS_BY_STATE_SQL = f"""
SELECT s.customer_state, count(*) AS orders, avg(o.delivery_days) AS mean_days, max(o.delivery_days) AS max_days
FROM ({CLEAN_ORDERS_SQL}) o
JOIN (SELECT DISTINCT customer_id, customer_state FROM ({CLEAN_CUSTOMERS_SQL})) s ON o.customer_id = s.customer_id
WHERE o.delivery_days IS NOT NULL GROUP BY s.customer_state"""

# Order lines with their cleaned product attributes (unmatched lines keep NULLs).
LINES_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
       CAST(i.price AS DECIMAL(18,2)) AS price, CAST(i.freight_value AS DECIMAL(18,2)) AS freight_value,
       p.product_category_name, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       p.product_length_cm * p.product_height_cm * p.product_width_cm AS item_volume_cm3
FROM shop_order_items i LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON i.product_id = p.product_id"""

SIZE_THRESHOLDS_SQL = f"""
SELECT quantile_cont(product_weight_g, 0.99) AS weight_p99, quantile_cont(item_volume_cm3, 0.99) AS volume_p99
FROM ({LINES_SQL}) l"""

FLAGGED_LINES_SQL = f"""
SELECT *, is_invalid OR is_outlier AS is_abnormal FROM (
  SELECT l.*,
    coalesce(l.product_weight_g <= 0, false) OR coalesce(l.product_length_cm <= 0, false)
      OR coalesce(l.product_height_cm <= 0, false) OR coalesce(l.product_width_cm <= 0, false)
      OR coalesce(l.item_volume_cm3 <= 0, false) AS is_invalid,
    coalesce(l.product_weight_g > t.weight_p99, false) OR coalesce(l.item_volume_cm3 > t.volume_p99, false)
      AS is_outlier
  FROM ({LINES_SQL}) l, ({SIZE_THRESHOLDS_SQL}) t) x"""

ITEM_ABNORMAL_FLAGS_SQL = f"""
SELECT order_id, order_item_id, product_id, item_volume_cm3, is_invalid, is_outlier, is_abnormal
FROM ({FLAGGED_LINES_SQL}) f"""

ORDER_PRODUCT_METRICS_SQL = f"""
SELECT order_id, count(DISTINCT product_category_name) AS distinct_categories,
       avg(product_weight_g) AS average_product_weight, coalesce(sum(item_volume_cm3), 0.0) AS total_volume_cm3
FROM ({LINES_SQL}) l WHERE order_id IS NOT NULL GROUP BY order_id"""

ORDER_ABNORMAL_FLAGS_SQL = f"""
SELECT order_id, count(*) FILTER (WHERE is_abnormal) AS abnormal_items_count,
       count(*) FILTER (WHERE is_abnormal) > 0 AS has_abnormal_item
FROM ({FLAGGED_LINES_SQL}) f WHERE order_id IS NOT NULL GROUP BY order_id"""

ABNORMAL_TOTALS_SQL = f"""
SELECT count(*) FILTER (WHERE is_abnormal) AS abnormal_items,
       count(DISTINCT order_id) FILTER (WHERE is_abnormal) AS orders_with_abnormal
FROM ({FLAGGED_LINES_SQL}) f"""

CATEGORY_ABNORMAL_RATES_SQL = f"""
SELECT product_category_name, count(*) AS lines, count(*) FILTER (WHERE is_abnormal) AS abnormal_lines,
       count(*) FILTER (WHERE is_abnormal) / count(*) AS abnormal_share
FROM ({FLAGGED_LINES_SQL}) f WHERE product_category_name IS NOT NULL GROUP BY product_category_name"""

CATEGORY_REVENUE_INSIGHTS_SQL = f"""
WITH c AS (
  SELECT product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS category_revenue,
         count(order_item_id) AS items_sold, CAST(sum(price) AS DOUBLE) / count(price) AS average_price
  FROM ({LINES_SQL}) l WHERE product_category_name IS NOT NULL GROUP BY product_category_name)
SELECT c.*, CASE WHEN t.total > 0 THEN CAST(category_revenue AS DOUBLE) * 100.0 / CAST(t.total AS DOUBLE)
                 ELSE 0.0 END AS revenue_share_pct
FROM c, (SELECT sum(category_revenue) AS total FROM c) t"""

CATEGORY_PRICE_OUTLIERS_SQL = f"""
WITH m AS (SELECT * FROM ({LINES_SQL}) l WHERE product_category_name IS NOT NULL),
q AS (SELECT product_category_name, quantile_cont(CAST(price AS DOUBLE), 0.99) AS price_p99
      FROM m GROUP BY product_category_name)
SELECT m.product_category_name, count(*) AS lines, any_value(q.price_p99) AS price_p99,
       count(*) FILTER (WHERE CAST(m.price AS DOUBLE) > q.price_p99) AS above_p99,
       count(*) FILTER (WHERE m.price <= 0) AS not_positive
FROM m JOIN q USING (product_category_name) GROUP BY m.product_category_name"""

ENRICHED_ORDERS_SQL = f"""
WITH f AS ({FLAGGED_LINES_SQL}),
m AS (
  SELECT order_id,
         CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS order_revenue,
         CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28,2)) AS total_freight,
         count(order_item_id) AS items_count,
         CAST(sum(price) AS DOUBLE) / count(price) AS average_item_price,
         count(DISTINCT product_category_name) AS distinct_categories,
         avg(product_weight_g) AS average_product_weight,
         sum(item_volume_cm3) AS total_volume_cm3,
         count(*) FILTER (WHERE is_abnormal) AS abnormal_items_count
  FROM f WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT c.*,
  coalesce(m.order_revenue, CAST(0 AS DECIMAL(28,2))) AS order_revenue,
  coalesce(m.total_freight, CAST(0 AS DECIMAL(28,2))) AS total_freight,
  coalesce(m.items_count, 0) AS items_count,
  coalesce(m.average_item_price, 0.0) AS average_item_price,
  coalesce(m.distinct_categories, 0) AS distinct_categories,
  coalesce(m.average_product_weight, 0.0) AS average_product_weight,
  coalesce(m.total_volume_cm3, 0.0) AS total_volume_cm3,
  coalesce(m.abnormal_items_count, 0) AS abnormal_items_count,
  coalesce(m.abnormal_items_count, 0) > 0 AS has_abnormal_item
FROM ({CLEAN_ORDERS_SQL}) c LEFT JOIN m ON c.order_id = m.order_id"""

REVENUE_CHECKS_SQL = f"""
SELECT count(*) FILTER (WHERE order_revenue < 0) AS negative_revenue,
       count(*) FILTER (WHERE order_revenue = 0) AS zero_revenue,
       count(*) FILTER (WHERE items_count > 0 AND order_revenue <= 0) AS items_without_revenue,
       count(*) - count(DISTINCT order_id) AS duplicate_orders
FROM ({ENRICHED_ORDERS_SQL}) e"""

REVENUE_RECONCILIATION_SQL = f"""
SELECT count(*) FILTER (WHERE items_count > 0) AS checked_orders,
       count(*) FILTER (WHERE items_count > 0
         AND abs(average_item_price - CAST(order_revenue AS DOUBLE) / items_count) > 1e-6) AS mismatched_orders,
       count(*) FILTER (WHERE order_revenue IS NULL) + count(*) FILTER (WHERE total_freight IS NULL)
         + count(*) FILTER (WHERE items_count IS NULL) + count(*) FILTER (WHERE average_item_price IS NULL)
         AS null_revenue_fields
FROM ({ENRICHED_ORDERS_SQL}) e"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank, * FROM (
  SELECT customer_id, CAST(sum(order_revenue) AS DECIMAL(28,2)) AS total_revenue, count(*) AS orders
  FROM ({ENRICHED_ORDERS_SQL}) e WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY total_revenue DESC, customer_id LIMIT 5"""

CUSTOMER_LIFETIME_SQL = f"""
SELECT p.customer_unique_id, count(DISTINCT e.order_id) AS orders,
       CAST(sum(e.order_revenue) AS DECIMAL(28,2)) AS total_revenue,
       min(e.order_purchase_timestamp) AS first_purchase, max(e.order_purchase_timestamp) AS last_purchase
FROM ({ENRICHED_ORDERS_SQL}) e
JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM ({CLEAN_CUSTOMERS_SQL})) p ON e.customer_id = p.customer_id
GROUP BY p.customer_unique_id"""

# Five scores by the share of persons below; a missing last purchase is below all others.
CUSTOMER_SCORES_SQL = f"""
SELECT customer_unique_id, last_purchase, orders, total_revenue,
""" + ", ".join(f"CAST(1 + 5 * (rank() OVER (ORDER BY {c} NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS {name}_score"
                for c, name in [("last_purchase", "recency"), ("orders", "frequency"), ("total_revenue", "monetary")]) + f"""
FROM ({CUSTOMER_LIFETIME_SQL}) l"""

STATUS_REVENUE_SQL = f"""
SELECT order_status, count(*) AS orders, CAST(sum(order_revenue) AS DECIMAL(28,2)) AS order_revenue,
       CAST(sum(total_freight) AS DECIMAL(28,2)) AS total_freight, CAST(sum(items_count) AS BIGINT) AS items
FROM ({ENRICHED_ORDERS_SQL}) e GROUP BY order_status"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, count(*) AS orders,
       CAST(sum(order_revenue) AS DECIMAL(28,2)) AS order_revenue,
       CAST(sum(total_freight) AS DECIMAL(28,2)) AS total_freight, CAST(sum(items_count) AS BIGINT) AS items
FROM ({ENRICHED_ORDERS_SQL}) e GROUP BY 1"""

TYPED_ORDER_ITEMS_SQL = f"""
SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
       {_ts('shipping_limit_date')} AS shipping_limit_date,
       CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
FROM shop_order_items"""

SQL_STATEMENTS: dict[str, str] = {
    "typed_orders": TYPED_ORDERS_SQL,
    "typed_order_items": TYPED_ORDER_ITEMS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "repair_delivery_dates": REPAIRED_ORDERS_SQL,
    "cleaning_summary": CLEANING_SUMMARY_SQL,
    "carrier_after_delivery": CARRIER_AFTER_DELIVERY_SQL,
    "delivery_anomalies": DELIVERY_ANOMALIES_SQL,
    "timestamp_failures": TIMESTAMP_FAILURES_SQL,
    "timestamp_review_flags": TIMESTAMP_REVIEW_FLAGS_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "unknown_statuses": UNKNOWN_STATUSES_SQL,
    "undelivered_by_status": UNDELIVERED_BY_STATUS_SQL,
    "delivery_days_histogram": DELIVERY_DAYS_HISTOGRAM_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "normalize_categories": NORMALIZE_CATEGORIES_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "product_imputation_report": PRODUCT_IMPUTATION_REPORT_SQL,
    "translate_categories": TRANSLATE_CATEGORIES_SQL,
    "order_revenue": ORDER_REVENUE_SQL,
    "gross_order_revenue": GROSS_ORDER_REVENUE_SQL,
    "seller_revenue": SELLER_REVENUE_SQL,
    "amount_violations": AMOUNT_VIOLATIONS_SQL,
    "null_keys": NULL_KEYS_SQL,
    "orphan_rows": ORPHAN_ROWS_SQL,
    "duplicate_key_rows": DUPLICATE_KEY_ROWS_SQL,
    "duplicate_key_groups": DUPLICATE_KEY_GROUPS_SQL,
    "primary_key_gate": PRIMARY_KEY_GATE_SQL,
    "join_cardinality": JOIN_CARDINALITY_SQL,
    "raw_validation": RAW_VALIDATION_SQL,
    "key_check": KEY_CHECK_SQL,
    "composite_key_check": COMPOSITE_KEY_CHECK_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "unmatched_products": UNMATCHED_PRODUCTS_SQL,
    "revenue_without_order": REVENUE_WITHOUT_ORDER_SQL,
    "orphan_keys": ORPHAN_KEYS_SQL,
    "delivery_days_by_state": DELIVERY_DAYS_BY_STATE_SQL,
    "size_thresholds": SIZE_THRESHOLDS_SQL,
    "item_abnormal_flags": ITEM_ABNORMAL_FLAGS_SQL,
    "order_product_metrics": ORDER_PRODUCT_METRICS_SQL,
    "order_abnormal_flags": ORDER_ABNORMAL_FLAGS_SQL,
    "abnormal_totals": ABNORMAL_TOTALS_SQL,
    "category_abnormal_rates": CATEGORY_ABNORMAL_RATES_SQL,
    "category_revenue_insights": CATEGORY_REVENUE_INSIGHTS_SQL,
    "category_price_outliers": CATEGORY_PRICE_OUTLIERS_SQL,
    "enriched_orders": ENRICHED_ORDERS_SQL,
    "revenue_checks": REVENUE_CHECKS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_lifetime": CUSTOMER_LIFETIME_SQL,
    "customer_scores": CUSTOMER_SCORES_SQL,
    "status_revenue": STATUS_REVENUE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
}


# Declared columns of the raw tables, in stored order, with whether they are doubles.
RAW_COLUMNS = {
    "shop_customers": [("customer_id", False), ("customer_unique_id", False), ("customer_zip_code_prefix", False),
                       ("customer_city", False), ("customer_state", False)],
    "shop_orders": [("order_id", False), ("customer_id", False), ("order_status", False)]
    + [(c, False) for c in TIME_COLUMNS] + [("ingest_line", False)],
    "shop_order_items": [("order_id", False), ("order_item_id", False), ("product_id", False), ("seller_id", False),
                         ("shipping_limit_date", False), ("price", True), ("freight_value", True)],
    "shop_products": [("product_id", False), ("product_category_name", False)] + [(c, False) for c in _INT_COLS]
    + [(c, True) for c in _SIZE_COLS],
    "category_translation": [("product_category_name", False), ("product_category_name_english", False)],
}


def _null_test(col: str, is_double: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if is_double else f"{col} IS NULL"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({i + 1} AS INTEGER) AS ordinal, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_null_test(c, d)}) AS null_count FROM {t}"
    for t, cols in RAW_COLUMNS.items() for i, (c, d) in enumerate(cols))

TOP_NULL_COLUMNS_SQL = f"""
SELECT table_name, CAST(rank AS INTEGER) AS rank, column_name, null_count FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, ordinal) AS rank
  FROM ({NULL_COUNTS_SQL}) n) r WHERE rank <= 10"""

LEADING_KEY_PROBE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{cols[0][0]}' AS first_column, "
    f"(SELECT count(*) FROM (SELECT {cols[0][0]} FROM {t} GROUP BY {cols[0][0]} HAVING count(*) > 1)) = 0 AS is_unique"
    for t, cols in RAW_COLUMNS.items() if "id" in cols[0][0])

_ORDER_RAW = "order_id, customer_id, order_status, " + ", ".join(TIME_COLUMNS) + ", ingest_line"

TABLE_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY ingest_line) AS preview_row, {_ORDER_RAW}
FROM shop_orders ORDER BY ingest_line LIMIT 5"""

SAMPLE_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY ingest_line) AS sample_row, {_ORDER_RAW}
FROM shop_orders ORDER BY ingest_line LIMIT 1000"""

RAW_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'loaded' AS status, count(*) AS row_count FROM {t}" for t in RAW_COLUMNS)

_PROFILE_KEYS = {"shop_customers": ["customer_id"], "shop_orders": ["order_id"],
                 "shop_order_items": ["order_id", "order_item_id"], "shop_products": ["product_id"],
                 "category_translation": ["product_category_name"]}
_TYPES = {"shop_orders": {"ingest_line": "bigint"}, "shop_order_items": {"order_item_id": "bigint"},
          "shop_products": {c: "int" for c in _INT_COLS}}


def _profile(t: str) -> str:
    keys = _PROFILE_KEYS[t]
    cols = RAW_COLUMNS[t]
    if len(keys) == 1:
        k = keys[0]
        kd = f"(SELECT count(DISTINCT {k}) FROM {t})"
        ku = f"({kd} = (SELECT count(*) FROM {t}) AND (SELECT count(*) FROM {t} WHERE {k} IS NULL) = 0)"
    else:
        kd = f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t}))"
        ku = f"({kd} = (SELECT count(*) FROM {t}))"
    parts = []
    for i, (c, d) in enumerate(cols):
        dtype = "double" if d else _TYPES.get(t, {}).get(c, "string")
        parts.append(
            f"SELECT '{t}' AS table_name, CAST({i + 1} AS INTEGER) AS ordinal, '{c}' AS column_name, "
            f"'{dtype}' AS data_type, (SELECT count(*) FROM {t}) AS row_count, "
            f"CAST({len(cols)} AS INTEGER) AS column_count, "
            f"(SELECT count(*) FROM {t} WHERE {_null_test(c, d)}) AS null_count, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
            f"'{', '.join(keys)}' AS key_columns, {kd} AS key_distinct, {ku} AS key_unique")
    return " UNION ALL ".join(parts)


DATASET_PROFILE_SQL = " UNION ALL ".join(_profile(t) for t in RAW_COLUMNS)

REVENUE_SUMMARY_SQL = f"""
SELECT count(*) AS order_rows, CAST(sum(order_revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(min(order_revenue) AS DECIMAL(28,2)) AS min_order_revenue,
       CAST(max(order_revenue) AS DECIMAL(28,2)) AS max_order_revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS avg_order_revenue
FROM ({ENRICHED_ORDERS_SQL}) e"""

STAGING_ROW_COUNTS_SQL = f"""
SELECT 'stg_customers' AS table_name, (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS row_count
UNION ALL SELECT 'stg_products', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
UNION ALL SELECT 'stg_order_revenue', (SELECT count(*) FROM ({ENRICHED_ORDERS_SQL}))"""

CONTRACT_PUBLISH_SQL = f"""
SELECT 'customers_cleaned' AS table_name, (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS row_count
UNION ALL SELECT 'products_cleaned', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'orders_cleaned', (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
UNION ALL SELECT 'orders_enriched', (SELECT count(*) FROM ({ENRICHED_ORDERS_SQL}))"""

STAGING_CHECK_REPORT_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), o AS ({CLEAN_ORDERS_SQL}), e AS ({ENRICHED_ORDERS_SQL})
SELECT 'current_database' AS check_name, 'shop_staging' AS value
UNION ALL SELECT 'stg_customers_rows', CAST((SELECT count(*) FROM c) AS VARCHAR)
UNION ALL SELECT 'stg_products_rows', CAST((SELECT count(*) FROM shop_products) AS VARCHAR)
UNION ALL SELECT 'stg_orders_rows', CAST((SELECT count(*) FROM o) AS VARCHAR)
UNION ALL SELECT 'stg_order_revenue_rows', CAST((SELECT count(*) FROM e) AS VARCHAR)
UNION ALL SELECT 'missing_order_id', CAST((SELECT count(*) FROM e WHERE order_id IS NULL) AS VARCHAR)
UNION ALL SELECT 'duplicate_order_ids_count',
  CAST((SELECT count(*) FROM (SELECT order_id FROM e GROUP BY order_id HAVING count(*) > 1)) AS VARCHAR)
UNION ALL SELECT 'revenue_not_in_orders',
  CAST((SELECT count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = e.order_id)) AS VARCHAR)
UNION ALL SELECT 'orders_with_missing_customer',
  CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id FROM o) d
        WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = d.customer_id)) AS VARCHAR)"""

SQL_STATEMENTS.update({
    "null_counts": NULL_COUNTS_SQL,
    "top_null_columns": TOP_NULL_COLUMNS_SQL,
    "leading_key_probe": LEADING_KEY_PROBE_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "sample_export": SAMPLE_EXPORT_SQL,
    "raw_ingest": RAW_INGEST_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "revenue_summary": REVENUE_SUMMARY_SQL,
    "staging_load": STAGING_ROW_COUNTS_SQL,
    "staging_row_counts": STAGING_ROW_COUNTS_SQL,
    "contract_publish": CONTRACT_PUBLISH_SQL,
    "staging_check_report": STAGING_CHECK_REPORT_SQL,
    "full_refresh": STAGING_CHECK_REPORT_SQL,
    "csv_export": ENRICHED_ORDERS_SQL,
})

LATE_DELIVERY_RATE_SQL = f"""
SELECT purchase_month, count(*) AS delivered_orders, count(*) FILTER (WHERE late > 0) AS late_orders,
       count(*) FILTER (WHERE late > 0) / count(*) AS late_share,
       avg(late) FILTER (WHERE late > 0) AS mean_days_late
FROM (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
             date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))
               AS late
      FROM ({CLEAN_ORDERS_SQL}) c
      WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) d
GROUP BY purchase_month"""

SELLER_ABNORMAL_RATES_SQL = f"""
SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE is_abnormal) AS abnormal_lines,
       count(*) FILTER (WHERE is_invalid) AS invalid_lines,
       count(*) FILTER (WHERE is_abnormal) / count(*) AS abnormal_share
FROM ({FLAGGED_LINES_SQL}) f GROUP BY seller_id"""

SQL_STATEMENTS.update({
    "late_delivery_rate": LATE_DELIVERY_RATE_SQL,
    "seller_abnormal_rates": SELLER_ABNORMAL_RATES_SQL,
})

PURCHASE_COHORTS_SQL = f"""
SELECT CAST(date_trunc('month', first_purchase) AS DATE) AS cohort_month, count(*) AS persons,
       count(*) FILTER (WHERE orders > 1) AS returning_persons,
       count(*) FILTER (WHERE orders > 1) / count(*) AS returning_share,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(28,2)) AS total_revenue
FROM ({CUSTOMER_LIFETIME_SQL}) l GROUP BY 1"""

UNTRANSLATED_CATEGORY_REVENUE_SQL = f"""
SELECT product_category_name, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS category_revenue,
       count(order_item_id) AS items_sold
FROM ({LINES_SQL}) l
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY product_category_name"""

SQL_STATEMENTS.update({
    "purchase_cohorts": PURCHASE_COHORTS_SQL,
    "untranslated_category_revenue": UNTRANSLATED_CATEGORY_REVENUE_SQL,
})

SELLER_DEADLINES_SQL = f"""
WITH d AS (SELECT order_id, seller_id, min({_ts('shipping_limit_date')}) AS deadline FROM shop_order_items GROUP BY 1, 2),
o AS (SELECT d.seller_id, c.order_delivered_carrier_date > d.deadline AS missed,
             coalesce(CAST(c.order_delivered_customer_date AS DATE) > CAST(c.order_estimated_delivery_date AS DATE), false) AS late
      FROM d JOIN ({CLEAN_ORDERS_SQL}) c USING (order_id)
      WHERE d.seller_id IS NOT NULL AND d.deadline IS NOT NULL AND c.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE missed) AS missed_orders,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE missed AND late) AS missed_and_late
FROM o GROUP BY seller_id"""

# Compares every day with every order, which only suits small tables.
OPEN_ORDERS_BY_DAY_SQL = f"""
WITH o AS (SELECT CAST(order_purchase_timestamp AS DATE) AS placed, CAST(order_delivered_customer_date AS DATE) AS delivered,
                  CAST(order_estimated_delivery_date AS DATE) AS promised
           FROM ({CLEAN_ORDERS_SQL}) c
           WHERE order_purchase_timestamp IS NOT NULL AND (order_delivered_customer_date IS NOT NULL
                 OR order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped'))),
days AS (SELECT CAST(unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(*) FILTER (WHERE placed = day) AS placed, count(*) FILTER (WHERE delivered = day) AS delivered,
       count(*) FILTER (WHERE placed <= day AND coalesce(delivered > day, true)) AS open_orders,
       count(*) FILTER (WHERE placed <= day AND coalesce(delivered > day, true) AND promised < day) AS past_promise
FROM days, o GROUP BY day"""

PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH r AS (SELECT p.product_id, p.product_category_name, coalesce(s.revenue, 0) AS revenue, greatest(coalesce(s.revenue, 0), 0) AS earned
           FROM ({CLEAN_PRODUCTS_SQL}) p
           LEFT JOIN (SELECT product_id, sum(CAST(price AS DECIMAL(18,2))) AS revenue FROM shop_order_items GROUP BY 1) s USING (product_id)),
t AS (SELECT *, row_number() OVER w AS revenue_rank, sum(earned) OVER w AS upto, sum(earned) OVER () AS total
      FROM r WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, product_category_name, revenue, revenue_rank, CASE WHEN total > 0 THEN upto / total ELSE 0 END AS cumulative_share,
       CASE WHEN earned <= 0 THEN 'C' WHEN (upto - earned) * 100 < total * 80 THEN 'A'
            WHEN (upto - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM t"""

LINKED_SAMPLE_SQL = """
WITH ids AS (SELECT order_id FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL) o
             ORDER BY sha256(order_id) LIMIT 1000),
o AS (SELECT * FROM shop_orders WHERE order_id IN (FROM ids)),
l AS (SELECT * FROM shop_order_items WHERE order_id IN (FROM ids))
SELECT 'shop_orders' AS table_name, order_id AS record_id, count(*) AS row_count FROM o GROUP BY 2
UNION ALL SELECT 'shop_order_items', order_id, count(*) FROM l GROUP BY 2
UNION ALL SELECT 'shop_customers', customer_id, count(*) FROM shop_customers WHERE customer_id IN (SELECT customer_id FROM o) GROUP BY 2
UNION ALL SELECT 'shop_products', product_id, count(*) FROM shop_products WHERE product_id IN (SELECT product_id FROM l) GROUP BY 2"""

SQL_STATEMENTS.update({
    "seller_deadlines": SELLER_DEADLINES_SQL,
    "open_orders_by_day": OPEN_ORDERS_BY_DAY_SQL,
    "product_revenue_classes": PRODUCT_REVENUE_CLASSES_SQL,
    "linked_sample": LINKED_SAMPLE_SQL,
})
