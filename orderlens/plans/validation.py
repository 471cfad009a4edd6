"""Raw-data validation: orphans, duplicate keys, amount rules, time parsing, key gates.

The checks report; none changes data.  Guards that must stop a run (primary key,
join cardinality) raise from :mod:`orderlens.operators.keys`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_export_timestamp
from orderlens.operators import keys as K
from orderlens.operators.census import TableKeys, key_census, key_facts
from orderlens.operators.profile import union_all
from orderlens.schemas import ORDER_TIME_COLUMNS, TABLE_KEYS
from orderlens.sources.raw import RawTables

# The three raw foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
]

KEYED_TABLES = ["shop_customers", "shop_orders", "shop_order_items", "shop_products"]


def link_name(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"{child}.{ccol} -> {parent}.{pcol}"


def key_label(table: str) -> str:
    return ", ".join(TABLE_KEYS[table])


def key_name(table: str) -> str:
    return f"{table} ({key_label(table)})"


def _key_facts(raw: RawTables, tables: list[str], rules: dict[str, dict[str, Column]] | None = None) -> DataFrame:
    """What one pass over ``tables`` tells about their own keys, the foreign keys between them
    and the rows that break ``rules`` (by table and name)."""
    rules = rules or {}
    parts = [TableKeys(raw[table], owns={key_name(table): TABLE_KEYS[table]},
                       refers={key_name(parent): [column] for child, column, parent, _ in FOREIGN_KEYS if child == table and parent in tables},
                       rules=rules.get(table, {})) for table in tables]
    return key_facts(key_census(parts), [*map(key_name, tables), *[name for named in rules.values() for name in named]])


def _named(names: dict[str, str]) -> Column:
    """The entry of ``names`` for each key name."""
    return F.create_map(*[F.lit(text) for pair in names.items() for text in pair])[F.col("name")]


def orphan_rows(raw: RawTables) -> DataFrame:
    """Per foreign key: child rows and child rows whose value equals no parent value (NULL matches NULL)."""
    links = {key_name(parent): link_name(child, column, parent, own) for child, column, parent, own in FOREIGN_KEYS}
    return (_key_facts(raw, KEYED_TABLES).select(_named(links).alias("link"), F.col("referring_rows").alias("child_rows"), "orphan_rows")
            .where("link is not null"))


def _per_table(facts: DataFrame, measure: str) -> DataFrame:
    return facts.select(_named({key_name(t): t for t in KEYED_TABLES}).alias("table_name"),
                        _named({key_name(t): key_label(t) for t in KEYED_TABLES}).alias("key_columns"), measure)


def duplicate_key_rows(raw: RawTables) -> DataFrame:
    """Per raw table: surplus rows per key (three copies count two), NULL an ordinary value."""
    return _per_table(_key_facts(raw, KEYED_TABLES), "surplus_rows")


def duplicate_key_groups(raw: RawTables) -> DataFrame:
    """Per raw table: key values on more than one row (three copies count one)."""
    return _per_table(_key_facts(raw, KEYED_TABLES), "repeated_keys")


def amount_violations(items: DataFrame) -> DataFrame:
    """Lines priced at or below zero and lines with negative freight; NULL counts in neither."""
    return items.agg(F.count_if(F.col("price") <= 0).alias("price_not_positive"),
                     F.count_if(F.col("freight_value") < 0).alias("freight_negative"))


NULL_KEY_COLUMNS = [("shop_customers", "customer_id"), ("shop_orders", "order_id"),
                    ("shop_order_items", "order_id"), ("shop_products", "product_id")]


def null_keys(raw: RawTables) -> DataFrame:
    """Per key column: rows where it is NULL (empty text is a value)."""
    return union_all([raw[t].agg(F.count_if(F.col(c).isNull()).alias("null_rows"))
                   .select(F.lit(f"{t}.{c}").alias("key_column"), "null_rows")
                   for t, c in NULL_KEY_COLUMNS])


def primary_key_gate(orders: DataFrame) -> DataFrame:
    """Order ids that break a primary key: NULL (one row) or repeated, with their row counts."""
    return K.key_violations(orders.select("order_id"), "order_id").select("order_id", "row_count", "violation")


def join_cardinality(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Key values that repeat on the side that must be unique for each enrichment join."""
    sides = [("shop_products.product_id", products, "product_id"), ("shop_orders.order_id", orders, "order_id")]
    return union_all([K.key_groups(df.select(col), [col]).filter(F.col("row_count") > 1)
                   .select(F.lit(side).alias("side"), F.col(col).alias("key_value"), "row_count")
                   for side, df, col in sides])


def _amount_rules() -> dict[str, Column]:
    return {"items_price_not_positive": F.col("price") <= 0, "items_freight_negative": F.col("freight_value") < 0}


def _time_rules() -> dict[str, Column]:
    return {f"{c}_parse_failures": parse_export_timestamp(c).isNull() for c in ORDER_TIME_COLUMNS}


def raw_validation(raw: RawTables) -> DataFrame:
    """Thirteen raw checks as (check_name, value), from one pass over each table."""
    rules = {"shop_order_items": _amount_rules(), "shop_orders": _time_rules()}
    surplus = {"shop_customers": "customers_duplicate_customer_id", "shop_orders": "orders_duplicate_order_id",
               "shop_order_items": "items_duplicate_order_item"}
    orphans = {"shop_customers": "orders_missing_customer", "shop_orders": "items_missing_order", "shop_products": "items_missing_product"}
    facts = _key_facts(raw, KEYED_TABLES, rules)
    checks = {"surplus_rows": _named({key_name(t): check for t, check in surplus.items()}),
              "orphan_rows": _named({key_name(t): check for t, check in orphans.items()}),
              "owned_rows": _named({name: name for named in rules.values() for name in named})}
    found = F.array(*[F.struct(check.alias("check_name"), F.col(measure).alias("value")) for measure, check in checks.items()])
    return facts.select(F.inline(found)).where("check_name is not null")


def quality_findings(raw: RawTables) -> DataFrame:
    """The records behind every failed check of :func:`raw_validation`, to look into one by one.

    ``record_id`` is the customer id for repeated customers and the order id elsewhere;
    ``order_item_id`` is set for order lines only.  ``row_count`` is how many rows of the record
    fail (for repeated keys, the surplus), so each check's counts add up to its value there.
    """
    order, line = F.col("order_id"), F.col("order_item_id").cast("bigint")
    no_line = F.lit(None).cast("bigint")
    one = F.lit(1).cast("bigint")

    def found(failing: DataFrame, check: Column | str, record: Column, item: Column, rows: Column = one) -> DataFrame:
        name = F.lit(check) if isinstance(check, str) else check
        return failing.select(name.alias("check_name"), record.alias("record_id"), item.alias("order_item_id"),
                              rows.alias("row_count"))

    def orphans(child: str, column: str, parent: str, parent_column: str) -> DataFrame:
        known = raw[parent].select(F.col(parent_column).alias("__known")).distinct()
        return raw[child].join(known, F.col(column).eqNullSafe(F.col("__known")), "left_anti")

    def failures(rules: dict[str, Column]) -> Column:
        """One row for each rule that a row breaks."""
        return F.explode(F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])))

    def surplus(table: str) -> DataFrame:
        return K.key_groups(raw[table], TABLE_KEYS[table]).filter(F.col("row_count") > 1)

    extra = F.col("row_count") - 1
    customer_link, order_link, product_link = FOREIGN_KEYS
    findings = union_all([
        found(orphans(*customer_link), "orders_missing_customer", order, no_line),
        found(orphans(*order_link), "items_missing_order", order, line),
        found(orphans(*product_link), "items_missing_product", order, line),
        found(surplus("shop_customers"), "customers_duplicate_customer_id", F.col("customer_id"), no_line, extra),
        found(surplus("shop_orders"), "orders_duplicate_order_id", order, no_line, extra),
        found(surplus("shop_order_items"), "items_duplicate_order_item", order, line, extra),
        found(raw.items.select("order_id", "order_item_id", failures(_amount_rules()).alias("check")), F.col("check"), order, line),
        found(raw.orders.select("order_id", failures(_time_rules()).alias("check")), F.col("check"), order, no_line),
    ])
    return findings.groupBy("check_name", "record_id", "order_item_id").agg(F.sum("row_count").alias("row_count"))


def revenue_checks(enriched: DataFrame) -> DataFrame:
    """Negative and zero revenue orders, orders with items but no positive revenue, repeated orders."""
    return enriched.agg(
        F.count_if(F.col("order_revenue") < 0).alias("negative_revenue"),
        F.count_if(F.col("order_revenue") == 0).alias("zero_revenue"),
        F.count_if((F.col("items_count") > 0) & (F.col("order_revenue") <= 0)).alias("items_without_revenue"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("order_id"))).alias("duplicate_orders"))


def revenue_reconciliation(enriched: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Orders with items, those whose mean price differs from revenue / items, and NULL revenue fields."""
    has_items = F.col("items_count") > 0
    ratio = F.try_divide(F.col("order_revenue").cast("double"), F.col("items_count").cast("double"))
    fields = ["order_revenue", "total_freight", "items_count", "average_item_price"]
    nulls = sum((F.count_if(F.col(c).isNull()) for c in fields[1:]), F.count_if(F.col(fields[0]).isNull()))
    return enriched.agg(
        F.count_if(has_items).alias("checked_orders"),
        F.count_if(has_items & (F.abs(F.col("average_item_price") - ratio) > tolerance)).alias("mismatched_orders"),
        nulls.alias("null_revenue_fields"))
