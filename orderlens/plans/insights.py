"""Reports for sales and operations: cross-selling, overdue and open orders, seller deadlines,
re-exports, sales totals, revenue classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import floor_days_between, is_true, money, money_sum, parse_export_timestamp
from orderlens.operators.ranking import running_totals
from orderlens.schemas import MONEY_SUM, ORDER_TIME_COLUMNS

CLOSED_STATUSES = ["canceled", "unavailable", "returned"]
UNDER_WAY_STATUSES = ["created", "approved", "invoiced", "processing", "shipped"]


def bought_together(items: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Per ordered pair of categories that some order has both of: how often, and how much
    more often than by chance (``lift`` above 1).

    An order's categories are few, so its pairs are formed within the order's own row.
    """
    categories = products_clean.select("product_id", "product_category_name")
    orders = (items.where(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct().join(categories, "product_id")
              .groupBy("order_id").agg(F.collect_set("product_category_name").alias("categories")))
    each = orders.select("categories", F.explode("categories").alias("category"))
    alone = each.groupBy("category").agg(F.count("*").alias("category_orders"))
    both = (each.select("category", F.explode("categories").alias("other_category")).where("category <> other_category")
            .groupBy("category", "other_category").agg(F.count("*").alias("shared_orders")))
    total = orders.where(F.size("categories") > 0).count()
    other = alone.select(F.col("category").alias("other_category"), F.col("category_orders").alias("other_orders"))
    confidence = F.col("shared_orders") / F.col("category_orders")
    return (both.join(alone, "category").join(other, "other_category")
            .select("category", "other_category", "category_orders", "shared_orders", confidence.alias("confidence"),
                    (confidence / (F.col("other_orders") / F.lit(total))).alias("lift")))


def order_changes(orders: DataFrame) -> DataFrame:
    """What changed each time an order was exported again: one row per later row and changed column."""
    by_arrival = Window.partitionBy("order_id").orderBy("ingest_line")
    columns = ["customer_id", "order_status", *ORDER_TIME_COLUMNS]
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lag(c).over(by_arrival).alias("old_value"),
                                 F.col(c).alias("new_value")) for c in columns])
    return (orders.where(F.col("order_id").isNotNull())
            .select("order_id", "ingest_line", F.row_number().over(by_arrival).alias("nth"), changes.alias("changes"))
            .where("nth > 1").select("order_id", "ingest_line", F.inline("changes"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def overdue_orders(enriched: DataFrame, as_of: str | None = None) -> DataFrame:
    """Orders past their promised date without a recorded delivery, with the revenue at stake.

    ``as_of`` is a time as text; by default the latest purchase.
    """
    as_of = as_of or str(enriched.agg(F.max("order_purchase_timestamp")).first()[0])
    status = F.coalesce("order_status", F.lit(""))
    late = (enriched.withColumn("as_of", F.lit(as_of).try_cast("timestamp_ntz"))
            .where(F.col("order_delivered_customer_date").isNull() & (F.col("order_estimated_delivery_date") < F.col("as_of"))
                   & ~status.isin(CLOSED_STATUSES)))
    return late.select(
        "order_id", "customer_id", "order_status", "order_estimated_delivery_date",
        floor_days_between("order_estimated_delivery_date", "as_of").alias("days_overdue"),
        F.when(status == "delivered", "unrecorded").otherwise("late").alias("finding"),
        F.col("order_delivered_carrier_date").isNotNull().alias("handed_over"), "order_revenue")


def sales_breakdown(items: DataFrame, orders_clean: DataFrame, products_clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Lines, orders and revenue by purchase month, customer state and category, with all subtotals.

    Lines are first combined per order and product, so hot products and customers join as few rows.
    An order has one month and one state, so it counts once in each total over all categories, on its
    first category, and once for each of its categories elsewhere.  All subtotals thus come from the
    few rows of the finest level, and no order id has to be kept for each of them.
    """
    states = (customers_clean.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state")))
    orders = orders_clean.select("order_id", "customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month"))
    lines = (items.groupBy("order_id", "product_id").agg(F.count("*").alias("lines"), F.sum(money("price")).alias("price"))
             .join(products_clean.select("product_id", "product_category_name"), "product_id", "left")
             .groupBy("order_id", "product_category_name").agg(F.sum("lines").alias("lines"), F.sum("price").alias("price")))
    dimensions = {"all_months": "purchase_month", "all_states": "customer_state", "all_categories": "product_category_name"}
    is_first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category_name")) == 1
    finest = (lines.join(orders, "order_id").withColumn("is_first", is_first).join(states, "customer_id", "left")
              .groupBy(*dimensions.values())
              .agg(F.sum("lines").alias("lines"), F.count("*").alias("with_category"), F.count_if("is_first").alias("orders"),
                   F.sum("price").alias("price")))
    orders_of = F.when(F.grouping("product_category_name") == 1, F.sum("orders")).otherwise(F.sum("with_category"))
    return (finest.cube(*dimensions.values())
            .agg(*[(F.grouping(c) == 1).alias(name) for name, c in dimensions.items()],
                 F.sum("lines").alias("lines"), orders_of.alias("orders"), money_sum("price").cast(MONEY_SUM).alias("revenue"))
            .select(*dimensions, *dimensions.values(), "lines", "orders", "revenue"))


def reached_late() -> Column:
    """Whether the customer received an order on a later calendar day than promised; false if a time is missing."""
    return is_true(F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))


def seller_deadlines(items: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Per seller: orders handed to the carrier after the seller's deadline, and how many of those reached
    the customer late.

    A seller's deadline for an order is the earliest on its lines.  Lines are combined per order and
    seller before the join, and orders per seller after it, so that a seller of a third of all lines is
    one row of each task.
    """
    deadlines = (items.select("order_id", "seller_id", parse_export_timestamp("shipping_limit_date").alias("deadline"))
                 .dropna().groupBy("order_id", "seller_id").agg(F.min("deadline").alias("deadline")))
    handed = orders_clean.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date", reached_late().alias("late"))
    missed = F.col("order_delivered_carrier_date") > F.col("deadline")
    return (deadlines.join(handed, "order_id").groupBy("seller_id")
            .agg(F.count("*").alias("orders"), F.count_if(missed).alias("missed_orders"),
                 F.count_if("late").alias("late_orders"), F.count_if(missed & F.col("late")).alias("missed_and_late"))
            .select("seller_id", "orders", "missed_orders", (F.col("missed_orders") / F.col("orders")).alias("missed_share"),
                    "late_orders", "missed_and_late"))


def open_orders_by_day(orders_clean: DataFrame) -> DataFrame:
    """Per calendar day, from the first purchase to the last: orders placed, delivered, still open at its
    end, and open past their promised day.

    Orders without a delivery time count only while their status says that they are under way.  Each
    order adds one to a running total on the day it enters a state and takes one off on the day it
    leaves it; these changes are summed per day first, so the running totals see only days.
    """
    placed, delivered, promised = (F.to_date(c) for c in ["order_purchase_timestamp", "order_delivered_customer_date",
                                                          "order_estimated_delivery_date"])
    orders = (orders_clean.where(F.col("order_purchase_timestamp").isNotNull() & (
        F.col("order_delivered_customer_date").isNotNull() | F.col("order_status").isin(UNDER_WAY_STATUSES)))
        .select(placed.alias("placed"), delivered.alias("delivered"), promised.alias("promised")))
    # An open order is overdue from the day after the promised one, but not before it was placed.
    overdue = F.greatest(F.date_add("promised", 1), F.when(F.col("promised").isNotNull(), F.col("placed")))
    is_overdue = is_true(overdue < F.coalesce("delivered", F.date_add(overdue, 1)))
    kinds = {"placed": F.col("placed"), "delivered": F.col("delivered"), "overdue": F.when(is_overdue, overdue),
             "settled": F.when(is_overdue, F.col("delivered"))}
    events = F.array(*[F.struct(F.lit(kind).alias("kind"), day.alias("day")) for kind, day in kinds.items()])
    changes = (orders.select(F.inline(events)).where("day is not null").groupBy("day")
               .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]))
    span = orders.agg(F.min("placed").alias("first"), F.max("placed").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(changes, "day", "left").na.fill(0)
            .select("day", "placed", "delivered", F.sum(F.col("placed") - F.col("delivered")).over(upto).alias("open_orders"),
                    F.sum(F.col("overdue") - F.col("settled")).over(upto).alias("past_promise")))


def product_revenue_classes(items: DataFrame, products_clean: DataFrame, first: int = 80, second: int = 95) -> DataFrame:
    """Every product with its revenue, rank and class: 'A' for the best sellers that earn the ``first`` per
    cent of all revenue, 'B' for those up to the ``second`` per cent, 'C' for the rest and all unsold ones.
    """
    sold = items.groupBy("product_id").agg(F.sum(money("price")).alias("revenue"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM)
    products = (products_clean.select("product_id", "product_category_name").join(sold, "product_id", "left")
                .withColumn("revenue", revenue).withColumn("earned", F.greatest("revenue", F.lit(0).cast(MONEY_SUM))))
    ranked = running_totals(products, [F.desc("revenue"), F.asc("product_id")], "earned")
    before, total = F.col("total_before"), F.col("grand_total")
    upto = (before + F.col("earned")).cast("double")
    return ranked.select(
        "product_id", "product_category_name", "revenue", F.col("position").alias("revenue_rank"),
        F.when(total > 0, upto / total.cast("double")).otherwise(0.0).alias("cumulative_share"),
        F.when(F.col("earned") <= 0, "C").when(before * 100 < total * first, "A")
        .when(before * 100 < total * second, "B").otherwise("C").alias("revenue_class"))
