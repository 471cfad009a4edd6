"""Business reports over cleaned and enriched orders.

Joins of orders to customers go through the customer_id key, which is skewed (one
business account places about a tenth of all orders).  Each report therefore first
aggregates orders per customer_id (map-side combining collapses the hot account),
and only then joins the small per-customer rows to the customer pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import money_sum
from orderlens.operators.ranking import equal_groups
from orderlens.schemas import MONEY_SUM
from orderlens.session import materialize


def top_customers(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k customer ids with the highest total revenue (ties by id), ranked 1..k."""
    per_customer = (enriched.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(money_sum("order_revenue").alias("total_revenue"), F.count(F.lit(1)).alias("orders")))
    order = [F.desc("total_revenue"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(k)
    # The ranking window runs over the k rows of the top-k only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "total_revenue", "orders")


def _persons(customers_clean: DataFrame, attribute: str) -> DataFrame:
    return customers_clean.select("customer_id", attribute).distinct()


def customer_lifetime(enriched: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Per person (customer_unique_id): orders, revenue, first and last purchase.

    Orders (unique in ``enriched``) are counted per customer_id; because each has one customer_id
    and the (customer_id, person) pairs are distinct, summing those partial results
    per person counts every order once per person it maps to.
    """
    per_id = (enriched.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count("order_id").alias("orders"),
                   money_sum("order_revenue").alias("revenue"),
                   F.min("order_purchase_timestamp").alias("first_purchase"),
                   F.max("order_purchase_timestamp").alias("last_purchase")))
    joined = per_id.join(_persons(customers_clean, "customer_unique_id"), "customer_id")
    return (joined.groupBy("customer_unique_id")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
                 F.min("first_purchase").alias("first_purchase"),
                 F.max("last_purchase").alias("last_purchase")))


def customer_scores(lifetime: DataFrame, groups: int = 5) -> DataFrame:
    """Score every person of :func:`customer_lifetime` from 1 to ``groups`` on how recently, how
    often and for how much they bought.

    Each score compares a person with all others: with b of n persons strictly below, it is
    1 + floor(groups * b / n).  Equal values score alike, and a missing last purchase is lowest.
    Scores are read off the few values at which a new group begins, so no person is sorted or
    joined to be scored.
    """
    persons = materialize(lifetime.select("customer_unique_id", "last_purchase", "orders", "total_revenue"), "persons")

    def score(col: str) -> Column:
        kind = persons.schema[col].dataType
        begun = [F.coalesce(F.col(col) >= F.lit(first).cast(kind), F.lit(False)).cast("int") for first in equal_groups(persons, col, groups)]
        return sum(begun, F.lit(1)).cast("int")

    return persons.select("*", score("last_purchase").alias("recency_score"), score("orders").alias("frequency_score"),
                          score("total_revenue").alias("monetary_score"))


def status_revenue(enriched: DataFrame) -> DataFrame:
    """Per exact order status (NULL a group): orders, revenue, freight and items."""
    return enriched.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("order_revenue").alias("order_revenue"),
        money_sum("total_freight").alias("total_freight"),
        F.coalesce(F.sum("items_count"), F.lit(0)).cast("bigint").alias("items"))


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Per purchase month (first day; NULL when the purchase time is NULL)."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    return enriched.groupBy(month).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("order_revenue").alias("order_revenue"),
        money_sum("total_freight").alias("total_freight"),
        F.coalesce(F.sum("items_count"), F.lit(0)).cast("bigint").alias("items"))


def delivery_days_by_state(clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean and longest whole delivery days."""
    per_id = (clean.filter(F.col("delivery_days").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("delivery_days").alias("s"),
                   F.max("delivery_days").alias("m")))
    joined = per_id.join(_persons(customers_clean, "customer_state"), "customer_id")
    return (joined.groupBy("customer_state")
            .agg(F.sum("n").cast("bigint").alias("orders"),
                 (F.sum("s") / F.sum("n")).alias("mean_days"),
                 F.max("m").cast("bigint").alias("max_days")))


def delivery_days_quantiles(clean: DataFrame, customers_clean: DataFrame,
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per customer state: order count and the delivery-day value at each quantile.

    Delivery days are whole numbers with a narrow range, so the work is a histogram:
    (customer_id, days) counts, joined to the state pairs, summed per (state, days).
    The value at quantile q is the smallest day whose cumulative count reaches
    ceil(q * n), which is exact (and so within any rank tolerance).  The window sorts
    one row per (state, day) only.
    """
    hist = (clean.filter(F.col("delivery_days").isNotNull())
            .groupBy("customer_id", "delivery_days").agg(F.count(F.lit(1)).alias("n")))
    joined = hist.join(_persons(customers_clean, "customer_state"), "customer_id")
    per_day = joined.groupBy("customer_state", "delivery_days").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("customer_state").orderBy("delivery_days")
    ranked = (per_day.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("total", F.sum("n").over(Window.partitionBy("customer_state"))))
    aggs = [F.first("total").cast("bigint").alias("orders")]
    for q in quantiles:
        target = F.greatest(F.ceil(F.lit(q) * F.col("total")), F.lit(1))
        name = f"p{int(round(q * 100))}_days"
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("delivery_days"))).cast("bigint").alias(name))
    return ranked.groupBy("customer_state").agg(*aggs)


def late_delivery_rate(clean: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, those delivered after the promised day, and their share.

    An order is late when the calendar day of customer delivery is after the day of the
    estimated delivery date; days_late is the whole-day difference.  Only cleaned orders
    with both dates count; months are the first day of the purchase month (NULL when the
    purchase time is missing).
    """
    delivered = clean.filter(F.col("order_delivered_customer_date").isNotNull()
                             & F.col("order_estimated_delivery_date").isNotNull())
    days_late = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    return (delivered.withColumn("__late", days_late)
            .groupBy(month)
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(F.col("__late") > 0).alias("late_orders"),
                 F.avg(F.when(F.col("__late") > 0, F.col("__late"))).alias("mean_days_late"))
            .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
            .select("purchase_month", "delivered_orders", "late_orders", "late_share", "mean_days_late"))


def purchase_cohorts(lifetime: DataFrame) -> DataFrame:
    """Per month of a person's first purchase: persons, returning persons, their share, revenue.

    Built on :func:`customer_lifetime` (one row per person); persons without a known
    first purchase form the NULL cohort.  A returning person placed more than one order.
    """
    cohort = F.trunc(F.to_date("first_purchase"), "month").alias("cohort_month")
    return (lifetime.groupBy(cohort)
            .agg(F.count(F.lit(1)).alias("persons"),
                 F.count_if(F.col("orders") > 1).alias("returning_persons"),
                 money_sum("total_revenue").alias("total_revenue"))
            .withColumn("returning_share", F.col("returning_persons") / F.col("persons"))
            .select("cohort_month", "persons", "returning_persons", "returning_share", "total_revenue"))
