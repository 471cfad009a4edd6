"""Order cleaning: parse times, drop impossible deliveries, add delivery days, keep the first row.

Every step is a narrow projection or filter except keep-first, which is one
aggregation shuffled on ``order_id``.  The counts of a run (dropped rows, carrier
after customer, duration anomalies) are conditional aggregates over the same frame,
so a summary costs one scan plus the keep-first shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import (
    floor_days_between,
    is_true,
    lenient_timestamp,
    parse_export_timestamp,
    timestamp_flag,
)
from orderlens.operators.contract import require_columns
from orderlens.operators.dedup import keep_first
from orderlens.schemas import ALLOWED_ORDER_STATUSES, CLEAN_ORDER_COLUMNS, ORDER_TIME_COLUMNS

PURCHASED = "order_purchase_timestamp"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
VERY_LONG_DAYS = 365


def typed_orders(orders: DataFrame) -> DataFrame:
    """Every raw order row with each present time column parsed; nothing dropped or merged.

    Absent time columns are skipped, so the step works on partial extracts too.
    """
    parsed = {c: parse_export_timestamp(c) for c in ORDER_TIME_COLUMNS if c in orders.columns}
    return orders.withColumns(parsed)


def impossible_delivery(df: DataFrame) -> Column:
    """Delivered to the customer strictly before purchase, both known; NULL counts as false."""
    if PURCHASED not in df.columns or DELIVERED not in df.columns:
        return F.lit(False)
    return is_true(F.col(DELIVERED) < F.col(PURCHASED))


def carrier_after_customer(df: DataFrame) -> Column:
    """Handed to the carrier strictly after the customer received it, both known."""
    if CARRIER not in df.columns or DELIVERED not in df.columns:
        return F.lit(False)
    return is_true(F.col(CARRIER) > F.col(DELIVERED))


def with_delivery_days(df: DataFrame) -> DataFrame:
    """Add ``delivery_days``: floored whole days from purchase to delivery, NULL if either is missing."""
    if PURCHASED not in df.columns or DELIVERED not in df.columns:
        return df.withColumn("delivery_days", F.lit(None).cast("bigint"))
    return df.withColumn("delivery_days", floor_days_between(PURCHASED, DELIVERED))


def swap_reversed_dates(df: DataFrame) -> DataFrame:
    """Exchange carrier and customer times where the carrier time is strictly later.

    Adds ``dates_swapped``.  Uses explicit conditions rather than least/greatest, which
    would silently fill a missing side.
    """
    if CARRIER not in df.columns or DELIVERED not in df.columns:
        return df.withColumn("dates_swapped", F.lit(False))
    flag = carrier_after_customer(df)
    return (df.withColumn("dates_swapped", flag)
              .withColumns({
                  CARRIER: F.when(F.col("dates_swapped"), F.col(DELIVERED)).otherwise(F.col(CARRIER)),
                  DELIVERED: F.when(F.col("dates_swapped"), F.col(CARRIER)).otherwise(F.col(DELIVERED)),
              }))


def surviving_orders(orders: DataFrame, repair_dates: bool = False) -> DataFrame:
    """Parsed order rows that pass the drop rule, with ``delivery_days``, before keep-first."""
    require_columns(orders, ["order_id", "order_status"], "orders")
    typed = typed_orders(orders)
    kept = typed.filter(~impossible_delivery(typed))
    if repair_dates:
        kept = swap_reversed_dates(kept)
    return with_delivery_days(kept)


def clean_orders(orders: DataFrame, repair_dates: bool = False) -> DataFrame:
    """One typed row per order_id: the surviving row with the smallest ``ingest_line``."""
    surviving = surviving_orders(orders, repair_dates)
    cols = [c for c in CLEAN_ORDER_COLUMNS if c in surviving.columns]
    if repair_dates:
        cols.append("dates_swapped")
    return keep_first(surviving.select(*cols), ["order_id"], ["ingest_line"])


def _rows(df: DataFrame, name_col: str, value_col: str, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (name, value) rows, lazily."""
    return df.unpivot([], names, name_col, value_col)


def cleaning_summary(orders: DataFrame) -> DataFrame:
    """The eight counts of one cleaning run as (measure, value).

    rows_processed is kept + dropped, so it leaves out removed repeats, as the
    shop's cleaning log always reported; rows_input gives the full input size.
    """
    typed = typed_orders(orders)
    drop = impossible_delivery(typed)
    flagged = with_delivery_days(typed.withColumn("__drop", drop))
    survive = ~F.col("__drop")
    scan = flagged.agg(
        F.count(F.lit(1)).alias("rows_input"),
        F.count_if(F.col("__drop")).alias("rows_dropped"),
        F.count_if(survive & carrier_after_customer(flagged)).alias("carrier_after_customer"),
        F.count_if(survive & is_true(F.col("delivery_days") < 0)).alias("negative_delivery_days"),
        F.count_if(survive & is_true(F.col("delivery_days") > VERY_LONG_DAYS)).alias("very_long_delivery_days"),
    )
    clean = clean_orders(orders)
    kept = clean.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("order_id"))).alias("duplicate_order_ids_remaining"),
    )
    scan_rows = _rows(scan, "measure", "value", scan.columns)
    kept_rows = _rows(kept, "measure", "value", kept.columns)
    processed = (scan.select(F.lit("rows_processed").alias("measure"), F.col("rows_dropped").alias("value"))
                 .unionByName(kept.select(F.lit("rows_processed").alias("measure"), F.col("rows_kept").alias("value")))
                 .groupBy("measure").agg(F.sum("value").alias("value")))
    return (scan_rows.unionByName(kept_rows).unionByName(processed)
            .select("measure", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value")))


def carrier_after_delivery(orders: DataFrame) -> DataFrame:
    """Surviving rows (before keep-first) handed to the carrier after the customer got them."""
    surviving = surviving_orders(orders)
    return surviving.agg(F.count_if(carrier_after_customer(surviving)).alias("carrier_after_customer"))


def delivery_anomalies(orders: DataFrame) -> DataFrame:
    """Surviving rows (before keep-first) with negative or over-a-year durations."""
    surviving = surviving_orders(orders)
    return surviving.agg(
        F.count_if(is_true(F.col("delivery_days") < 0)).alias("negative_days"),
        F.count_if(is_true(F.col("delivery_days") > VERY_LONG_DAYS)).alias("very_long_days"))


def timestamp_failures(orders: DataFrame) -> DataFrame:
    """Per time column: rows without a usable time, split into missing and malformed."""
    cols = [c for c in ORDER_TIME_COLUMNS if c in orders.columns]
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__missing"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse_export_timestamp(c).isNull()).alias(f"{c}__malformed"))
    counts = orders.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__missing").alias("missing"),
                              F.col(f"{c}__malformed").alias("malformed")) for c in cols])
    return (counts.select(F.inline(rows))
            .select("column_name", (F.col("missing") + F.col("malformed")).alias("failures"),
                    "missing", "malformed"))


def timestamp_review_flags(orders: DataFrame) -> DataFrame:
    """Every raw order row with an ok / missing / malformed flag per time column; none dropped."""
    flags = {f"{c}_flag": timestamp_flag(c) for c in ORDER_TIME_COLUMNS}
    flagged = orders.select("ingest_line", "order_id", *[v.alias(k) for k, v in flags.items()])
    needs = F.lit(False)
    for k in flags:
        needs = needs | (F.col(k) != F.lit("ok"))
    return flagged.withColumn("needs_review", needs)


def status_counts(orders: DataFrame) -> DataFrame:
    """Rows per exact order_status (NULL included), most frequent first, then status, NULL last."""
    return (orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("row_count"), F.asc_nulls_last("order_status")))


def unknown_statuses(orders: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL statuses outside the allowed set; case- and space-sensitive."""
    allowed = allowed or ALLOWED_ORDER_STATUSES
    return (orders.select("order_status")
            .filter(F.col("order_status").isNotNull() & ~F.col("order_status").isin(allowed))
            .distinct())


def undelivered_by_status(clean: DataFrame) -> DataFrame:
    """Cleaned orders without a customer delivery time, counted per exact status."""
    return (clean.filter(F.col(DELIVERED).isNull())
            .groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")))


def delivery_days_histogram(clean: DataFrame) -> DataFrame:
    """Cleaned orders per whole number of delivery days; NULL is one row."""
    return clean.groupBy("delivery_days").agg(F.count(F.lit(1)).alias("orders"))


def lenient_orders(orders: DataFrame) -> DataFrame:
    """Raw order rows with each time column parsed by the lenient multi-layout parser.

    Alongside each parsed column, ``<column>_strict`` keeps the export-layout result so
    whoever checks the data sees which rows only the lenient parser recovers.
    """
    out = orders.select("ingest_line", "order_id", *[
        e for c in ORDER_TIME_COLUMNS
        for e in (lenient_timestamp(c).alias(c), parse_export_timestamp(c).alias(f"{c}_strict"))])
    return out
