"""Revenue enrichment: per-order revenue, product and abnormal-size metrics, and category insights.

Plan shape, chosen for scale:

* order lines are totalled per product once; the exact 99th percentile size thresholds and
  all category figures come from that small table;
* order lines join the (cleaned) product catalogue once, for the per-order metrics; Spark
  broadcasts the catalogue if it is small in bytes and otherwise splits the partition of
  the best-selling product;
* every per-order metric comes from ONE aggregation on ``order_id`` (map-side partial
  aggregation first), whose output is hash-partitioned on ``order_id`` just like the
  keep-first output of order cleaning, so the final orders join needs no new shuffle
  of either side.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import is_true, mean_of, money, money_sum, parse_export_timestamp
from orderlens.operators.contract import MissingColumnsError, column_report, require_columns
from orderlens.operators.keys import unique_key_rows
from orderlens.operators.quantiles import exact_percentiles, grouped_exact_percentile
from orderlens.schemas import CLEAN_ORDER_COLUMNS, ENRICHED_ORDER_COLUMNS, MONEY_SUM
from orderlens.session import materialize

SIZE_QUANTILE = 0.99
DIMENSIONS = ["product_length_cm", "product_height_cm", "product_width_cm"]

# Columns each enrichment step needs, by step.
REQUIRED_COLUMNS = {
    "order_revenue": ["order_id", "price", "freight_value", "order_item_id"],
    "item_product_join": ["order_id", "product_id", "price", "freight_value", "order_item_id"],
    "product_metrics": ["order_id", "product_category_name", "product_weight_g", *DIMENSIONS],
    "category_insights": ["product_category_name", "price", "order_item_id"],
}


def required_columns(items_columns: list[str], products_columns: list[str]) -> list[tuple[str, str, bool]]:
    """(site, column, present) for the four enrichment sites, from schemas alone."""
    joined = list(items_columns) + [c for c in products_columns if c not in items_columns]
    return column_report({
        "order_revenue": (items_columns, REQUIRED_COLUMNS["order_revenue"]),
        "item_product_join": (items_columns, REQUIRED_COLUMNS["item_product_join"]),
        "product_metrics": (joined, REQUIRED_COLUMNS["product_metrics"]),
        "category_insights": (joined, REQUIRED_COLUMNS["category_insights"]),
    })


def check_required_columns(items: DataFrame, products: DataFrame) -> list[tuple[str, str, bool]]:
    """Fail before reading data, naming every absent column; return the full report otherwise."""
    report = required_columns(items.columns, products.columns)
    absent = sorted({f"{site}.{col}" for site, col, ok in report if not ok})
    if absent:
        raise MissingColumnsError("enrichment inputs are missing required columns: " + ", ".join(absent))
    return report


def typed_items(items: DataFrame) -> DataFrame:
    """Order lines in their typed form: int line number, parsed deadline, money in cents."""
    return items.select(
        "order_id", F.col("order_item_id").cast("int").alias("order_item_id"), "product_id", "seller_id",
        parse_export_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        money("price").alias("price"), money("freight_value").alias("freight_value"))


def _money_lines(items: DataFrame) -> DataFrame:
    return items.withColumns({"price": money("price"), "freight_value": money("freight_value")})


def _revenue_aggs() -> list[Column]:
    return [
        money_sum("price").alias("order_revenue"),
        money_sum("freight_value").alias("total_freight"),
        F.count("order_item_id").alias("items_count"),
        mean_of(F.sum("price"), F.count("price")).alias("average_item_price"),
    ]


def order_revenue(items: DataFrame) -> DataFrame:
    """Per order: item revenue (freight excluded), freight, line count and mean price."""
    require_columns(items, REQUIRED_COLUMNS["order_revenue"], "order_revenue")
    lines = _money_lines(items).filter(F.col("order_id").isNotNull())
    return lines.groupBy("order_id").agg(*_revenue_aggs())


def gross_order_revenue(items: DataFrame) -> DataFrame:
    """Per order revenue including freight; a NULL freight never erases a price."""
    lines = _money_lines(items).filter(F.col("order_id").isNotNull())
    return (lines.groupBy("order_id")
            .agg(money_sum("price").alias("item_revenue"), money_sum("freight_value").alias("freight"))
            .withColumn("gross_revenue", (F.col("item_revenue") + F.col("freight")).cast(MONEY_SUM)))


def product_attributes(products: DataFrame) -> DataFrame:
    """The product columns enrichment needs, with the volume computed once per product."""
    volume = F.col(DIMENSIONS[0]) * F.col(DIMENSIONS[1]) * F.col(DIMENSIONS[2])
    return products.select("product_id", "product_category_name", "product_weight_g", *DIMENSIONS,
                           volume.alias("item_volume_cm3"))


def sold_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product_id of the order lines: its attributes, ``lines``, numbered lines
    (``items_sold``), ``revenue`` and ``priced`` lines.  Unmatched ids keep NULL attributes."""
    require_columns(items, REQUIRED_COLUMNS["item_product_join"], "item_product_join")
    totals = _money_lines(items).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("order_item_id").alias("items_sold"),
        F.sum("price").alias("revenue"), F.count("price").alias("priced"))
    return totals.join(product_attributes(products), "product_id", "left")


def order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line (repeats kept) left-joined to its product's attributes.

    Unmatched lines keep NULL product fields.  ``products`` must be unique on product_id.
    """
    require_columns(items, REQUIRED_COLUMNS["item_product_join"], "item_product_join")
    return _money_lines(items).join(product_attributes(products), "product_id", "left")


@dataclass(frozen=True)
class SizeThresholds:
    weight_p99: float | None
    volume_p99: float | None


def size_thresholds(lines: DataFrame, q: float = SIZE_QUANTILE, weight: str | None = None) -> SizeThresholds:
    """Exact sales-weighted q quantiles of weight and volume over all order lines, given as
    rows of their own or as products with a ``weight`` column of line counts."""
    vals = exact_percentiles(lines, ["product_weight_g", "item_volume_cm3"], q, weight)
    return SizeThresholds(vals["product_weight_g"], vals["item_volume_cm3"])


def invalid_size(df: DataFrame | None = None) -> Column:
    """Weight, any dimension or the volume at or below zero; missing values are not invalid."""
    cond = F.lit(False)
    for c in ["product_weight_g", *DIMENSIONS, "item_volume_cm3"]:
        cond = cond | is_true(F.col(c) <= 0)
    return cond


def outlying_size(t: SizeThresholds) -> Column:
    """Weight or volume strictly above its threshold; NULL comparisons are false."""
    cond = F.lit(False)
    if t.weight_p99 is not None:
        cond = cond | is_true(F.col("product_weight_g") > F.lit(t.weight_p99))
    if t.volume_p99 is not None:
        cond = cond | is_true(F.col("item_volume_cm3") > F.lit(t.volume_p99))
    return cond


def flag_lines(lines: DataFrame, t: SizeThresholds) -> DataFrame:
    """Add is_invalid, is_outlier and is_abnormal (never NULL) to order lines."""
    return (lines.withColumn("is_invalid", invalid_size())
            .withColumn("is_outlier", outlying_size(t))
            .withColumn("is_abnormal", F.col("is_invalid") | F.col("is_outlier")))


def item_abnormal_flags(lines: DataFrame, t: SizeThresholds | None = None) -> DataFrame:
    """One row per order line with its volume and abnormal-size flags."""
    t = t or size_thresholds(lines)
    return flag_lines(lines, t).select(
        "order_id", F.col("order_item_id").cast("bigint").alias("order_item_id"), "product_id",
        "item_volume_cm3", "is_invalid", "is_outlier", "is_abnormal")


def _product_aggs() -> list[Column]:
    # The category set of one order is bounded by the number of categories, so a set
    # per order keeps the whole aggregation in one shuffle on order_id (a distinct
    # count would add a second shuffle on (order_id, category)).
    return [
        F.size(F.collect_set("product_category_name")).cast("bigint").alias("distinct_categories"),
        F.avg("product_weight_g").alias("average_product_weight"),
        F.coalesce(F.sum("item_volume_cm3"), F.lit(0.0)).alias("total_volume_cm3"),
    ]


def order_product_metrics(lines: DataFrame) -> DataFrame:
    """Per order: distinct categories, mean product weight and total product volume."""
    return lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(*_product_aggs())


def order_abnormal_flags(flagged: DataFrame) -> DataFrame:
    """Per order with lines: abnormal line count and whether there is any."""
    return (flagged.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count_if("is_abnormal").alias("abnormal_items_count"))
            .withColumn("has_abnormal_item", F.col("abnormal_items_count") > 0))


def order_metrics(flagged: DataFrame) -> DataFrame:
    """All per-order metrics in one aggregation over flagged order lines."""
    return (flagged.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(*_revenue_aggs(), *_product_aggs(),
                 F.count_if("is_abnormal").alias("abnormal_items_count")))


# Defaults for orders without lines (or without values): every numeric metric is 0.
def _defaults() -> dict[str, Column]:
    zero_money = F.lit(0).cast(MONEY_SUM)
    return {
        "order_revenue": F.coalesce("order_revenue", zero_money),
        "total_freight": F.coalesce("total_freight", zero_money),
        "items_count": F.coalesce("items_count", F.lit(0).cast("bigint")),
        "average_item_price": F.coalesce("average_item_price", F.lit(0.0)),
        "distinct_categories": F.coalesce("distinct_categories", F.lit(0).cast("bigint")),
        "average_product_weight": F.coalesce("average_product_weight", F.lit(0.0)),
        "total_volume_cm3": F.coalesce("total_volume_cm3", F.lit(0.0)),
        "abnormal_items_count": F.coalesce("abnormal_items_count", F.lit(0).cast("bigint")),
    }


def assemble(clean: DataFrame, metrics: DataFrame) -> DataFrame:
    """Attach per-order metrics to cleaned orders (itemless orders stay) and fill defaults."""
    joined = clean.select(*CLEAN_ORDER_COLUMNS).join(metrics, "order_id", "left").withColumns(_defaults())
    return (joined.withColumn("has_abnormal_item", F.col("abnormal_items_count") > 0)
            .select(*ENRICHED_ORDER_COLUMNS))


REVENUE_FIELDS = ["order_revenue", "total_freight", "items_count", "average_item_price"]


def revenue_view(clean: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched orders restricted to the revenue fields, for reports that need nothing else.

    Same rows and the same revenue values as :func:`enrich_orders` (and the same guards),
    without the product join or the size thresholds, which these reports never read.
    """
    check_required_columns(items, products)
    unique_key_rows(products, "product_id", "products.product_id")
    defaults = {k: v for k, v in _defaults().items() if k in REVENUE_FIELDS}
    return (clean.select(*CLEAN_ORDER_COLUMNS).join(order_revenue(items), "order_id", "left")
            .withColumns(defaults).select(*CLEAN_ORDER_COLUMNS, *REVENUE_FIELDS))


@dataclass
class Enrichment:
    """The outputs of one enrichment run, as lazy DataFrames plus the scalars used."""
    enriched: DataFrame
    categories: DataFrame
    thresholds: SizeThresholds
    sold: DataFrame


def category_totals(sold: DataFrame) -> DataFrame:
    """Per category of :func:`sold_products`: revenue, lines with an item number and mean price."""
    matched = sold.filter(F.col("product_category_name").isNotNull())
    return matched.groupBy("product_category_name").agg(
        money_sum("revenue").alias("category_revenue"),
        F.sum("items_sold").alias("items_sold"),
        mean_of(F.sum("revenue"), F.sum("priced")).alias("average_price"))


def with_shares(totals: DataFrame, total: Decimal | None) -> DataFrame:
    """Add revenue_share_pct against the given grand total (0.0 everywhere unless it is > 0)."""
    if total is not None and total > 0:
        share = F.col("category_revenue").cast("double") * F.lit(100.0) / F.lit(float(total))
    else:
        share = F.lit(0.0)
    return (totals.withColumn("revenue_share_pct", share)
            .orderBy(F.desc("category_revenue"), F.asc("product_category_name")))


def category_revenue_insights(sold: DataFrame) -> DataFrame:
    """Categories ranked by item revenue, with items sold, mean price and share of the total."""
    totals = materialize(category_totals(sold), "category-totals")
    return with_shares(totals, totals.agg(F.sum("category_revenue").alias("t")).first()["t"])


def enrich_orders(clean: DataFrame, items: DataFrame, products: DataFrame, q: float = SIZE_QUANTILE) -> Enrichment:
    """Build enriched orders and category insights from cleaned orders, all lines and cleaned products.

    Guards run first: every required column must exist (schema only), and product_id
    must not repeat in ``products`` (one aggregation job), so the many-to-one join can
    never multiply lines.  Cleaned orders are unique by construction.
    """
    check_required_columns(items, products)
    unique_key_rows(products, "product_id", "products.product_id")
    sold = materialize(sold_products(items, products), "sold-products")
    t = size_thresholds(sold, q, weight="lines")
    enriched = assemble(clean, order_metrics(flag_lines(order_lines(items, products), t)))
    return Enrichment(enriched, category_revenue_insights(sold), t, sold)


def abnormal_totals(flagged: DataFrame) -> DataFrame:
    """Abnormal lines (repeats counted) and distinct non-NULL orders having one."""
    return flagged.agg(
        F.count_if("is_abnormal").alias("abnormal_items"),
        F.count_distinct(F.when(F.col("is_abnormal"), F.col("order_id"))).alias("orders_with_abnormal"))


def category_abnormal_rates(flagged: DataFrame) -> DataFrame:
    """Per matched category: lines, abnormal lines and their share."""
    matched = flagged.filter(F.col("product_category_name").isNotNull())
    return (matched.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("is_abnormal").alias("abnormal_lines"))
            .withColumn("abnormal_share", F.col("abnormal_lines") / F.col("lines")))


def unmatched_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines left without a category by the product join: absent product or NULL category.

    ``products`` are the raw rows; a repeated product_id multiplies lines exactly as the
    join itself would.  Lines are first counted per product_id (combined map-side, so
    the best seller is one row), then joined to the catalogue.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
    attrs = products.select("product_id", "product_category_name").withColumn("__matched", F.lit(True))
    joined = per_product.join(attrs, "product_id", "left")
    missing_product = F.sum(F.when(F.col("__matched").isNull(), F.col("__n")))
    missing_category = F.sum(F.when(F.col("__matched").isNotNull() & F.col("product_category_name").isNull(),
                                    F.col("__n")))
    zero = F.lit(0).cast("bigint")
    return joined.agg(F.coalesce(missing_product, zero).alias("missing_product"),
                      F.coalesce(missing_category, zero).alias("missing_category")).select(
        (F.col("missing_product") + F.col("missing_category")).cast("bigint").alias("null_category_lines"),
        F.col("missing_product").cast("bigint").alias("missing_product"),
        F.col("missing_category").cast("bigint").alias("missing_category"))


def category_price_outliers(lines: DataFrame, q: float = SIZE_QUANTILE) -> DataFrame:
    """Per matched category: lines, exact q quantile of price, lines above it and at or below zero.

    Lines are first reduced to (category, price, count) rows, combined map-side; the
    quantile and all counts come from those rows, so a category holding a third of all
    lines never puts its lines through a join.
    """
    matched = lines.filter(F.col("product_category_name").isNotNull())
    hist = materialize(matched.groupBy("product_category_name", F.col("price").cast("double").alias("__p"))
                       .agg(F.count(F.lit(1)).alias("__n")), "category-prices")
    p99 = grouped_exact_percentile(hist, ["product_category_name"], "__p", q, out="price_p99", weight="__n")
    counted = (hist.join(p99.select("product_category_name", "price_p99"), "product_category_name", "left")
               .groupBy("product_category_name")
               .agg(F.sum("__n").cast("bigint").alias("lines"),
                    F.first("price_p99").alias("price_p99"),
                    F.coalesce(F.sum(F.when(F.col("__p") > F.col("price_p99"), F.col("__n"))), F.lit(0))
                    .cast("bigint").alias("above_p99"),
                    F.coalesce(F.sum(F.when(F.col("__p") <= 0, F.col("__n"))), F.lit(0))
                    .cast("bigint").alias("not_positive")))
    return counted.select("product_category_name", "lines", "price_p99", "above_p99", "not_positive")


def seller_revenue(items: DataFrame) -> DataFrame:
    """Per seller: lines, item revenue, freight and distinct orders served.

    The distinct-order count is computed as a two-level aggregation (seller, order)
    then seller, so the best seller's lines are combined map-side instead of being
    gathered in one task.
    """
    lines = _money_lines(items)
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
    return per_order.groupBy("seller_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        money_sum("p").alias("item_revenue"),
        money_sum("f").alias("freight"),
        F.count("order_id").alias("orders"))


def seller_abnormal_rates(flagged: DataFrame) -> DataFrame:
    """Per seller: lines, abnormal-size lines and their share; flags sellers whose listings
    carry invalid or outlying sizes.  Needs ``seller_id`` on the flagged lines."""
    return (flagged.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("is_abnormal").alias("abnormal_lines"),
                 F.count_if("is_invalid").alias("invalid_lines"))
            .withColumn("abnormal_share", F.col("abnormal_lines") / F.col("lines"))
            .select("seller_id", "lines", "abnormal_lines", "invalid_lines", "abnormal_share"))
