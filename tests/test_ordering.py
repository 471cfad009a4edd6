"""Ranked outputs: order and tie-breaking are part of the result."""

from decimal import Decimal

from orderlens.plans import cleaning, enrichment, reports
from orderlens.schemas import RAW_SCHEMAS


def test_status_counts_order_with_ties_and_null(spark):
    statuses = ["b", "a", None, "a", "b", None, "c", " a", "A"]
    rows = [(f"o{i}", "c", s, None, None, None, None, "2021-01-01 00:00:00", i) for i, s in enumerate(statuses)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])
    got = [(r.order_status, r.row_count) for r in cleaning.status_counts(df).collect()]
    assert got == [("a", 2), ("b", 2), (None, 2), (" a", 1), ("A", 1), ("c", 1)]


def sold(spark, categories):
    """Products with one order line each, from (category, price) pairs."""
    items = spark.createDataFrame([(f"o{i}", i, f"p{i}", price, 0.0) for i, (_, price) in enumerate(categories)],
                                  "order_id string, order_item_id long, product_id string, price double, freight_value double")
    products = spark.createDataFrame([(f"p{i}", category, 1.0, 1.0, 1.0, 1.0) for i, (category, _) in enumerate(categories)],
                                     "product_id string, product_category_name string, product_weight_g double, "
                                     "product_length_cm double, product_height_cm double, product_width_cm double")
    return enrichment.sold_products(items, products)


def test_category_ranking_breaks_ties_by_name(spark):
    products = sold(spark, [("zeta", 10.0), ("alpha", 10.0), ("mid", 30.0), (None, 99.0)])
    got = [(r.product_category_name, r.revenue_share_pct) for r in enrichment.category_revenue_insights(products).collect()]
    assert got == [("mid", 60.0), ("alpha", 20.0), ("zeta", 20.0)]


def test_all_shares_zero_when_total_not_positive(spark):
    products = sold(spark, [("a", -5.0), ("b", 5.0)])
    assert [r.revenue_share_pct for r in enrichment.category_revenue_insights(products).collect()] == [0.0, 0.0]


def test_top_customers_ranks_ties_by_id(spark):
    enriched = spark.createDataFrame(
        [("o1", "c2", Decimal("50.00")), ("o2", "c1", Decimal("50.00")), ("o3", "c3", Decimal("10.00")),
         ("o4", None, Decimal("999.00")), ("o5", "c3", Decimal("45.00")), ("o6", "c4", Decimal("1.00")),
         ("o7", "c5", Decimal("0.50")), ("o8", "c6", Decimal("0.10"))],
        "order_id string, customer_id string, order_revenue decimal(28,2)")
    got = [(r.rank, r.customer_id, r.total_revenue, r.orders) for r in reports.top_customers(enriched).collect()]
    assert got == [(1, "c3", Decimal("55.00"), 2), (2, "c1", Decimal("50.00"), 1), (3, "c2", Decimal("50.00"), 1),
                   (4, "c4", Decimal("1.00"), 1), (5, "c5", Decimal("0.50"), 1)]
