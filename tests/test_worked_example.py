"""A small hand-built order set whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators.contract import MissingColumnsError
from orderlens.operators.keys import KeyViolation
from orderlens.plans import cleaning, enrichment, validation
from orderlens.schemas import RAW_SCHEMAS

ORDERS = [
    # order, customer, status, purchased, carrier, delivered, ingest_line
    ("A", "c1", "delivered", "2020-01-01 10:00:00", "2020-01-01 12:00:00", "2020-01-02 09:00:00", 1),
    ("B", "c1", "delivered", "2020-01-05 10:00:00", None, "2020-01-05 05:00:00", 2),
    ("C", "c2", "lost", "2020-01-01 00:00:00", "2021-02-01 00:00:00", "2021-01-01 00:00:00", 3),
    ("D", "c3", None, "2020-03-01 00:00:00", None, "oops", 4),
    ("E", "c9", "canceled", "2020-04-01 00:00:00", None, None, 5),
    ("A", "c1", "canceled", "2020-01-01 10:00:00", None, None, 6),
]
PRODUCTS = [("p1", "toys", 100.0, 10.0, 10.0, 10.0), ("p2", "garden", 300.0, 20.0, 10.0, 10.0),
            ("p3", "toys", 0.0, 5.0, 5.0, 4.0), ("p4", None, 1000.0, None, 10.0, 10.0)]
ITEMS = [("A", 1, "p1", 10.0, 1.0), ("A", 2, "p2", 30.0, 2.0), ("B", 1, "p3", 20.0, 0.0),
         ("C", 1, "p4", 0.0, 5.0), ("D", 1, "p9", 15.0, -1.0), ("D", None, "p1", 40.0, 3.0)]


@pytest.fixture(scope="module")
def frames(spark):
    orders = spark.createDataFrame(
        [(o, c, s, p, None, car, d, "2020-06-01 00:00:00", i) for o, c, s, p, car, d, i in ORDERS],
        RAW_SCHEMAS["shop_orders"])
    products = spark.createDataFrame(
        [(p, cat, None, None, None, w, ln, h, wd) for p, cat, w, ln, h, wd in PRODUCTS], RAW_SCHEMAS["shop_products"])
    items = spark.createDataFrame(
        [(o, n, p, "s1", "2020-01-01 00:00:00", pr, fr) for o, n, p, pr, fr in ITEMS], RAW_SCHEMAS["shop_order_items"])
    return orders, items, products


def test_cleaning(frames):
    orders, _, _ = frames
    clean = {r.order_id: r for r in cleaning.clean_orders(orders).collect()}
    assert sorted(clean) == ["A", "C", "D", "E"]
    assert clean["A"].ingest_line == 1 and clean["A"].delivery_days == 0
    assert clean["C"].delivery_days == 366 and clean["C"].order_status == "lost"
    assert clean["D"].delivery_days is None and clean["D"].order_delivered_customer_date is None
    summary = dict(cleaning.cleaning_summary(orders).collect())
    assert summary == {"rows_input": 6, "rows_processed": 5, "rows_kept": 4, "rows_dropped": 1,
                       "carrier_after_customer": 1, "negative_delivery_days": 0,
                       "very_long_delivery_days": 1, "duplicate_order_ids_remaining": 0}
    assert [r[0] for r in cleaning.unknown_statuses(orders).collect()] == ["lost"]


def test_repair_swaps_exactly_the_counted_rows(frames):
    orders, _, _ = frames
    repaired = {r.order_id: r for r in cleaning.clean_orders(orders, repair_dates=True).collect()}
    assert repaired["C"].dates_swapped
    assert repaired["C"].order_delivered_customer_date == dt.datetime(2021, 2, 1)
    assert repaired["C"].delivery_days == 397
    assert not any(r.dates_swapped for k, r in repaired.items() if k != "C")


def test_enrichment(frames):
    orders, items, products = frames
    result = enrichment.enrich_orders(cleaning.clean_orders(orders), items, products)
    assert result.thresholds.weight_p99 == pytest.approx(972)
    assert result.thresholds.volume_p99 == pytest.approx(1970)
    got = {r.order_id: r for r in result.enriched.collect()}
    want = {  # days, revenue, freight, items, mean, categories, weight, volume, abnormal, has
        "A": (0, "40", "3", 2, 20.0, 2, 200.0, 3000.0, 1, True),
        "C": (366, "0", "5", 1, 0.0, 0, 1000.0, 0.0, 1, True),
        "D": (None, "55", "2", 1, 27.5, 1, 100.0, 1000.0, 0, False),
        "E": (None, "0", "0", 0, 0.0, 0, 0.0, 0.0, 0, False),
    }
    assert sorted(got) == sorted(want)
    for k, w in want.items():
        r = got[k]
        assert (r.delivery_days, r.order_revenue, r.total_freight, r.items_count, r.average_item_price,
                r.distinct_categories, r.average_product_weight, r.total_volume_cm3, r.abnormal_items_count,
                r.has_abnormal_item) == (w[0], Decimal(w[1]), Decimal(w[2]), *w[3:])
    cats = result.categories.collect()
    assert [c.product_category_name for c in cats] == ["toys", "garden"]
    assert (cats[0].category_revenue, cats[0].items_sold) == (Decimal("70.00"), 2)
    assert cats[0].average_price == pytest.approx(70 / 3) and cats[0].revenue_share_pct == pytest.approx(70)
    assert cats[1].revenue_share_pct == pytest.approx(30)
    checks = validation.revenue_checks(result.enriched).first()
    assert tuple(checks) == (0, 2, 1, 0)
    assert validation.revenue_reconciliation(result.enriched).first().mismatched_orders == 1


def test_line_flags_and_totals(frames):
    _, items, products = frames
    lines = enrichment.order_lines(items, products)
    flagged = enrichment.flag_lines(lines, enrichment.size_thresholds(lines))
    assert tuple(enrichment.abnormal_totals(flagged).first()) == (3, 3)
    unmatched = enrichment.unmatched_products(items, products).first()
    assert tuple(unmatched) == (2, 1, 1)
    assert tuple(validation.amount_violations(items).first()) == (1, 1)


def test_missing_required_column_fails_naming_it(frames):
    orders, items, products = frames
    with pytest.raises(MissingColumnsError, match="freight_value"):
        enrichment.enrich_orders(cleaning.clean_orders(orders), items.drop("freight_value"), products)


def test_repeated_product_key_fails(frames):
    orders, items, products = frames
    with pytest.raises(KeyViolation, match="p1"):
        enrichment.enrich_orders(cleaning.clean_orders(orders), items, products.unionByName(products.limit(1)))


def test_absent_time_columns_are_tolerated(frames):
    orders, _, _ = frames
    partial = orders.drop("order_delivered_customer_date", "order_delivered_carrier_date")
    clean = cleaning.clean_orders(partial).collect()
    assert len(clean) == 5 and all(r.delivery_days is None for r in clean)


def test_revenue_view_equals_enriched_revenue_fields(frames):
    orders, items, products = frames
    clean = cleaning.clean_orders(orders)
    full = enrichment.enrich_orders(clean, items, products).enriched
    cols = [*enrichment.CLEAN_ORDER_COLUMNS, *enrichment.REVENUE_FIELDS]
    assert sorted(full.select(*cols).collect()) == sorted(enrichment.revenue_view(clean, items, products).collect())
