"""Sales and operations reports on rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans import cleaning, incremental, insights
from orderlens.schemas import RAW_SCHEMAS


def orders(spark, rows):
    """Raw orders from (order, customer, status, purchased, delivered, ingest line)."""
    return spark.createDataFrame([(o, c, s, p, None, None, d, "2020-02-01 00:00:00", i) for o, c, s, p, d, i in rows],
                                 RAW_SCHEMAS["shop_orders"])


def test_bought_together(spark):
    items = spark.createDataFrame([("A", "p1"), ("A", "p2"), ("A", "p2"), ("B", "p1"), ("C", "p3"), ("D", "p9")], "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "garden"), ("p3", "garden")], "product_id string, product_category_name string")
    found = {(r.category, r.other_category): tuple(r)[2:] for r in insights.bought_together(items, products).collect()}
    assert found == {("toys", "garden"): (2, 1, 0.5, pytest.approx(0.75)), ("garden", "toys"): (2, 1, 0.5, pytest.approx(0.75))}


def test_order_changes(spark):
    raw = orders(spark, [("A", "c", "shipped", "2020-01-01 00:00:00", None, 1), ("A", "c", "canceled", None, None, 5),
                         ("A", "c", "canceled", None, None, 7), ("B", "c", None, None, None, 2)])
    assert {tuple(r) for r in insights.order_changes(raw).collect()} == {
            ("A", 5, "order_purchase_timestamp", "2020-01-01 00:00:00", None), ("A", 5, "order_status", "shipped", "canceled")}


def test_overdue_orders(spark):
    clean = cleaning.clean_orders(orders(spark, [
        ("A", "c", "delivered", "2020-01-01 00:00:00", None, 1), ("B", "c", "shipped", "2020-02-03 12:00:00", None, 2),
        ("C", "c", "canceled", "2020-01-01 00:00:00", None, 3), ("D", "c", None, None, None, 4),
        ("E", "c", "delivered", "2020-01-01 00:00:00", "2020-01-05 00:00:00", 5)]))
    enriched = clean.selectExpr("*", "cast(7 as decimal(28,2)) as order_revenue")
    found = {r.order_id: (r.days_overdue, r.finding, r.handed_over, r.order_revenue) for r in insights.overdue_orders(enriched).collect()}
    assert found == {"A": (2, "unrecorded", False, Decimal(7)), "B": (2, "late", False, Decimal(7)), "D": (2, "late", False, Decimal(7))}


def test_sales_breakdown(spark):
    clean = cleaning.clean_orders(orders(spark, [("A", "c1", "x", "2020-01-09 00:00:00", None, 1), ("B", "c2", "x", None, None, 2)]))
    items = spark.createDataFrame([("A", "p1", 10.0), ("A", "p1", 10.0), ("A", "p2", 5.0), ("B", "p1", None), ("Z", "p1", 9.0)],
                                  "order_id string, product_id string, price double")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    customers = spark.createDataFrame([("c1", "SP"), ("c1", "RJ"), ("c1", None)], "customer_id string, customer_state string")
    rows = insights.sales_breakdown(items, clean, products, customers).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(rows) == len(found) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
    assert found[True, True, True, None, None, None] == (4, 2, Decimal(25))
    assert found[False, False, False, dt.date(2020, 1, 1), "RJ", "toys"] == (2, 1, Decimal(20))
    assert found[True, True, False, None, None, "toys"] == (3, 2, Decimal(20))


def test_sales_subtotals_come_from_totals_and_not_from_single_orders(spark, capsys):
    clean = cleaning.clean_orders(orders(spark, [("A", "c1", "x", "2020-01-09 00:00:00", None, 1)]))
    items = spark.createDataFrame([("A", "p1", 10.0)], "order_id string, product_id string, price double")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    insights.sales_breakdown(items, clean, products, customers).explain()
    copied = [line for line in capsys.readouterr().out.splitlines() if "Expand" in line]
    assert copied and not any("order_id" in line for line in copied)


def test_a_merge_that_stops_before_the_switch_changes_nothing(spark, scratch_dir, monkeypatch):
    early = [(f"o{i}", "c", "shipped", "2020-01-01 00:00:00", None, i) for i in range(20)]
    late = [("o3", "c", "canceled", "2020-01-01 00:00:00", None, 50), ("new", "c", "shipped", "2020-01-01 00:00:00", None, 51)]
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 5)
    path = f"{scratch_dir}/orders"
    incremental.store_clean_orders(cleaning.clean_orders(orders(spark, early)), path)

    def current():
        return sorted(incremental.read_stored(spark, path, ["order_id", "ingest_line"]).collect())

    before, switch = current(), incremental._switch
    monkeypatch.setattr(incremental, "_switch", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        incremental.merge_clean_orders(spark, path, orders(spark, late))
    assert current() == before
    monkeypatch.setattr(incremental, "_switch", switch)
    for _ in range(2):
        incremental.merge_clean_orders(spark, path, orders(spark, late))
    whole = cleaning.clean_orders(orders(spark, early + late)).select("order_id", "ingest_line")
    assert current() == sorted(whole.collect())
