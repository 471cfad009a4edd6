"""Merging batches of orders and lines into stored enriched orders, against enriching all rows at once."""

from compare import diff
from orderlens.operators import quantiles
from orderlens.plans import cleaning, enrichment, incremental
from orderlens.schemas import ENRICHED_ORDER_COLUMNS

ORDERS = ("ingest_line long, order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
          "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
          "order_estimated_delivery_date string")
ITEMS = "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, price double, freight_value double"
PRODUCTS = ("product_id string, product_category_name string, product_weight_g double, product_length_cm double, "
            "product_height_cm double, product_width_cm double")


def _orders(spark, ids):
    return spark.createDataFrame([(i, f"o{i}", f"c{i}", "delivered", "2021-01-01 00:00:00", None, None, None, "2021-01-09 00:00:00")
                                  for i in ids], ORDERS)


def _items(spark, sold):
    return spark.createDataFrame([(order, n, product, "s", None, 5.0, 1.0) for n, (order, product) in enumerate(sold)], ITEMS)


def test_thresholds_of_merges_come_from_stored_counts(spark, scratch_dir, monkeypatch):
    products = spark.createDataFrame([(f"p{w}", "toys", float(w), 1.0, 1.0, float(w)) for w in range(1, 9)], PRODUCTS)
    # The first batch makes p8 no outlier any more, the second is all small, with an unknown product and no order.
    batches = [
        (range(6), [(f"o{i}", f"p{i + 1}") for i in range(6)] + [("o0", "p8")]),
        (range(6, 9), [("o6", "p8"), ("o7", "p8"), ("o8", "p7"), ("o1", "p8")]),
        (range(9, 12), [("o9", "p1"), ("o10", "gone"), (None, "p2"), ("o11", None)] + [("o9", "p1")] * 300),
    ]
    orders, items = _orders(spark, batches[0][0]), _items(spark, batches[0][1])
    path = f"{scratch_dir}/enriched"
    incremental.store_enriched(spark, enrichment.enrich_orders(cleaning.clean_orders(orders), items, products), path)

    counted = []
    exact = quantiles.exact_percentiles
    monkeypatch.setattr(enrichment, "exact_percentiles", lambda df, *args: counted.append(df.count()) or exact(df, *args))
    for name, (ids, sold) in enumerate(batches[1:]):
        late_orders, late_items = _orders(spark, ids), _items(spark, sold)
        orders, items = orders.union(late_orders), items.union(late_items)
        for _ in range(2):
            incremental.update_enriched(spark, path, orders, items, products, late_orders, late_items, f"batch {name}")
        stored = incremental.read_stored(spark, path, ENRICHED_ORDER_COLUMNS).collect()
        assert max(counted) <= 10  # products, not lines
        want = enrichment.enrich_orders(cleaning.clean_orders(orders), items, products)
        assert diff(stored, want.enriched.collect()) == ""
        version = incremental._version(spark, path)[0]
        assert (version["weight_p99"], version["volume_p99"]) == (want.thresholds.weight_p99, want.thresholds.volume_p99)


def test_a_repeated_batch_writes_no_orders(spark, scratch_dir):
    products = spark.createDataFrame([("p1", "toys", 1.0, 1.0, 1.0, 1.0)], PRODUCTS)
    orders, items = _orders(spark, range(4)), _items(spark, [("o1", "p1"), ("o2", "p1")])
    path = f"{scratch_dir}/enriched"
    incremental.store_enriched(spark, enrichment.enrich_orders(cleaning.clean_orders(orders), items, products), path)
    late_orders, late_items = _orders(spark, range(4, 6)), _items(spark, [("o4", "p1"), ("o1", "p1")])
    written = []
    for _ in range(2):
        incremental.update_enriched(spark, path, orders.union(late_orders), items.union(late_items), products, late_orders,
                                    late_items, "late")
        written.append({r["batch"] for r in incremental._version(spark, path)})
    assert written[0] == written[1]
    stored = {r.order_id: r.items_count for r in incremental.read_stored(spark, path, ENRICHED_ORDER_COLUMNS).collect()}
    assert stored == {"o0": 0, "o1": 2, "o2": 1, "o3": 0, "o4": 1, "o5": 0}


def test_a_merge_looks_only_for_stored_rows_that_it_replaces(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 2)
    products = spark.createDataFrame([("p1", "toys", 1.0, 1.0, 1.0, 1.0), ("p2", "toys", 9.0, 1.0, 1.0, 1.0)], PRODUCTS)
    no_id = _orders(spark, [99]).selectExpr("ingest_line", "cast(null as string) order_id", "* except (ingest_line, order_id)")
    orders, items = _orders(spark, range(6)).union(no_id), _items(spark, [("o1", "p1"), ("o2", "p2"), (None, "p1")])
    path = f"{scratch_dir}/enriched"
    incremental.store_enriched(spark, enrichment.enrich_orders(cleaning.clean_orders(orders), items, products), path)
    # o1 gets a line, o4 comes again unchanged, o6 and o7 are new, o6 twice.
    late_orders, late_items = _orders(spark, [4, 6, 6, 7]), _items(spark, [("o1", "p1"), ("o6", "p1"), ("o6", "p1"), ("o7", None)])
    orders, items = orders.union(late_orders), items.union(late_items)
    written, store = {}, incremental.materialize
    monkeypatch.setattr(incremental, "materialize", lambda df, name: written.setdefault(name, store(df, name)))
    incremental.update_enriched(spark, path, orders, items, products, late_orders, late_items, "late")
    assert {r.order_id for r in written["replaced-orders"].collect()} == {"o1"}
    stored = incremental.read_stored(spark, path, ENRICHED_ORDER_COLUMNS).collect()
    assert diff(stored, enrichment.enrich_orders(cleaning.clean_orders(orders), items, products).enriched.collect()) == ""


def test_written_buckets_are_those_that_hold_rows(spark, scratch_dir):
    rows = spark.range(50).selectExpr("concat('o', id) order_id")
    found = incremental._write(rows, scratch_dir, 40)
    assert set(found) == {r[0] for r in rows.select(incremental.bucket_of("order_id", 40)).collect()}
    assert incremental._write(rows.limit(0), scratch_dir, 40) == {}
