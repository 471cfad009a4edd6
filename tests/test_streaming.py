"""Streams and merges over small hand-built arrival batches equal the batch jobs."""

from pyspark.sql import functions as F

from compare import diff
from orderlens.plans import cleaning, enrichment, incremental
from orderlens.schemas import CLEAN_ORDER_COLUMNS, RAW_SCHEMAS
from orderlens.streaming import orders as order_stream
from orderlens.streaming import revenue as revenue_stream

T = "2021-01-01 10:00:00"
# Made-up raw order rows: a re-send in the same batch, a later re-export marked canceled,
# a delivery before purchase, a malformed time and a NULL status.
ORDER_BATCHES = [
    [("o1", "c1", "delivered", T, T, T, "2021-01-03 10:00:00", T, 1),
     ("o2", "c2", "delivered", T, T, T, "2020-12-31 10:00:00", T, 2),
     ("o1", "c1", "delivered", T, T, T, "2021-01-03 10:00:00", T, 3)],
    [("o3", "c3", None, T, "n/a", None, None, T, 4),
     ("o2", "c2", "canceled", T, None, None, None, T, 5)],
    [("o1", "c1", "canceled", T, None, None, None, T, 6),
     ("o4", None, "Delivered", " 2021-01-01 10:00:00", T, T, T, T, 7)],
]


def _run_order_stream(spark, base, batches):
    source, output, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    for rows in batches:
        spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(source)
        order_stream.start_clean_orders(spark, source, output, ckpt).awaitTermination()
    return order_stream.read_clean_orders(spark, output)


def test_clean_orders_stream_equals_batch(spark, scratch_dir):
    got = _run_order_stream(spark, scratch_dir, ORDER_BATCHES).collect()
    all_rows = [r for b in ORDER_BATCHES for r in b]
    want = cleaning.clean_orders(spark.createDataFrame(all_rows, RAW_SCHEMAS["shop_orders"])).collect()
    assert diff(got, want) == ""
    assert {r.order_id: r.ingest_line for r in got} == {"o1": 1, "o2": 5, "o3": 4, "o4": 7}


def test_restart_without_new_data_changes_nothing(spark, scratch_dir):
    _run_order_stream(spark, scratch_dir, ORDER_BATCHES)
    again = _run_order_stream(spark, scratch_dir, [])
    assert again.count() == 4


def test_an_order_seen_before_is_not_new_after_the_clock_was_set_back(spark):
    orders = cleaning.surviving_orders(spark.createDataFrame([r for batch in ORDER_BATCHES for r in batch], RAW_SCHEMAS["shop_orders"]))
    # Made up: line 6 sends o1 again at time 3, and its first lines came at time 5.
    rows = orders.withColumn("arrived", F.when(F.col("ingest_line") >= 6, 3).when(F.col("order_id") == "o1", 5).otherwise(2))
    assert [r.order_id for r in order_stream.new_orders(rows, F.lit(3)).collect()] == ["o4"]


ITEM_BATCHES = [
    [("o1", 1, "p1", "s1", T, 10.0, 1.0), ("o1", 1, "p1", "s1", T, 10.0, 1.0), (None, 1, "p1", "s1", T, 3.0, 1.0)],
    [("o1", None, "p2", "s1", T, 5.5, None), ("o2", 1, "p2", "s2", T, None, 2.0)],
    [("o2", 2, "p3", "s2", T, -1.25, 0.0)],
]


def test_order_revenue_stream_equals_batch(spark, scratch_dir):
    source, output, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for rows in ITEM_BATCHES:
        spark.createDataFrame(rows, RAW_SCHEMAS["shop_order_items"]).coalesce(1).write.mode("append").parquet(source)
        revenue_stream.start_order_revenue(spark, source, output, ckpt).awaitTermination()
    got = revenue_stream.read_order_revenue(spark, output).collect()
    all_rows = [r for b in ITEM_BATCHES for r in b]
    want = enrichment.order_revenue(spark.createDataFrame(all_rows, RAW_SCHEMAS["shop_order_items"])).collect()
    assert diff(got, want) == ""


def test_compaction_keeps_totals_and_bounds_reads(spark, scratch_dir):
    source, output, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = RAW_SCHEMAS["shop_order_items"]
    all_rows = []
    for step, rows in enumerate(ITEM_BATCHES + [[("o1", 3, "p9", "s3", T, 2.0, 0.5)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        revenue_stream.start_order_revenue(spark, source, output, ckpt).awaitTermination()
        all_rows += rows
        if step in (1, 3):
            revenue_stream.compact_order_revenue(spark, output)
            revenue_stream.compact_order_revenue(spark, output)  # a repeat is harmless
        want = enrichment.order_revenue(spark.createDataFrame(all_rows, schema)).collect()
        assert diff(revenue_stream.read_order_revenue(spark, output).collect(), want) == ""


def test_clean_orders_merge_is_idempotent_and_exact(spark, scratch_dir):
    schema = RAW_SCHEMAS["shop_orders"]
    early = spark.createDataFrame(ORDER_BATCHES[0], schema)
    late = spark.createDataFrame(ORDER_BATCHES[1] + ORDER_BATCHES[2], schema)
    path = f"{scratch_dir}/clean"
    incremental.store_clean_orders(cleaning.clean_orders(early), path)
    for _ in range(2):
        incremental.merge_clean_orders(spark, path, late)
    got = incremental.read_stored(spark, path, CLEAN_ORDER_COLUMNS).collect()
    want = cleaning.clean_orders(early.unionByName(late)).collect()
    assert diff(got, want) == ""


def test_store_replaces_a_previous_table_whole(spark, scratch_dir):
    schema = RAW_SCHEMAS["shop_orders"]
    path = f"{scratch_dir}/clean"
    everything = cleaning.clean_orders(spark.createDataFrame([r for b in ORDER_BATCHES for r in b], schema))
    incremental.store_clean_orders(everything, path)
    fewer = cleaning.clean_orders(spark.createDataFrame(ORDER_BATCHES[0], schema))
    incremental.store_clean_orders(fewer, path)
    got = incremental.read_stored(spark, path, CLEAN_ORDER_COLUMNS).collect()
    assert diff(got, fewer.collect()) == ""


def test_keys_of_a_late_batch_are_checked_against_the_buckets_it_touches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 20)
    # Made-up orders: 200 stored ones, then a batch that repeats o7, brings o900 twice and one without an id.
    def orders(ids, first_line):
        rows = [(i, "c1", "delivered", T, T, T, T, T, first_line + n) for n, i in enumerate(ids)]
        return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])

    incremental.store_clean_orders(cleaning.clean_orders(orders([f"o{i}" for i in range(200)], 1)), scratch_dir)
    late = orders(["o7", "o900", "o900", "o901", None], 1000)
    found = incremental.late_key_violations(spark, scratch_dir, late)
    assert {tuple(r) for r in found.collect()} == {("o7", 1, "stored"), ("o900", 2, "repeated"), (None, 1, "null")}
    assert len([f for f in found.inputFiles() if "bucket=" in f]) < 11  # of 11 buckets
    assert incremental.late_key_violations(spark, scratch_dir, late.limit(0)).count() == 0
