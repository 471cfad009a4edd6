import datetime as dt
from decimal import Decimal

import pytest

from compare import diff
from orderlens.operators.profile import leading_files
from orderlens.plans import publish, staging
from orderlens.sources.catalog import qualified, replace_contents
from orderlens.sources.files import read_csv, write_csv

SCHEMA = ("id string, note string, t timestamp_ntz, amount decimal(28,2), share double, n bigint, "
          "flag boolean")

# Made-up rows for the test: text with commas, quotes, line breaks, empty text and NULLs.
ROWS = [
    ("a", 'say "hi", then leave', dt.datetime(2021, 1, 2, 3, 4, 5), Decimal("10.50"), 0.1, 1, True),
    ("b", "two\nlines", None, Decimal("-0.01"), None, None, False),
    ("c", "", dt.datetime(2020, 2, 29, 23, 59, 59), None, 1e-9, 0, None),
    ("d", None, None, Decimal("0.00"), 123456.789, -5, True),
    ("e", " padded ", dt.datetime(2022, 12, 31, 0, 0, 0), Decimal("99999999.99"), 0.0, 7, False),
]


def test_csv_round_trip_loses_nothing(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch_dir}/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert diff(back.collect(), ROWS) == ""
    write_csv(df.limit(2), path)  # a rerun replaces earlier output
    assert read_csv(spark, path, df.schema).count() == 2


def test_publish_replaces_and_counts(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = dict(publish.publish_tables(spark, {"t1": df, "t2": df.limit(1)}, scratch_dir).collect())
    again = dict(publish.publish_tables(spark, {"t1": df, "t2": df.limit(1)}, scratch_dir).collect())
    assert first == again == {"t1": 5, "t2": 1}


def test_sample_is_first_rows_by_order(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in [5, 3, 9, 1, 7]], "k long, v string")
    got = publish.sample_rows(df, 3, ["k"]).collect()
    assert [(r.sample_row, r.k) for r in got] == [(1, 1), (2, 3), (3, 5)]


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_sample_in_storage_order_reads_only_leading_files(spark, scratch_dir, kind):
    path = f"{scratch_dir}/a table.{kind}"
    for start in range(0, 60, 10):  # six files; a later one sorts after the earlier ones
        spark.range(start, start + 10, numPartitions=1).write.option("header", True).format(kind).save(f"{path}/part={start}")
    table = spark.read.option("header", True).format(kind).load(path)
    got = publish.sample_rows(table, 25, None).collect()
    assert [(r.sample_row, int(r.id)) for r in got] == [(i + 1, i) for i in range(25)]
    assert leading_files(table, 25).select("part").distinct().count() == 3
    assert len(publish.sample_rows(table, 1000, None).collect()) == 60


def test_ordered_sample_keeps_missing_values_first_and_ties(spark):
    df = spark.createDataFrame([(k,) for k in [None, 4, 2, 2, 2, 9]], "k int")
    assert [r.k for r in publish.sample_rows(df, 3, ["k"]).collect()] == [None, 2, 2]
    assert [r.k for r in publish.sample_rows(df, 1, ["k"]).collect()] == [None]


def _staging_inputs(spark):
    customers = spark.createDataFrame([("c1", "u1", "01234", "x", "SP"), ("c2", "u1", "55555", "y", "RJ")],
                                      "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix string, customer_city string, customer_state string")
    products = spark.createDataFrame([("p1", "toys", 1, 2, 3, 1.5, 2.0, 3.0, 4.25, False)],
                                     "product_id string, product_category_name string, product_name_lenght int, "
                                     "product_description_lenght int, product_photos_qty int, product_weight_g double, "
                                     "product_length_cm double, product_height_cm double, product_width_cm double, "
                                     "is_imputed boolean")
    orders = spark.createDataFrame([("o1", "c1", "delivered", None, None, None, None),
                                    ("o2", "c9", "shipped", None, None, None, None)],
                                   "order_id string, customer_id string, order_status string, "
                                   "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                                   "order_delivered_carrier_date timestamp_ntz, "
                                   "order_delivered_customer_date timestamp_ntz")
    enriched = spark.createDataFrame([("o1", Decimal("10.00"), Decimal("1.00"), 1, 10.0),
                                      ("o3", Decimal("5.00"), Decimal("0.00"), 2, 2.5)],
                                     "order_id string, order_revenue decimal(28,2), total_freight decimal(28,2), "
                                     "items_count bigint, average_item_price double")
    return customers, products, orders, enriched


def test_staging_load_is_repeatable_and_checked(spark):
    customers, products, orders, enriched = _staging_inputs(spark)
    db = "staging_test"
    first = dict(staging.load_staging(spark, customers, products, orders, enriched, db).collect())
    second = dict(staging.load_staging(spark, customers, products, orders, enriched, db).collect())
    assert first == second == {"stg_customers": 2, "stg_products": 1, "stg_orders": 2, "stg_order_revenue": 2}
    report = dict(staging.staging_check_report(spark, db).collect())
    assert report == {"current_database": db, "stg_customers_rows": "2", "stg_products_rows": "1",
                      "stg_orders_rows": "2", "stg_order_revenue_rows": "2", "missing_order_id": "0",
                      "duplicate_order_ids_count": "0", "revenue_not_in_orders": "1",
                      "orders_with_missing_customer": "1"}
    summary = staging.revenue_summary(spark.table(qualified(db, "stg_order_revenue"))).first()
    assert (summary.order_rows, summary.total_revenue, summary.avg_order_revenue) == (2, Decimal("15.00"), 7.5)


def test_staging_report_looks_for_missing_ids_only_where_files_hold_some(spark):
    customers, products, orders, enriched = _staging_inputs(spark)
    db = "staging_missing"
    counts = staging.load_staging(spark, customers, products, orders, enriched, db)
    # A row without an id, which a load would refuse, put into the table past the check.
    replace_contents(spark.createDataFrame([(None,), ("o1",), (None,)], "order_id string")
                     .selectExpr("order_id", "1.0 order_revenue", "1.0 total_freight", "1 items_count", "1.0 avg_item_price"), db, "stg_order_revenue")
    report = staging.staging_check_report(spark, db)
    assert dict(report.collect()).items() >= {"missing_order_id": "2", "stg_order_revenue_rows": "3"}.items()
    assert "PushedFilters: [IsNull(order_id)]" in report._jdf.queryExecution().executedPlan().toString()
    assert dict(staging.staging_check_report(spark, db, counts).collect())["stg_order_revenue_rows"] == "2"  # as they were loaded


def test_staging_refuses_repeated_revenue_keys(spark):
    import pytest

    from orderlens.operators.keys import KeyViolation

    customers, products, orders, enriched = _staging_inputs(spark)
    with pytest.raises(KeyViolation):
        staging.load_staging(spark, customers, products, orders, enriched.unionByName(enriched), "staging_bad")


def test_staging_reattaches_existing_folders(spark):
    # A catalog that forgets its tables (as the in-memory one does between sessions)
    # must not block the next load: the folders are re-attached and replaced.
    customers, products, orders, enriched = _staging_inputs(spark)
    db = "staging_reattach"
    staging.load_staging(spark, customers, products, orders, enriched, db).collect()
    for table in ["stg_customers", "stg_products", "stg_orders", "stg_order_revenue"]:
        spark.sql(f"DROP TABLE {qualified(db, table)}")
    again = dict(staging.load_staging(spark, customers.limit(1), products, orders, enriched, db).collect())
    assert again == {"stg_customers": 1, "stg_products": 1, "stg_orders": 2, "stg_order_revenue": 2}


def test_a_new_load_leaves_readers_of_the_earlier_one_alone(spark):
    customers, products, orders, enriched = _staging_inputs(spark)
    db = "staging_readers"
    staging.load_staging(spark, customers, products, orders, enriched, db).collect()
    report, rows = staging.staging_check_report(spark, db), spark.table(qualified(db, "stg_customers"))
    other = spark.newSession()
    staging.load_staging(other, *(df.limit(1) for df in (customers, products, orders, enriched)), db).collect()
    assert dict(report.collect())["stg_customers_rows"] == "2"
    assert {r.customer_id for r in rows.collect()} == {"c1", "c2"}
    assert dict(staging.staging_check_report(other, db).collect())["stg_customers_rows"] == "1"
