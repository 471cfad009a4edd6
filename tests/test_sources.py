from compare import diff
from orderlens import jobs
from orderlens.operators.contract import conform, snake_case
from orderlens.schemas import RAW_SCHEMAS, RAW_TABLES
from orderlens.sources.files import write_csv
from orderlens.sources.raw import raw_ingest, read_raw, read_raw_csv

# A made-up export: BOM before the header, columns out of order, an NA token, a doubled
# quote inside a quoted city, a zip code with a leading zero and a NaN weight.
CUSTOMERS_CSV = ('\ufeffcustomer_unique_id,customer_id,customer_city,customer_state,customer_zip_code_prefix\n'
                 'u1,c1,"sao ""paulo"", centro",SP,01234\n'
                 'u2,NA,rio,RJ,55555\n')
PRODUCTS_CSV = ("product_id,product_category_name,product_weight_g,product_photos_qty\n"
                "p1,toys,NaN,3\np2,,1.5,x\n")


def test_raw_csv_reader(spark, scratch_dir):
    with open(f"{scratch_dir}/customers.csv", "w", encoding="utf-8") as fh:
        fh.write(CUSTOMERS_CSV)
    got = read_raw_csv(spark, f"{scratch_dir}/customers.csv", RAW_SCHEMAS["shop_customers"]).select(
        *RAW_SCHEMAS["shop_customers"].names).collect()
    assert diff(got, [("c1", "u1", "01234", 'sao "paulo", centro', "SP"), (None, "u2", "55555", "rio", "RJ")]) == ""
    with open(f"{scratch_dir}/products.csv", "w", encoding="utf-8") as fh:
        fh.write(PRODUCTS_CSV)
    prods = {r.product_id: r for r in read_raw_csv(spark, f"{scratch_dir}/products.csv",
                                                   RAW_SCHEMAS["shop_products"]).collect()}
    assert prods["p1"].product_weight_g is None and prods["p1"].product_photos_qty == 3
    assert prods["p2"].product_category_name is None and prods["p2"].product_photos_qty is None
    assert "product_length_cm" not in prods["p2"]


def test_conform_names_and_types(spark):
    df = spark.createDataFrame([("o1", "3", "2.5")], "`Order ID` string, `orderItemId` string, `Price` string")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("order_item_id", T.IntegerType()),
                           T.StructField("price", T.DoubleType()), T.StructField("seller_id", T.StringType())])
    assert conform(df, schema).collect()[0] == ("o1", 3, 2.5, None)
    assert snake_case("Order Item-ID") == "order_item_id"


def test_raw_ingest_records_missing_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.table_name: (r.status, r.row_count) for r in raw_ingest(spark, {
        "shop_orders": f"{root}/shop_orders.parquet", "nowhere": f"{root}/no_such_table.parquet"}).collect()}
    assert got["nowhere"] == ("missing", None)
    assert got["shop_orders"] == ("loaded", read_raw(spark, root, "shop_orders").count())


def test_jobs_start_from_csv_as_from_parquet(spark, data_dir, scratch_dir):
    parquet = f"{data_dir}/sf0.001"
    for name in RAW_TABLES:
        write_csv(read_raw(spark, parquet, name), f"{scratch_dir}/{name}.csv")
    for job in (jobs.raw_ingest, jobs.table_shape, jobs.column_types, jobs.null_counts, jobs.duplicate_rows, jobs.leading_key_probe,
                jobs.top_null_columns, jobs.distinct_counts_approx, jobs.raw_validation, jobs.sample_export, jobs.full_refresh):
        assert diff(job(spark, scratch_dir).collect(), job(spark, parquet).collect()) == "", job.__name__
