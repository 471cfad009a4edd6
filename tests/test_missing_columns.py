"""Column checks look at what is stored, through the jobs that users run."""

import pytest

from orderlens import jobs
from orderlens.operators.contract import MissingColumnsError
from orderlens.schemas import RAW_TABLES


@pytest.fixture()
def dataset(spark, data_dir, scratch_dir):
    """Copy the raw tables, with one of them changed, and return the copy's root."""
    def build(table, change, form="parquet"):
        for name in RAW_TABLES:
            df = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
            (change(df) if name == table else df).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return build


@pytest.mark.parametrize("job", ["required_columns_check", "enriched_orders"])
def test_jobs_stop_when_a_column_is_missing(spark, dataset, job):
    with pytest.raises(MissingColumnsError, match="freight_value"):
        getattr(jobs, job)(spark, dataset("shop_order_items", lambda df: df.drop("freight_value")))
    with pytest.raises(MissingColumnsError, match="price"):
        getattr(jobs, job)(spark, dataset("shop_order_items", lambda df: df.withColumnRenamed("price", "Price")))
    with pytest.raises(MissingColumnsError, match="product_weight_g"):
        getattr(jobs, job)(spark, dataset("shop_products", lambda df: df.drop("product_weight_g")))


def test_report_lists_every_required_column(spark, data_dir):
    rows = jobs.required_columns_check(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 18 and all(r.present for r in rows)
    assert {r.site: sum(x.site == r.site for x in rows) for r in rows} == {
        "order_revenue": 4, "item_product_join": 5, "product_metrics": 6, "category_insights": 3}


def test_category_insights_are_published_and_replaced(spark, data_dir):
    for _ in range(2):
        found = jobs.category_revenue_insights(spark, f"{data_dir}/sf0.001").collect()
        written = spark.read.parquet(f"{jobs.output_root(spark)}/category_revenue_insights").collect()
        assert sorted(found) == sorted(written)
    assert [r.category_revenue for r in found] == sorted((r.category_revenue for r in found), reverse=True)


def test_jobs_read_csv_exports(spark, data_dir, scratch_dir):
    from orderlens.sources.files import write_csv

    root = f"{data_dir}/sf0.001"
    for name in RAW_TABLES:
        write_csv(spark.read.parquet(f"{root}/{name}.parquet"), f"{scratch_dir}/{name}.csv")
    for job in (jobs.clean_orders_frame, jobs.order_revenue, jobs.null_keys):
        assert job(spark, root).exceptAll(job(spark, scratch_dir)).isEmpty()
