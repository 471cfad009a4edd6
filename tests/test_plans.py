"""Plan shape of every batch job: no cross products, no Python in the plan, and the
orders join of enrichment adds no shuffle beyond its two aggregations."""

import inspect

import pytest

from orderlens import jobs

# Jobs whose purpose is to write first (their returned frame reads the written table).
SKIP = {"full_refresh", "staging_load", "staging_row_counts", "staging_check_report", "revenue_summary",
        "contract_publish", "csv_export", "sample_export", "clean_orders", "clean_customers", "clean_products",
        "enriched_orders", "category_revenue_insights", "raw_ingest", "column_types", "distinct_counts_approx", "size_thresholds",
        "required_columns_check"}
JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and name not in SKIP
              and not name.endswith("_frame") and name != "enrich")

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_product_or_python(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [op for op in FORBIDDEN if op in plan] == []


def test_enrichment_plan_joins_on_existing_partitioning(spark, data_dir):
    df = jobs.enriched_orders_frame(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One shuffle for keep-first, one for the per-order aggregation; the join reuses both.
    assert plan.count("Exchange hashpartitioning(order_id") == 2
    assert "CartesianProduct" not in plan
