"""The end-to-end refresh is restartable, and the command-line runner works."""

from compare import diff
from orderlens import jobs
from orderlens.__main__ import available_jobs, main


def test_refresh_after_a_partial_run_matches_a_clean_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = jobs.output_root(spark)
    first = jobs.full_refresh(spark, root, database="refresh_test").collect()
    # Leave stale, partial output behind as a stopped run would: a truncated table.
    clean = spark.read.parquet(f"{out}/contract/orders_cleaned")
    clean.limit(3).write.mode("overwrite").parquet(f"{out}/contract/orders_enriched_partial")
    spark.read.parquet(f"{out}/contract/orders_enriched").limit(5).write.mode("overwrite").parquet(
        f"{out}/contract/orders_enriched_tmp")
    spark.read.parquet(f"{out}/contract/orders_enriched_tmp").write.mode("overwrite").parquet(
        f"{out}/contract/orders_enriched")
    again = jobs.full_refresh(spark, root, database="refresh_test").collect()
    assert diff(again, first) == ""
    enriched = spark.read.parquet(f"{out}/contract/orders_enriched")
    assert diff(enriched.collect(), jobs.enriched_orders_frame(spark, root).collect()) == ""


def test_command_line_lists_and_runs(spark, data_dir, capsys):
    assert "enriched_orders" in available_jobs() and "enrich" not in available_jobs()
    assert main(["--list"]) == 0
    assert "cleaning_summary" in capsys.readouterr().out
