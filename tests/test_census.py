"""Key checks that share one pass over the tables."""

from pyspark.sql import functions as F

from orderlens.operators.census import TableKeys, key_census, key_facts
from orderlens.plans.validation import raw_validation
from orderlens.sources.raw import RawTables


def test_repeats_orphans_and_rules_of_small_tables(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,), (2,)], "id long")
    children = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), (None, 9), (None, 9)], "part string, parent long")
    census = key_census([
        TableKeys(parents, owns={"parent": ["id"]}),
        TableKeys(children, owns={"child": ["part", "parent"]}, refers={"parent": ["parent"]}, rules={"is b": F.col("part") == "b"})])
    found = {r[0]: tuple(r)[1:] for r in key_facts(census, ["parent", "child", "is b", "unused"]).collect()}
    # owned rows, surplus rows, repeated keys, referring rows, orphan rows
    assert found == {"parent": (4, 2, 1, 5, 3), "child": (5, 1, 1, 0, 0), "is b": (1, 0, 0, 0, 0), "unused": (0, 0, 0, 0, 0)}


def test_a_missing_value_is_no_orphan_where_a_parent_misses_it_too(spark):
    rows = spark.createDataFrame([(None,), ("",)], "k string")
    facts = key_facts(key_census([TableKeys(rows.where("k is null"), owns={"k": ["k"]}), TableKeys(rows, refers={"k": ["k"]})]), ["k"])
    assert facts.first().orphan_rows == 1


def test_raw_validation_reads_each_table_once(spark, data_dir):
    plan = raw_validation(RawTables(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4
    assert "lambda" not in plan  # which Spark would not compile


def test_rules_over_missing_values_hold_for_no_row(spark):
    rows = spark.createDataFrame([(None, None), (None, None), ("a", 1)], "k string, n int")
    facts = key_facts(key_census([TableKeys(rows, owns={"k": ["k"]}, rules={"small": F.col("n") < 1, "one": F.col("n") == 1})]), ["k", "small", "one"])
    assert [(r.name, r.owned_rows, r.repeated_keys) for r in facts.collect()] == [("k", 3, 1), ("small", 0, 0), ("one", 1, 0)]
