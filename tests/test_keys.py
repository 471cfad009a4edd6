from orderlens.operators import keys as K
from orderlens.operators.joins import orphan_count


def test_four_notions_of_duplicate(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,)], "k string")
    single = K.single_key_verdict(df, "k").first()
    assert (single.is_unique, single.unique_count, single.total) == (False, 1, 4)
    assert K.composite_key_verdict(df, ["k"]).first().unique_count == 2
    assert K.surplus_rows(df, ["k"]).first()[0] == 2
    assert K.repeated_keys(df, ["k"]).first()[0] == 1
    violations = {r.k: (r.row_count, r.violation) for r in K.key_violations(df, "k").collect()}
    assert violations == {"a": (3, "repeated"), None: (1, "null")}


def test_orphans_null_semantics(spark):
    child = spark.createDataFrame([("x",), ("y",), (None,), ("y",)], "k string")
    parent_with_null = spark.createDataFrame([("x",), (None,), ("x",)], "k string")
    parent = spark.createDataFrame([("x",)], "k string")
    assert tuple(orphan_count(child, "k", parent_with_null, "k").first()) == (4, 2)
    assert tuple(orphan_count(child, "k", parent, "k").first()) == (4, 3)
    assert tuple(orphan_count(child, "k", parent_with_null, "k", null_matches_null=False).first()) == (4, 3)


def test_empty_inputs_give_zero_counts(spark):
    empty = spark.createDataFrame([], "k string")
    assert K.surplus_rows(empty, ["k"]).first()[0] == 0
    assert K.repeated_keys(empty, ["k"]).first()[0] == 0
