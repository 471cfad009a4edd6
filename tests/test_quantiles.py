import random

import numpy as np
import pytest

from orderlens.operators import quantiles as Q


def brute(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return float(np.quantile(np.array(vals, dtype=float), q, method="linear"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.choice([1, 2, 7, 500, 30000])
    a = [rng.choice([None, float(rng.randint(-5, 50)), rng.random() * 1000]) for _ in range(n)]
    b = [float(rng.randint(0, 3)) if rng.random() < 0.9 else None for _ in range(n)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    for q in (0.0, 0.5, 0.99, 1.0):
        got = Q.exact_percentiles(df, ["a", "b"], q)
        for col, vals in (("a", a), ("b", b)):
            want = brute(vals, q)
            assert (got[col] is None and want is None) or got[col] == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_exact_percentile_on_documented_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,)], "v double")
    assert Q.exact_percentiles(df, ["v"], 0.99)["v"] == pytest.approx(97.09)


def test_column_of_many_distinct_values(spark):
    df = spark.range(1_200_001).selectExpr("(id * 7919) % 1200001 as v")
    assert Q.exact_percentiles(df, ["v"], 0.99)["v"] == 1_188_000


def test_weighted_rows_count_as_often(spark):
    df = spark.createDataFrame([(1.0, 3), (5.0, 1), (None, 9)], "v double, w long")
    assert Q.exact_percentiles(df, ["v"], 0.5, "w")["v"] == 1.0 and Q.exact_percentiles(df, ["v"], 1.0, "w")["v"] == 5.0


def test_grouped_exact_percentile(spark):
    rng = random.Random(11)
    rows = []
    groups = {"hot": 20000, "small": 3, "one": 1, "nulls": 4}
    for g, n in groups.items():
        for _ in range(n):
            rows.append((g, None if g == "nulls" else float(rng.randint(0, 400))))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.percentile, r.n) for r in Q.grouped_exact_percentile(df, ["g"], "v", 0.99).collect()}
    for g in groups:
        want = brute([v for gg, v in rows if gg == g], 0.99)
        assert (g not in got and want is None) or got[g][0] == pytest.approx(want)
