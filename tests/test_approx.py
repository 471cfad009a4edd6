"""Approximate jobs checked against brute force on their stated error bounds."""

import math
import random

import numpy as np

from orderlens import jobs
from orderlens.operators.profile import approx_distinct_counts
from orderlens.plans import reports


def test_approx_distinct_counts_bounds(spark):
    rng = random.Random(5)
    rows = [(f"k{rng.randint(0, 49)}", f"v{rng.randint(0, 60000)}", None if i % 7 == 0 else i % 97)
            for i in range(80000)]
    df = spark.createDataFrame(rows, "small string, large string, mid int")
    got = {r.column_name: r.approx_distinct for r in approx_distinct_counts({"t": df}).collect()}
    exact = {"small": len({r[0] for r in rows}), "large": len({r[1] for r in rows}),
             "mid": len({r[2] for r in rows if r[2] is not None})}
    assert got["small"] == exact["small"] and got["mid"] == exact["mid"]
    assert abs(got["large"] - exact["large"]) <= 0.05 * exact["large"]


def _line_values(spark, root):
    lines = jobs._lines(spark, root)
    rows = lines.select("product_weight_g", "item_volume_cm3").collect()
    weights = sorted(r[0] for r in rows if r[0] is not None and not math.isnan(r[0]))
    volumes = sorted(r[1] for r in rows if r[1] is not None and not math.isnan(r[1]))
    return weights, volumes


def _rank_ok(values, result, q, tol):
    n = len(values)
    if n == 0:
        return result is None
    if result not in values:
        return False
    lo = values.index(result)  # 0-based first rank of the value
    hi = n - 1 - values[::-1].index(result)
    target = q * n
    return any(abs((r + 1) - target) <= tol * n or abs(r - target) <= tol * n for r in range(lo, hi + 1))


def test_size_thresholds_approx_rank_bound(spark, data_dir):
    for folder in ["sf0.001", "odd"]:
        root = f"{data_dir}/{folder}"
        weights, volumes = _line_values(spark, root)
        got = jobs.size_thresholds_approx(spark, root).first()
        assert _rank_ok(weights, got.weight_p99, 0.99, 0.001 + 1.0 / max(len(weights), 1))
        assert _rank_ok(volumes, got.volume_p99, 0.99, 0.001 + 1.0 / max(len(volumes), 1))


def test_delivery_day_quantiles_are_exact_order_statistics(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clean = jobs.clean_orders_frame(spark, root)
    custs = jobs.clean_customers_frame(spark, root)
    pairs = custs.select("customer_id", "customer_state").distinct()
    joined = clean.filter("delivery_days IS NOT NULL").join(pairs, "customer_id").select("customer_state",
                                                                                          "delivery_days")
    by_state: dict = {}
    for r in joined.collect():
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    got = {r.customer_state: r for r in reports.delivery_days_quantiles(clean, custs).collect()}
    assert set(got) == set(by_state)
    for state, days in by_state.items():
        days = sorted(days)
        n = len(days)
        assert got[state].orders == n
        for q, name in [(0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")]:
            want = days[max(math.ceil(q * n), 1) - 1]
            assert getattr(got[state], name) == want
            assert want == int(np.quantile(np.array(days), q, method="inverted_cdf"))


def test_approx_distinct_counts_on_tables(spark, data_dir):
    for folder in ["sf0.01", "odd"]:
        tables = jobs._stored(spark, f"{data_dir}/{folder}")
        got = {(r.table_name, r.column_name): r.approx_distinct
               for r in approx_distinct_counts(tables).collect()}
        for name, df in tables.items():
            from pyspark.sql import functions as F

            exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
            for c in df.columns:
                e, a = exact[c], got[(name, c)]
                assert a == e if e < 100 else abs(a - e) <= 0.05 * e, (name, c, a, e)
