"""Scores and ranks among all rows, worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators.ranking import equal_groups, rows_below, running_totals
from orderlens.plans.reports import customer_scores


def test_rows_below_counts_equal_values_once(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, None, 5, 5, 1, 9, None]], "v int")
    found = {r.value: (r.rows, r.below) for r in rows_below(df, "v").collect()}
    assert found == {None: (2, 0), 1: (2, 2), 5: (3, 4), 9: (1, 7)}


def test_groups_without_a_value_begin_with_the_next(spark):
    df = spark.createDataFrame([(v,) for v in [1] * 7 + [2, 3, 4]], "v int")
    assert equal_groups(df, "v", 5) == [2, 2, 2, 3]
    assert equal_groups(df.limit(0), "v", 3) == [None, None]


def test_customer_scores_with_ties_and_missing_dates(spark):
    # Made up: ten persons, seven of whom bought once.
    day = dt.datetime(2021, 3, 1)
    dates = [None, None, day, day, day, day, day + dt.timedelta(1), day + dt.timedelta(2), day + dt.timedelta(3), day + dt.timedelta(4)]
    orders = [1, 1, 1, 1, 1, 1, 1, 2, 3, 3]
    revenue = [Decimal(x) for x in ["0.00", "1.00", "2.00", "3.00", "4.00", "5.00", "6.00", "7.00", "8.00", "8.00"]]
    rows = [(f"p{i}", n, total, None, last) for i, (n, total, last) in enumerate(zip(orders, revenue, dates))]
    lifetime = spark.createDataFrame(rows, "customer_unique_id string, orders long, total_revenue decimal(28,2), "
                                           "first_purchase timestamp_ntz, last_purchase timestamp_ntz")
    found = {r.customer_unique_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in customer_scores(lifetime).collect()}
    assert [found[f"p{i}"] for i in range(10)] == [
        (1, 1, 1), (1, 1, 1), (2, 1, 2), (2, 1, 2), (2, 1, 3), (2, 1, 3), (4, 1, 4), (4, 4, 4), (5, 5, 5), (5, 5, 5)]
    assert customer_scores(lifetime.limit(0)).collect() == []


def test_running_totals_number_all_rows_in_order(spark):
    rows = [(i, i * 7 % 5) for i in range(40)]
    df = spark.createDataFrame(rows, "k int, amount long").repartition(6)
    found = {r.k: (r.position, r.total_before, r.grand_total)
             for r in running_totals(df, [F.desc("amount"), F.asc("k")], "amount").collect()}
    before, want = 0, {}
    for position, (k, amount) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        want[k] = (position, before, 80)
        before += amount
    assert found == want
    assert running_totals(df.limit(0), [F.asc("k")], "amount").collect() == []
