"""Enrichment gives the same result when the catalogue is too large to broadcast."""

import pytest

from compare import diff, duck
from orderlens import jobs
from orderlens.plans.statements import CATEGORY_REVENUE_INSIGHTS_SQL, ENRICHED_ORDERS_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrichment_without_broadcast_matches_sql(spark, data_dir, folder):
    root, setting = f"{data_dir}/{folder}", "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        result = jobs.enrich(spark, root)
        found = result.enriched.collect(), result.categories.collect()
    finally:
        spark.conf.set(setting, before)
    con = duck(root)
    assert diff(found[0], con.execute(ENRICHED_ORDERS_SQL).fetchall()) == ""
    assert diff(found[1], con.execute(CATEGORY_REVENUE_INSIGHTS_SQL).fetchall()) == ""
