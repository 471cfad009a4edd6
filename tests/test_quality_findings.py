"""The records behind failed checks add up to the checks' own counts."""

from __future__ import annotations

from collections import Counter

import pytest

from orderlens import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_findings_add_up_to_the_checks(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    findings = jobs.quality_findings(spark, root).collect()
    totals = Counter()
    for row in findings:
        totals[row.check_name] += row.row_count
        assert (row.order_item_id is not None) <= row.check_name.startswith("items_")
    assert len({row[:3] for row in findings}) == len(findings)
    checks = {row.check_name: row.value for row in jobs.raw_validation(spark, root).collect()}
    assert totals == {name: value for name, value in checks.items() if value}
