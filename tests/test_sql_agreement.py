"""Every job that has a plain-SQL statement of its result must agree with DuckDB."""

import pytest

from compare import diff, duck
from orderlens import jobs
from orderlens.plans.statements import SQL_STATEMENTS

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    want = duck(root).execute(SQL_STATEMENTS[name]).fetchall()
    got = getattr(jobs, name)(spark, root).collect()
    assert diff(got, want) == ""
