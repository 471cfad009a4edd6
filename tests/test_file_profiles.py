"""Profiles of a table that grows file by file."""

import glob
import os

from orderlens.operators.file_profiles import profile_growing_table
from orderlens.operators.profile import null_counts

SCHEMA = "id long, name string, size double"


def _write(spark, path, start, end):
    rows = [(i, None if i % 3 == 0 else f"n{i % 50}", float("nan") if i % 10 == 0 else float(i % 7)) for i in range(start, end)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.mode("append").parquet(path)


def _profile(spark, path, store):
    return {r.column_name: (r.row_count, r.null_count, r.approx_distinct)
            for r in profile_growing_table(spark.read.schema(SCHEMA).parquet(path), store).collect()}


def test_only_new_files_are_read(spark, scratch_dir):
    path, store = f"{scratch_dir}/table", f"{scratch_dir}/profiles"
    _write(spark, path, 0, 400)
    assert _profile(spark, path, store) == {"id": (400, 0, 400), "name": (400, 134, 50), "size": (400, 40, 8)}

    # Bytes made up for the test stand where the profiled files were: reading these would fail.
    for file in glob.glob(f"{path}/part-*"):
        os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))
        with open(file, "wb") as f:
            f.write(b"not a table")
    _write(spark, path, 300, 1000)
    grown = _profile(spark, path, store)
    assert grown["name"] == (1100, 134 + 234, 50) and grown["size"] == (1100, 110, 8)
    assert grown["id"][:2] == (1100, 0) and abs(grown["id"][2] - 1000) <= 30
    assert _profile(spark, path, store) == grown


def test_profile_equals_one_of_the_whole_table(spark, data_dir, scratch_dir):
    orders = spark.read.parquet(f"{data_dir}/odd/shop_orders.parquet")
    found = {r.column_name: r.null_count for r in profile_growing_table(orders, f"{scratch_dir}/profiles").collect()}
    assert found == {r.column_name: r.null_count for r in null_counts({"orders": orders}).collect()}


def test_files_that_are_gone_do_not_count(spark, scratch_dir):
    path, store = f"{scratch_dir}/table", f"{scratch_dir}/profiles"
    _write(spark, f"{path}/day=1", 0, 40)
    _write(spark, f"{path}/day=2", 40, 60)
    _profile(spark, f"{path}/day=*", store)
    assert _profile(spark, f"{path}/day=2", store)["id"] == (20, 0, 20)
    assert _profile(spark, f"{path}/day=1", store)["id"] == (40, 0, 40)
