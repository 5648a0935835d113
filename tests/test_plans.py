"""Physical plans: validation stays in the JVM, numbering and rolling never
move whole rows into one partition, and scans read only needed columns."""

import os

from rillet.operators import archive, numbering, orders
from rillet.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_has_no_python(spark, data_dir):
    df = batch.validate_orders(spark, os.path.join(data_dir, "sf0.001"), cutoff="2026-03-02")
    plan = _plan(df)
    assert not any(n in plan for n in PYTHON_NODES)


def test_validation_scans_only_needed_columns(spark, data_dir):
    df = batch.count_rows(spark, os.path.join(data_dir, "sf0.001"), cutoff="2026-03-02")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "order_topic" in line]
    assert scans and all("msg_key" not in s and "ts_type" not in s for s in scans)


def test_numbering_moves_no_rows_to_one_partition(spark):
    rows = [(p, o, "x") for p in range(3) for o in range(0, 3000, 7)]
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, value STRING")
    numbered = numbering.number_rows(df, block=100)
    numbered.collect()
    plan = _plan(numbered)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 3])
            # Only the per-partition totals meet in one partition.
            assert "keys=[part_id" in below and "_rank_n" in below, below
    assert not any(n in plan for n in PYTHON_NODES)


def test_rolling_moves_no_rows_to_one_partition(spark):
    rows = [(0, o, "abc") for o in range(500)]
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, line STRING")
    rolled = archive.roll_by_size(df, 100, block=64)
    rolled.collect()
    assert "SinglePartition" not in _plan(rolled)


def test_parse_binds_the_split_once(spark):
    df = spark.createDataFrame([(0, 0, "1\t2\t3\t4\t5\t2026-03-02")], "part_id INT, msg_offset LONG, value STRING")
    plan = orders.validate_orders(df, "2026-03-01")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
