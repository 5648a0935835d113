import datetime as dt

from pyspark.sql import types as T

from rillet.operators import keyed
from rillet.sources import changes

CELLS = T.StructType([T.StructField(c, T.StringType()) for c in ("row_key", "family", "qualifier", "value")])


def test_last_write_wins(spark, scratch):
    path = f"{scratch}/t"
    for v in ["plum", "teal", "amber"]:
        changes.append(spark.createDataFrame([("colour", "cf", "words", v)], CELLS), path)
    for v in ["9", "10"]:
        changes.append(spark.createDataFrame([("n", "cf", "counts", v)], CELLS), path)
    got = {(r.row_key, r.qualifier): r.value for r in changes.newest(spark.read.parquet(path), keyed.CELL_KEY).collect()}
    assert got == {("colour", "words"): "amber", ("n", "counts"): "10"}


def test_latest_cells_conflict_and_versions(spark):
    ts1, ts2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("a", "cf", "counts", ts1, "3"),
        ("a", "cf", "counts", ts2, "9"),
        ("a", "cf", "counts", ts2, "10"),
        ("a", "cf", "counts", ts2, "10"),
        ("b", "cf", "words", ts1, "b"),
    ]
    df = spark.createDataFrame(rows, "row_key STRING, family STRING, qualifier STRING, cell_ts TIMESTAMP, value STRING")
    got = {(r.row_key, r.qualifier): (r.value, r.conflict, r.versions) for r in keyed.latest_cells(df).collect()}
    assert got == {("a", "counts"): ("9", True, 2), ("b", "words"): ("b", False, 1)}


def test_cells_to_counts_digits_only(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = [(k, "cf", "counts", ts, v) for k, v in [("a", "10"), ("b", " 7"), ("c", "1e3"), ("d", "")]] + [("e", "cf", "words", ts, "e")]
    df = spark.createDataFrame(rows, "row_key STRING, family STRING, qualifier STRING, cell_ts TIMESTAMP, value STRING")
    got = {r.row_key: r["count"] for r in keyed.cells_to_counts(keyed.latest_cells(df)).collect()}
    assert got == {"a": 10, "b": None, "c": None, "d": None, "e": None}


def test_to_cells_skips_null_and_empty(spark):
    df = spark.createDataFrame([("July", 3), ("", 2), (None, 1)], "word STRING, count LONG")
    got = sorted((r.row_key, r.qualifier, r.value) for r in keyed.to_cells(df).collect())
    assert got == [("July", "counts", "3"), ("July", "words", "July")]


def test_merge_cells_replaces_written_cells_only(spark):
    stored = spark.createDataFrame(
        [("a", "cf", "words", "a"), ("a", "cf", "counts", "1"), ("a", "cf", "word", "x"), ("b", "cf", "counts", "4")], CELLS
    )
    writes = spark.createDataFrame([("a", "cf", "counts", "2"), ("c", "cf", "counts", "1")], CELLS)
    got = sorted(map(tuple, keyed.merge_cells(stored, writes).collect()))
    assert got == [
        ("a", "cf", "counts", "2"),
        ("a", "cf", "word", "x"),
        ("a", "cf", "words", "a"),
        ("b", "cf", "counts", "4"),
        ("c", "cf", "counts", "1"),
    ]
    again = sorted(map(tuple, keyed.merge_cells(keyed.merge_cells(stored, writes), writes).collect()))
    assert again == got


def test_reset_counts_add_up_within_and_across_days(spark):
    day = lambda d, h: dt.datetime(2026, 2, d, h)
    rows = [("tide", day(1, 1), "5"), ("tide", day(1, 2), "2"), ("tide", day(1, 3), "9"), ("tide", day(3, 1), "1"), ("tide", day(3, 1), "4")]
    rows += [("reef", day(1, 1), "7"), ("reef", day(2, 1), "7"), ("reef", day(2, 2), "7\n"), ("reef", day(2, 3), "12345678901")]
    cells = spark.createDataFrame([(k, "cf", "counts", t, v) for k, t, v in rows + rows], "row_key STRING, family STRING, qualifier STRING, cell_ts TIMESTAMP, value STRING")
    got = {tuple(r) for r in keyed.repair_reset_counts(cells).collect()}
    assert got == {("tide", 2, 4, 18), ("reef", 0, 7, 7)}
