import random

import numpy as np
import pytest

from rillet.operators import archive


def greedy_segments(sizes, max_bytes):
    seg, fill, out = 0, 0, []
    for s in sizes:
        out.append(seg)
        fill += s
        if fill >= max_bytes:
            seg, fill = seg + 1, 0
    return out


def test_seven_equal_lines(spark):
    line = "7001982|31|640|12|1|2026-03-04 08:15:00"
    df = spark.createDataFrame([(0, i, line) for i in range(7)], "part_id INT, msg_offset LONG, line STRING")
    got = [r.segment for r in archive.roll_by_size(df, 100).orderBy("msg_offset").collect()]
    assert got == [0, 0, 0, 1, 1, 1, 2]


def test_roll_by_size_matches_greedy_across_chunks(spark):
    rnd = random.Random(5)
    rows = []
    for p in range(3):
        offs = sorted(rnd.sample(range(5000), 400))
        for o in offs:
            rows.append((p, o, "x" * rnd.choice([3, 9, 20, 41, 90, 1])))
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, line STRING").repartition(4)
    for max_bytes in (50, 137, 1000):
        got = {(r.part_id, r.msg_offset): r.segment for r in archive.roll_by_size(df, max_bytes, block=97).collect()}
        ordered = sorted(rows)
        want = greedy_segments([len(line) + 1 for _, _, line in ordered], max_bytes)
        assert [got[(p, o)] for p, o, _ in ordered] == want


def test_equal_lines_never_merge(spark):
    # Walks from different lines stay apart when all lines are equal.
    rows = [(0, i, "abcde") for i in range(500)]
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, line STRING")
    got = [r.segment for r in archive.roll_by_size(df, 100, block=33).orderBy("msg_offset").collect()]
    assert got == greedy_segments([6] * 500, 100)


def test_composed_fills_equal_those_of_all_lines():
    rnd = random.Random(8)
    for _ in range(300):
        sizes = np.array([rnd.choice([1, 4, 9, 30, 120]) for _ in range(rnd.randint(3, 40))])
        a, b = sorted(rnd.sample(range(1, len(sizes)), 2))
        max_bytes = rnd.choice([10, 60, 100, 500, 5000])
        parts = [archive.fills_of(part, max_bytes) for part in (sizes[:a], sizes[a:b], sizes[b:])]
        for whole in (archive.fills_of(sizes, max_bytes), parts[0].then(parts[1]).then(parts[2]), parts[0].then(parts[1].then(parts[2]))):
            for fill in range(0, max_bytes, max(1, max_bytes // 50)):
                end, closed = fill, 0
                for size in sizes:
                    end, closed = (0, closed + 1) if end + size >= max_bytes else (end + size, closed)
                assert [int(x[0]) for x in whole.carry(np.array([fill]))] == [end, closed]


def test_a_table_without_lines(spark):
    assert archive.roll_by_size(spark.createDataFrame([], "part_id INT, msg_offset LONG, line STRING"), 100).count() == 0


def test_write_and_read_lines(spark, scratch):
    lines = ["a|b\r", "", "ü|x", "c"]
    df = spark.createDataFrame([(0, i, s, i // 2) for i, s in enumerate(lines)], "part_id INT, msg_offset LONG, line STRING, segment LONG")
    names = archive.write_lines(spark, df, f"{scratch}/out", tag="000001-", segment_col="segment")
    assert names == ["test_000001-000000000.log", "test_000001-000000001.log"]
    back = archive.read_lines(spark, f"{scratch}/out").orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in back] == [
        ("test_000001-000000000.log", 1, "a|b\r"),
        ("test_000001-000000000.log", 2, ""),
        ("test_000001-000000001.log", 1, "ü|x"),
        ("test_000001-000000001.log", 2, "c"),
    ]
    with open(f"{scratch}/out/test_000001-000000000.log", "rb") as f:
        assert f.read() == b"a|b\r\n\n"


def test_trace_line(spark):
    df = spark.createDataFrame([("1", "2", "3", "", "5", "2021-05-27", 7)], "id STRING, memberid STRING, totalprice STRING, preprice STRING, sendpay STRING, createdate STRING, seq LONG")
    got = df.select(archive.trace_line().alias("t")).first().t
    assert got == "msg = [1, 2, 3, , 5, 2021-05-27] ----@-@-@-@-@--------counter = 7"


def test_split_archive_lines(spark):
    df = spark.createDataFrame([("a|b|c|d|e|f",), ("a|x|b|c|d|e|f",), ("|||||",)], "line STRING")
    rows = {r.line: r for r in archive.split_archive_lines(df).collect()}
    assert rows["a|b|c|d|e|f"].ok and rows["a|b|c|d|e|f"].createdate == "f"
    assert not rows["a|x|b|c|d|e|f"].ok and rows["a|x|b|c|d|e|f"].id is None
    assert rows["|||||"].ok and rows["|||||"].id == ""


def test_busy_segment_is_split_over_files(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [(0, i, t0 + dt.timedelta(seconds=i % 5 if i < 900 else 60 + i % 7), f"l{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, msg_ts TIMESTAMP, line STRING")
    seg = archive.roll_by_time(df, "1 minute")
    spread = archive.by_segment(seg, "segment_start")
    per_task = spread.groupBy(F.spark_partition_id().alias("p"), "segment_start").count().collect()
    busy = [r for r in per_task if r.segment_start == t0]
    assert len(busy) >= 5 and sum(r["count"] for r in busy) == 900
    assert sum(r["count"] for r in per_task if r.segment_start != t0) == 100
    tasks = spread.select("msg_offset", F.spark_partition_id().alias("p")).collect()
    assert [r.msg_offset for r in sorted(tasks, key=lambda r: r.p)] == list(range(1000))


def test_differences_name_the_files_concerned(spark):
    kind = "line STRING, file_name STRING"
    orders = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("c", "2"), ("d", "2"), ("d", "2")], kind)
    found = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("b", "2"), ("b", "2"), ("d", "2"), ("x", "1")], kind)
    got = sorted(map(tuple, archive.archive_differences(orders, found).collect()))
    assert got == [("b", 1, 3, ["1", "2"]), ("c", 1, 0, ["2"]), ("d", 2, 1, ["2"]), ("x", 0, 1, ["1"])]
    assert archive.archive_differences(orders, orders).count() == 0


@pytest.mark.parametrize("name", ["_hidden", ".hidden", "a/b"])
def test_names_that_would_not_be_read_are_refused(name):
    with pytest.raises(ValueError):
        archive.Layout(prefix=name)
