"""Recovery jobs against plain versions, on rows made up for these tests."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rillet.operators import archive, orders
from rillet.plans import pipelines, recovery


def test_topic_from_archive_lines(spark, scratch):
    # Made-up archive files: a repeated line, a pipe in a field, a cut line.
    fields = lambda i: f"{i % 7}|m{i}|10||1|2026-03-02"
    lines = [(f"test_{i // 40}-{i // 20}.log", i % 20 + 1, fields(i)) for i in range(90)]
    lines += [("test_9-0.log", 1, fields(0)), ("test_9-0.log", 2, fields(0)), ("test_9-0.log", 3, "1|2|3|4|5|6|7"), ("test_9-0.log", 4, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    topic = recovery.restore_topic(spark, df, scratch, n=3).collect()
    left = [r["line"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()]
    assert Counter([r["value"].replace("\t", "|") for r in topic] + left) == Counter(line for _, _, line in lines)
    assert sorted(left) == ["", "1|2|3|4|5|6|7"]
    parts, keys = defaultdict(list), defaultdict(list)
    for r in sorted(topic, key=lambda r: r["msg_offset"]):
        parts[r["part_id"]].append(r["msg_offset"])
        keys[r["msg_key"]].append(r)
    assert all(found == list(range(len(found))) for found in parts.values()) and set(parts) <= {0, 1, 2}
    for key, found in keys.items():
        assert len({r["part_id"] for r in found}) == 1
        assert [r["value"].replace("\t", "|") for r in found] == [line for _, _, line in lines if line.count("|") == 5 and line.split("|")[0] == key]


def test_restored_topic_and_quarantine_add_up(spark, data_dir, scratch):
    topic = recovery.restore_topic_from_archive(spark, os.path.join(data_dir, "odd"), out=scratch)
    lines = archive.read_plain_lines(spark, pipelines.live_folders(spark, f"{scratch}/archive")).count()
    assert topic.count() + spark.read.parquet(f"{scratch}/quarantine").count() == lines


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("1,2,3,4,5,2026-03-02", ("1", "2", "3", "4", "5", "2026-03-02")),
        ("1\t2\t3\t4\t5\t2026/03/02\tmore\t\t", ("1", "2", "3", "4", "5", "2026-03-02")),
        ("1\t2\t3\t4\t2026/3/2", ("1", "2", "3", "4", "", "2026-3-2")),
        ("1\t2\t3\t4\t5", None),
        ("1\t2", None),
        ("", None),
        (None, None),
    ],
)
def test_repaired_fields(spark, text, want):
    found = orders.repair_orders(spark.createDataFrame([(7, text)], "part_id int, value string")).collect()
    assert [tuple(r) for r in found] == ([(7, *want)] if want else [])


def test_loaded_and_unconverted_orders_add_up_over_many_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    loaded = pipelines.load_order_table(spark, folder, out=scratch, rows_per_batch=500)
    rest = sum(spark.read.parquet(f"{scratch}/unconverted/{d}").count() for d in os.listdir(f"{scratch}/unconverted"))
    assert loaded.count() + rest == pipelines.stream_count_rows(spark, folder).first()[0]
    day = loaded.agg(F.min("order_day")).first()[0]
    assert "PartitionFilters: [isnotnull(order_day" in loaded.where(F.col("order_day") == day)._jdf.queryExecution().toString()


def test_counts_of_a_topic_stored_as_a_folder(spark, scratch):
    # Made-up words in several files.
    words = [(0, i, ["reed", "pond", "reed "][i % 3]) for i in range(10)]
    rows = spark.createDataFrame(words, "part_id int, msg_offset long, value string").withColumn("value", F.col("value").cast("binary"))
    rows.repartition(3).write.parquet(f"{scratch}/word_topic.parquet")
    found = recovery.counts_from_checkpoint(spark, scratch).collect()
    assert sorted(map(tuple, found)) == [("pond", 3), ("reed", 4), ("reed ", 3)]
