import datetime as dt

from rillet.sources import topics


def test_from_kafka_renames_to_envelope(spark):
    # A made-up record shaped like Spark's Kafka source output.
    df = spark.createDataFrame(
        [(bytearray(b"7"), bytearray(b"1\t2\t3\t4\t5\t2026-03-02"), "orders", 2, 41, dt.datetime(2026, 3, 2), 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP, timestampType INT",
    )
    env = topics.from_kafka(df)
    assert env.schema == topics.ENVELOPE
    row = env.first()
    assert (row.part_id, row.msg_offset, bytes(row.msg_key)) == (2, 41, b"7")


def test_kafka_records_are_text(spark):
    df = spark.createDataFrame([("7", "a\tb")], "msg_key STRING, value STRING")
    assert topics.kafka_records(df).columns == ["key", "value"]


def test_resume_and_tail_positions(spark):
    rows = [(p, o, dt.datetime(2026, 3, 2), 0, None, bytearray(b"x")) for p in (0, 1, 2) for o in range(10)]
    topic = spark.createDataFrame(rows, topics.ENVELOPE)
    offsets = spark.createDataFrame(
        [("g", "t", 0, 4, 7, None), ("g", "t", 1, None, 2, None), ("h", "t", 2, 9, 9, None)], topics.OFFSETS
    )
    resumed = topics.read_topic(topic, offsets, "g", "t").collect()
    assert sorted((r.part_id, r.msg_offset) for r in resumed if r.part_id == 0)[0] == (0, 4)
    assert sum(r.part_id == 1 for r in resumed) == 10  # NULL commit: read whole
    assert sum(r.part_id == 2 for r in resumed) == 10  # no row for g: read whole
    tailed = topics.tail_topic(topic, offsets, "g", "t").collect()
    assert min(r.msg_offset for r in tailed if r.part_id == 0) == 7
    assert min(r.msg_offset for r in tailed if r.part_id == 1) == 2
