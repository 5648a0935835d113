"""Streams over small hand-made topics: stream equals batch across several
micro-batches, restarts continue state, replayed batches change nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillet.streaming.commits import BatchLog
from rillet.operators import archive, numbering
from rillet.plans import pipelines
from rillet.sources import topics
from rillet.operators import keyed
from rillet.streaming.state import distinct_stream

TS = dt.datetime(2026, 3, 2, 12, 0, 0)


def land(spark, folder, rows):
    df = spark.createDataFrame(
        [(p, o, TS, 0, None, None if v is None else bytearray(v.encode("utf-8"))) for p, o, v in rows],
        topics.ENVELOPE,
    )
    pipelines.land_backlog(spark, df, folder, rows_per_file=max(1, len(rows)))


def test_running_count_continues_across_batches_and_restart(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    batches = [["July", "by ", "July"], ["july", "by", "July"], ["by "]]
    expected = [[1, 1, 2], [1, 1, 3], [2]]
    offset = 0
    for words, want in zip(batches, expected):
        rows = [(0, offset + i, w) for i, w in enumerate(words)]
        land(spark, src, rows + rows[:1])  # a redelivered copy
        stream = topics.stream_topic(spark, src, max_files_per_trigger=1)
        msgs = topics.decoded(distinct_stream(stream.select("part_id", "msg_offset", "value")))
        pipelines.number_words(msgs.withColumnRenamed("value", "word"), out)
        got = BatchLog(spark, out).read("rows").where(F.col("msg_offset") >= offset).orderBy("msg_offset")
        assert [r["count"] for r in got.collect()] == want
        offset += len(words)


def _orders(n, start=0, part=0):
    return [(part, start + i, f"{start + i}\t{i % 3}\t100\t1\t0\t2026-03-0{2 + i % 3} 10:00:00") for i in range(n)]


def test_monitor_numbers_across_batches_without_gaps(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    rows = _orders(20) + _orders(15, part=1) + [(0, 100, "bad")]
    land(spark, src, rows[:12])
    pipelines.order_monitor_stream(topics.stream_topic(spark, src, max_files_per_trigger=1), out, "2026-03-01")
    land(spark, src, rows[12:] + rows[:3])  # later batch with redelivered copies
    pipelines.order_monitor_stream(topics.stream_topic(spark, src, max_files_per_trigger=1), out, "2026-03-01")
    got = pipelines.read_monitor(spark, out).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(35))
    assert len({(r.part_id, r.msg_offset) for r in got}) == 35
    assert got[0].trace.startswith("msg = [0, 0, 100, 1, 0, 2026-03-02 10:00:00]")


def test_monitor_replays_a_failed_batch_once(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(spark, src, _orders(10))
    land(spark, src, _orders(10, start=10))
    sink = pipelines._monitor_sink(out, max_bytes=200)
    calls = {"n": 0}

    def failing(batch_df, batch_id):
        calls["n"] += 1
        if batch_id == 1 and calls["n"] == 2:
            # Write the batch's outputs, then fail before its commit.
            numbered = numbering.number_rows(batch_df, distinct=False)
            numbered.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id:012d}")
            raise RuntimeError("made-up failure inside a micro-batch")
        sink(batch_df, batch_id)

    accepted = pipelines.accepted_stream(topics.stream_topic(spark, src, max_files_per_trigger=1), "2026-03-01")
    with pytest.raises(Exception):
        pipelines.run_stream(accepted, f"{out}/_checkpoint", failing)
    pipelines.run_stream(pipelines.accepted_stream(topics.stream_topic(spark, src, max_files_per_trigger=1), "2026-03-01"),
                   f"{out}/_checkpoint", sink)
    got = pipelines.read_monitor(spark, out).collect()
    assert sorted(r.seq for r in got) == list(range(20))
    assert pipelines.read_archive(spark, out).count() == 20


def test_key_counter_upserts_absolute_counts(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    for i, words in enumerate([["a", "b", "a", "", None], ["a", "café", "café"]]):
        land(spark, src, [(0, 10 * i + k, w) for k, w in enumerate(words)])
        pipelines.key_count_stream(topics.stream_topic(spark, src, max_files_per_trigger=1), out)
    later = {r.row_key for r in BatchLog(spark, out).read("changes", after=0).collect()}
    assert len(later) == 3 and "a" in later and "b" not in later  # only the changed keys
    got = {r.row_key: r.counts for r in keyed.cells_as_table(pipelines.read_cells(spark, out)).collect()}
    assert got == {"a": "3", "b": "1", "café": "1", "café": "1"}


def test_bytes_per_trigger_splits_batches(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    for start in (0, 10, 20):
        land(spark, src, _orders(10, start=start))
    stream = topics.stream_topic(spark, src, max_bytes_per_trigger=1)
    pipelines.order_monitor_stream(stream, out, "2026-03-01")
    commits = [n for n in os.listdir(f"{out}/_commits") if n.endswith(".json")]
    assert len(commits) == 3
    assert sorted(r.seq for r in pipelines.read_monitor(spark, out).collect()) == list(range(30))


def test_archive_survives_a_batch_without_accepted_orders(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(spark, src, [(0, 0, "bad"), (0, 1, None)])
    land(spark, src, _orders(5, start=2))
    stream = topics.stream_topic(spark, src, max_files_per_trigger=1)
    pipelines.order_monitor_stream(stream, out, "2026-03-01", max_bytes=1000)
    got = pipelines.read_monitor(spark, out).collect()
    assert sorted(r.seq for r in got) == list(range(5))
    assert len(os.listdir(f"{out}/files")) >= 1


def test_a_replayed_batch_is_read_again_without_effect(spark, scratch):
    """A run that dies after the sink's commit, before the stream's own, must
    go on after one restart."""
    source, out = f"{scratch}/in", f"{scratch}/out"
    spark.range(5).write.parquet(source)
    died = []

    def sink(batch, batch_id):
        log = BatchLog(spark, out)
        if log.place(batch_id, batch) is None:
            return
        log.publish(batch_id, {"rows": batch.count()})
        died.append(batch_id)
        raise RuntimeError("made up for this test")

    def run():
        stream = spark.readStream.schema("id LONG").parquet(source).dropDuplicates(["id"])
        stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start().awaitTermination()

    with pytest.raises(Exception, match="made up"):
        run()
    run()
    assert died == [0]
    assert [c["rows"] for c in BatchLog(spark, out).commits()] == [5]


def test_running_monitor_takes_new_messages_without_restart(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    rows = _orders(30)
    land(spark, src, rows[:10])
    query = pipelines.order_monitor_stream(topics.stream_topic(spark, src), out, "2026-03-01", interval="1 second")
    try:
        for end in (10, 20, 30):
            if end > 10:
                land(spark, src, rows[end - 10 : end])
            query.processAllAvailable()
            assert query.isActive
            got = pipelines.read_monitor(spark, out).orderBy("seq").collect()
            assert [(r.seq, r.msg_offset) for r in got] == [(i, i) for i in range(end)]
    finally:
        query.stop()


def test_lines_archived_around_compactions_are_read_once(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    rows = _orders(40)

    def archive_next(start):
        land(spark, src, rows[start : start + 10])
        pipelines.order_monitor_stream(topics.stream_topic(spark, src, max_files_per_trigger=1), out, "2026-03-01", max_bytes=120)

    def archived():
        lines = archive.read_lines(spark, pipelines.live_folders(spark, out)).orderBy("file_name", "line_no").collect()
        return [int(r.line.split("|")[0]) for r in lines]

    for start in (0, 10, 20, 30):
        archive_next(start)
        assert archived() == list(range(start + 10))
        if start in (10, 20):
            pipelines.compact(spark, out, max_bytes=300)
            assert archived() == list(range(start + 10))
    assert sorted(r.msg_offset for r in pipelines.read_archive(spark, out).collect()) == list(range(30, 40))


def test_archived_orders_come_from_the_files(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(spark, src, _orders(20))
    pipelines.order_monitor_stream(topics.stream_topic(spark, src), out, "2026-03-01", max_bytes=200)
    whole = pipelines.read_archive(spark, out).collect()
    assert {r.msg_offset: int(r.line.split("|")[0]) for r in whole} == {i: i for i in range(20)}
    folder = pipelines.live_folders(spark, out)[0]
    lost = min(r.file_name for r in whole)
    os.remove(f"{folder}/{lost}")
    assert {r.msg_offset for r in pipelines.read_archive(spark, out).collect()} == {r.msg_offset for r in whole if r.file_name != lost}


def test_numbers_continue_when_a_run_dies_before_its_commit(spark, scratch, monkeypatch):
    src, out = f"{scratch}/src", f"{scratch}/out"

    def run():
        messages = topics.decoded(distinct_stream(topics.stream_topic(spark, src).select("part_id", "msg_offset", "value")))
        pipelines.number_words(messages.withColumnRenamed("value", "word"), out)

    def die(*args, **kwargs):
        raise RuntimeError("made up for this test")

    land(spark, src, [(0, 0, "a"), (0, 1, "a"), (0, 2, "b")])
    with monkeypatch.context() as patched:
        patched.setattr(BatchLog, "publish", die)
        with pytest.raises(Exception, match="made up"):
            run()
    run()
    land(spark, src, [(0, 3, "a"), (0, 4, "b"), (0, 5, "c")])
    run()
    rows = BatchLog(spark, out).read("rows").orderBy("msg_offset").collect()
    assert [(r.word, r["count"]) for r in rows] == [("a", 1), ("a", 2), ("b", 1), ("a", 3), ("b", 2), ("c", 1)]


@pytest.mark.parametrize("reread", [False, True])
def test_a_new_checkpoint_loses_and_repeats_nothing(spark, scratch, reread):
    """The second run has lost its checkpoint and reads only new messages, or
    all of them again."""
    src, out = f"{scratch}/src", f"{scratch}/out"
    rows = _orders(40)
    for start in (0, 10):
        land(spark, src, rows[start : start + 10])
    pipelines.order_monitor_stream(topics.stream_topic(spark, src, max_files_per_trigger=1), out, "2026-03-01", max_bytes=200)
    before = {r.msg_offset: r.seq for r in pipelines.read_monitor(spark, out).collect()}
    src = src if reread else f"{scratch}/later"
    for start in (20, 30):
        land(spark, src, rows[start : start + 10])
    for _ in range(2):
        stream = topics.stream_topic(spark, src, max_files_per_trigger=1)
        pipelines.order_monitor_stream(stream, out, "2026-03-01", max_bytes=200, checkpoint=f"{scratch}/new")
    got = pipelines.read_monitor(spark, out).collect()
    assert sorted((r.msg_offset, r.seq) for r in got) == [(i, i) for i in range(40)]
    assert before == {i: i for i in range(20)}
    lines = archive.read_lines(spark, pipelines.live_folders(spark, out)).collect()
    assert sorted(int(r.line.split("|")[0]) for r in lines) == list(range(40))


def test_an_archive_gives_back_what_was_written_in_any_layout(spark, scratch):
    """Made-up orders with line feeds, pipes and the delimiter in a field."""
    src, out = f"{scratch}/src", f"{scratch}/out"
    pay = ["0", "3\n4", "\n", "a|b", "x$1y", "5\r\n6\n"]
    land(spark, src, [(0, i, f"{i}\t7\t100\t1\t{p}\t2026-03-02 10:00:00") for i, p in enumerate(pay)])
    layout = archive.Layout("ord*rs +[%d]{a,b}", ".t?t", "$1")
    pipelines.order_monitor_stream(topics.stream_topic(spark, src), out, "2026-03-01", max_bytes=70, layout=layout)
    got = sorted(pipelines.read_archive(spark, out, layout).collect())
    assert [r.line for r in got] == ["$1".join([str(i), "7", "100", "1", p, "2026-03-02 10:00:00"]) for i, p in enumerate(pay)]
    assert all(r.file_name.startswith(layout.prefix) and r.file_name.endswith(layout.ext) for r in got)
    assert len({r.file_name for r in got}) == 3


def test_a_large_micro_batch_is_landed_as_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(pipelines, "FILE_ROWS", 10)
    rows = [(p, o, TS, 0, None, bytearray(v.encode())) for p, o, v in _orders(100)]
    stream = pipelines.landed_stream(spark, spark.createDataFrame(rows, topics.ENVELOPE).coalesce(1), f"{scratch}/landed", 50)
    pipelines.order_monitor_stream(stream, f"{scratch}/out", "2026-03-01")
    landed = spark.read.parquet(f"{scratch}/landed").groupBy(F.input_file_name()).count().collect()
    assert len(landed) >= 10 and max(r["count"] for r in landed) <= 10
    log = BatchLog(spark, f"{scratch}/out")
    assert len(log.commits()) == -(-len(landed) // 5) and max(c["rows"] for c in log.commits()) <= 50
    assert [r.seq for r in pipelines.read_monitor(spark, f"{scratch}/out").orderBy("msg_offset").collect()] == list(range(100))


def test_a_log_lists_its_commits_once(spark, scratch, monkeypatch):
    log = BatchLog(spark, scratch)
    for i in range(3):
        log.publish(i, {})
    assert log.committed_ids() == [0, 1, 2]
    monkeypatch.setattr("rillet.sources.files.list_names", None)
    BatchLog(spark, scratch).publish(3, {})
    assert log.committed_ids() == [0, 1, 2, 3]
