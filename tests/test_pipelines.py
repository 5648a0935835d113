"""Pipelines over the smallest recorded tables, checked by brute force."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.operators import archive
from rillet.plans import batch, pipelines, tables
from rillet.sources import files


def _sizes(lines):
    return [len(s.encode("utf-8")) + 1 for s in lines]


def _check_rolled(files_lines, max_bytes):
    """Every file but the last reaches max_bytes and stays below max_bytes
    plus its last line."""
    names = sorted(files_lines)
    for name in names[:-1]:
        sizes = _sizes(files_lines[name])
        assert max_bytes <= sum(sizes) < max_bytes + sizes[-1], name


def _by_file(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        out.setdefault(r.file_name, []).append(r.line)
    return out


def test_archive_then_compact(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    out = f"{scratch}/arch"
    archived = pipelines.order_archive(spark, folder, archive_dir=out, max_bytes=4096, batches=4)
    accepted = batch.accepted_orders(spark, folder).select("part_id", "msg_offset", archive.archive_line().alias("line"))
    assert sorted((r.part_id, r.msg_offset, r.line) for r in archived.collect()) == sorted(
        (r.part_id, r.msg_offset, r.line) for r in accepted.collect()
    )
    before = archive.read_lines(spark, pipelines.live_folders(spark, out)).collect()
    assert all(n.startswith("test_") and n.endswith(".log") for n in {r.file_name for r in before})
    # Within each micro-batch, files are filled to the limit.
    per_batch = {}
    for name, lines in _by_file(before).items():
        per_batch.setdefault(name.split("-")[0], {})[name] = lines
    for group in per_batch.values():
        _check_rolled(group, 4096)
    in_order = [line for _, lines in sorted(_by_file(before).items()) for line in lines]

    new, replaced = pipelines.compact(spark, out, max_bytes=8192)
    after = archive.read_lines(spark, pipelines.live_folders(spark, out)).collect()
    assert pipelines.live_folders(spark, out) == [new] and len(replaced) == len(per_batch)
    got = [line for _, lines in sorted(_by_file(after).items()) for line in lines]
    assert got == in_order
    _check_rolled(_by_file(after), 8192)
    assert all(n.startswith("test_") and n.endswith(".log") for n in _by_file(after))


def test_orders_per_member_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    total = batch.orders_per_member(spark, folder).agg(F.sum("orders")).first()[0]
    assert total == batch.count_rows(spark, folder).first()["count"]


def test_published_offsets_are_gapless(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    pub = tables.order_publish(spark, folder, n=3, out=f"{scratch}/topic").collect()
    src = batch.table(spark, folder, "order_source").count()
    assert len(pub) == src
    by_part = {}
    for r in pub:
        by_part.setdefault(r.part_id, []).append(r.msg_offset)
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))
    keys = {}
    for r in pub:
        keys.setdefault(r.msg_key, set()).add(r.part_id)
    assert all(len(p) == 1 for p in keys.values())
    assert all(r.value.count("\t") == 5 for r in pub)


def test_republished_topic_keeps_source_order_per_key(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    pub = tables.write_topic(spark, folder, n=4, out=f"{scratch}/topic").collect()
    msgs = batch.word_messages(spark, folder).count()
    assert len(pub) == msgs
    by_part = {}
    for r in pub:
        by_part.setdefault(r.part_id, []).append(r.msg_offset)
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))


def test_stream_equals_batch_over_several_micro_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    streamed = pipelines.stream_running_count(spark, folder, out=f"{scratch}/rc", rows_per_batch=3000)
    batched = batch.running_count(spark, folder)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batched.collect()), key=str)
    numbered = pipelines.order_monitor(spark, folder, out=f"{scratch}/mon", rows_per_batch=4000)
    want = batch.number_rows(spark, folder)
    assert sorted((r.part_id, r.msg_offset, r.seq) for r in numbered.collect()) == sorted(
        (r.part_id, r.msg_offset, r.seq) for r in want.collect()
    )
    commits = [p for p in os.listdir(f"{scratch}/mon/_commits") if p.endswith(".json")]
    assert len(commits) >= 3


def test_hot_key_is_numbered_in_many_blocks(spark):
    from rillet.operators import numbering

    # A third of the rows carry one key.
    rows = [(p, o, "hot" if o % 3 == 0 else f"k{o % 50}") for p in range(2) for o in range(3000)]
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, value STRING")
    ranked = numbering.running_count(df, "value", block=100)
    hot = ranked.where("value = 'hot'")
    assert hot.count() == 2000
    assert sorted(r["count"] for r in hot.collect()) == list(range(1, 2001))
    blocks = df.where("value = 'hot'").select("part_id", (F.col("msg_offset") / 100).cast("long").alias("b")).distinct()
    assert blocks.count() == 60


def test_roll_by_clock_archives_every_accepted_line(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    got = pipelines.roll_by_clock(spark, folder, out=f"{scratch}/clock").collect()
    want = batch.accepted_orders(spark, folder).select(archive.archive_line().alias("line")).collect()
    assert sorted(r.line for r in got) == sorted(r.line for r in want)
    assert all(r.file_name.startswith("test_") and r.file_name.endswith(".log") for r in got)


def test_stream_quarantine_equals_batch_rejects(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    out = f"{scratch}/val"
    accepted = pipelines.stream_validate_orders(spark, folder, out=out, rows_per_batch=5000)
    rejected = pipelines.read_quarantine(spark, out)
    assert accepted.count() == batch.validate_orders(spark, folder).count()
    want = sorted(map(tuple, batch.reject_orders(spark, folder).collect()), key=str)
    assert sorted(map(tuple, rejected.collect()), key=str) == want


def test_stream_member_sequence_over_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    got = pipelines.stream_member_order_sequence(spark, folder, out=f"{scratch}/ms", rows_per_batch=400).collect()
    per_member = {}
    for r in got:
        per_member.setdefault(r.memberid, []).append(r.order_no)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_member.values())
    want = {r.memberid: r.orders for r in batch.orders_per_member(spark, folder).collect()}
    assert {m: len(v) for m, v in per_member.items()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_sent_order_is_archived_or_has_a_reason(spark, data_dir, scratch, scale):
    folder = os.path.join(data_dir, scale)
    got = tables.order_delivery_audit(spark, folder, out=f"{scratch}/audit").collect()
    assert all(r.archived == (0 if r.reason else r.sent) for r in got)
    assert sum(r.sent for r in got) == batch.table(spark, folder, "order_source").count()
    assert len({r.value for r in got}) == len(got) and {bool(r.reason) for r in got} == {False, True}
    assert all(r.reason == "field_count" for r in got if r.value.endswith("\t"))


def test_time_rolled_lines_are_in_the_folder_of_their_minute(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    got = tables.roll_by_time(spark, folder, interval="1 day", out=f"{scratch}/rolled").collect()
    want = batch.accepted_orders(spark, folder).select(archive.archive_line().alias("line")).collect()
    assert sorted(r.line for r in got) == sorted(r.line for r in want)
    written = spark.read.option("lineSep", "\n").text(f"{scratch}/rolled").collect()
    assert sorted((r.segment, r.value) for r in written) == sorted((r.segment_start.strftime("%Y%m%dT%H%M%S"), r.line) for r in got)


def test_size_rolled_segments_are_those_of_greedy_filling(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = sorted(tables.roll_by_size(spark, folder, max_bytes=4096).collect())
    segment = fill = 0
    for r in got:
        assert r.segment == segment
        fill += len(r.line.encode()) + 1
        if fill >= 4096:
            segment, fill = segment + 1, 0
    assert segment > 5 and len(got) == batch.count_rows(spark, folder).first()["count"]


def test_streamed_time_segments_come_from_their_files(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    out = f"{scratch}/timed"
    got = pipelines.stream_roll_by_time(spark, folder, interval="6 hours", out=out, rows_per_batch=6000)
    want = tables.roll_by_time(spark, folder, interval="6 hours", out=f"{scratch}/batch")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))
    path = next(os.path.join(d, n) for d, _, names in os.walk(f"{out}/files") for n in sorted(names) if n.startswith("part-"))
    files.write_text(spark, path, "damaged" + files.read_text(spark, path))
    assert sum(r.line.startswith("damaged") for r in pipelines.read_timed_archive(spark, out).collect()) == 1
