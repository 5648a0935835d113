"""Streaming pipelines over recorded or live topics.

* order monitor: validate orders, number them without gaps across
  micro-batches and restarts, and log a trace line per order;
* order archive: the monitor plus pipe-delimited `test_*.log` files rolled
  by size within each micro-batch;
* key counter: tail the word topic from the positions recorded when the
  job first started, keep running counts per exact value in checkpointed
  state, and append the cells of changed keys to a keyed table;
* smaller streams: dedupe, validation with a quarantine table, running
  counts, per-key and total counts, and time-rolled archives.

A recorded topic (a Parquet file or a folder of them) is replayed as a stream by landing it
as a folder of files of bounded row count in (partition, offset) order;
the file source then reads a few files per micro-batch, oldest first. Every
pipeline takes its output folder and checkpoint from the caller, or makes a
new one under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import math
import time
import uuid

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.dates import utc_day
from rillet.operators import archive, counting, keyed, numbering, orders
from rillet.plans import batch, sql
from rillet.session import run_dir
from rillet.sources import files, topics
from rillet.sources.topics import MESSAGE_KEY
from rillet.streaming.commits import BatchLog
from rillet.streaming.state import changes_sink, distinct_stream, numbering_sink, read_newest

ORDER_COLS = batch.ORDER_COLS
MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("seq", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in orders.ORDER_FIELDS],
        T.StructField("trace", T.StringType()),
    ]
)
#: Where an archive holds an order: the file, the first line in it, and how many
#: lines it takes there, since a field may hold line feeds.
PLACE_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("n_lines", T.IntegerType()),
    ]
)
#: Partitions of the state of a streaming query. They stay as they are for the
#: life of its checkpoint, so a large topic should start with more.
STATE_PARTITIONS = 16


# replaying recorded topics ---------------------------------------------------
def land_backlog(spark: SparkSession, topic_df: DataFrame, folder: str, rows_per_file: int) -> list[str]:
    """Write a recorded topic into `folder` as Parquet files of at most
    `rows_per_file` rows, in (part_id, msg_offset) order, and give them
    rising modification times so a file stream reads them in that order.
    Returns the file names in read order."""
    before = files.mtimes(spark, folder)
    (
        topic_df.repartitionByRange("part_id", "msg_offset")
        .sortWithinPartitions("part_id", "msg_offset")
        .write.option("maxRecordsPerFile", int(rows_per_file))
        .mode("append")
        .parquet(folder)
    )
    names = [
        n
        for n in files.list_names(spark, folder)
        if n not in before and n.startswith("part-") and n.endswith(".parquet")
    ]

    def order(n: str) -> tuple[int, int]:
        task = int(n.split("-")[1])
        chunk = n.rsplit("-c", 1)[-1].split(".")[0]
        return task, int(chunk) if chunk.isdigit() else 0

    names.sort(key=order)
    # Newer than anything landed before, one second apart, in range order.
    now = max([int(time.time() * 1000), *[t + 1000 for t in before.values()]])
    for i, n in enumerate(names):
        files.set_mtime(spark, f"{folder}/{n}", now + i * 1000)
    return names


#: Rows of a landed file. A larger micro-batch holds several files, which are
#: written and read by as many tasks.
FILE_ROWS = 100_000


def landed_stream(spark: SparkSession, topic_df: DataFrame, folder: str, rows_per_batch: int) -> DataFrame:
    """Land a recorded topic in `folder` and stream the folder in micro-batches
    of at most `rows_per_batch` rows."""
    n = max(1, rows_per_batch // FILE_ROWS)
    land_backlog(spark, topic_df, folder, rows_per_batch // n)
    return topics.stream_topic(spark, folder, max_files_per_trigger=n)


def recorded_stream(
    spark: SparkSession, folder: str, name: str, rows_per_batch: int | None = None, land_dir: str | None = None
) -> DataFrame:
    """A recorded topic of the tables folder as a stream. Without
    `rows_per_batch` the whole topic is one micro-batch; with it, the topic
    is first landed as bounded files (in `land_dir`)."""
    if not rows_per_batch:
        # A pattern stands for a file as well as for a folder of files.
        return topics.stream_topic(spark, f"{folder}/{name}.parque[t]")
    land_dir = land_dir or run_dir(spark, f"landed-{name}")
    return landed_stream(spark, batch.table(spark, folder, name), land_dir, rows_per_batch)


def start_day(spark: SparkSession, folder: str, name: str = "order_topic") -> dt.date:
    """UTC day of the first message of a recorded topic (fixed for a run)."""
    t = batch.table(spark, folder, name).agg(F.min("msg_ts").alias("t"))
    return t.select(utc_day("t")).first()[0]


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int = STATE_PARTITIONS):
    """Start a streaming query whose stateful operators get
    `state_partitions` partitions.

    The count is fixed when the checkpoint is created and kept by every
    restart; it is taken from `spark.sql.shuffle.partitions` at start, so
    the setting is changed only around `start()`.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, old)


def run_stream(
    sdf: DataFrame,
    checkpoint: str,
    sink=None,
    fmt: str | None = None,
    path: str | None = None,
    mode: str = "append",
    state_partitions: int = STATE_PARTITIONS,
    interval: str | None = None,
):
    """Run a stream until the available input is read. With `interval` (such
    as "10 seconds") the query keeps running, looks for new input that often,
    and is returned at once; its caller stops it."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    w = sdf.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**trigger)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt).options(**{"path": path} if path else {})
    q = start_with_state_partitions(w, sdf.sparkSession, state_partitions)
    if not interval:
        q.awaitTermination()
    return q


# order monitor and archive ---------------------------------------------------
def accepted_stream(messages: DataFrame, cutoff) -> DataFrame:
    """Accepted orders of an envelope stream, each message once for all time."""
    msgs = topics.decoded(messages.select("part_id", "msg_offset", "value"))
    return distinct_stream(orders.validate_orders(msgs, cutoff).select(*ORDER_COLS))


def _monitor_sink(out: str, max_bytes: int | None, layout: archive.Layout = archive.Layout()):
    log = BatchLog(None, out)

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        log.spark = spark = batch_df.sparkSession
        batch_id = log.place(batch_id, batch_df)
        if batch_id is None:
            return
        prev = log.last_before(batch_id)
        base = prev["next_seq"] if prev else 0
        # Hold the micro-batch once: it is read by several steps below.
        held = log.unseen(batch_df, "rows").persist()
        n = held.count()
        numbered = numbering.number_rows(held, distinct=False, cache=False, n_rows=n).withColumn("seq", F.col("seq") + F.lit(base))
        numbered = numbered.withColumn("trace", archive.trace_line()).persist()
        numbered.select(*MONITOR_SCHEMA.names).write.mode("overwrite").parquet(log.batch_dir("rows", batch_id))
        numbered.select(F.col("trace").alias("value")).write.mode("overwrite").text(log.batch_dir("trace", batch_id))
        if max_bytes:
            lines = numbered.select("part_id", "msg_offset", archive.archive_line(sep=layout.sep).alias("line"))
            rolled = archive.roll_by_size(lines, max_bytes).withColumn(
                "file_name",
                F.concat(F.lit(f"{layout.prefix}{batch_id:012d}-"), F.format_string("%09d", "segment"), F.lit(layout.ext)),
            ).persist()
            folder = log.new_folder("files", batch_id)
            archive.write_lines(spark, rolled, f"{out}/{folder}", layout.prefix, layout.ext, tag=f"{batch_id:012d}-", segment_col="segment")
            earlier = Window.partitionBy("segment").orderBy("part_id", "msg_offset").rowsBetween(Window.unboundedPreceding, -1)
            places = rolled.withColumn("n_lines", F.size(F.split("line", "\n", -1)))
            places = places.withColumn("line_no", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) + 1)
            places.select(*PLACE_SCHEMA.names).write.mode("overwrite").parquet(log.batch_dir("places", batch_id))
            rolled.unpersist()
        log.publish(batch_id, {"next_seq": base + n, "rows": n} | ({"files": folder} if max_bytes else {}))
        numbered.unpersist()
        held.unpersist()

    return sink


def order_monitor_stream(
    messages: DataFrame,
    out: str,
    cutoff=None,
    max_bytes: int | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
    layout: archive.Layout = archive.Layout(),
):
    """Run the monitor (and with `max_bytes` the archive) over an envelope
    stream until the available input is read, or with `interval` until the
    returned query is stopped. Outputs under `out`: `rows/` and `trace/` per
    committed batch, archive files in folders of `files/` (`live_folders`).
    `state_partitions` counts when the checkpoint is new. If the checkpoint was
    lost, a new one goes on from what is under `out`: committed orders keep their
    numbers and are not taken again."""
    sink = _monitor_sink(out, max_bytes, layout)
    checkpoint = checkpoint or f"{out}/_checkpoint"
    return run_stream(accepted_stream(messages, cutoff), checkpoint, sink, state_partitions=state_partitions, interval=interval)


def read_monitor(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out).read("rows", schema=MONITOR_SCHEMA)


def order_monitor(
    spark: SparkSession, folder: str, cutoff=None, out: str | None = None, rows_per_batch: int | None = None
) -> DataFrame:
    """Order monitor over the recorded order topic; returns the committed rows."""
    out = out or run_dir(spark, "monitor")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    stream = recorded_stream(spark, folder, "order_topic", rows_per_batch, f"{out}/_landed")
    order_monitor_stream(stream, out, cutoff)
    return read_monitor(spark, out)


def stream_number_rows(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Gapless numbers of accepted orders over the order stream."""
    return order_monitor(spark, folder, cutoff).select("part_id", "msg_offset", "seq")


def order_archive(
    spark: SparkSession,
    folder: str,
    cutoff=None,
    archive_dir: str | None = None,
    max_bytes: int = archive.DEFAULT_MAX_BYTES,
    batches: int | None = None,
    layout: archive.Layout = archive.Layout(),
) -> DataFrame:
    """Order archive over the recorded order topic: monitor outputs plus
    size-rolled files (`test_*.log` unless `layout` says otherwise) under
    `{archive_dir}/files`. Returns one row per archived order with the file
    holding it and the line read from there."""
    out = archive_dir or run_dir(spark, "archive")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    rows = None
    if batches:
        n = batch.table(spark, folder, "order_topic").count()
        rows = max(1, math.ceil(n / batches))
    stream = recorded_stream(spark, folder, "order_topic", rows, f"{out}/_landed")
    order_monitor_stream(stream, out, cutoff, max_bytes=max_bytes, layout=layout)
    return read_archive(spark, out, layout)


def order_archive_custom(
    spark: SparkSession,
    folder: str,
    cutoff=None,
    archive_dir: str | None = None,
    max_bytes: int = 16384,
    layout: archive.Layout = archive.Layout("orders-", ".txt", ";"),
) -> DataFrame:
    """The order archive in short `orders-*.txt` files with fields joined by
    semicolons, or as `layout` and `max_bytes` say."""
    return order_archive(spark, folder, cutoff, archive_dir, max_bytes, layout=layout)


def order_archive_lost_checkpoint(spark: SparkSession, folder: str, cutoff=None, out: str | None = None) -> DataFrame:
    """The order archive in two sessions, the second without the checkpoint of
    the first: it reads the topic from its start and goes on from what is
    archived. Returns `part_id, msg_offset, seq, line`."""
    out = out or run_dir(spark, "archive")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    topic = batch.table(spark, folder, "order_topic")
    rows = max(1, math.ceil(topic.count() / 6))
    for session, part in enumerate((F.col("part_id") == 0, F.col("part_id") != 0)):
        stream = landed_stream(spark, topic.where(part), f"{out}/_landed", rows)
        order_monitor_stream(stream, out, cutoff, archive.DEFAULT_MAX_BYTES, checkpoint=f"{out}/_checkpoint-{session}")
    numbers = read_monitor(spark, out).select("part_id", "msg_offset", "seq")
    return numbers.join(read_archive(spark, out), MESSAGE_KEY).select("part_id", "msg_offset", "seq", "line")


def order_backfill(spark: SparkSession, folder: str, cutoff=None, max_rows: int = 4000, out: str | None = None) -> DataFrame:
    """Catch up on the whole recorded backlog in micro-batches of at most
    `max_rows` messages, then stop; a later run continues from the checkpoint."""
    return order_monitor(spark, folder, cutoff, out, rows_per_batch=max_rows)


def order_monitor_resume(spark: SparkSession, folder: str, cutoff=None, out: str | None = None) -> DataFrame:
    """The monitor in two sessions sharing one checkpoint: the first stops
    once the files landed so far are read, the second restarts from the
    checkpoint after the rest of the backlog has landed."""
    out = out or run_dir(spark, "monitor")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    topic = batch.table(spark, folder, "order_topic")
    per_batch = max(1, math.ceil(topic.count() / 6))
    landed = f"{out}/_landed"
    for part in (F.col("part_id") == 0, F.col("part_id") != 0):
        order_monitor_stream(landed_stream(spark, topic.where(part), landed, per_batch), out, cutoff)
    return read_monitor(spark, out)


def roll_by_clock(spark: SparkSession, folder: str, cutoff=None, interval: str = "1 minute", out: str | None = None) -> DataFrame:
    """Archive accepted orders into files rolled by wall-clock time: the
    stream fires every `interval` and each firing writes its own file
    named by its start minute. Stops once the available input is read."""
    out = out or run_dir(spark, "clock")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    stream = accepted_stream(recorded_stream(spark, folder, "order_topic"), cutoff)

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch_df.sparkSession, out)
        batch_id = log.place(batch_id, batch_df)
        if batch_id is None:
            return
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M")
        # Every writing task makes its own file for this minute, so a busy
        # minute is spread over many files instead of one task.
        lines = batch_df.select(archive.archive_line().alias("line"))
        folder = log.new_folder("files", batch_id)
        archive.write_lines(batch_df.sparkSession, lines, f"{out}/{folder}", tag=f"{stamp}-{batch_id:012d}-")
        log.publish(batch_id, {"minute": stamp, "files": folder})

    q = start_with_state_partitions(
        stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(sink)
        .trigger(processingTime=interval),
        spark,
    )
    q.processAllAvailable()
    q.stop()
    return archive.read_plain_lines(spark, live_folders(spark, out))


def _live(spark: SparkSession, archive_root: str) -> tuple[list[str], dict[int, str], int]:
    """The folder of the newest compaction, if any; the folders that later
    micro-batches committed; and the last micro-batch compacted (-1: none)."""
    pointers = sorted(n for n in files.list_names(spark, f"{archive_root}/_current") if n.endswith(".json"))
    newest = files.read_json(spark, f"{archive_root}/_current/{pointers[-1]}") if pointers else {"through": -1}
    log = BatchLog(spark, archive_root)
    later = {i: log.get(i) for i in log.committed_ids() if i > newest["through"]}
    compacted = [f"{archive_root}/{newest['folder']}"] if pointers else []
    return compacted, {i: f"{archive_root}/{c['files']}" for i, c in later.items() if "files" in c}, newest["through"]


def live_folders(spark: SparkSession, archive_root: str) -> list[str]:
    """The folders whose files make up an archive. Their files in name order
    hold the lines in archive order."""
    compacted, later, _ = _live(spark, archive_root)
    return [*compacted, *later.values()]


def archived_places(spark: SparkSession, archive_root: str) -> DataFrame:
    """Where the files hold the orders that no compaction has moved yet."""
    _, _, through = _live(spark, archive_root)
    return BatchLog(spark, archive_root).read("places", schema=PLACE_SCHEMA, after=through)


def read_archive(spark: SparkSession, archive_root: str, layout: archive.Layout = archive.Layout()) -> DataFrame:
    """`part_id, msg_offset, file_name, line` of the archived orders that no
    compaction has moved yet; the lines come from the archive's files. An order
    with line feeds in it is put together again, and one whose lines are not all
    there is left out."""
    _, later, _ = _live(spark, archive_root)
    lines = archive.read_lines(spark, list(later.values()), layout.prefix, layout.ext)
    taken = F.explode(F.sequence(F.col("line_no"), F.col("line_no") + F.col("n_lines") - 1)).alias("line_no")
    pieces = archived_places(spark, archive_root).select("part_id", "msg_offset", "file_name", "n_lines", taken)
    orders_ = pieces.join(lines, ["file_name", "line_no"]).groupBy("part_id", "msg_offset", "file_name", "n_lines")
    return _put_together(orders_).select("part_id", "msg_offset", "file_name", "line")


def compact(
    spark: SparkSession,
    archive_root: str,
    max_bytes: int = archive.DEFAULT_MAX_BYTES,
    prefix: str = "test_",
    ext: str = ".log",
) -> tuple[str, list[str]]:
    """Rewrite an archive's files into files filled to `max_bytes`, every
    line once and in order (files by name, lines in file order).

    The stream may go on writing meanwhile: what it commits after this call
    began stays live beside the new files. Publishing the pointer to the new
    folder is one atomic rename, so readers switch from all old files to all new
    files at once. Returns the new folder and those it replaces; the caller
    removes these once no reader needs them.
    """
    compacted, later, through = _live(spark, archive_root)
    old = [*compacted, *later.values()]
    through = max(later, default=through)
    names = sorted(n for f in old for n in files.list_names(spark, f) if n.startswith(prefix) and n.endswith(ext))
    index = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "file_name STRING, part_id INT")
    lines = archive.read_lines(spark, old, prefix, ext).join(index, "file_name")
    lines = lines.select("part_id", F.col("line_no").alias("msg_offset"), "line")
    rolled = archive.roll_by_size(lines, max_bytes)
    pointers = [n for n in files.list_names(spark, f"{archive_root}/_current") if n.endswith(".json")]
    gen = len(pointers) + 1
    new = f"compacted/{gen:06d}-{uuid.uuid4().hex[:12]}"
    # Named for the last batch they cover, they sort before all later batches.
    archive.write_lines(spark, rolled, f"{archive_root}/{new}", prefix, ext, tag=f"{max(through, 0):012d}-", segment_col="segment")
    files.mkdirs(spark, f"{archive_root}/_current")
    if not files.publish_json(spark, f"{archive_root}/_current/{gen:06d}.json", {"folder": new, "through": through}):
        raise RuntimeError(f"another compaction published generation {gen} first")
    return f"{archive_root}/{new}", old


# key counter ----------------------------------------------------------------
CELL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("row_key", "family", "qualifier", "value")])


def pinned_start_positions(spark: SparkSession, offsets: DataFrame, group: str, topic: str, out: str) -> DataFrame:
    """Start positions of `group` on `topic`, recorded under `out` on the
    first run and reused by every restart."""
    path = f"{out}/_start_positions"
    if not files.exists(spark, path):
        topics.consumer_positions(offsets, group, topic).select("part_id", "start_offset").write.parquet(path)
    return spark.read.parquet(path)


def key_count_stream(
    messages: DataFrame, out: str, checkpoint: str | None = None, interval: str | None = None, state_partitions: int = STATE_PARTITIONS
):
    """Running count per exact value of a message stream, kept under `out` as
    cells (`cf:words`, `cf:counts`, read with `read_cells`). Each micro-batch
    writes those of the keys it changed. With `interval` it runs until the
    returned query is stopped. `state_partitions` counts when the checkpoint is
    new; a new checkpoint also counts from one again, and its counts replace the
    stored ones."""
    counts = counting.count_by_key(topics.decoded(distinct_stream(messages.select("part_id", "msg_offset", "value"))))
    sink = changes_sink(out, keyed.to_cells)
    return run_stream(counts, checkpoint or f"{out}/_checkpoint", sink, mode="update", state_partitions=state_partitions, interval=interval)


def read_cells(spark: SparkSession, out: str) -> DataFrame:
    """The newest cells that `key_count_stream` has written under `out`."""
    return read_newest(spark, out, CELL_SCHEMA, keyed.CELL_KEY)


def key_count_table(spark: SparkSession, folder: str, out: str | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Key counter over the recorded word topic, tailing from the positions
    saved for group `key-counter`; returns the table as `row_key, words, counts`."""
    out = out or run_dir(spark, "key-counter")
    starts = pinned_start_positions(spark, batch.table(spark, folder, "consumer_offsets"), "key-counter", "word_topic", out)
    stream = recorded_stream(spark, folder, "word_topic", rows_per_batch, f"{out}/_landed")
    tailed = stream.join(F.broadcast(starts), "part_id", "left").where(
        F.col("start_offset").isNull() | (F.col("msg_offset") >= F.col("start_offset"))
    )
    key_count_stream(tailed, out)
    return keyed.cells_as_table(read_cells(spark, out))


def key_count_resume(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The key counter in two sessions sharing a checkpoint and the start
    positions of the first session."""
    out = out or run_dir(spark, "key-counter")
    topic = batch.table(spark, folder, "word_topic")
    offsets = batch.table(spark, folder, "consumer_offsets")
    starts = pinned_start_positions(spark, offsets, "key-counter", "word_topic", out)
    landed = f"{out}/_landed"
    per_batch = max(1, math.ceil(topic.count() / 6))
    for part in (F.col("part_id") == 0, F.col("part_id") != 0):
        stream = landed_stream(spark, topic.where(part), landed, per_batch)
        tailed = stream.join(F.broadcast(starts), "part_id", "left").where(
            F.col("start_offset").isNull() | (F.col("msg_offset") >= F.col("start_offset"))
        )
        key_count_stream(tailed, out)
    return keyed.cells_as_table(read_cells(spark, out))


# reading topics as streams ---------------------------------------------------
READ_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def _read_stream(spark: SparkSession, folder: str, name: str, group: str, position: str, out: str) -> DataFrame:
    stream = recorded_stream(spark, folder, name).select("part_id", "msg_offset", "msg_ts", "value")
    positions = topics.consumer_positions(batch.table(spark, folder, "consumer_offsets"), group, name)
    # One row per partition of the topic: bounded, broadcast to the stream.
    pos = F.broadcast(positions.select("part_id", F.col(position).alias("_from")))
    started = stream.join(pos, "part_id", "left").where(
        F.col("_from").isNull() | (F.col("msg_offset") >= F.col("_from"))
    ).drop("_from")
    text = topics.decoded(distinct_stream(started))
    run_stream(text, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/data")
    return spark.read.schema(READ_SCHEMA).parquet(f"{out}/data")


def read_topic(spark: SparkSession, folder: str, group: str = "order-monitor", out: str | None = None) -> DataFrame:
    """Read the order topic as a stream from `group`'s committed positions
    (oldest message where there is none). The stream's checkpoint saves the
    positions it reached, so running it again resumes after them."""
    return _read_stream(spark, folder, "order_topic", group, "committed_offset", out or run_dir(spark, "read-topic"))


def tail_topic(spark: SparkSession, folder: str, group: str = "key-counter", out: str | None = None) -> DataFrame:
    """Read the word topic as a new stream from where each partition ended
    when `group` started, ignoring its commits; each run starts a fresh
    checkpoint unless `out` names an earlier one."""
    return _read_stream(spark, folder, "word_topic", group, "start_offset", out or run_dir(spark, "tail-topic"))


# smaller streams ------------------------------------------------------------
def stream_dedupe_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each (part_id, msg_offset) of the order stream passed once for all time."""
    out = out or run_dir(spark, "dedupe")
    run_stream(distinct_stream(recorded_stream(spark, folder, "order_topic")), f"{out}/_checkpoint", fmt="parquet", path=f"{out}/data")
    return spark.read.schema(topics.ENVELOPE).parquet(f"{out}/data")


def stream_running_count(spark: SparkSession, folder: str, out: str | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Each word message's running occurrence number within its exact
    value, continuing across micro-batches and restarts."""
    out = out or run_dir(spark, "running-count")
    stream = recorded_stream(spark, folder, "word_topic", rows_per_batch, f"{out}/_landed")
    msgs = topics.decoded(distinct_stream(stream.select("part_id", "msg_offset", "value")))
    number_words(msgs.withColumnRenamed("value", "word"), out)
    return BatchLog(spark, out).read("rows", schema="part_id INT, msg_offset LONG, word STRING, count LONG")


def number_words(messages: DataFrame, out: str) -> None:
    """Write `part_id, msg_offset, word, count` for each message of a stream
    (part_id, msg_offset, word) that holds each message once."""

    def rank(rows: DataFrame) -> DataFrame:
        return numbering.running_count(rows, "word", distinct=False, cache=False)

    run_stream(messages, f"{out}/_checkpoint", numbering_sink(out, rank, "word", "count"))


COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def stream_count_by_key(spark: SparkSession, folder: str, out: str | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Per-value counts of the word stream; each micro-batch writes
    those of the keys it changed."""
    out = out or run_dir(spark, "count-by-key")
    stream = recorded_stream(spark, folder, "word_topic", rows_per_batch, f"{out}/_landed")
    counts = counting.count_by_key(topics.decoded(distinct_stream(stream.select("part_id", "msg_offset", "value"))))
    run_stream(counts, f"{out}/_checkpoint", changes_sink(out), mode="update")
    return read_newest(spark, out, COUNT_SCHEMA, ["word"])


HOUR_COUNTS = T.StructType(
    [T.StructField("hour_start", T.TimestampType()), T.StructField("value", T.StringType()), T.StructField("messages", T.LongType())]
)


def trending_values(
    spark: SparkSession, folder: str, top: int = 10, out: str | None = None, rows_per_batch: int | None = None
) -> DataFrame:
    """The `top` most frequent values of the word stream in every UTC hour of
    message time: `hour_start, rank, value, messages`.

    A message counts in its own hour however late it comes. Counts live in
    checkpointed state and each micro-batch writes those it changed; ties go
    to the value that is first in byte order.
    """
    out = out or run_dir(spark, "trending")
    stream = recorded_stream(spark, folder, "word_topic", rows_per_batch, f"{out}/_landed")
    messages = topics.decoded(distinct_stream(stream.select("part_id", "msg_offset", "msg_ts", "value")))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("msg_ts") / 3600) * 3600)
    counts = messages.where("value != ''").groupBy(hour.alias("hour_start"), "value").agg(F.count(F.lit(1)).alias("messages"))
    run_stream(counts, f"{out}/_checkpoint", changes_sink(out), mode="update")
    order = Window.partitionBy("hour_start").orderBy(F.desc("messages"), "value")
    ranked = read_newest(spark, out, HOUR_COUNTS, ["hour_start", "value"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("hour_start", "rank", "value", "messages")


def stream_count_rows(spark: SparkSession, folder: str, cutoff=None, out: str | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Running total of accepted orders; each micro-batch commits the total."""
    out = out or run_dir(spark, "count-rows")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    stream = recorded_stream(spark, folder, "order_topic", rows_per_batch, f"{out}/_landed")
    total = counting.count_rows(accepted_stream(stream, cutoff).select(*MESSAGE_KEY))

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch_df.sparkSession, out)
        batch_id = log.place(batch_id, batch_df)
        if batch_id is not None:
            log.publish(batch_id, {"count": int(batch_df.first()["count"])})

    run_stream(total, f"{out}/_checkpoint", sink, mode="complete")
    last = BatchLog(spark, out).last_before(1 << 62)
    final = last["count"] if last else 0
    return spark.createDataFrame([(final,)], "count LONG")


ORDER_SCHEMA = T.StructType(
    [T.StructField("part_id", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in orders.ORDER_FIELDS]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def stream_validate_orders(spark: SparkSession, folder: str, cutoff=None, out: str | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Validate the order stream into an accepted table (`accepted/`) and a
    quarantine table (`rejected/`), both committed per micro-batch."""
    out = out or run_dir(spark, "validate")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    stream = recorded_stream(spark, folder, "order_topic", rows_per_batch, f"{out}/_landed")
    msgs = distinct_stream(stream.select("part_id", "msg_offset", "value"))
    classified = orders.classify_orders(topics.decoded(msgs), cutoff)

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch_df.sparkSession, out)
        batch_id = log.place(batch_id, batch_df)
        if batch_id is None:
            return
        b = log.unseen(batch_df, "accepted", "rejected").persist()
        b.where(F.col("reason").isNull()).select(*ORDER_SCHEMA.names).write.mode("overwrite").parquet(log.batch_dir("accepted", batch_id))
        b.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.names).write.mode("overwrite").parquet(log.batch_dir("rejected", batch_id))
        log.publish(batch_id, {})
        b.unpersist()

    run_stream(classified, f"{out}/_checkpoint", sink)
    return BatchLog(spark, out).read("accepted", schema=ORDER_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out).read("rejected", schema=REJECT_SCHEMA)


LOADED_SCHEMA = (
    "part_id INT, msg_offset LONG, order_day DATE, id LONG, memberid LONG, totalprice LONG, preprice LONG, sendpay LONG, order_time TIMESTAMP"
)


def load_order_table(
    spark: SparkSession, folder: str, cutoff=None, out: str | None = None, rows_per_batch: int | None = None
) -> DataFrame:
    """Load the accepted order stream into a typed table (`orders/`) with a
    folder for each order day. Orders whose numbers don't convert go with their
    texts to `unconverted/`. Returns the table."""
    out = out or run_dir(spark, "order-table")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    stream = recorded_stream(spark, folder, "order_topic", rows_per_batch, f"{out}/_landed")

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch_df.sparkSession, out)
        batch_id = log.place(batch_id, batch_df)
        if batch_id is None:
            return
        held = log.unseen(batch_df, "orders", "unconverted").persist()
        loaded = orders.typed_orders(held.where(orders.numbers_convert()))
        by_day = archive.by_segment(loaded, "order_day")
        by_day.write.partitionBy("order_day").mode("overwrite").parquet(log.batch_dir("orders", batch_id))
        rest = held.where(~orders.numbers_convert())
        rest.select(*ORDER_SCHEMA.names).write.mode("overwrite").parquet(log.batch_dir("unconverted", batch_id))
        log.publish(batch_id, {})
        held.unpersist()

    run_stream(accepted_stream(stream, cutoff), f"{out}/_checkpoint", sink)
    columns = [c.split()[0] for c in LOADED_SCHEMA.split(", ")]
    return BatchLog(spark, out).read("orders", schema=LOADED_SCHEMA, parted=True).select(*columns)


#: Where the files of a micro-batch hold an order: lines of its segment are counted
#: through all of the segment's files.
TIMED_PLACES = "part_id INT, msg_offset LONG, segment_start TIMESTAMP, batch LONG, segment STRING, line_no LONG, n_lines INT"


def stream_roll_by_time(
    spark: SparkSession, folder: str, cutoff=None, interval: str = "1 minute", out: str | None = None, rows_per_batch: int | None = None
) -> DataFrame:
    """Archive the accepted order stream into text files, one folder per
    interval of message time; a segment may gain files in later batches.
    Returns `part_id, msg_offset, segment_start, line`, read from the files."""
    out = out or run_dir(spark, "roll-by-time")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    stream = recorded_stream(spark, folder, "order_topic", rows_per_batch, f"{out}/_landed")

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch_df.sparkSession, out)
        batch_id = log.place(batch_id, batch_df)
        if batch_id is None:
            return
        held = archive.roll_by_time(log.unseen(batch_df, "rows"), interval).select(
            "part_id", "msg_offset", "segment_start", archive.archive_line().alias("line")
        ).persist()
        rows = held.withColumn("segment", F.translate(orders.utc_text("segment_start"), " -:", "T"))
        earlier = Window.partitionBy("segment").orderBy(*MESSAGE_KEY).rowsBetween(Window.unboundedPreceding, -1)
        places = rows.withColumns({"batch": F.lit(batch_id).cast("long"), "n_lines": F.size(F.split("line", "\n", -1))})
        places = places.withColumn("line_no", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) + 1).drop("line")
        places.write.mode("overwrite").parquet(log.batch_dir("rows", batch_id))
        (
            archive.by_segment(rows, "segment")
            .select("segment", F.col("line").alias("value"))
            .write.partitionBy("segment")
            .mode("overwrite")
            .text(log.batch_dir("files", batch_id))
        )
        log.publish(batch_id, {})
        held.unpersist()

    run_stream(_accepted_with_ts(stream, cutoff), f"{out}/_checkpoint", sink)
    return read_timed_archive(spark, out)


def read_timed_archive(spark: SparkSession, out: str) -> DataFrame:
    """`part_id, msg_offset, segment_start, line` of a time-rolled archive, the
    lines from its files. An order whose lines are not all there is left out."""
    log = BatchLog(spark, out)
    places = log.read("rows", schema=TIMED_PLACES)
    folders = [log.batch_dir("files", i) for i in log.committed_ids()]
    if not folders:
        return places.select(*MESSAGE_KEY, "segment_start", F.lit("").alias("line"))
    path = F.col("_metadata.file_path")
    texts = spark.read.option("recursiveFileLookup", True).text(folders, wholetext=True).select(
        F.regexp_extract(path, r"/batch=(\d+)/", 1).cast("long").alias("batch"),
        F.regexp_extract(path, r"/segment=(\w+)/", 1).alias("segment"),
        F.regexp_extract(path, r"/part-(\d+)-[^/]*$", 1).cast("long").alias("task"),
        archive.lines_of("value").alias("lines"),
    )
    earlier = Window.partitionBy("batch", "segment").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    texts = texts.withColumn("before", F.coalesce(F.sum(F.size("lines")).over(earlier), F.lit(0)))
    lines = texts.select("batch", "segment", "before", F.posexplode("lines").alias("place", "line"))
    lines = lines.select("batch", "segment", (F.col("before") + F.col("place") + 1).alias("line_no"), "line")
    taken = F.explode(F.sequence(F.col("line_no"), F.col("line_no") + F.col("n_lines") - 1)).alias("line_no")
    pieces = places.select(*MESSAGE_KEY, "segment_start", "batch", "segment", "n_lines", taken)
    whole = pieces.join(lines, ["batch", "segment", "line_no"]).groupBy(*MESSAGE_KEY, "segment_start", "n_lines")
    return _put_together(whole).select(*MESSAGE_KEY, "segment_start", "line")


def _put_together(pieces: GroupedData) -> DataFrame:
    """The `line` of each order from its pieces (line_no, line), if all
    `n_lines` are there."""
    found = pieces.agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines")).where(F.size("lines") == F.col("n_lines"))
    return found.withColumn("line", F.array_join("lines.line", "\n"))


def _accepted_with_ts(messages: DataFrame, cutoff) -> DataFrame:
    msgs = topics.decoded(messages.select("part_id", "msg_offset", "msg_ts", "value"))
    return distinct_stream(orders.validate_orders(msgs, cutoff).select(*ORDER_COLS, "msg_ts"))


def stream_member_order_sequence(
    spark: SparkSession, folder: str, cutoff=None, out: str | None = None, rows_per_batch: int | None = None
) -> DataFrame:
    """Number each member's accepted orders 1, 2, 3 over the order stream,
    micro-batch first, then message time; counts continue across
    micro-batches and restarts."""
    out = out or run_dir(spark, "member-sequence")
    cutoff = cutoff if cutoff is not None else start_day(spark, folder)
    stream = recorded_stream(spark, folder, "order_topic", rows_per_batch, f"{out}/_landed")
    ok = _accepted_with_ts(stream, cutoff).select("part_id", "msg_offset", "msg_ts", "memberid")

    def rank(rows: DataFrame) -> DataFrame:
        return counting.member_order_sequence(rows, cache=False)

    run_stream(ok, f"{out}/_checkpoint", numbering_sink(out, rank, "memberid", "order_no"))
    return BatchLog(spark, out).read("rows", schema="part_id INT, msg_offset LONG, memberid STRING, order_no LONG")


# SQL stating the results when the input arrives in (part_id, msg_offset) order.
ORDER_MONITOR_SQL = f"""WITH {sql.ORDERS_CTE},
n AS (SELECT *, CAST(row_number() OVER (ORDER BY part_id, msg_offset) - 1 AS BIGINT) AS seq FROM accepted)
SELECT part_id, msg_offset, seq, id, memberid, totalprice, preprice, sendpay, createdate, {sql.TRACE} AS trace FROM n"""

KEY_COUNT_TABLE_SQL = f"""WITH p AS (SELECT part_id, start_offset FROM consumer_offsets
  WHERE group_id = 'key-counter' AND topic = 'word_topic'),
m AS (SELECT part_id, msg_offset, any_value(value) AS value FROM word_topic GROUP BY ALL),
t AS (SELECT {sql.decode_sql('m.value')} AS value FROM m LEFT JOIN p USING (part_id)
      WHERE p.start_offset IS NULL OR m.msg_offset >= p.start_offset)
SELECT value AS row_key, value AS words, CAST(count(*) AS VARCHAR) AS counts FROM t
WHERE value <> '' GROUP BY value"""

ARCHIVE_READBACK_SQL = f"""WITH {sql.ORDERS_CTE},
l AS (SELECT {sql.LINE} AS line FROM accepted),
s AS (SELECT line, string_split(line, '|') AS p FROM l)
SELECT line, len(p) = 6 AS ok,
  CASE WHEN len(p) = 6 THEN p[1] END AS id, CASE WHEN len(p) = 6 THEN p[2] END AS memberid,
  CASE WHEN len(p) = 6 THEN p[3] END AS totalprice, CASE WHEN len(p) = 6 THEN p[4] END AS preprice,
  CASE WHEN len(p) = 6 THEN p[5] END AS sendpay, CASE WHEN len(p) = 6 THEN p[6] END AS createdate
FROM s"""

TRENDING_VALUES_SQL = f"""WITH {sql.WORDS_CTE},
c AS (SELECT to_timestamp(floor(epoch(msg_ts) / 3600) * 3600) AS hour_start, value, count(*) AS messages
      FROM wmsgs WHERE value <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY messages DESC, value) AS rank FROM c)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, value, messages FROM r WHERE rank <= 10"""

_NUMBER = lambda c, or_empty: f"regexp_full_match({c}, '[0-9]{{{int(not or_empty)},18}}')"
_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
LOAD_ORDER_TABLE_SQL = f"""WITH {sql.ORDERS_CTE}
SELECT part_id, msg_offset, order_day, CAST(id AS BIGINT) AS id, CAST(memberid AS BIGINT) AS memberid,
  CAST(totalprice AS BIGINT) AS totalprice, TRY_CAST(preprice AS BIGINT) AS preprice, TRY_CAST(sendpay AS BIGINT) AS sendpay,
  CASE WHEN regexp_full_match(createdate, '{_TIME}') THEN TRY_CAST(createdate || '+00' AS TIMESTAMPTZ) END AS order_time
FROM accepted WHERE {' AND '.join(_NUMBER(c, c in ('preprice', 'sendpay')) for c in sql.FIELDS[:5])}"""
