"""Jobs that write files or tables and return what they wrote, read back.

Outputs go to a new folder under the session's shared folder
(`spark.checkpoint.dir`), one per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import archive, counting, keyed, numbering, orders
from rillet.plans import batch
from rillet.plans.batch import LATEST_CELLS_CTE, source_text_sql
from rillet.plans.sql import LINE, ORDERS_CTE, WORDS_CTE
from rillet.session import run_dir, written
from rillet.sources import changes, files, topics

CELL_KEY_AND_VALUE = [*keyed.CELL_KEY, "value"]


def merge_counts_into_cells(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the newest cells of the dump into a keyed table, then append the
    word topic's counts, which replace the stored counts of their keys."""
    root = root or run_dir(spark, "cells")
    changes.append(keyed.latest_cells(batch.table(spark, folder, "word_cells")).select(*CELL_KEY_AND_VALUE), root)
    changes.append(keyed.to_cells(counting.count_by_key(batch.word_messages(spark, folder))), root)
    return changes.newest(spark.read.parquet(root), keyed.CELL_KEY)


MERGE_COUNTS_INTO_CELLS_SQL = f"""WITH {LATEST_CELLS_CTE}, {WORDS_CTE},
c AS (SELECT value AS word, count(*) AS n FROM wmsgs WHERE value <> '' GROUP BY value),
w AS (SELECT word AS row_key, 'cf' AS family, 'words' AS qualifier, word AS value FROM c
      UNION ALL SELECT word, 'cf', 'counts', CAST(n AS VARCHAR) FROM c)
SELECT row_key, family, qualifier, value FROM latest
WHERE (row_key, family, qualifier) NOT IN (SELECT (row_key, family, qualifier) FROM w)
UNION ALL SELECT * FROM w"""


def accepted_lines(spark: SparkSession, folder: str, cutoff=None, with_ts: bool = False) -> DataFrame:
    ok = batch.accepted_orders(spark, folder, cutoff, with_ts=with_ts)
    cols = ["part_id", "msg_offset", archive.archive_line().alias("line")]
    return ok.select(*cols, *(["msg_ts"] if with_ts else []))


def roll_by_size(spark: SparkSession, folder: str, cutoff=None, max_bytes: int = archive.DEFAULT_MAX_BYTES) -> DataFrame:
    """Accepted archive lines with their greedy size-rolled segment number."""
    lines = written(accepted_lines(spark, folder, cutoff), "accepted-lines")
    rolled = archive.roll_by_size(lines, max_bytes)
    return rolled.select("part_id", "msg_offset", "segment", "line")


def roll_by_time(spark: SparkSession, folder: str, cutoff=None, interval: str = "1 minute", out: str | None = None) -> DataFrame:
    """Assign accepted lines to time segments and write each segment to its
    own files (a folder per segment); returns the assigned rows."""
    rows = archive.roll_by_time(accepted_lines(spark, folder, cutoff, with_ts=True), interval)
    rows = written(rows.select("part_id", "msg_offset", "segment_start", "line"), "timed-lines")
    out = out or run_dir(spark, "roll-by-time")
    (
        archive.by_segment(rows.withColumn("segment", F.translate(orders.utc_text("segment_start"), " -:", "T")), "segment")
        .select("segment", F.col("line").alias("value"))
        .write.partitionBy("segment")
        .mode("overwrite")
        .text(out)
    )
    return rows


ROLL_BY_TIME_SQL = f"""WITH {ORDERS_CTE}
SELECT part_id, msg_offset, time_bucket(INTERVAL 1 minute, msg_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS segment_start,
  {LINE} AS line FROM accepted"""


def write_delimited(spark: SparkSession, folder: str, out: str | None = None, prefix: str = "test_", ext: str = ".log") -> DataFrame:
    """Producer rows as pipe-delimited lines in `{prefix}*{ext}` files, read back."""
    src = batch.table(spark, folder, "order_source")
    lines = src.select(F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in orders.order_texts(src)]).alias("line"))
    out = out or run_dir(spark, "delimited")
    archive.write_lines(spark, lines, out, prefix=prefix, ext=ext)
    # One file per writing task, of any size: read it line by line.
    return archive.read_plain_lines(spark, out, prefix, ext).select("line")


SOURCE_LINES_SQL = f"SELECT {source_text_sql(chr(39) + '|' + chr(39))} AS line FROM order_source"


def encode_and_number(keyed_msgs: DataFrame, n: int, order_cols: list[str], block_cols: list[str]) -> DataFrame:
    """Place keyed messages in n partitions and number each partition's
    messages 0, 1, 2, ... along `order_cols` (block-wise)."""
    placed = keyed_msgs.withColumn("part_id_new", topics.key_partition(F.col("msg_key"), n))
    ranked = numbering.rank_in_blocks(placed, ["part_id_new"], block_cols, order_cols, out="_r")
    return ranked.select(
        F.col("part_id_new").alias("part_id"), (F.col("_r") - 1).alias("msg_offset"), "msg_key", "value"
    )


def order_publish(spark: SparkSession, folder: str, n: int = 4, out: str | None = None) -> DataFrame:
    """Encode every producer row and publish it to a new topic of n
    partitions (a topic folder here), partitioned by the key's hash.

    Producer rows have no order of their own, so each partition's messages
    are numbered in the order the rows are read: a row id that rises within
    each input split and is the same on a retried task (the scan is
    deterministic). Blocks of consecutive ids bound every numbering task,
    even when one order id or one repeated row holds a large share."""
    msgs = orders.encode_orders(batch.table(spark, folder, "order_source"))
    msgs = msgs.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_blk", F.shiftright(F.col("_row"), 16)
    )
    published = encode_and_number(msgs, n, ["_row"], ["_blk"])
    out = out or run_dir(spark, "topic")
    publish(published, out)
    return spark.read.parquet(out)


def write_topic(spark: SparkSession, folder: str, n: int = 4, out: str | None = None) -> DataFrame:
    """Republish the word topic once per message to n partitions: keyed
    messages by key hash, keyless ones by message position hash. Offsets
    follow source (partition, offset) order within each new partition."""
    t = batch.table(spark, folder, "word_topic").select("part_id", "msg_offset", "msg_key", "value")
    once = topics.decoded(topics.distinct_messages(t), "msg_key", "value")
    placed = once.withColumn(
        "part_id_new",
        F.when(F.col("msg_key").isNotNull(), topics.key_partition(F.col("msg_key"), n)).otherwise(
            F.pmod(F.xxhash64("part_id", "msg_offset"), F.lit(n)).cast("int")
        ),
    ).withColumn("_blk", numbering.offset_block("msg_offset"))
    ranked = numbering.rank_in_blocks(
        placed.withColumnRenamed("part_id", "src_part"),
        ["part_id_new"],
        ["src_part", "_blk"],
        ["src_part", "msg_offset"],
        out="_r",
    )
    published = ranked.select(
        F.col("part_id_new").alias("part_id"), (F.col("_r") - 1).alias("msg_offset"), "msg_key", "value"
    )
    out = out or run_dir(spark, "topic")
    publish(published, out)
    return spark.read.parquet(out)


def publish(messages: DataFrame, out: str) -> None:
    """Append keyed text records to a topic folder (Parquet, one folder per
    topic). On a broker, `messages.select('msg_key', 'value')` goes to
    `write.format('kafka')` with `kafka.acks=all` instead."""
    messages.write.mode("append").parquet(out)


def archive_readback(spark: SparkSession, folder: str, cutoff=None, out: str | None = None) -> DataFrame:
    """Build the size-rolled order archive, then read every file back and
    split each line into the six fields."""
    from rillet.plans import pipelines

    out = out or run_dir(spark, "archive")
    pipelines.order_archive(spark, folder, cutoff=cutoff, archive_dir=out)
    return archive.split_archive_lines(archive.read_lines(spark, pipelines.live_folders(spark, out)))


def order_delivery_audit(spark: SparkSession, folder: str, cutoff=None, out: str | None = None) -> DataFrame:
    """Follow every producer order through publishing, validation and archiving:
    `value, sent, archived, reason` per distinct message text.

    All orders are published to a new topic (`topic/`) and read from there;
    rejected messages go to a quarantine table (`quarantine/`), accepted ones to
    archive files (`archive/`), whose lines are read back and counted. Orders have
    no unique key, so each stage is compared by counts of equal texts. A delivery
    is whole when `archived` equals `sent` wherever `reason` is null.
    """
    from rillet.plans import pipelines

    out = out or run_dir(spark, "audit")
    cutoff = cutoff if cutoff is not None else pipelines.start_day(spark, folder)
    published = order_publish(spark, folder, out=f"{out}/topic").select("part_id", "msg_offset", "value")
    rejected = orders.reject_orders(published, cutoff).select(*published.columns, "reason")
    rejected.write.parquet(f"{out}/quarantine")
    stream = spark.readStream.schema(published.schema).parquet(f"{out}/topic").withColumn("value", F.col("value").cast("binary"))
    pipelines.order_monitor_stream(stream, f"{out}/archive", cutoff, max_bytes=archive.DEFAULT_MAX_BYTES)
    counted = lambda df, key, *found: df.groupBy(key.alias("value")).agg(*found)
    one = F.count(F.lit(1))
    # An accepted message has exactly six fields, so its line is its text with other delimiters.
    line = F.translate("value", "\t", archive.PIPE)
    lines = pipelines.read_archive(spark, f"{out}/archive").groupBy("line").agg(one.alias("archived"))
    reasons = counted(spark.read.parquet(f"{out}/quarantine"), F.col("value"), F.min("reason").alias("reason"))
    sent = counted(published, F.col("value"), one.alias("sent")).join(reasons, "value", "left").withColumn("line", line)
    return sent.join(lines, "line", "left").select("value", "sent", F.coalesce("archived", F.lit(0)).alias("archived"), "reason")


def compact_archive(
    spark: SparkSession, folder: str, cutoff=None, max_bytes: int = archive.DEFAULT_MAX_BYTES, out: str | None = None
) -> DataFrame:
    """Build a streaming archive in several micro-batches, compact it, and
    read the compacted files back."""
    from rillet.plans import pipelines

    made_here = out is None
    out = out or run_dir(spark, "archive")
    pipelines.order_archive(spark, folder, cutoff=cutoff, archive_dir=out, max_bytes=max_bytes, batches=4)
    _, replaced = pipelines.compact(spark, out, max_bytes)
    if made_here:
        for folder_of_short_files in replaced:
            files.delete_own(spark, folder_of_short_files)
    return archive.read_lines(spark, pipelines.live_folders(spark, out))


def upsert_by_key(spark: SparkSession, folder: str, cutoff=None, root: str | None = None) -> DataFrame:
    """Keep the latest accepted order per id in a keyed table.

    Writes are reduced to one per id and appended; reading takes the last by
    message order (msg_ts, part_id, msg_offset), so applying the same writes
    again, or older ones late, leaves the table unchanged."""
    root = root or run_dir(spark, "orders-by-id")
    # Copies share their order key and fields: the latest-per-id step
    # already keeps one of them, so no dedupe shuffle is needed.
    latest = keyed.latest_by_key(batch.accepted_orders(spark, folder, cutoff, with_ts=True, distinct=False))
    latest.write.mode("append").parquet(root)
    return keyed.latest_by_key(spark.read.parquet(root)).select(*orders.ORDER_FIELDS, "part_id", "msg_offset")


def trace_rows(spark: SparkSession, folder: str, cutoff=None, out: str | None = None) -> DataFrame:
    """Number accepted orders, write their trace lines to a text sink
    (`trace/`) and the numbered rows beside it (`rows/`); returns the rows."""
    out = out or run_dir(spark, "trace")
    rows = batch.trace_rows(spark, folder, cutoff).persist()
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows.select(F.col("trace").alias("value")).write.mode("overwrite").text(f"{out}/trace")
    rows.unpersist()
    return spark.read.parquet(f"{out}/rows")


def reject_orders(spark: SparkSession, folder: str, cutoff=None, out: str | None = None) -> DataFrame:
    """Write every rejected order message with its reason to a quarantine
    table and read it back."""
    out = out or run_dir(spark, "quarantine")
    batch.reject_orders(spark, folder, cutoff).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
