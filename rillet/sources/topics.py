"""Topic records as DataFrames, in batch and as streams.

A topic record carries the message envelope: `part_id INT, msg_offset BIGINT,
msg_ts TIMESTAMP, ts_type INT, msg_key BINARY, value BINARY`. A consumer sees
each record at least once, so two rows equal in (part_id, msg_offset) are
copies of one message; every reader here passes each message on once.

Reading a live broker goes through Spark's Kafka source (`kafka_stream`),
whose columns `from_kafka` renames to the envelope. A recorded topic is a
folder of Parquet files with the envelope schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.text import decode_text

MESSAGE_KEY = ["part_id", "msg_offset"]

ENVELOPE = T.StructType(
    [
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def load_topic(spark: SparkSession, path: str) -> DataFrame:
    """A recorded topic (Parquet with the envelope schema) as a batch DataFrame."""
    return spark.read.schema(ENVELOPE).parquet(path)


def stream_topic(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of envelope Parquet files read as a stream, oldest files first.

    New files dropped into the folder become new micro-batches; the query's
    checkpoint remembers which files were read, so a restart resumes after
    the last committed batch. The limits bound each micro-batch by whole
    files, which bounds per-batch state work such as a hot key's group.
    """
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.load(folder)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as an envelope stream (needs the spark-sql-kafka package).

    `starting="earliest"` resumes from the checkpoint or else reads the whole
    backlog; `starting="latest"` with a fresh checkpoint skips the backlog.
    The query fails if messages expired before they were read.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return from_kafka(reader.load())


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the envelope."""
    return df.select(
        F.col("partition").cast("int").alias("part_id"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").cast("timestamp").alias("msg_ts"),
        F.col("timestampType").cast("int").alias("ts_type"),
        F.col("key").cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
    )


def decoded(df: DataFrame, *cols: str) -> DataFrame:
    """Replace binary columns (default `value`) by their UTF-8 text."""
    cols = cols or ("value",)
    return df.withColumns({c: decode_text(c) for c in cols})


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (part_id, msg_offset).

    Copies of a message are equal in every column (and so in every column
    derived from them), so a plain `distinct()` keeps exactly the message.
    Unlike `dropDuplicates(keys)`, whose `first()` buffers on text columns
    force a sort-based aggregate, this is a hash aggregate with map-side
    dedupe. Project and filter first so the shuffle carries only the
    needed columns; `df` must contain part_id and msg_offset."""
    return df.distinct()


def consumer_positions(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Saved positions of one group on one topic: at most one row per partition."""
    return offsets.where((F.col("group_id") == group) & (F.col("topic") == topic)).select(
        "part_id", "committed_offset", "start_offset"
    ).dropDuplicates(["part_id"])


def _from_positions(topic_df: DataFrame, positions: DataFrame, offset_col: str) -> DataFrame:
    # One position row per topic partition, so this side is bounded by the
    # partition count of the topic and is safe to broadcast.
    pos = F.broadcast(positions.select("part_id", F.col(offset_col).alias("_from")))
    return (
        topic_df.join(pos, "part_id", "left")
        .where(F.col("_from").isNull() | (F.col("msg_offset") >= F.col("_from")))
        .drop("_from")
    )


def resume_topic(topic_df: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Messages at or after `group`'s committed offset in each partition.

    Partitions without a saved position, or with a NULL one, are read from
    their oldest message; a position below the oldest message does the same.
    Works on batch and streaming topic DataFrames.
    """
    return _from_positions(topic_df, consumer_positions(offsets, group, topic), "committed_offset")


def tail_from_start(topic_df: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Messages at or after the partition end recorded when `group` started;
    committed offsets are ignored. Partitions without a row are read whole."""
    return _from_positions(topic_df, consumer_positions(offsets, group, topic), "start_offset")


def read_topic(
    topic_df: DataFrame, offsets: DataFrame, group: str = "order-monitor", topic: str = "order_topic"
) -> DataFrame:
    """Text messages of a topic from a group's saved positions, each once:
    `part_id, msg_offset, msg_ts, value` with value decoded as UTF-8."""
    df = resume_topic(topic_df.select("part_id", "msg_offset", "msg_ts", "value"), offsets, group, topic)
    return decoded(distinct_messages(df))


def tail_topic(
    topic_df: DataFrame, offsets: DataFrame, group: str = "key-counter", topic: str = "word_topic"
) -> DataFrame:
    """Text messages of a topic from where each partition ended when the
    consumer started, each once: `part_id, msg_offset, msg_ts, value`."""
    df = tail_from_start(topic_df.select("part_id", "msg_offset", "msg_ts", "value"), offsets, group, topic)
    return decoded(distinct_messages(df))


def key_partition(key: Column, n: int) -> Column:
    """Partition of a keyed record among n: depends on the key only."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def kafka_records(messages: DataFrame) -> DataFrame:
    """Keyed text messages (`msg_key`, `value`) as Kafka sink columns."""
    return messages.select(F.col("msg_key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of keyed text messages to Kafka, acknowledged by all
    in-sync replicas (needs the spark-sql-kafka package)."""
    (
        kafka_records(messages)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )


def publish_kafka_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream of keyed text messages to Kafka with `acks=all`."""
    return (
        kafka_records(messages)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
