"""Jobs that bring data back: a topic from its archive, rejected orders after
repair, and counts from the checkpoint of a stopped stream.

Outputs go to a new folder under the session's shared folder unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import archive, counting, numbering, orders
from rillet.plans import batch, pipelines, sql, tables
from rillet.session import run_dir, written
from rillet.sources import topics
from rillet.streaming.state import distinct_stream, read_counts


def topic_from_lines(lines: DataFrame, n: int) -> DataFrame:
    """Archive lines (file_name, line_no, line) as messages of a topic of `n`
    partitions: `part_id, msg_offset, msg_key, value`.

    A line gives a message if it splits at every '|' into the six order fields.
    Its key, the order id, alone decides its partition. Offsets have no gaps and
    follow the order of files and lines; a repeated line is a message each time.
    """
    fields = F.split("line", r"\|", -1)
    messages = lines.where(F.size(fields) == len(orders.ORDER_FIELDS)).select(
        # Files of one micro-batch share their name up to the first '-'.
        F.substring_index("file_name", "-", 1).alias("_batch"),
        "file_name",
        "line_no",
        F.get(fields, F.lit(0)).alias("msg_key"),
        F.translate("line", archive.PIPE, "\t").alias("value"),
    )
    placed = messages.withColumn("part_id", topics.key_partition(F.col("msg_key"), n))
    blocks = ["_batch", "file_name"]
    ranked = numbering.rank_in_blocks(placed, ["part_id"], blocks, [*blocks, "line_no"], out="_place")
    return ranked.select("part_id", (F.col("_place") - 1).alias("msg_offset"), "msg_key", "value")


def restore_topic(spark: SparkSession, lines: DataFrame, out: str, n: int = 4) -> DataFrame:
    """Publish the messages of archive lines to a new topic (`{out}/topic`).
    Lines that are no order of six fields, such as those with a pipe in a field,
    go unchanged to `{out}/quarantine`. Returns the topic."""
    tables.publish(topic_from_lines(lines, n), f"{out}/topic")
    lines.where(F.size(F.split("line", r"\|", -1)) != len(orders.ORDER_FIELDS)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/topic")


def restore_topic_from_archive(spark: SparkSession, folder: str, cutoff=None, n: int = 4, out: str | None = None) -> DataFrame:
    """Archive the order topic, then rebuild a topic of `n` partitions from
    nothing but the archive's files."""
    out = out or run_dir(spark, "restore")
    pipelines.order_archive(spark, folder, cutoff, f"{out}/archive")
    return restore_topic(spark, archive.read_lines(spark, pipelines.live_folders(spark, f"{out}/archive")), out, n)


def recover_rejected_orders(spark: SparkSession, folder: str, cutoff=None, out: str | None = None) -> DataFrame:
    """Rejected order messages that pass validation once known formatting faults
    are repaired (`orders.repair_orders`): `part_id, msg_offset`, the first
    check that failed (`reason`) and the repaired fields. The other rejected
    messages go unchanged to the quarantine table `out`."""
    cutoff = cutoff if cutoff is not None else pipelines.start_day(spark, folder)
    rejected = written(batch.reject_orders(spark, folder, cutoff), "rejected")
    repaired = orders.repair_orders(rejected.where(F.col("reason").isin("field_count", "bad_date")))
    recovered = written(orders.filter_since(orders.require_fields(repaired), cutoff), "recovered")
    still = rejected.join(recovered.select(*topics.MESSAGE_KEY), topics.MESSAGE_KEY, "left_anti")
    still.write.parquet(out or run_dir(spark, "quarantine"))
    return recovered.select("part_id", "msg_offset", "reason", *orders.ORDER_FIELDS)


_SPLIT = "string_split(rtrim(CASE WHEN contains(value, chr(9)) THEN value ELSE replace(value, ',', chr(9)) END, chr(9)), chr(9))"
RECOVER_REJECTED_ORDERS_SQL = f"""WITH r AS ({batch.REJECT_ORDERS_SQL}),
s AS (SELECT part_id, msg_offset, reason, {_SPLIT}[1:6] AS f FROM r WHERE reason IN ('field_count', 'bad_date')),
d AS (SELECT part_id, msg_offset, reason, f, replace(f[len(f)], '/', '-') AS createdate FROM s),
o AS (SELECT part_id, msg_offset, reason, f[1] AS id, f[2] AS memberid, f[3] AS totalprice, f[4] AS preprice,
        CASE WHEN len(f) = 6 THEN f[5] ELSE '' END AS sendpay, createdate, {sql.day_sql('createdate')} AS order_day
      FROM d WHERE len(f) IN (5, 6))
SELECT * EXCLUDE order_day FROM o
WHERE id <> '' AND memberid <> '' AND totalprice <> '' AND order_day >= {sql.start_day_sql('order_topic')}"""


def counts_from_checkpoint(spark: SparkSession, folder: str, out: str | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Count the word stream per exact value without storing any result, then
    read the counts (`word, count`) from the stopped query's checkpoint: what is
    left to rebuild a table of counts from when the table itself is lost."""
    out = out or run_dir(spark, "counts")
    stream = pipelines.recorded_stream(spark, folder, "word_topic", rows_per_batch, f"{out}/_landed")
    messages = topics.decoded(distinct_stream(stream.select("part_id", "msg_offset", "value")))
    pipelines.run_stream(counting.count_by_key(messages), f"{out}/_checkpoint", fmt="noop", mode="update")
    return read_counts(spark, f"{out}/_checkpoint").withColumnRenamed("value", "word")
