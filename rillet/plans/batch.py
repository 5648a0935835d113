"""Batch jobs over a folder of recorded tables.

Each job takes the session and the folder holding `order_topic`,
`word_topic`, `order_source`, `word_cells` and `consumer_offsets` (Parquet)
and returns a DataFrame. Jobs that validate orders take a `cutoff` day;
left out, it is the UTC day of the topic's first message, i.e. the topic is
replayed as of the day its recording began (pass a date to pick another).

Beside most jobs is an SQL text stating the same result over views named
like the tables; tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.dates import lenient_date, utc_day
from rillet.operators import counting, keyed, numbering, orders, sketches, topic_stats
from rillet.operators.archive import trace_line
from rillet.plans.sql import ORDERS_CTE, TRACE, WORDS_CTE, decode_sql, start_day_sql
from rillet.sources import topics
from rillet.sources.topics import MESSAGE_KEY

ORDER_COLS = ["part_id", "msg_offset", *orders.ORDER_FIELDS]


# inputs ------------------------------------------------------------------
def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A recorded table of the folder; topics get the envelope schema."""
    if name in ("order_topic", "word_topic"):
        return topics.load_topic(spark, f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def topic_start_day(topic_df: DataFrame) -> Column:
    """UTC day of the earliest message, as a scalar subquery."""
    first = topic_df.agg(F.min("msg_ts").alias("t")).select(utc_day("t"))
    return first.scalar()


def order_messages(spark: SparkSession, folder: str, cols=("part_id", "msg_offset", "msg_ts", "value")) -> DataFrame:
    """Decoded order messages (copies still present)."""
    return topics.decoded(table(spark, folder, "order_topic").select(*cols))


def accepted_orders(
    spark: SparkSession,
    folder: str,
    cutoff=None,
    with_ts: bool = False,
    cols: list[str] | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Orders that pass validation, each message once.

    Validation and the projection to `cols` (default: keys and the six
    fields) run before the dedupe, so its shuffle carries only the needed
    columns of accepted rows; copies are whole-row equal, so the order of
    the steps does not change the result.
    """
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "msg_ts", "value"))
    ok = orders.validate_orders(msgs, cut)
    keep = list(cols) if cols else list(ORDER_COLS)
    keep = [*MESSAGE_KEY, *[c for c in keep if c not in MESSAGE_KEY]]
    if with_ts and "msg_ts" not in keep:
        keep.append("msg_ts")
    # Callers whose next step picks one row per key anyway (a copy is as
    # good as the message) skip the dedupe shuffle with distinct=False.
    return topics.distinct_messages(ok.select(*keep)) if distinct else ok.select(*keep)


def word_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded word messages, each once: `part_id, msg_offset, value`."""
    t = table(spark, folder, "word_topic").select("part_id", "msg_offset", "value")
    return topics.decoded(topics.distinct_messages(t))


# order validation ----------------------------------------------------------
def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages split into six fields: `part_id, msg_offset` and the field texts."""
    msgs = order_messages(spark, folder, ("part_id", "msg_offset", "value"))
    return topics.distinct_messages(orders.parse_orders(msgs).select(*ORDER_COLS))


PARSE_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT part_id, msg_offset, id, memberid, totalprice, preprice, sendpay, createdate FROM parsed"


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed orders whose id, memberid and totalprice are non-empty."""
    msgs = order_messages(spark, folder, ("part_id", "msg_offset", "value"))
    return topics.distinct_messages(orders.require_fields(orders.parse_orders(msgs)).select(*ORDER_COLS))


REQUIRE_FIELDS_SQL = (
    f"WITH {ORDERS_CTE} SELECT part_id, msg_offset, id, memberid, totalprice, preprice, sendpay, createdate "
    "FROM parsed WHERE id <> '' AND memberid <> '' AND totalprice <> ''"
)


def filter_since(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Parsed orders whose lenient creation day is on or after the cutoff."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "value"))
    return topics.distinct_messages(orders.filter_since(orders.parse_orders(msgs), cut).select(*ORDER_COLS))


FILTER_SINCE_SQL = (
    f"WITH {ORDERS_CTE} SELECT part_id, msg_offset, id, memberid, totalprice, preprice, sendpay, createdate "
    f"FROM dated WHERE order_day >= {start_day_sql('order_topic')}"
)


def validate_orders(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Accepted orders: parsed, required fields present, dated on or after the cutoff."""
    return accepted_orders(spark, folder, cutoff)


VALIDATE_ORDERS_SQL = (
    f"WITH {ORDERS_CTE} SELECT part_id, msg_offset, id, memberid, totalprice, preprice, sendpay, createdate FROM accepted"
)


def resolve_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed orders with the day their createdate resolves to (`order_day`, NULL if none)."""
    msgs = order_messages(spark, folder, ("part_id", "msg_offset", "value"))
    parsed = orders.parse_orders(msgs).select("part_id", "msg_offset", "createdate")
    return orders.resolve_order_dates(topics.distinct_messages(parsed))


RESOLVE_ORDER_DATES_SQL = f"WITH {ORDERS_CTE} SELECT part_id, msg_offset, createdate, order_day FROM dated"


def reject_orders(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Rejected order messages with the first check each failed (`reason`) and the text."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "value"))
    return topics.distinct_messages(orders.reject_orders(msgs, cut).select("part_id", "msg_offset", "reason", "value"))


REJECT_ORDERS_SQL = f"""WITH {ORDERS_CTE},
f AS (SELECT m.part_id, m.msg_offset, m.value, p.id, p.memberid, p.totalprice, d.order_day, p.part_id IS NOT NULL AS six
      FROM msgs m LEFT JOIN parsed p USING (part_id, msg_offset) LEFT JOIN dated d USING (part_id, msg_offset))
SELECT part_id, msg_offset,
  CASE WHEN value IS NULL OR value = '' THEN 'empty'
       WHEN NOT six THEN 'field_count'
       WHEN id = '' OR memberid = '' OR totalprice = '' THEN 'missing_field'
       WHEN order_day IS NULL THEN 'bad_date'
       ELSE 'stale' END AS reason, value
FROM f WHERE (part_id, msg_offset) NOT IN (SELECT (part_id, msg_offset) FROM accepted)"""


def validation_funnel(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Distinct messages left after each validation stage: `stage, remaining`."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "value"))
    reasons = orders.with_reasons(msgs, cut).select("part_id", "msg_offset", "reason")
    once = topics.distinct_messages(reasons)
    return _funnel(once)


def _funnel(reasons: DataFrame) -> DataFrame:
    r = F.col("reason")
    stages = [
        ("messages", F.count(F.lit(1))),
        ("not_empty", F.count_if(r.isNull() | (r != "empty"))),
        ("six_fields", F.count_if(r.isNull() | ~r.isin("empty", "field_count"))),
        ("required_fields", F.count_if(r.isNull() | r.isin("bad_date", "stale"))),
        ("date_resolves", F.count_if(r.isNull() | (r == "stale"))),
        ("since_cutoff", F.count_if(r.isNull())),
    ]
    totals = reasons.agg(*[a.cast("long").alias(n) for n, a in stages])
    return totals.unpivot([], [n for n, _ in stages], "stage", "remaining")


VALIDATION_FUNNEL_SQL = f"""WITH {ORDERS_CTE}
SELECT 'messages' AS stage, (SELECT count(*) FROM msgs) AS remaining
UNION ALL SELECT 'not_empty', (SELECT count(*) FROM msgs WHERE value IS NOT NULL AND value <> '')
UNION ALL SELECT 'six_fields', (SELECT count(*) FROM parsed)
UNION ALL SELECT 'required_fields', (SELECT count(*) FROM parsed WHERE id <> '' AND memberid <> '' AND totalprice <> '')
UNION ALL SELECT 'date_resolves', (SELECT count(*) FROM dated WHERE id <> '' AND memberid <> '' AND totalprice <> '' AND order_day IS NOT NULL)
UNION ALL SELECT 'since_cutoff', (SELECT count(*) FROM accepted)"""


# counting over accepted orders ---------------------------------------------
def count_rows(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Number of accepted orders: one row, `count`."""
    return counting.count_rows(accepted_orders(spark, folder, cutoff, cols=MESSAGE_KEY))


COUNT_ROWS_SQL = f"WITH {ORDERS_CTE} SELECT count(*) AS count FROM accepted"


def number_rows(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Gapless 0-based `seq` of accepted orders in (part_id, msg_offset) order."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "value"))
    keys = orders.validate_orders(msgs, cut).select(*MESSAGE_KEY)
    return numbering.number_rows(keys).select("part_id", "msg_offset", "seq")


NUMBER_ROWS_SQL = (
    f"WITH {ORDERS_CTE} SELECT part_id, msg_offset, "
    "CAST(row_number() OVER (ORDER BY part_id, msg_offset) - 1 AS BIGINT) AS seq FROM accepted"
)


def orders_per_member(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Accepted orders per exact memberid text, exposing the hot member."""
    return counting.orders_per_member(accepted_orders(spark, folder, cutoff, cols=["memberid"]))


ORDERS_PER_MEMBER_SQL = f"WITH {ORDERS_CTE} SELECT memberid, count(*) AS orders FROM accepted GROUP BY memberid"


def member_order_sequence(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Each member's accepted orders numbered 1, 2, 3 by message time."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "msg_ts", "value"))
    ok = orders.validate_orders(msgs, cut).select("part_id", "msg_offset", "msg_ts", "memberid")
    return counting.member_order_sequence(ok).select("part_id", "msg_offset", "memberid", "order_no")


MEMBER_ORDER_SEQUENCE_SQL = (
    f"WITH {ORDERS_CTE} SELECT part_id, msg_offset, memberid, CAST(row_number() OVER "
    "(PARTITION BY memberid ORDER BY msg_ts, part_id, msg_offset) AS BIGINT) AS order_no FROM accepted"
)


def duplicate_order_ids(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Order ids carried by two or more accepted orders, with distinct members."""
    return counting.duplicate_order_ids(accepted_orders(spark, folder, cutoff, cols=["id", "memberid"]))


DUPLICATE_ORDER_IDS_SQL = (
    f"WITH {ORDERS_CTE} SELECT id, count(*) AS messages, count(DISTINCT memberid) AS members "
    "FROM accepted GROUP BY id HAVING count(*) >= 2"
)


def approx_distinct_members(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """HyperLogLog estimate of distinct members among accepted orders."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "value"))
    # Copies cannot change a distinct count, so no dedupe shuffle is needed.
    return sketches.approx_distinct(orders.validate_orders(msgs, cut), "memberid", "members")


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Exact order-topic texts sent in two or more distinct messages."""
    t = table(spark, folder, "order_topic").select("part_id", "msg_offset", "value")
    return counting.repeated_values(topics.decoded(topics.distinct_messages(t)))


REPEATED_ORDER_LINES_SQL = (
    f"WITH {ORDERS_CTE} SELECT value, count(*) AS count FROM msgs GROUP BY value HAVING count(*) >= 2"
)


def trace_rows(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Accepted orders numbered by (part_id, msg_offset) with their audit trace line."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "value"))
    ok = orders.validate_orders(msgs, cut).select(*ORDER_COLS)
    numbered = numbering.number_rows(ok)
    return numbered.select("part_id", "msg_offset", "seq", trace_line().alias("trace"))


TRACE_ROWS_SQL = f"""WITH {ORDERS_CTE},
n AS (SELECT *, CAST(row_number() OVER (ORDER BY part_id, msg_offset) - 1 AS BIGINT) AS seq FROM accepted)
SELECT part_id, msg_offset, seq, {TRACE} AS trace FROM n"""


def upsert_by_key(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Latest accepted order per id by (msg_ts, part_id, msg_offset), computed in one pass."""
    # Copies carry the same order key and fields, so picking the latest row
    # per id needs no separate dedupe.
    ok = accepted_orders(spark, folder, cutoff, with_ts=True, distinct=False)
    return keyed.latest_by_key(ok).select(*orders.ORDER_FIELDS, "part_id", "msg_offset")


UPSERT_BY_KEY_SQL = f"""WITH {ORDERS_CTE}
SELECT id, r.memberid, r.totalprice, r.preprice, r.sendpay, r.createdate, r.part_id, r.msg_offset
FROM (SELECT id, arg_max({{'memberid': memberid, 'totalprice': totalprice, 'preprice': preprice,
        'sendpay': sendpay, 'createdate': createdate, 'part_id': part_id, 'msg_offset': msg_offset}},
        (msg_ts, part_id, msg_offset)) AS r FROM accepted GROUP BY id)"""


# topic health ----------------------------------------------------------------
def dedupe_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (part_id, msg_offset) of the order topic, columns unchanged."""
    return topics.distinct_messages(table(spark, folder, "order_topic"))


DEDUPE_REPLAYED_MESSAGES_SQL = (
    "SELECT part_id, msg_offset, any_value(msg_ts) AS msg_ts, any_value(ts_type) AS ts_type, "
    "any_value(msg_key) AS msg_key, any_value(value) AS value FROM order_topic GROUP BY part_id, msg_offset"
)


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: messages, copies, offset and time ranges, missing offsets."""
    a = topic_stats.partition_summary(table(spark, folder, "order_topic"), "order_topic")
    b = topic_stats.partition_summary(table(spark, folder, "word_topic"), "word_topic")
    return a.unionByName(b)


def _summary_sql(t: str) -> str:
    return (
        f"SELECT '{t}' AS topic, part_id, count(DISTINCT msg_offset) AS messages, "
        "count(*) - count(DISTINCT msg_offset) AS copies, min(msg_offset) AS first_offset, "
        "max(msg_offset) AS last_offset, max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) "
        f"AS missing_offsets, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts FROM {t} GROUP BY part_id"
    )


PARTITION_SUMMARY_SQL = f"{_summary_sql('order_topic')} UNION ALL {_summary_sql('word_topic')}"


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of missing offsets inside each order-topic partition."""
    return topic_stats.offset_gaps(table(spark, folder, "order_topic"))


OFFSET_GAPS_SQL = """WITH o AS (SELECT DISTINCT part_id, msg_offset FROM order_topic),
n AS (SELECT part_id, msg_offset, lead(msg_offset) OVER (PARTITION BY part_id ORDER BY msg_offset) AS nxt FROM o)
SELECT part_id, msg_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - msg_offset - 1 AS missing
FROM n WHERE nxt > msg_offset + 1"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """For each saved consumer position: partition end and unread messages."""
    return topic_stats.consumer_lag(
        table(spark, folder, "consumer_offsets"),
        {"order_topic": table(spark, folder, "order_topic"), "word_topic": table(spark, folder, "word_topic")},
    )


def order_topic_lag_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group was behind on the order topic at every commit."""
    commits = table(spark, folder, "offset_commits").where("topic = 'order_topic'")
    return topic_stats.lag_over_time(commits, table(spark, folder, "order_topic"))


LAG_OVER_TIME_SQL = """WITH m AS (SELECT DISTINCT part_id, msg_offset, msg_ts FROM order_topic),
a AS (SELECT part_id, msg_offset, max(msg_ts) OVER (PARTITION BY part_id ORDER BY msg_offset) AS arrived FROM m),
c AS (SELECT DISTINCT group_id, part_id, committed_at, committed_offset FROM offset_commits WHERE topic = 'order_topic')
SELECT c.group_id, c.part_id, c.committed_at, c.committed_offset, max(a.msg_offset) + 1 AS end_offset,
  count(a.msg_offset) FILTER (WHERE c.committed_offset IS NULL OR a.msg_offset >= c.committed_offset) AS lag
FROM c LEFT JOIN a ON a.part_id = c.part_id AND a.arrived <= c.committed_at GROUP BY ALL"""


CONSUMER_LAG_SQL = """WITH m AS (SELECT DISTINCT 'order_topic' AS topic, part_id, msg_offset FROM order_topic
  UNION ALL SELECT DISTINCT 'word_topic', part_id, msg_offset FROM word_topic),
c AS (SELECT DISTINCT group_id, topic, part_id, committed_offset FROM consumer_offsets)
SELECT c.group_id, c.topic, c.part_id, c.committed_offset,
  (SELECT max(msg_offset) + 1 FROM m WHERE m.topic = c.topic AND m.part_id = c.part_id) AS end_offset,
  (SELECT count(*) FROM m WHERE m.topic = c.topic AND m.part_id = c.part_id
     AND (c.committed_offset IS NULL OR m.msg_offset >= c.committed_offset)) AS lag
FROM c"""


def read_topic(spark: SparkSession, folder: str, group: str = "order-monitor") -> DataFrame:
    """Order messages from a group's committed positions, decoded, each once."""
    return topics.read_topic(
        table(spark, folder, "order_topic"), table(spark, folder, "consumer_offsets"), group, "order_topic"
    )


READ_TOPIC_SQL = f"""WITH p AS (SELECT part_id, committed_offset FROM consumer_offsets
  WHERE group_id = 'order-monitor' AND topic = 'order_topic'),
m AS (SELECT part_id, msg_offset, any_value(msg_ts) AS msg_ts, any_value(value) AS value FROM order_topic GROUP BY ALL)
SELECT m.part_id, m.msg_offset, m.msg_ts, {decode_sql('m.value')} AS value
FROM m LEFT JOIN p USING (part_id)
WHERE p.committed_offset IS NULL OR m.msg_offset >= p.committed_offset"""


def tail_topic(spark: SparkSession, folder: str, group: str = "key-counter") -> DataFrame:
    """Word messages from the positions recorded when a group started, decoded, each once."""
    return topics.tail_topic(
        table(spark, folder, "word_topic"), table(spark, folder, "consumer_offsets"), group, "word_topic"
    )


TAIL_TOPIC_SQL = f"""WITH p AS (SELECT part_id, start_offset FROM consumer_offsets
  WHERE group_id = 'key-counter' AND topic = 'word_topic'),
m AS (SELECT part_id, msg_offset, any_value(msg_ts) AS msg_ts, any_value(value) AS value FROM word_topic GROUP BY ALL)
SELECT m.part_id, m.msg_offset, m.msg_ts, {decode_sql('m.value')} AS value
FROM m LEFT JOIN p USING (part_id)
WHERE p.start_offset IS NULL OR m.msg_offset >= p.start_offset"""


# word counts -------------------------------------------------------------------
def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per exact decoded value of the word topic: `word, count`."""
    return counting.count_by_key(word_messages(spark, folder))


COUNT_BY_KEY_SQL = f"WITH {WORDS_CTE} SELECT value AS word, count(*) AS count FROM wmsgs GROUP BY value"


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each word message's 1-based occurrence number within its exact value."""
    t = table(spark, folder, "word_topic").select("part_id", "msg_offset", "value")
    ranked = numbering.running_count(topics.decoded(t), "value")
    return ranked.select("part_id", "msg_offset", F.col("value").alias("word"), "count")


RUNNING_COUNT_SQL = (
    f"WITH {WORDS_CTE} SELECT part_id, msg_offset, value AS word, CAST(row_number() OVER "
    "(PARTITION BY value ORDER BY part_id, msg_offset) AS BIGINT) AS count FROM wmsgs"
)


def heavy_hitter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values making up at least 1 percent of word messages, with counts and shares."""
    return sketches.heavy_hitters(word_messages(spark, folder))


HEAVY_HITTER_VALUES_SQL = f"""WITH {WORDS_CTE}, c AS (SELECT value AS word, count(*) AS count FROM wmsgs GROUP BY value)
SELECT word, count, count / (SELECT count(*) FROM wmsgs) AS share FROM c
WHERE count >= 0.01 * (SELECT count(*) FROM wmsgs)"""


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct decoded values of the word topic."""
    t = table(spark, folder, "word_topic").select("value")
    return sketches.approx_distinct(topics.decoded(t), "value", "distinct_values")


def approx_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count-min estimates of per-value counts of the word topic (never under)."""
    return sketches.approx_key_counts(word_messages(spark, folder))


# keyed cells -------------------------------------------------------------------
def to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per-value counts of the word topic laid out as `cf:words` and `cf:counts` cells."""
    return keyed.to_cells(counting.count_by_key(word_messages(spark, folder)))


TO_CELLS_SQL = f"""WITH {WORDS_CTE}, c AS (SELECT value AS word, count(*) AS n FROM wmsgs WHERE value <> '' GROUP BY value)
SELECT word AS row_key, 'cf' AS family, 'words' AS qualifier, word AS value FROM c
UNION ALL SELECT word, 'cf', 'counts', CAST(n AS VARCHAR) FROM c"""


def latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each cell of the stored cell dump, flagging same-stamp conflicts."""
    return keyed.latest_cells(table(spark, folder, "word_cells"))


LATEST_CELLS_CTE = """l AS (
  SELECT row_key, family, qualifier, max(cell_ts) AS cell_ts, count(DISTINCT cell_ts) AS versions FROM word_cells
  GROUP BY ALL),
latest AS (
  SELECT l.row_key, l.family, l.qualifier, l.cell_ts,
    (SELECT max(value COLLATE "binary") FROM word_cells w WHERE w.row_key = l.row_key AND w.family = l.family
       AND w.qualifier = l.qualifier AND w.cell_ts = l.cell_ts) AS value,
    (SELECT count(DISTINCT value) FROM word_cells w WHERE w.row_key = l.row_key AND w.family = l.family
       AND w.qualifier = l.qualifier AND w.cell_ts = l.cell_ts) > 1 AS conflict,
    l.versions
  FROM l)"""

LATEST_CELLS_SQL = f"WITH {LATEST_CELLS_CTE} SELECT * FROM latest"


def cells_to_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Newest cells turned back into one `words`/`counts` row per row key."""
    return keyed.cells_to_counts(keyed.latest_cells(table(spark, folder, "word_cells")))


_CELLS_TO_COUNTS_CTE = f"""{LATEST_CELLS_CTE},
ct AS (SELECT row_key, max(CASE WHEN qualifier = 'words' THEN value END) AS words,
         max(CASE WHEN qualifier = 'counts' THEN value END) AS counts_text
       FROM latest WHERE family = 'cf' AND qualifier IN ('words', 'counts') GROUP BY row_key),
counted AS (SELECT row_key, words, counts_text,
  CASE WHEN regexp_full_match(counts_text, '[0-9]+') THEN TRY_CAST(counts_text AS BIGINT) END AS count FROM ct)"""

CELLS_TO_COUNTS_SQL = f"WITH {_CELLS_TO_COUNTS_CTE} SELECT * FROM counted"


def increment_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts plus the word topic's counts per row key."""
    stored = keyed.cells_to_counts(keyed.latest_cells(table(spark, folder, "word_cells")))
    added = counting.count_by_key(word_messages(spark, folder))
    return keyed.increment_counts(stored.select("row_key", "count"), added)


INCREMENT_STORED_COUNTS_SQL = f"""WITH {_CELLS_TO_COUNTS_CTE}, {WORDS_CTE},
a AS (SELECT value AS row_key, count(*) AS added FROM wmsgs WHERE value <> '' GROUP BY value),
j AS (SELECT coalesce(c.row_key, a.row_key) AS row_key, coalesce(c.count, 0) AS stored, coalesce(a.added, 0) AS added
      FROM counted c FULL OUTER JOIN a ON c.row_key = a.row_key)
SELECT row_key, stored, added, stored + added AS total FROM j"""



# producer side -----------------------------------------------------------------
def encode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Producer rows as keyed tab-separated messages: `msg_key, value`."""
    return orders.encode_orders(table(spark, folder, "order_source"))


def source_text_sql(sep: str) -> str:
    return (
        f"concat_ws({sep}, coalesce(CAST(id AS VARCHAR), ''), coalesce(CAST(memberid AS VARCHAR), ''), "
        "coalesce(CAST(totalprice AS VARCHAR), ''), coalesce(CAST(preprice AS VARCHAR), ''), "
        "coalesce(CAST(sendpay AS VARCHAR), ''), "
        "coalesce(strftime(timezone('UTC', createdate), '%Y-%m-%d %H:%M:%S'), ''))"
    )


ENCODE_ORDERS_SQL = f"SELECT CAST(id AS VARCHAR) AS msg_key, {source_text_sql('chr(9)')} AS value FROM order_source"



# monitoring over time --------------------------------------------------------
def rejects_by_hour(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Rejected order messages per hour of message time and reason:
    `hour, reason, messages`. Shows when and why bad input arrives."""
    topic = table(spark, folder, "order_topic")
    cut = topic_start_day(topic) if cutoff is None else cutoff
    msgs = topics.decoded(topic.select("part_id", "msg_offset", "msg_ts", "value"))
    rejected = orders.with_reasons(msgs, cut).where(F.col("reason").isNotNull())
    once = topics.distinct_messages(rejected.select("part_id", "msg_offset", "msg_ts", "reason"))
    return once.groupBy(F.window("msg_ts", "1 hour").start.alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


REJECTS_BY_HOUR_SQL = f"""WITH {ORDERS_CTE},
f AS (SELECT m.part_id, m.msg_offset, m.msg_ts, m.value, p.id, p.memberid, p.totalprice, d.order_day,
        p.part_id IS NOT NULL AS six
      FROM msgs m LEFT JOIN parsed p USING (part_id, msg_offset) LEFT JOIN dated d USING (part_id, msg_offset)),
r AS (SELECT msg_ts,
  CASE WHEN value IS NULL OR value = '' THEN 'empty'
       WHEN NOT six THEN 'field_count'
       WHEN id = '' OR memberid = '' OR totalprice = '' THEN 'missing_field'
       WHEN order_day IS NULL THEN 'bad_date'
       ELSE 'stale' END AS reason
  FROM f WHERE (part_id, msg_offset) NOT IN (SELECT (part_id, msg_offset) FROM accepted))
SELECT time_bucket(INTERVAL 1 hour, msg_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, reason, count(*) AS messages
FROM r GROUP BY ALL"""


def hot_members_by_day(spark: SparkSession, folder: str, cutoff=None, share: float = 0.01) -> DataFrame:
    """Members placing at least `share` of a day's accepted orders (by
    UTC message day): `day, memberid, orders, day_orders, share`. The skew
    that keyed work per member must absorb, tracked day by day."""
    ok = accepted_orders(spark, folder, cutoff, with_ts=True, cols=["memberid"]).withColumn("day", utc_day("msg_ts"))
    per_member = ok.groupBy("day", "memberid").agg(F.count(F.lit(1)).alias("orders"))
    per_day = ok.groupBy("day").agg(F.count(F.lit(1)).alias("day_orders"))
    # One row per day: bounded by the calendar span of the topic.
    return (
        per_member.join(F.broadcast(per_day), "day")
        .where(F.col("orders") >= F.lit(share) * F.col("day_orders"))
        .select("day", "memberid", "orders", "day_orders", (F.col("orders") / F.col("day_orders")).alias("share"))
    )


HOT_MEMBERS_BY_DAY_SQL = f"""WITH {ORDERS_CTE},
a AS (SELECT *, CAST(timezone('UTC', msg_ts) AS DATE) AS day FROM accepted),
m AS (SELECT day, memberid, count(*) AS orders FROM a GROUP BY ALL),
d AS (SELECT day, count(*) AS day_orders FROM a GROUP BY ALL)
SELECT day, memberid, orders, day_orders, orders / day_orders AS share
FROM m JOIN d USING (day) WHERE orders >= 0.01 * day_orders"""


# Time of day after the lenient date prefix: ' ' or 'T', then H:MM:SS.
_TIME_OF_DAY = r"^ *[0-9]{1,4}- *[0-9]{1,4}- *[0-9]{1,4}[ T]([0-9]{1,2}):([0-9]{2}):([0-9]{2})"


def order_delay_by_day(spark: SparkSession, folder: str, cutoff=None, accuracy: int = 10_000) -> DataFrame:
    """How late accepted orders reach the topic, per UTC day of message time.

    The delay is message time minus the order's creation time (its lenient
    day plus the H:MM:SS that follows it, read as UTC). Orders whose
    createdate has no readable time count in `untimed`. Quantiles come from
    `percentile_approx` (bounded memory per day; rank error 1/accuracy):
    `day, orders, untimed, p50_delay_s, p95_delay_s, max_delay_s`.
    """
    ok = accepted_orders(spark, folder, cutoff, with_ts=True, cols=["createdate"])
    h, m, s = (F.regexp_extract("createdate", _TIME_OF_DAY, i).try_cast("int") for i in (1, 2, 3))
    created = F.unix_date(lenient_date("createdate")).cast("long") * 86400 + h * 3600 + m * 60 + s
    timed = F.when((h <= 23) & (m <= 59) & (s <= 59), created)
    delays = ok.select(
        utc_day("msg_ts").alias("day"), (F.unix_seconds("msg_ts") - timed).alias("delay")
    )
    return delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay").isNull()).cast("long").alias("untimed"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50_delay_s"),
        F.percentile_approx("delay", 0.95, accuracy).alias("p95_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )


def order_totals_by_day(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Accepted orders per creation day: `order_day, orders, members,
    totalprice_sum, preprice_sum, unpriced`.

    Only prices of 1 to 18 ASCII digits are added up. `unpriced` counts the
    orders whose total price is anything else.
    """
    ok = accepted_orders(spark, folder, cutoff, cols=["memberid", "totalprice", "preprice", "createdate"])
    price = lambda c: F.when(F.col(c).rlike(r"^[0-9]{1,18}\z"), F.col(c).try_cast("decimal(18,0)"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)").alias(f"{c}_sum")
    priced = ok.select(
        lenient_date("createdate").alias("order_day"),
        "memberid",
        price("totalprice").alias("totalprice"),
        price("preprice").alias("preprice"),
    )
    return priced.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("memberid").alias("members"),
        total("totalprice"),
        total("preprice"),
        F.count_if(F.col("totalprice").isNull()).cast("long").alias("unpriced"),
    )


def _price_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,18}}') THEN CAST({c} AS DECIMAL(38,0)) END"


ORDER_TOTALS_BY_DAY_SQL = f"""WITH {ORDERS_CTE}
SELECT order_day, count(*) AS orders, count(DISTINCT memberid) AS members,
  coalesce(sum({_price_sql('totalprice')}), 0) AS totalprice_sum,
  coalesce(sum({_price_sql('preprice')}), 0) AS preprice_sum,
  count(*) - count({_price_sql('totalprice')}) AS unpriced
FROM accepted GROUP BY order_day"""


def repair_reset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """True totals of the stored counts whose counter once began again."""
    return keyed.repair_reset_counts(table(spark, folder, "word_cells"))


REPAIR_RESET_COUNTS_SQL = """WITH v AS (
  SELECT row_key, cell_ts, max(CAST(value AS BIGINT)) AS n FROM word_cells
  WHERE family = 'cf' AND qualifier = 'counts' AND regexp_full_match(value, '[0-9]{1,10}')
  GROUP BY row_key, cell_ts),
b AS (SELECT *, lag(n) OVER (PARTITION BY row_key ORDER BY cell_ts) AS before FROM v)
SELECT row_key, count(*) FILTER (before > n) AS resets, arg_max(n, cell_ts) AS stored,
  CAST(arg_max(n, cell_ts) + coalesce(sum(before) FILTER (before > n), 0) AS BIGINT) AS total
FROM b GROUP BY row_key"""
