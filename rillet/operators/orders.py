"""Order messages: parsing, validation, rejects and encoding.

An order message is one text line of six tab-separated fields:
id, memberid, totalprice, preprice, sendpay, createdate. Validation keeps a
message when

1. it is neither NULL nor empty,
2. after trailing tabs are dropped it splits into exactly six fields,
3. id, memberid and totalprice are non-empty (a blank or non-numeric text
   still counts as present; nothing is trimmed or cast), and
4. createdate resolves, by its leading year-month-day, to a day on or
   after the cutoff (see `rillet.functions.dates`).

Field texts are never changed. All checks are built-in column expressions,
so validation is one narrow, code-generated stage on batch and stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.dates import lenient_date, to_cutoff
from rillet.functions.text import TAB, join_fields, split_fields

# The six order fields, in message order.
ORDER_FIELDS = ["id", "memberid", "totalprice", "preprice", "sendpay", "createdate"]
# Fields that must be non-empty text.
REQUIRED_FIELDS = ["id", "memberid", "totalprice"]

# Rejection reasons, in the order the checks run.
REASONS = ["empty", "field_count", "missing_field", "bad_date", "stale"]

Cutoff = str | dt.date | dt.datetime | Column | None

_F = "_fields"


def _fields(value_col: str, sep: str) -> Column:
    return split_fields(value_col, sep)


def parse_orders(
    messages: DataFrame, value_col: str = "value", fields: list[str] = ORDER_FIELDS, sep: str = TAB
) -> DataFrame:
    """Split text messages into the order fields.

    Null and empty messages and lines that do not give exactly
    len(fields) fields after trailing separators are dropped. The message
    text column is replaced by the fields; other columns are kept.
    """
    keep = [c for c in messages.columns if c != value_col]
    return (
        _bind(messages.select(*keep, value_col), _F, _fields(value_col, sep))
        .where(F.size(_F) == len(fields))
        .select(*keep, *[F.get(F.col(_F), i).alias(name) for i, name in enumerate(fields)])
    )


def _bind(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add `expr` as column `name`, evaluated once per row.

    Filters on a projected expression are pushed below the projection with
    the expression copied into every predicate, so a split or regex would
    run once per use. A one-element generator is a boundary such filters do
    not cross, so later filters and projections read the bound value.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def require_fields(orders: DataFrame, cols: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows where every column in `cols` is non-empty text (NULL drops)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != F.lit(""))
    return orders.where(cond)


def resolve_order_dates(orders: DataFrame, date_col: str = "createdate", out: str = "order_day") -> DataFrame:
    """Add the calendar day `date_col` resolves to, NULL when it does not."""
    return orders.withColumn(out, lenient_date(date_col))


def filter_since(orders: DataFrame, cutoff: Cutoff = None, date_col: str = "createdate") -> DataFrame:
    """Keep rows whose lenient creation day is on or after `cutoff`
    (default: today in the session time zone). There is no upper bound."""
    return _bind(orders, "_day", lenient_date(date_col)).where(F.col("_day") >= to_cutoff(cutoff)).drop("_day")


def validate_orders(messages: DataFrame, cutoff: Cutoff = None, value_col: str = "value") -> DataFrame:
    """Parse, require the key fields, and drop stale or undated orders.

    Zero or one row per input row; a bad message is dropped, never an error.
    """
    return filter_since(require_fields(parse_orders(messages, value_col)), cutoff)


def rejection_reason(value_col: str = "value", cutoff: Cutoff = None, sep: str = TAB) -> Column:
    """The first failed check of a message, or NULL when it is accepted.

    A plain column expression; `with_reasons` evaluates the split and the
    date once per row and is the faster choice for whole tables."""
    arr = _fields(value_col, sep)
    return _reason(F.col(value_col), arr, lenient_date(F.get(arr, ORDER_FIELDS.index("createdate"))), cutoff)


def with_reasons(messages: DataFrame, cutoff: Cutoff = None, value_col: str = "value", sep: str = TAB) -> DataFrame:
    """Messages plus `_fields` (the split line), `_day` and `reason`."""
    b = _bind(messages, _F, _fields(value_col, sep))
    b = _bind(b, "_day", lenient_date(F.get(F.col(_F), ORDER_FIELDS.index("createdate"))))
    return b.withColumn("reason", _reason(F.col(value_col), F.col(_F), F.col("_day"), cutoff))


def _reason(v: Column, arr: Column, day: Column, cutoff: Cutoff) -> Column:
    missing = F.lit(False)
    for i, name in enumerate(ORDER_FIELDS):
        if name in REQUIRED_FIELDS:
            missing = missing | (F.get(arr, i) == F.lit(""))
    return (
        F.when(v.isNull() | (v == F.lit("")), F.lit("empty"))
        .when(F.size(arr) != len(ORDER_FIELDS), F.lit("field_count"))
        .when(missing, F.lit("missing_field"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(day < to_cutoff(cutoff), F.lit("stale"))
    )


def classify_orders(messages: DataFrame, cutoff: Cutoff = None, value_col: str = "value") -> DataFrame:
    """Every message with `reason` (NULL when accepted) and the six fields
    (NULL unless the message has six fields). One pass serves the accepted
    table and the quarantine table of a stream."""
    b = with_reasons(messages, cutoff, value_col)
    six = F.size(_F) == len(ORDER_FIELDS)
    return b.withColumns({name: F.when(six, F.get(F.col(_F), i)) for i, name in enumerate(ORDER_FIELDS)}).drop(
        _F, "_day"
    )


def reject_orders(messages: DataFrame, cutoff: Cutoff = None, value_col: str = "value") -> DataFrame:
    """Messages that validation drops, with the first check each failed."""
    return with_reasons(messages, cutoff, value_col).where(F.col("reason").isNotNull()).drop(_F, "_day")


def repair_orders(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Order fields from messages with known formatting faults; those that
    still do not have six fields are dropped, other columns are kept.

    Commas separate the fields of a message without any tab. Fields after the
    sixth go. Slashes in the last field, the date, become hyphens. Where there
    are five fields and the last is a date, `sendpay` was left out and is empty.
    """
    keep = [c for c in messages.columns if c != value_col]
    text = F.col(value_col)
    tabbed = F.when(text.contains(TAB), text).otherwise(F.translate(text, ",", TAB))
    found = _bind(messages, _F, F.slice(split_fields(tabbed, TAB), 1, len(ORDER_FIELDS)))
    date = F.translate(F.element_at(_F, -1), "/", "-")
    found = _bind(found.where(F.size(_F).isin(5, 6)), "_date", date).where((F.size(_F) == 6) | lenient_date("_date").isNotNull())
    texts = [F.get(F.col(_F), i) for i in range(4)] + [F.when(F.size(_F) == 6, F.get(F.col(_F), 4)).otherwise(""), F.col("_date")]
    return found.select(*keep, *[t.alias(name) for t, name in zip(texts, ORDER_FIELDS, strict=True)])


def numbers_convert() -> Column:
    """Whether the numbers of an order are 1 to 18 ASCII digits each; the
    discount and the payment flag may be empty."""
    whole = [F.col(c).rlike(r"^[0-9]{1,18}\z") for c in REQUIRED_FIELDS]
    return whole[0] & whole[1] & whole[2] & F.col("preprice").rlike(r"^[0-9]{0,18}\z") & F.col("sendpay").rlike(r"^[0-9]{0,18}\z")


def typed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose `numbers_convert` with numbers, `order_day` and `order_time`:
    createdate as a UTC time, or NULL unless it is a real `yyyy-MM-dd HH:mm:ss`."""
    exact = F.col("createdate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return orders.select(
        "part_id",
        "msg_offset",
        lenient_date("createdate").alias("order_day"),
        *[F.col(c).try_cast("long").alias(c) for c in ORDER_FIELDS[:-1]],
        F.when(exact, F.concat("createdate", F.lit("Z")).try_cast("timestamp")).alias("order_time"),
    )


def validation_funnel(messages: DataFrame, cutoff: Cutoff = None, value_col: str = "value") -> DataFrame:
    """Messages left after each check: `stage, remaining`, six rows.

    One aggregation pass over the reasons; no stage is recomputed.
    """
    reason = F.col("reason")
    stages = [
        ("messages", F.count(F.lit(1))),
        ("not_empty", F.count_if(reason.isNull() | (reason != "empty"))),
        ("six_fields", F.count_if(reason.isNull() | ~reason.isin("empty", "field_count"))),
        ("required_fields", F.count_if(reason.isNull() | reason.isin("bad_date", "stale"))),
        ("date_resolves", F.count_if(reason.isNull() | (reason == "stale"))),
        ("since_cutoff", F.count_if(reason.isNull())),
    ]
    totals = with_reasons(messages, cutoff, value_col).select("reason").agg(
        *[agg.cast("long").alias(name) for name, agg in stages]
    )
    return totals.unpivot([], [name for name, _ in stages], "stage", "remaining")


def utc_text(ts: Column | str) -> Column:
    """A timestamp as `yyyy-MM-dd HH:mm:ss` in UTC whatever the session zone.
    It counts seconds from 1970 without a zone, since some UTC times do not
    exist in zones with daylight saving."""
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds).cast("string")


def order_texts(orders: DataFrame) -> list[Column]:
    """The six fields of typed producer rows as message texts: decimal
    numbers and `yyyy-MM-dd HH:mm:ss` UTC times, NULL kept as NULL."""
    return [F.col(c).cast("string") for c in ORDER_FIELDS[:-1]] + [utc_text("createdate")]


def encode_orders(orders: DataFrame, sep: str = TAB) -> DataFrame:
    """Producer order rows as keyed messages `msg_key, value`.

    The key is the order id as text; the value joins the six fields with
    tabs, a NULL becoming an empty field. Parsing a value whose createdate is
    set gives back the same six texts.
    """
    return orders.select(
        F.col("id").cast("string").alias("msg_key"),
        join_fields(order_texts(orders), sep).alias("value"),
    )
