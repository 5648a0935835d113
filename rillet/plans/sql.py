"""Plain SQL (DuckDB dialect) that states what several batch jobs return.

These are independent restatements used to test the Spark jobs on small
tables: each runs over views named like the recorded tables. They are
written for clarity, not speed.
"""

# Valid UTF-8 sequences as hex digit pairs (Unicode Table 3-7), the
# maximal prefixes of valid sequences, and the token that splits bytes into
# either of those or a single byte. A token that is not a whole valid
# sequence decodes to U+FFFD (EF BF BD).
_UTF8_VALID = (
    "[0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_UTF8_PREFIX = (
    "E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]([89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?|F48[0-9A-F]([89AB][0-9A-F])?"
)
_UTF8_TOKEN = f"({_UTF8_VALID}|{_UTF8_PREFIX}|[0-9A-F][0-9A-F])"


def decode_sql(x: str) -> str:
    """Blob to text, each maximal invalid UTF-8 sequence becoming U+FFFD."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN try(decode({x})) IS NOT NULL THEN decode({x}) ELSE "
        f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({x}), '{_UTF8_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_VALID}') THEN t ELSE 'EFBFBD' END), ''))) END)"
    )


_DATE = "^ *([0-9]{1,4})- *([0-9]{1,4})- *([0-9]{1,4})([^0-9]|$)"


def day_sql(c: str) -> str:
    """Lenient leading year-month-day of a text, NULL when it does not resolve."""
    y, m, d = (f"TRY_CAST(regexp_extract({c}, '{_DATE}', {i}) AS INTEGER)" for i in (1, 2, 3))
    return (
        f"(CASE WHEN {y} >= 1 THEN "
        f"CAST(make_date({y}, 1, 1) + to_months({m} - 1) AS DATE) + ({d} - 1) END)"
    )


def start_day_sql(table: str) -> str:
    """UTC day of the earliest message of a recorded topic."""
    return f"(SELECT CAST(timezone('UTC', min(msg_ts)) AS DATE) FROM {table})"


def messages_sql(table: str, name: str) -> str:
    """CTE: one decoded row per (part_id, msg_offset)."""
    return (
        f"{name} AS (SELECT part_id, msg_offset, msg_ts, {decode_sql('value')} AS value FROM "
        f"(SELECT part_id, msg_offset, any_value(msg_ts) AS msg_ts, any_value(value) AS value "
        f"FROM {table} GROUP BY part_id, msg_offset))"
    )


FIELDS = ["id", "memberid", "totalprice", "preprice", "sendpay", "createdate"]
_FIELD_SELECT = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(FIELDS))

# Order messages, parsed orders and accepted orders, with the cutoff being
# the UTC day of the topic's first message.
ORDERS_CTE = f"""{messages_sql('order_topic', 'msgs')},
parsed AS (
  SELECT part_id, msg_offset, msg_ts, {_FIELD_SELECT}
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM msgs
        WHERE value IS NOT NULL AND value <> '')
  WHERE len(f) = 6),
dated AS (SELECT *, {day_sql('createdate')} AS order_day FROM parsed),
accepted AS (
  SELECT * FROM dated
  WHERE id <> '' AND memberid <> '' AND totalprice <> ''
    AND order_day >= {start_day_sql('order_topic')})"""

LINE = "concat_ws('|', id, memberid, totalprice, preprice, sendpay, createdate)"
TRACE = (
    "'msg = [' || concat_ws(', ', id, memberid, totalprice, preprice, sendpay, createdate)"
    " || '] ----@-@-@-@-@--------counter = ' || CAST(seq AS VARCHAR)"
)

WORDS_CTE = messages_sql("word_topic", "wmsgs")
