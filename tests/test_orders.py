import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.functions.dates import lenient_date
from rillet.operators import orders

T = "\t"
CUTOFF = "2021-04-12"

# (message, accepted, reason) with a cutoff of 2021-04-12.
CASES = [
    ("7001982\t31\t640\t12\t1\t2026-03-04 08:15:00", True, None),
    (None, False, "empty"),
    ("", False, "empty"),
    ("1\t2\t3\t4\t2021-05-27", False, "field_count"),
    ("1\t2\t3\t4\t5\t2021-05-27\tx", False, "field_count"),
    ("1\t2\t3\t4\t5\t2021-05-27\t\t", True, None),
    ("1\t2\t3\t4\t5\t", False, "field_count"),
    ("\t2\t3\t4\t5\t2021-05-27", False, "missing_field"),
    ("1\t\t3\t4\t5\t2021-05-27", False, "missing_field"),
    ("1\t2\t\t4\t5\t2021-05-27", False, "missing_field"),
    ("1\t2\t3\t\t\t2021-05-27", True, None),
    (" \t2\tabc\t4\t5\t2021-05-27", True, None),
    ("1\t2\t3\t4\t5\t2021-04-12 00:00:00", True, None),
    ("1\t2\t3\t4\t5\t2021-04-11 23:59:59", False, "stale"),
    ("1\t2\t3\t4\t5\t2099-01-01", True, None),
    ("1\t2\t3\t4\t5\t2021-5-9", True, None),
    ("1\t2\t3\t4\t5\t2021-03-43", True, None),
    ("1\t2\t3\t4\t5\t2021-03-42", False, "stale"),
    ("1\t2\t3\t4\t5\t2020-17-01", True, None),
    ("1\t2\t3\t4\t5\t2021-05-27junk", True, None),
    ("1\t2\t3\t4\t5\t2021/05/27", False, "bad_date"),
    ("1\t2\t3\t4\t5\t2016-05", False, "bad_date"),
    ("1\t2\t3\t4\t5\t21-05-27", False, "stale"),
    ("a|b\t2\t3\t4\t5\t2021-05-27", True, None),
    ("\t\t\t\t\t", False, "field_count"),
    ("1\t2\t3\t4\t5\t0000-05-27", False, "bad_date"),
    ("1\t2\t3\t4\t5\t 2021- 5- 9\r", True, None),
    ("1\t2\t3\t4\t5\t2021-05-27123", False, "bad_date"),
    ("1\t2\t3\t4\t5\t2021-05-271", True, None),
]


@pytest.fixture()
def messages(spark):
    rows = [(0, i, v) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "part_id INT, msg_offset LONG, value STRING")


def test_validate_orders_cases(messages):
    got = {r.msg_offset for r in orders.validate_orders(messages, CUTOFF).collect()}
    want = {i for i, (_, ok, _) in enumerate(CASES) if ok}
    assert got == want


def test_reasons_are_first_failed_check(messages):
    got = {r.msg_offset: r.reason for r in messages.withColumn("reason", orders.rejection_reason("value", CUTOFF)).collect()}
    assert got == {i: reason for i, (_, _, reason) in enumerate(CASES)}


def test_fields_unchanged(messages):
    row = orders.validate_orders(messages, CUTOFF).where("msg_offset = 11").first()
    assert (row.id, row.memberid, row.totalprice, row.preprice, row.sendpay) == (" ", "2", "abc", "4", "5")
    row = orders.validate_orders(messages, CUTOFF).where("msg_offset = 26").first()
    assert row.createdate == " 2021- 5- 9\r"


def test_funnel_never_rises(messages):
    rows = {r.stage: r.remaining for r in orders.validation_funnel(messages, CUTOFF).collect()}
    order = ["messages", "not_empty", "six_fields", "required_fields", "date_resolves", "since_cutoff"]
    counts = [rows[s] for s in order]
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == len(CASES)
    assert counts[-1] == sum(ok for _, ok, _ in CASES)


@pytest.mark.parametrize(
    "text,day",
    [
        ("2026-02-30", dt.date(2026, 3, 2)),
        ("2026-14-01", dt.date(2027, 2, 1)),
        ("2026-0-1", dt.date(2025, 12, 1)),
        ("2026-1-0", dt.date(2025, 12, 31)),
        ("2026-03-05T10:00:00Z", dt.date(2026, 3, 5)),
        ("1-1-1", dt.date(1, 1, 1)),
        ("0-5-5", None),
        ("abc", None),
        ("2026-03", None),
        (None, None),
    ],
)
def test_lenient_date(spark, text, day):
    got = spark.createDataFrame([(text,)], "c STRING").select(lenient_date("c").alias("d")).first().d
    assert got == day


def test_encode_then_parse_round_trip(spark):
    src = spark.createDataFrame(
        [
            (7, 40417, 100, 5, 2, dt.datetime(2026, 3, 2, 1, 2, 3, 456789)),
            (8, None, 1099, None, None, dt.datetime(2026, 3, 8, 23, 59, 59)),
        ],
        "id LONG, memberid LONG, totalprice INT, preprice INT, sendpay INT, createdate TIMESTAMP",
    )
    enc = orders.encode_orders(src)
    vals = sorted(r.value for r in enc.collect())
    assert vals == ["7\t40417\t100\t5\t2\t2026-03-02 01:02:03", "8\t\t1099\t\t\t2026-03-08 23:59:59"]
    parsed = orders.parse_orders(enc.withColumn("part_id", F.lit(0)).withColumn("msg_offset", F.lit(0)))
    assert sorted(r.memberid for r in parsed.collect()) == ["", "40417"]


def test_times_are_utc_where_daylight_saving_skips_them(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1772937000,), (None,)], "s LONG").select(F.timestamp_seconds("s").alias("t"))
        assert [r[0] for r in times.select(orders.utc_text("t")).collect()] == ["2026-03-08 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
