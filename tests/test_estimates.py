"""Estimates over the recorded tables against exact answers."""

import datetime as dt
import os
import re

import numpy as np

from pyspark.sql import functions as F
from rillet.plans import batch


def test_distinct_values_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact = batch.word_messages(spark, folder).where(F.col("value").isNotNull()).select("value").distinct().count()
    est = batch.approx_distinct_values(spark, folder).first().distinct_values
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_members_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact = batch.accepted_orders(spark, folder).select("memberid").distinct().count()
    est = batch.approx_distinct_members(spark, folder).first().members
    assert abs(est - exact) <= 0.05 * exact


def _created_seconds(text):
    """Seconds since the epoch (UTC) of a createdate with a readable time."""
    m = re.match(r"^ *(\d{1,4})- *(\d{1,4})- *(\d{1,4})[ T](\d{1,2}):(\d{2}):(\d{2})", text)
    if not m:
        return None
    y, mo, d, hh, mi, ss = map(int, m.groups())
    if y < 1 or hh > 23 or mi > 59 or ss > 59:
        return None
    months = mo - 1
    first = dt.date(y + months // 12, months % 12 + 1, 1)
    day = first + dt.timedelta(days=d - 1)
    return (day - dt.date(1970, 1, 1)).days * 86400 + hh * 3600 + mi * 60 + ss


def test_order_delay_quantiles(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.day: r for r in batch.order_delay_by_day(spark, folder).collect()}
    ok = batch.accepted_orders(spark, folder, with_ts=True, cols=["createdate"]).collect()
    per_day = {}
    for r in ok:
        per_day.setdefault(r.msg_ts.date(), []).append(r)
    assert set(got) == set(per_day)
    for day, rows in per_day.items():
        g = got[day]
        assert g.orders == len(rows)
        delays = []
        for r in rows:
            c = _created_seconds(r.createdate)
            if c is not None:
                delays.append(int(r.msg_ts.replace(tzinfo=dt.timezone.utc).timestamp()) - c)
        assert g.untimed == len(rows) - len(delays)
        if delays:
            s = np.sort(np.array(delays))
            assert g.max_delay_s == s[-1], (day, g.max_delay_s, s[-5:])
            for q, v in ((0.5, g.p50_delay_s), (0.95, g.p95_delay_s)):
                # v must sit at rank q, up to the sketch's rank error; ties
                # make v cover a range of ranks.
                lo = np.searchsorted(s, v, side="left") / len(s)
                hi = np.searchsorted(s, v, side="right") / len(s)
                eps = 0.001 + 1 / len(s)
                assert lo - eps <= q <= hi + eps
