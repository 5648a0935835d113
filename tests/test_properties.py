"""Encoding then parsing gives back the field texts, for any tab-free text."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.operators import orders

field = st.text(alphabet=string.printable.replace("\t", "").replace("\n", "") + "é€", max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(field, field, field, field, field), min_size=1, max_size=20))
def test_parse_inverts_join(spark, rows):
    data = [(0, i, "\t".join([*r, "2026-03-02 10:00:00"])) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "part_id INT, msg_offset LONG, value STRING")
    got = {r.msg_offset: (r.id, r.memberid, r.totalprice, r.preprice, r.sendpay) for r in orders.parse_orders(df).collect()}
    want = {i: r for i, r in enumerate(rows)}
    assert got == want
