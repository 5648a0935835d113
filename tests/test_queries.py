"""Batch jobs against their SQL statements, on DuckDB, at the smallest
scale of the recorded tables and on the table copy with odd rows."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from rillet.plans import batch, pipelines, recovery, tables

TABLES = ["order_topic", "word_topic", "order_source", "word_cells", "consumer_offsets", "offset_commits"]

CASES = {
    "parse_orders": (batch.parse_orders, batch.PARSE_ORDERS_SQL),
    "require_fields": (batch.require_fields, batch.REQUIRE_FIELDS_SQL),
    "filter_since": (batch.filter_since, batch.FILTER_SINCE_SQL),
    "validate_orders": (batch.validate_orders, batch.VALIDATE_ORDERS_SQL),
    "resolve_order_dates": (batch.resolve_order_dates, batch.RESOLVE_ORDER_DATES_SQL),
    "reject_orders": (tables.reject_orders, batch.REJECT_ORDERS_SQL),
    "validation_funnel": (batch.validation_funnel, batch.VALIDATION_FUNNEL_SQL),
    "count_rows": (batch.count_rows, batch.COUNT_ROWS_SQL),
    "number_rows": (batch.number_rows, batch.NUMBER_ROWS_SQL),
    "orders_per_member": (batch.orders_per_member, batch.ORDERS_PER_MEMBER_SQL),
    "member_order_sequence": (batch.member_order_sequence, batch.MEMBER_ORDER_SEQUENCE_SQL),
    "duplicate_order_ids": (batch.duplicate_order_ids, batch.DUPLICATE_ORDER_IDS_SQL),
    "repeated_order_lines": (batch.repeated_order_lines, batch.REPEATED_ORDER_LINES_SQL),
    "trace_rows": (tables.trace_rows, batch.TRACE_ROWS_SQL),
    "upsert_by_key": (tables.upsert_by_key, batch.UPSERT_BY_KEY_SQL),
    "dedupe_replayed_messages": (batch.dedupe_replayed_messages, batch.DEDUPE_REPLAYED_MESSAGES_SQL),
    "partition_summary": (batch.partition_summary, batch.PARTITION_SUMMARY_SQL),
    "offset_gaps": (batch.offset_gaps, batch.OFFSET_GAPS_SQL),
    "consumer_lag": (batch.consumer_lag, batch.CONSUMER_LAG_SQL),
    "order_topic_lag_over_time": (batch.order_topic_lag_over_time, batch.LAG_OVER_TIME_SQL),
    "read_topic": (pipelines.read_topic, batch.READ_TOPIC_SQL),
    "read_topic_batch": (batch.read_topic, batch.READ_TOPIC_SQL),
    "tail_topic": (pipelines.tail_topic, batch.TAIL_TOPIC_SQL),
    "tail_topic_batch": (batch.tail_topic, batch.TAIL_TOPIC_SQL),
    "count_by_key": (batch.count_by_key, batch.COUNT_BY_KEY_SQL),
    "running_count": (batch.running_count, batch.RUNNING_COUNT_SQL),
    "heavy_hitter_values": (batch.heavy_hitter_values, batch.HEAVY_HITTER_VALUES_SQL),
    "to_cells": (batch.to_cells, batch.TO_CELLS_SQL),
    "latest_cells": (batch.latest_cells, batch.LATEST_CELLS_SQL),
    "cells_to_counts": (batch.cells_to_counts, batch.CELLS_TO_COUNTS_SQL),
    "increment_stored_counts": (batch.increment_stored_counts, batch.INCREMENT_STORED_COUNTS_SQL),
    "merge_counts_into_cells": (tables.merge_counts_into_cells, tables.MERGE_COUNTS_INTO_CELLS_SQL),
    "encode_orders": (batch.encode_orders, batch.ENCODE_ORDERS_SQL),
    "rejects_by_hour": (batch.rejects_by_hour, batch.REJECTS_BY_HOUR_SQL),
    "hot_members_by_day": (batch.hot_members_by_day, batch.HOT_MEMBERS_BY_DAY_SQL),
    "order_totals_by_day": (batch.order_totals_by_day, batch.ORDER_TOTALS_BY_DAY_SQL),
    "repair_reset_counts": (batch.repair_reset_counts, batch.REPAIR_RESET_COUNTS_SQL),
    "trending_values": (pipelines.trending_values, pipelines.TRENDING_VALUES_SQL),
    "stream_number_rows": (pipelines.stream_number_rows, batch.NUMBER_ROWS_SQL),
    "stream_count_by_key": (pipelines.stream_count_by_key, batch.COUNT_BY_KEY_SQL),
    "stream_count_rows": (pipelines.stream_count_rows, batch.COUNT_ROWS_SQL),
    "stream_dedupe_messages": (pipelines.stream_dedupe_messages, batch.DEDUPE_REPLAYED_MESSAGES_SQL),
    "order_backfill": (pipelines.order_backfill, pipelines.ORDER_MONITOR_SQL),
    "order_monitor_resume": (pipelines.order_monitor_resume, pipelines.ORDER_MONITOR_SQL),
    "key_count_resume": (pipelines.key_count_resume, pipelines.KEY_COUNT_TABLE_SQL),
    "write_delimited": (tables.write_delimited, tables.SOURCE_LINES_SQL),
    "counts_from_checkpoint": (recovery.counts_from_checkpoint, batch.COUNT_BY_KEY_SQL),
    "recover_rejected_orders": (recovery.recover_rejected_orders, recovery.RECOVER_REJECTED_ORDERS_SQL),
    "load_order_table": (pipelines.load_order_table, pipelines.LOAD_ORDER_TABLE_SQL),
    "order_monitor": (pipelines.order_monitor, pipelines.ORDER_MONITOR_SQL),
    "key_count_table": (pipelines.key_count_table, pipelines.KEY_COUNT_TABLE_SQL),
}


def _norm(df):
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                v = None
            elif isinstance(v, (bytes, bytearray, memoryview)):
                v = bytes(v)
            elif isinstance(v, pd.Timestamp):
                v = (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
            elif isinstance(v, dt.datetime) and v.tzinfo:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            elif isinstance(v, dt.date) and not isinstance(v, dt.datetime):
                v = dt.datetime(v.year, v.month, v.day)
            elif isinstance(v, float):
                v = round(v, 9)
            elif hasattr(v, "item"):
                v = v.item()
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, duck, name):
    job, sql = CASES[name]
    got = job(spark, tables_dir).toPandas()
    want = duck.execute(sql).df()
    want.columns = list(got.columns)
    assert _norm(got) == _norm(want)


ZONE_CASES = ["validate_orders", "hot_members_by_day", "rejects_by_hour", "encode_orders", "member_order_sequence"]


@pytest.mark.parametrize("name", ZONE_CASES)
def test_results_do_not_depend_on_session_zone(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    job, sql = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = job(spark, folder)
        # collect() gives timestamps in the Python process zone (UTC here),
        # unlike toPandas(), which uses the session zone.
        got = pd.DataFrame.from_records([tuple(r) for r in df.collect()], columns=df.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = con.execute(sql).df()
    want.columns = list(got.columns)
    assert _norm(got) == _norm(want)
