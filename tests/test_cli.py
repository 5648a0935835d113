import os

from rillet.__main__ import JOBS, main


def test_every_job_is_listed():
    for name in ["validate_orders", "order_monitor", "key_count_table", "compact_archive", "rejects_by_hour"]:
        assert name in JOBS
    assert "table" not in JOBS


def test_run_saves_parquet(spark, data_dir, scratch):
    out = f"{scratch}/count"
    assert main(["count_rows", os.path.join(data_dir, "sf0.001"), out, "--cutoff", "2026-03-02"]) == 0
    assert spark.read.parquet(out).first()["count"] > 0
