"""Stored log tables: merges, compaction and reports by day; all lines are made up for the tests."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from compare import spark_rows
from loglens.streaming import jobs as streaming

SCHEMA = "host string, file_path string, line_no bigint, line string, shipped_at timestamp_ntz"
NOON = dt.datetime(2025, 3, 1, 12)


def fresh_dir():
    return tempfile.mkdtemp(prefix="loglens-test-")


def lines(day, first, n, level="INFO ", at=NOON):
    name = "app.log" if day is None else f"app.2025-03-{day:02d}.log"
    return [("h", f"/logs/{name}", i, f"10:00:{i % 60:02d}.000 [t] {level} lg - message {i}", at) for i in range(first, first + n)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_alert_for_copies_shipped_at_the_same_time(spark):
    folder = fresh_dir()
    for i, text in enumerate(["retry b", "retry a"]):
        rows = [("h", "/logs/app.log", 1, f"10:00:00.000 [t] INFO  lg - {text}", NOON)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/log_lines-{i}.parquet")
    spark.createDataFrame([(1, "retry .", True)], "pattern_id bigint, pattern string, enabled boolean").write.parquet(f"{folder}/search_patterns.parquet")
    found = streaming.streaming_pattern_alerts(spark, folder, root=fresh_dir(), max_files=1)
    assert spark_rows(found) == [("/logs/app.log", 1, 1, "retry a")]
