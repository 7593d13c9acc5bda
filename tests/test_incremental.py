"""Merges, incremental runs and streams must end equal to one batch job."""

import os
import tempfile

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from loglens.functions.clock import minute_label
from loglens.plans import log_reports
from loglens.sources.shipped import read_logs
from loglens.streaming import jobs as streaming

TABLE_SETS = ["sf0.01", "odd"]


def fresh_dir():
    return tempfile.mkdtemp(prefix="loglens-test-")


@pytest.fixture(scope="module", params=TABLE_SETS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def same(a, b):
    ra, rb = spark_rows(a), spark_rows(b)
    assert ra == rb, diff(ra, rb)


@pytest.fixture(scope="module")
def split_stream_input(spark, folder):
    """The folder's lines split into 6 shuffled files, plus the small tables."""
    target = fresh_dir()
    rows = spark.read.parquet(f"{folder}/log_lines.parquet").withColumn("_part", F.pmod(F.xxhash64("file_path", "line_no", "shipped_at"), F.lit(6)))
    for i in range(6):
        rows.where(F.col("_part") == i).drop("_part").toPandas().to_parquet(f"{target}/log_lines-{i}.parquet", coerce_timestamps="us")
    for name in ("search_patterns", "log_events"):
        spark.read.parquet(f"{folder}/{name}.parquet").toPandas().to_parquet(f"{target}/{name}.parquet", coerce_timestamps="us")
    return target


def test_stream_error_minutes(spark, folder, split_stream_input):
    got = streaming.streaming_error_counts_per_minute(spark, split_stream_input, root=fresh_dir(), max_files=3)
    same(got, log_reports.minute_error_counts(spark, folder))


def test_stream_pattern_alerts(spark, folder, split_stream_input):
    got = streaming.streaming_pattern_alerts(spark, split_stream_input, root=fresh_dir(), max_files=2)
    same(got, log_reports.multi_pattern_detection(spark, folder))


def test_stream_burst_alerts(spark, folder, split_stream_input):
    got = streaming.streaming_error_burst_alerts(spark, split_stream_input, root=fresh_dir(), threshold=2, max_files=2)
    want = (read_logs(spark, folder).where((F.col("level") == "ERROR") & F.col("log_date").isNotNull())
            .groupBy("host", "log_date", minute_label(F.col("time")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_errors")).where("n_errors >= 2"))
    same(got, want)


def test_stream_event_windows(spark, folder):
    got = streaming.streaming_event_window_counts(spark, folder, root=fresh_dir())
    events = log_reports.dedupe_log_events(spark, folder).where("event_ts is not null")
    want = events.groupBy(F.date_trunc("minute", "event_ts").cast("timestamp_ntz").alias("window_start"), "level").agg(
        F.count(F.lit(1)).alias("n"))
    same(got, want)
