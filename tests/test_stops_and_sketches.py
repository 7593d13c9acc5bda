"""Stopped runs, odd inputs and sketches, on small tables made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from loglens.operators import patterns, sketches
from loglens.plans import log_reports
from loglens.streaming import jobs as streaming

SCHEMA = "host string, file_path string, line_no bigint, line string, shipped_at timestamp_ntz"


def fresh_dir():
    return tempfile.mkdtemp(prefix="loglens-test-")


def shipped(n, name="app.2025-03-01.log", start=0, text="m"):
    at = dt.datetime(2025, 3, 1, 12)
    return [("h", f"/logs/{name}", i, f"10:00:00.{i:03d} [t] INFO  lg - {text} {i}", at + dt.timedelta(seconds=i)) for i in range(start, start + n)]


def test_streams_read_a_table_of_part_files(spark):
    folder = fresh_dir()
    spark.createDataFrame(shipped(24), SCHEMA).repartition(4).write.parquet(f"{folder}/log_lines.parquet")
    counts = streaming.streaming_level_counts(spark, folder, root=fresh_dir(), max_files=1)
    assert [(r.level, r.n) for r in counts.collect()] == [("INFO", 24)]


def test_distinct_threads_are_exact_for_small_groups_without_a_day(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    logs = log_reports.read_logs(spark, folder)
    exact = logs.groupBy("host", "log_date").agg(F.countDistinct("thread").alias("n_threads")).where("n_threads < 50")
    found = sketches.distinct_threads_per_host_day(logs)
    assert set(spark_rows(exact)) <= set(spark_rows(found))


def test_distinct_counts_the_empty_text_and_large_groups(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") < 50_000, "big").otherwise("small").alias("level"),
                                       F.when(F.col("id") < 50_000, F.col("id")).otherwise(F.col("id") % 3).cast("string").alias("message"))
    rows = rows.union(spark.createDataFrame([("small", "")], "level string, message string"))
    found = {r.level: r.n_distinct for r in sketches.distinct_messages_per_level(rows).collect()}
    assert found["small"] == 4 and abs(found["big"] - 50_000) < 1_000


def test_frequent_messages_near_the_threshold(spark):
    # 100,000 lines: "often-i" stands 60 + 20 i times, all others once.
    often = spark.range(6).select(F.explode(F.array_repeat(F.concat(F.lit("often-"), "id"), (F.col("id") * 20 + 20).cast("int"))).alias("message"))
    rows = often.union(spark.range(100_000 - often.count()).select(F.concat(F.lit("once-"), "id")))
    found = {r.message: r.n_est for r in sketches.frequent_messages(rows).collect()}
    assert {"often-4", "often-5"} <= set(found) <= {"often-2", "often-3", "often-4", "often-5"}
    assert abs(found["often-5"] - 120) <= 50


def test_patterns_are_checked_by_the_engine_that_searches(spark):
    rows = [(1, r"\p{Lu}{3}", True), (2, "retry(?i) FAILED", True), (3, "(?P<w>retry)", True), (4, "", True), (5, "(", True), (6, "x", False)]
    chosen = patterns.load_patterns(spark.createDataFrame(rows, "pattern_id bigint, pattern string, enabled boolean"))
    assert [i for i, _ in chosen.valid] == [1, 2]
    assert [r.pattern_id for r in patterns.skipped_patterns(spark, chosen).collect()] == [3, 4, 5]
    logs = spark.createDataFrame([("retry failed ABC",), ("nothing",)], "message string")
    assert {(r.pattern_id, r.match) for r in patterns.pattern_matches(logs, chosen).collect()} == {(1, "ABC"), (2, "retry failed")}


def test_grouped_errors_and_malformed_lines(spark):
    folder = fresh_dir()
    rows = [(h, f, n, line.replace("INFO ", "ERROR"), at) for h, f, n, line, at in shipped(3) + shipped(2, name="app.log")]
    rows += [("h", "/logs/app.log", 90, "  ", rows[0][4]), ("h", "/logs/app.log", 91, "25:00:00.000 [t] INFO  - x", rows[0][4])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/log_lines.parquet")
    day = dt.date(2025, 3, 1)
    assert set(log_reports.error_counts_by_day(spark, folder).collect()) == {(day, "10:00:00", 3), (None, "10:00:00", 2)}
    assert set(log_reports.quarantine_reasons_by_host_day(spark, folder).collect()) == {("h", None, "blank", 1), ("h", None, "bad_time", 1)}
    assert log_reports.error_message_kinds(spark, folder).collect() == [("m #", 5, 1, day, day)]
