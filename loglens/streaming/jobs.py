"""Structured Streaming jobs over shipped lines and the event feed.

Each micro-batch is appended to a log table or event archive with the same
rules as batch ingest (:mod:`loglens.plans.ingest`), under a name made of the
batch's number, so a restart that replays a batch neither loses nor repeats
rows.  A batch costs as much as its own rows.  Counts are read from the stored,
parsed fields whenever they are asked for, which keeps them right for late
lines and for copies that arrive far apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.clock import minute_label
from loglens.operators import aggregates, patterns
from loglens.plans import ingest
from loglens.session import work_path
from loglens.sources.commits import commit, read_commits
from loglens.sources.tables import read_table

ALERT_SCHEMA = "file_path string, line_no bigint, pattern_id bigint, match string, shipped_at timestamp_ntz, copy_hash long, log_date date"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they appear.

    The table may be one file ``<name>.parquet``, a folder of part files of
    that name, or files ``<name>-*.parquet``; ``max_files`` limits the files per
    micro-batch.
    """
    files = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(files)


def run_stream(stream: DataFrame, root: str, name: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``on_batch``, then stop."""
    query = (stream.writeStream
             .queryName(f"{name}_{abs(hash(root)) % 10**8}")
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoints/{name}")
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"


def ingest_lines_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Append streamed lines to the log table under ``root``; returns the parsed lines stored so far."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ingest.merge_lines(batch.sparkSession, batch, root, batch_name(batch_id))

    run_stream(table_stream(spark, folder, "log_lines", max_files), root, "lines", on_batch)
    return ingest.read_parsed(spark, root)


def streaming_log_ingest(spark: SparkSession, folder: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Continuously ingest shipped lines into the day-partitioned log table."""
    return ingest_lines_stream(spark, folder, root or work_path(spark, "stream-ingest"), max_files)


def streaming_level_counts(spark: SparkSession, folder: str, root: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Running count of lines per level over the line stream."""
    return aggregates.level_counts(ingest_lines_stream(spark, folder, root or work_path(spark, "stream-levels"), max_files))


def error_minutes(logs: DataFrame, *keys: str) -> DataFrame:
    """ERROR lines per minute of each dated day, and per further key."""
    errors = aggregates.filter_level(logs).where(F.col("log_date").isNotNull())
    return errors.groupBy(*keys, "log_date", minute_label(F.col("time")).alias("minute")).agg(F.count(F.lit(1)).alias("n_errors"))


def streaming_error_counts_per_minute(spark: SparkSession, folder: str, root: str | None = None,
                                      max_files: int | None = None) -> DataFrame:
    """ERROR lines per minute of each day, late lines included."""
    return error_minutes(ingest_lines_stream(spark, folder, root or work_path(spark, "stream-error-minutes"), max_files))


def streaming_error_burst_alerts(spark: SparkSession, folder: str, root: str | None = None, threshold: int = 20,
                                 max_files: int | None = None) -> DataFrame:
    """(host, day, minute) whose ERROR count reaches ``threshold``."""
    logs = ingest_lines_stream(spark, folder, root or work_path(spark, "stream-bursts"), max_files)
    return error_minutes(logs, "host").where(F.col("n_errors") >= threshold)


def streaming_pattern_alerts(spark: SparkSession, folder: str, root: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Alerts for lines matching an enabled search pattern, each emitted once.

    The pattern table is read once when the stream starts.  A batch's alerts
    come from the lines it added to the log table, so a replayed batch finds
    the same ones.  Alerts of a copy that an earlier shipped one has replaced
    are left out when reading.
    """
    root = root or work_path(spark, "stream-alerts")
    pattern_set = patterns.load_patterns(read_table(spark, folder, "search_patterns"))
    path = f"{root.rstrip('/')}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = ingest.merge_lines(session, batch, root, batch_name(batch_id))
        lines = read_commits(session, ingest.lines_path(root), ingest.STORED_SCHEMA, [added]).where(F.col("is_parsed"))
        found = patterns.pattern_matches(lines, pattern_set)
        commit(found.select("file_path", "line_no", "pattern_id", "match", "shipped_at", "copy_hash", "log_date"), path, batch_name(batch_id))

    run_stream(table_stream(spark, folder, "log_lines", max_files), root, "alerts", on_batch)
    copy = ["file_path", "line_no", "shipped_at", "copy_hash"]
    alerts = read_commits(spark, path, ALERT_SCHEMA).join(ingest.read_lines(spark, root).select(*copy), copy, "left_semi")
    return alerts.select("file_path", "line_no", "pattern_id", "match")


def streaming_event_window_counts(spark: SparkSession, folder: str, root: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Events per one-minute event-time window and level over the event feed.

    Each event id counts once, whichever copy arrives first, and late events
    count in their own window.
    """
    root = root or work_path(spark, "stream-events")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ingest.merge_events(batch.sparkSession, batch, root, batch_name(batch_id))

    run_stream(table_stream(spark, folder, "log_events", max_files), root, "events", on_batch)
    window = F.date_trunc("minute", F.col("event_ts")).cast("timestamp_ntz").alias("window_start")
    dated = ingest.read_events(spark, root).where(F.col("event_ts").isNotNull())
    return dated.groupBy(window, "level").agg(F.count(F.lit(1)).alias("n"))
