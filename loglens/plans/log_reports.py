"""Jobs that answer one question about a folder's shipped log lines.

Each job takes a session and the folder holding ``log_lines`` (and the
other tables it needs) and returns a lazy DataFrame; nothing is collected.
They all start from the same cleaned, parsed table
(:func:`loglens.sources.shipped.parsed_logs`): hidden files skipped, one row
per file line, one trailing carriage return removed, unparsed lines left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.clock import minute_label
from loglens.functions.layout import PLANTED_PATTERN
from loglens.operators import aggregates, delivery, files, patterns, ranking, records, sequences, sketches
from loglens.sources.shipped import parsed_status, read_logs, resolved_lines, shipped_rows
from loglens.sources.tables import read_table


def interval_level_counts(spark: SparkSession, folder: str, seconds: int = 1) -> DataFrame:
    """Lines per time interval (``seconds`` wide, days merged) and level."""
    return aggregates.interval_level_counts(read_logs(spark, folder), seconds)


def max_token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Longest sixth space-separated token over all raw lines (one row or none)."""
    return records.max_token_length(resolved_lines(shipped_rows(spark, folder)))


def read_daily_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipped file line once, with the date from its file name."""
    return resolved_lines(shipped_rows(spark, folder)).select("file_path", "line_no", "log_date", "line")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Positional tokens 1, 3 and 6 and the token count of every line."""
    lines = resolved_lines(shipped_rows(spark, folder)).select("file_path", "line_no", "line")
    return records.tokenize_lines(lines).drop("line")


def audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of lines failing each original line check, and unparsed lines."""
    return records.audit_lines(parsed_status(shipped_rows(spark, folder)))


def detect_pattern(spark: SparkSession, folder: str, pattern: str = PLANTED_PATTERN) -> DataFrame:
    """Parsed lines whose message holds ``pattern``, with the leftmost match."""
    found = aggregates.detect_pattern(read_logs(spark, folder), pattern)
    return found.select("file_path", "line_no", "level", "message", "match")


def retain_days(spark: SparkSession, folder: str, as_of: str = "2025-03-02", days: int = 7) -> DataFrame:
    """Parsed lines dated within ``days`` before ``as_of`` (both ends kept)."""
    kept = records.retain_days(read_logs(spark, folder), as_of, days)
    return kept.select("file_path", "line_no", "log_date", "time", "level", "message")


def max_detected_length(spark: SparkSession, folder: str, pattern: str = PLANTED_PATTERN) -> DataFrame:
    """Per level, the longest message among those containing ``pattern``."""
    return aggregates.max_detected_length(read_logs(spark, folder), pattern)


def rank_error_intervals(spark: SparkSession, folder: str, seconds: int = 1, k: int | None = None) -> DataFrame:
    """Intervals from most to fewest ERROR lines with their rank."""
    return ranking.rank_error_intervals(read_logs(spark, folder), seconds, k)


def top_error_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty minutes of the day with the most ERROR lines."""
    return ranking.top_error_minutes(read_logs(spark, folder))


def events_error_minutes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The shared ``events`` table read as a log: top minutes of error events.

    An event of type ``error`` is an ERROR line at the clock time of its
    ``ts``; repeated rows each count.
    """
    events = read_table(spark, folder, "events").where(F.col("ts").isNotNull() & (F.col("event_type") == "error"))
    minute = F.format_string("%02d:%02d:00", F.hour("ts"), F.minute("ts"))
    counts = events.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n_errors"))
    return ranking.ranked(counts, [F.desc("n_errors"), F.asc("minute")], k).select("minute", "n_errors", "rank")


def render_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Structured events rendered as text lines, with their date."""
    events = delivery.dedupe_events(read_table(spark, folder, "log_events"))
    return records.render_records(events).select("event_id", "log_date", "line")


def parse_logs_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its fields, unparsed ones kept with ``is_parsed`` false."""
    return parsed_status(shipped_rows(spark, folder)).select(
        "file_path", "line_no", "log_date", "line", "time", "thread", "level", "logger", "message", "is_parsed"
    )


def daily_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per day and level."""
    return aggregates.daily_level_counts(read_logs(spark, folder))


def hourly_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each level within each hour of each day."""
    return aggregates.hourly_level_distribution(read_logs(spark, folder))


def host_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per host and level."""
    return aggregates.host_level_counts(read_logs(spark, folder))


def thread_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR lines and all lines per thread, for threads with errors."""
    return aggregates.thread_error_counts(read_logs(spark, folder))


def logger_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per logger and level."""
    return aggregates.logger_level_counts(read_logs(spark, folder))


def error_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, ERROR lines and error rate per minute of each day."""
    return aggregates.error_rate_per_minute(read_logs(spark, folder))


def busiest_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ten seconds with the most lines."""
    return ranking.busiest_seconds(read_logs(spark, folder))


def message_length_stats_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Message length count, min, max and mean per level."""
    return aggregates.message_length_stats_by_level(read_logs(spark, folder))


def longest_messages_per_level(spark: SparkSession, folder: str) -> DataFrame:
    """The five longest messages of each level."""
    return ranking.longest_messages_per_level(read_logs(spark, folder))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent message texts of each level."""
    return ranking.repeated_messages(read_logs(spark, folder))


def planted_pattern_share_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each level's messages holding the planted pattern."""
    return aggregates.planted_pattern_share_by_level(read_logs(spark, folder))


def error_burst_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of at least three ERROR lines per host, split by gaps over 5 s."""
    return sequences.error_burst_sessions(read_logs(spark, folder))


def lines_before_errors(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """What the same thread logged just before each ERROR line."""
    return sequences.lines_before_errors(read_logs(spark, folder), n)


def host_error_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's share of ERROR lines per day beside its previous seven days."""
    return aggregates.host_error_share_trend(read_logs(spark, folder))


def host_silences(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """Times when a host logged nothing for over an hour."""
    return sequences.host_silences(read_logs(spark, folder), minutes)


def incident_report(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Outages across hosts, joined from ERROR bursts that happen together."""
    return sequences.incident_report(read_logs(spark, folder), seconds)


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The templates that log messages follow, and how many lines each has."""
    return aggregates.message_templates(read_logs(spark, folder))


def exception_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exception classes in stack traces, ranked per logger and day."""
    return sequences.exception_type_counts(parsed_status(shipped_rows(spark, folder)))


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that does not parse, with the reason."""
    return records.malformed_lines(parsed_status(shipped_rows(spark, folder)))


def stack_trace_attachment(spark: SparkSession, folder: str) -> DataFrame:
    """Continuation lines (stack traces) attached to their preceding record."""
    return sequences.stack_trace_attachment(parsed_status(shipped_rows(spark, folder)))


def file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipped file: date, hidden flag, rows, lines and conflicting copies."""
    return files.file_line_counts(shipped_rows(spark, folder))


def file_listing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Listed versus shipped files."""
    return files.file_listing_reconciliation(read_table(spark, folder, "log_files"), shipped_rows(spark, folder))


def resolve_line_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Full timestamp of each dated parsed line."""
    return sequences.resolve_line_timestamps(read_logs(spark, folder))


def dedupe_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """The structured event feed with one row per event."""
    return delivery.dedupe_events(read_table(spark, folder, "log_events"))


def multi_pattern_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of every enabled, valid search pattern in every parsed message."""
    pattern_set = patterns.load_patterns(read_table(spark, folder, "search_patterns"))
    matches = patterns.pattern_matches(read_logs(spark, folder), pattern_set)
    return matches.select("file_path", "line_no", "pattern_id", "match")


def pattern_hits_by_day_level(spark: SparkSession, folder: str) -> DataFrame:
    """Lines matching each search pattern per day and level."""
    pattern_set = patterns.load_patterns(read_table(spark, folder, "search_patterns"))
    return patterns.pattern_hits_by_day_level(patterns.pattern_matches(read_logs(spark, folder), pattern_set))


def shipping_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delays and redeliveries per host and day."""
    return delivery.shipping_delay_report(shipped_rows(spark, folder))


def host_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, parse failures, errors and message extremes per host and day."""
    return delivery.host_day_summary(parsed_status(shipped_rows(spark, folder)))


def approx_distinct_threads_per_host_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct threads per host and day."""
    return sketches.distinct_threads_per_host_day(read_logs(spark, folder))


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile message length per level."""
    return sketches.message_length_quantiles(read_logs(spark, folder))


def approx_frequent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages making up at least 0.1% of all lines."""
    return sketches.frequent_messages(read_logs(spark, folder))


def approx_distinct_messages_per_level(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct message texts per level."""
    return sketches.distinct_messages_per_level(read_logs(spark, folder))


def minute_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR lines per minute of each dated day."""
    logs = aggregates.filter_level(read_logs(spark, folder)).where(F.col("log_date").isNotNull())
    return logs.groupBy("log_date", minute_label(F.col("time")).alias("minute")).agg(F.count(F.lit(1)).alias("n_errors"))


def error_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR lines per second of each day, so that equal clock times on different days stay apart."""
    errors = aggregates.filter_level(read_logs(spark, folder))
    return errors.groupBy("log_date", F.substring("time", 1, 8).alias("interval_start")).agg(F.count(F.lit(1)).alias("n_errors"))


def quarantine_reasons_by_host_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not parse per host, day and reason, to see which hosts write malformed lines."""
    malformed = parsed_status(shipped_rows(spark, folder)).where(~F.col("is_parsed"))
    return malformed.groupBy("host", "log_date", records.quarantine_reason(F.col("line")).alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def error_message_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of ERROR messages, numbers masked by ``#``: how often, on how many hosts and on which days each occurs."""
    errors = aggregates.filter_level(read_logs(spark, folder))
    return errors.groupBy(aggregates.message_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("host").alias("n_hosts"),
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"))
