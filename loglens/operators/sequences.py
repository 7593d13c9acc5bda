"""Operators that look at lines in order: bursts, midnight roll-over, traces.

All of them need, for each row, an aggregate over the rows before it in the
same file or host.  A window partitioned only by file or host would put a
hot host (or a huge file) into one task, so :func:`preceding_max` splits each
partition into slices of the order column, computes the running value inside
each slice, and adds the carry from earlier slices through a small
per-slice table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import at_clock, clock_of
from loglens.functions.layout import is_blank
from loglens.operators.aggregates import ERROR, message_kind
from loglens.session import materialize

MICROS_PER_SECOND = 1_000_000
# The first word of a trace line, if it names an exception class.
EXCEPTION_LINE = r"^[ \t]*(?:Caused by: )?([A-Za-z0-9_$.]*(?:Exception|Error))(?::|\z)"
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def preceding_max(df: DataFrame, partition: Sequence[str], order: str, value: str, out: str,
                  slice_width: int, inclusive: bool = False) -> DataFrame:
    """Add ``out``: max of ``value`` over earlier rows of the same partition.

    Rows are ordered by the whole-number column ``order``.  ``inclusive`` also
    counts the current row and all rows of the same place in this order, so
    the result never depends on how equal rows are sorted.  Nulls are ignored;
    ``out`` is null when no earlier row has a value.
    """
    keys = list(partition)
    sliced = df.withColumn("_slice", F.floor(F.col(order) / F.lit(slice_width)).cast("bigint"))
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_slice").orderBy(order).rangeBetween(Window.unboundedPreceding, frame_end)
    per_slice = sliced.groupBy(*keys, "_slice").agg(F.max(value).alias("_slice_max"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(*keys, "_slice", F.max("_slice_max").over(earlier).alias("_carry"))
    joined = sliced.withColumn("_within", F.max(value).over(within)).join(carry, [*keys, "_slice"], "left")
    return joined.withColumn(out, F.greatest("_within", "_carry")).drop("_slice", "_within", "_carry")


def instant_micros(log_date: Column, time: Column) -> Column:
    """Microseconds since 1970-01-01 of a date and an HH:mm:ss.SSS time."""
    ms_of_day = (
        time.substr(1, 2).cast("bigint") * 3_600_000
        + time.substr(4, 2).cast("bigint") * 60_000
        + time.substr(7, 2).cast("bigint") * 1_000
        + time.substr(10, 3).cast("bigint")
    )
    days = F.datediff(log_date, F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * MICROS_PER_DAY + ms_of_day * 1000


def errors_by_burst(logs: DataFrame, gap_seconds: int, slice_seconds: int, keep: Sequence[Column] = ()) -> DataFrame:
    """Dated ERROR lines with ``_burst``, the start of the burst of their host that they belong to, in microseconds.

    A burst starts at a line whose gap to the host's previous ERROR line
    exceeds the limit.  Each line's burst is identified by the latest start
    at or before it, a running maximum; equal instants share a burst.
    """
    # ERROR lines are a small share of all lines; writing them once keeps
    # the two running-value passes from recomputing the scan and parse.
    errors = materialize(
        logs.where((F.col("level") == ERROR) & F.col("log_date").isNotNull())
        .select("host", at_clock(F.col("log_date"), F.col("time")).alias("ts"),
                instant_micros(F.col("log_date"), F.col("time")).alias("us"), *keep)
    )
    slice_width = slice_seconds * MICROS_PER_SECOND
    with_prev = preceding_max(errors, ["host"], "us", "us", "_prev", slice_width)
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("_prev").isNull() | (F.col("us") - F.col("_prev") > gap_seconds * MICROS_PER_SECOND), F.col("us")),
    ).drop("_prev")
    return preceding_max(starts, ["host"], "us", "_start", "_burst", slice_width, inclusive=True)


def error_burst_sessions(logs: DataFrame, gap_seconds: int = 5, min_lines: int = 3,
                         slice_seconds: int = 3600) -> DataFrame:
    """Per host, ERROR lines grouped into bursts split by gaps over ``gap_seconds``.

    Bursts with at least ``min_lines`` lines are returned.
    """
    bursts = errors_by_burst(logs, gap_seconds, slice_seconds).groupBy("host", "_burst").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_errors")
    )
    return bursts.where(F.col("n_errors") >= min_lines).select("host", "start_ts", "end_ts", "n_errors")


def incident_report(logs: DataFrame, seconds: int = 60, gap_seconds: int = 5, min_lines: int = 3, slice_seconds: int = 3600) -> DataFrame:
    """Outages across hosts: ERROR bursts whose times overlap or lie at most ``seconds`` apart, joined into incidents.

    An incident starts with a burst that begins later than ``seconds`` after
    the end of all earlier ones, on whatever host.  Lines are summed by burst
    and kind of message (numbers masked) first; only these sums are compared.
    """
    lines = errors_by_burst(logs, gap_seconds, slice_seconds, [message_kind().alias("_kind")])
    kinds = materialize(lines.groupBy("host", "_burst", "_kind").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_from"), F.max("ts").alias("_to"), F.max("us").alias("_end")))
    bursts = kinds.groupBy("host", "_burst").agg(
        F.sum("_n").alias("_n"), F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.max("_end").alias("_end")).where(F.col("_n") >= min_lines)
    slice_width = slice_seconds * MICROS_PER_SECOND
    with_prev = preceding_max(materialize(bursts), [], "_burst", "_end", "_before", slice_width)
    first = F.col("_before").isNull() | (F.col("_burst") - F.col("_before") > seconds * MICROS_PER_SECOND)
    starts = materialize(with_prev.withColumn("_start", F.when(first, F.col("_burst"))).drop("_before"))
    placed = materialize(preceding_max(starts, [], "_burst", "_start", "_incident", slice_width, inclusive=True))
    incidents = placed.groupBy("_incident").agg(
        F.min("_from").alias("start_ts"), F.max("_to").alias("end_ts"), F.count_distinct("host").alias("n_hosts"),
        F.sum("_n").alias("n_errors"), F.min_by("host", F.struct("_burst", "host")).alias("first_host"))
    shares = kinds.select("host", "_burst", "_kind", "_n").join(placed.select("host", "_burst", "_incident"), ["host", "_burst"])
    shares = shares.groupBy("_incident", "_kind").agg(F.sum("_n").alias("_n"))
    main = shares.groupBy("_incident").agg(F.min_by("_kind", F.struct(-F.col("_n"), "_kind")).alias("main_kind"))
    return incidents.join(main, "_incident").drop("_incident")


def resolve_line_timestamps(logs: DataFrame, slice_lines: int = 100_000, keep: Sequence[str] = ()) -> DataFrame:
    """Full timestamp of each dated line, rolling lines written after midnight; ``keep`` names further columns to return.

    A line whose file has an earlier line (smaller line_no) with a clock
    time more than 12 hours later was written just after midnight into the
    previous day's file, so it gets the next day.
    """
    dated = materialize(logs.where(F.col("log_date").isNotNull()).select(
        "file_path", "line_no", "log_date", "time", *keep,
        (instant_micros(F.lit("1970-01-01").cast("date"), F.col("time")) / 1000).cast("bigint").alias("_ms"),
    ))
    with_prev = preceding_max(dated, ["file_path"], "line_no", "_ms", "_prev_ms", slice_lines)
    rolled = F.col("_prev_ms") - F.col("_ms") > 12 * 3_600_000
    day = F.when(rolled, F.date_add(F.col("log_date"), 1)).otherwise(F.col("log_date"))
    return with_prev.select("file_path", "line_no", at_clock(day, F.col("time")).alias("event_ts"), *keep)


def host_silences(logs: DataFrame, minutes: int = 60, slice_hours: int = 24) -> DataFrame:
    """Times of more than ``minutes`` in which a host logged nothing, over all its files and days.

    Only distinct instants are compared, each with the host's one before it.
    """
    instants = materialize(resolve_line_timestamps(logs, keep=["host"]).select("host", "event_ts").distinct())
    instants = instants.withColumn("_us", instant_micros(F.to_date("event_ts"), clock_of(F.col("event_ts"))))
    spaced = preceding_max(instants, ["host"], "_us", "_us", "_before", slice_hours * 3600 * MICROS_PER_SECOND)
    silent = F.col("_us") - F.col("_before")
    since = F.col("event_ts") - F.make_dt_interval(secs=(silent / MICROS_PER_SECOND).cast("decimal(18,6)"))
    return spaced.where(silent > minutes * 60 * MICROS_PER_SECOND).select(
        "host", since.alias("silent_from"), F.col("event_ts").alias("silent_until"), (silent / MICROS_PER_SECOND).alias("silent_s"))


def lines_before_errors(logs: DataFrame, n: int = 5, slice_lines: int = 100_000) -> DataFrame:
    """For every ERROR line, the ``n`` lines that its thread logged before it in the same file.

    Returns the ERROR line's ``file_path`` and ``line_no``, ``steps_back`` from 1,
    and ``before_line_no, before_level, before_message``.  Line numbers are
    looked up in slices of a file; the last ``n`` of each slice are handed on
    to later ones.  Only the lines found are then joined with their texts.
    """
    thread = ["file_path", "thread", "_slice"]
    within = Window.partitionBy(*thread).orderBy("line_no")
    rows = logs.select("file_path", "thread", "line_no", (F.col("level") == ERROR).alias("_error"),
                       F.floor(F.col("line_no") / slice_lines).alias("_slice"))
    rows = rows.select("*", F.collect_list("line_no").over(within.rowsBetween(-n, -1)).alias("_before"),
                       F.lead("line_no").over(within).isNull().alias("_last"))
    # What later steps need: ERROR lines, and the end of each slice.
    rows = materialize(rows.where(F.col("_error") | F.col("_last")))
    ends = rows.where("_last").select(*thread, F.concat("_before", F.array("line_no")).alias("_end"))
    # Every slice listed has a line of the thread, so its last n lines lie in the last n slices.
    earlier = Window.partitionBy("file_path", "thread").orderBy("_slice").rowsBetween(-n, -1)
    carried = ends.select(*thread, F.flatten(F.collect_list("_end").over(earlier)).alias("_carried"))
    errors = rows.where("_error").join(carried, thread)
    back = F.slice(F.reverse(F.concat("_carried", "_before")), 1, n)
    found = errors.select("file_path", F.col("line_no").alias("_error_no"), F.posexplode(back).alias("_step", "line_no"))
    # Copy resolution has placed the lines by these two columns, so their texts don't move again.
    texts = logs.select("file_path", "line_no", "level", "message").join(found, ["file_path", "line_no"])
    return texts.select("file_path", F.col("_error_no").alias("line_no"), (F.col("_step") + 1).alias("steps_back"),
                        F.col("line_no").alias("before_line_no"), F.col("level").alias("before_level"), F.col("message").alias("before_message"))


def stack_trace_attachment(status: DataFrame, slice_lines: int = 100_000, keep: Sequence[str] = ()) -> DataFrame:
    """Attach continuation lines (non-blank, unparsed) to the preceding record.

    ``status`` is the table of all resolved lines with ``is_parsed`` (see
    :func:`loglens.sources.shipped.parsed_status`).  A continuation belongs
    to the parsed line with the largest smaller line_no in its file; those
    before a file's first parsed line are dropped.  ``keep`` names further
    columns of the record to return.
    """
    rows = materialize(status.where(F.col("is_parsed") | ~is_blank(F.col("line"))).select(
        "file_path", "line_no", F.when(~F.col("is_parsed"), F.col("line")).alias("line"), "level", "is_parsed", *keep,
        F.when(F.col("is_parsed"), F.col("line_no")).alias("_parsed_no"),
    ))
    anchored = preceding_max(rows, ["file_path"], "line_no", "_parsed_no", "_anchor", slice_lines, inclusive=True)
    continuation = anchored.where(~F.col("is_parsed") & F.col("_anchor").isNotNull())
    traces = continuation.groupBy("file_path", F.col("_anchor").alias("line_no")).agg(
        F.count(F.lit(1)).alias("n_continuation"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
                     "\n").alias("trace"),
    )
    records = rows.where(F.col("is_parsed")).select("file_path", "line_no", "level", *keep)
    return records.join(traces, ["file_path", "line_no"], "inner").select(
        "file_path", "line_no", "level", "n_continuation", "trace", *keep
    )


def exception_type_counts(status: DataFrame) -> DataFrame:
    """Exception classes named in stack traces, ranked per logger and day by how many traces name them.

    A class stands at the start of a trace line, after ``Caused by:`` if that
    is there, and before a colon or the end of the line.  Each trace counts
    once for a class.
    """
    traces = stack_trace_attachment(status, keep=["logger", "log_date"])
    names = F.transform(F.split("trace", "\n"), lambda line: F.regexp_extract(line, EXCEPTION_LINE, 1))
    named = traces.select("logger", "log_date", F.explode(F.array_distinct(F.filter(names, lambda name: name != ""))).alias("exception"))
    counts = named.groupBy("logger", "log_date", "exception").agg(F.count(F.lit(1)).alias("n_traces"))
    order = Window.partitionBy("logger", "log_date").orderBy(F.desc("n_traces"), F.asc("exception"))
    return counts.withColumn("rank", F.row_number().over(order))


def merged_timeline(status: DataFrame) -> DataFrame:
    """The dated lines of all hosts in one order per day, each with the stack trace that follows it.

    Returns ``day, position, event_ts, host, file_path, line_no, text``.  Lines
    are ordered by time, then host, file and line number.  They are sorted once
    in ranges; a line's position is its place in its range plus the lines of its
    day in earlier ranges, so that no task needs a whole day.  Partitions
    follow each other in this order.
    """
    key = ["file_path", "line_no"]
    logs = status.where(F.col("is_parsed"))
    traces = stack_trace_attachment(status).select(*key, "trace")
    lines = resolve_line_timestamps(logs).join(logs.select(*key, "host", "line"), key).join(traces, key, "left")
    lines = lines.select(F.to_date("event_ts").alias("day"), "event_ts", "host", *key, F.concat_ws("\n", "line", "trace").alias("text"))
    order = ["day", "event_ts", "host", *key]
    placed = materialize(lines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()))
    # The id holds the number of the range above its lowest 33 bits.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    sizes = placed.groupBy("day", "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("day").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select("day", "_range", (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # A row for each day and range: at most as many as there are days and partitions together.
    numbered = placed.join(F.broadcast(shifts), ["day", "_range"])
    return numbered.select("day", (F.col("_place") + F.col("_shift")).alias("position"), "event_ts", "host", *key, "text")
