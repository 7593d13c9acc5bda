"""Aggregations over the parsed log table.

Every operator takes a log table (see :mod:`loglens.sources.shipped`) and
returns a small DataFrame.  All are ``groupBy``/``agg`` plans: Spark runs a
partial aggregate in each task before the shuffle, so a hot key (a level
holding most lines, a host holding a tenth of them) is reduced to one row
per task before it moves.  Time keys carry no date unless ``by`` adds one:
equal clock times on different days merge, as the original reports do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import interval_start, minute_label
from loglens.functions.layout import PLANTED_PATTERN
from loglens.session import materialize

ERROR = "ERROR"


def message_kind() -> Column:
    """A message with each number masked by ``#``."""
    return F.regexp_replace("message", "[0-9]+", "#")


def filter_level(logs: DataFrame, level: str = ERROR) -> DataFrame:
    """Rows whose level equals ``level`` exactly (case-sensitive)."""
    return logs.where(F.col("level") == level)


def with_interval(logs: DataFrame, seconds: int = 1) -> DataFrame:
    """Add ``interval_start``: HH:mm:ss of the line's bucket of ``seconds``."""
    return logs.withColumn("interval_start", interval_start(F.col("time"), seconds))


def time_level_counts(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines per exact millisecond time and level: ``(time, level, n)``."""
    return logs.groupBy(*by, "time", "level").agg(F.count(F.lit(1)).alias("n"))


def interval_level_counts(logs: DataFrame, seconds: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Lines per interval and level: ``(interval_start, level, n)``."""
    return with_interval(logs, seconds).groupBy(*by, "interval_start", "level").agg(F.count(F.lit(1)).alias("n"))


def error_counts(logs: DataFrame, seconds: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """ERROR lines per interval: ``(interval_start, n_errors)``."""
    errors = with_interval(filter_level(logs), seconds)
    return errors.groupBy(*by, "interval_start").agg(F.count(F.lit(1)).alias("n_errors"))


def intervals_by_error_count(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Invert error counts: for each count, the sorted intervals that have it.

    The input has one row per interval, so each list holds distinct
    intervals; with clock-time keys a list has at most 86,400 entries.
    """
    return errors.groupBy(*by, "n_errors").agg(F.sort_array(F.collect_list("interval_start")).alias("intervals"))


def level_counts(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines per level, unknown levels kept: ``(level, n)``."""
    return logs.groupBy(*by, "level").agg(F.count(F.lit(1)).alias("n"))


def max_length_by_level(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Longest whole message per level, in code points: ``(level, max_length)``."""
    return logs.groupBy(*by, "level").agg(F.max(F.length("message")).cast("bigint").alias("max_length"))


def detect_pattern(logs: DataFrame, pattern: str = PLANTED_PATTERN) -> DataFrame:
    """Rows whose message contains ``pattern``, with the leftmost ``match``."""
    return logs.where(F.col("message").rlike(pattern)).withColumn(
        "match", F.regexp_extract(F.col("message"), pattern, 0)
    )


def max_detected_length(logs: DataFrame, pattern: str = PLANTED_PATTERN, by: Sequence[str] = ()) -> DataFrame:
    """Longest message per level among messages that contain ``pattern``."""
    return max_length_by_level(logs.where(F.col("message").rlike(pattern)), by)


def daily_level_counts(logs: DataFrame) -> DataFrame:
    """Lines per day and level; undated lines form the null day."""
    return level_counts(logs, by=["log_date"])


def hourly_level_distribution(logs: DataFrame) -> DataFrame:
    """Share of each level within each hour of each dated day.

    The per-hour total is a window over the already aggregated rows
    (at most a few levels per hour), so it adds no pass over the lines.
    """
    counts = (
        logs.where(F.col("log_date").isNotNull())
        .withColumn("hour", F.col("time").substr(1, 2).cast("int"))
        .groupBy("log_date", "hour", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("log_date", "hour"))
    return counts.withColumn("share", F.col("n") / total)


def host_level_counts(logs: DataFrame) -> DataFrame:
    """Lines per host and level."""
    return level_counts(logs, by=["host"])


def thread_error_counts(logs: DataFrame) -> DataFrame:
    """Per thread with at least one ERROR line: ERROR lines and all lines."""
    per_thread = logs.groupBy("thread").agg(
        F.count_if(F.col("level") == ERROR).alias("n_errors"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_thread.where(F.col("n_errors") > 0)


def logger_level_counts(logs: DataFrame) -> DataFrame:
    """Lines per logger and level; lines without a logger group under null."""
    return logs.groupBy("logger", "level").agg(F.count(F.lit(1)).alias("n"))


def error_rate_per_minute(logs: DataFrame) -> DataFrame:
    """Lines, ERROR lines and their ratio for each minute of each dated day."""
    return (
        logs.where(F.col("log_date").isNotNull())
        .withColumn("minute", minute_label(F.col("time")))
        .groupBy("log_date", "minute")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("level") == ERROR).alias("n_errors"))
        .withColumn("error_rate", F.col("n_errors") / F.col("n_lines"))
    )


def host_error_share_trend(logs: DataFrame, days: int = 7) -> DataFrame:
    """Share of ERROR lines per host and day, beside the host's share over the ``days`` calendar days before.

    Lines are summed per host and day first, so the window sees one row for
    each.  Days without lines add nothing; ``baseline_share`` is null if all of
    them are.  Undated lines are left out.
    """
    daily = logs.where(F.col("log_date").isNotNull()).groupBy("host", "log_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("level") == ERROR).alias("n_errors"))
    earlier = Window.partitionBy("host").orderBy(F.unix_date("log_date")).rangeBetween(-days, -1)
    return daily.select("*", (F.col("n_errors") / F.col("n_lines")).alias("error_share"),
                        (F.sum("n_errors").over(earlier) / F.sum("n_lines").over(earlier)).alias("baseline_share"))


def message_templates(logs: DataFrame, support: float | None = None) -> DataFrame:
    """Texts behind the messages, with ``<*>`` for words that vary: ``template``, ``n`` lines and ``n_errors``.

    A word is fixed at a place if at least ``support`` messages have it there;
    by default one in 2,000, and 10 at least.  Templates of fewer lines form one
    row without a template.  Equal messages are counted first, so a frequent
    one is taken apart once.
    """
    messages = materialize(logs.groupBy("message").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == ERROR).alias("n_errors")).withColumn("_id", F.monotonically_increasing_id()))
    least = support or max(10, (messages.agg(F.sum("n")).first()[0] or 0) / 2000)
    words = messages.select("_id", "n", "n_errors", F.posexplode(F.split("message", " ", -1)).alias("_place", "_word"))
    fixed = words.groupBy("_place", "_word").agg(F.sum("n").alias("_n")).where(F.col("_n") >= least).select("_place", "_word", F.lit(True).alias("_fixed"))
    # By default each place has at most 2,000 fixed words, few enough for every task.
    shown = words.join(fixed if support else F.broadcast(fixed), ["_place", "_word"], "left").select(
        "_id", "n", "n_errors", F.struct("_place", F.when(F.col("_fixed"), F.col("_word")).otherwise("<*>").alias("text")).alias("_shown"))
    texts = shown.groupBy("_id", "n", "n_errors").agg(F.array_join(F.sort_array(F.collect_list("_shown"))["text"], " ").alias("template"))
    templates = texts.groupBy("template").agg(F.sum("n").alias("n"), F.sum("n_errors").alias("n_errors"))
    named = templates.withColumn("template", F.when(F.col("n") >= least, F.col("template")))
    return named.groupBy("template").agg(F.sum("n").alias("n"), F.sum("n_errors").alias("n_errors"))


def message_length_stats_by_level(logs: DataFrame) -> DataFrame:
    """Count, min, max and mean message length (code points) per level."""
    length = F.length("message")
    return logs.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(length).cast("bigint").alias("min_length"),
        F.max(length).cast("bigint").alias("max_length"),
        F.avg(length).alias("avg_length"),
    )


def planted_pattern_share_by_level(logs: DataFrame, pattern: str = PLANTED_PATTERN) -> DataFrame:
    """Per level: lines, lines whose message contains the pattern, and their share."""
    return (
        logs.groupBy("level")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("message").rlike(pattern)).alias("n_planted"))
        .withColumn("share", F.col("n_planted") / F.col("n"))
    )
