"""Reports on single days, from the stored log table alone.

The raw lines are parsed once, when they are ingested.  Afterwards any range of
days is reported by reading only the files of those days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.layout import PLANTED_PATTERN
from loglens.operators import aggregates, ranking
from loglens.plans.ingest import merge_lines, read_parsed
from loglens.session import materialize, work_path
from loglens.sources.shipped import shipped_rows
from loglens.sources.sinks import report_value

DAY = "log_date"


def chosen_days(first_day: dt.date | str | None, last_day: dt.date | str | None) -> Column | None:
    """A condition on the partition column for the days from ``first_day`` to ``last_day``, or None for all."""
    limits = [] if first_day is None else [F.col(DAY) >= F.lit(first_day).cast("date")]
    limits += [] if last_day is None else [F.col(DAY) <= F.lit(last_day).cast("date")]
    return limits[0] & limits[-1] if limits else None


def day_reports(logs: DataFrame) -> DataFrame:
    """The reports of each day as ``(log_date, report, key, value)``; undated lines are a day of their own.

    Lines are read once, into counts and lengths per day, second and level; all
    reports come from these.
    """
    length = F.length("message").cast("bigint")
    base = materialize(aggregates.with_interval(logs).groupBy(DAY, "interval_start", "level").agg(
        F.count(F.lit(1)).alias("n"), F.max(length).alias("max_length"),
        F.max(F.when(F.col("message").rlike(PLANTED_PATTERN), length)).alias("max_detected")))
    errors = base.where(F.col("level") == aggregates.ERROR).select(DAY, "interval_start", F.col("n").alias("n_errors"))
    levels = base.groupBy(DAY, "level").agg(F.sum("n").alias("n"), F.max("max_length").alias("max_length"), F.max("max_detected").alias("max_detected"))
    reports = {
        "interval_level_counts": (base, ["interval_start", "level"], "n"),
        "error_counts": (errors, ["interval_start"], "n_errors"),
        "intervals_by_error_count": (aggregates.intervals_by_error_count(errors, by=[DAY]), ["n_errors"], "intervals"),
        "level_counts": (levels, ["level"], "n"),
        "max_length_by_level": (levels, ["level"], "max_length"),
        "rank_error_intervals": (ranking.rank_intervals(errors, by=[DAY]), ["rank"], "interval_start"),
        "max_detected_length": (levels.where(F.col("max_detected").isNotNull()), ["level"], "max_detected"),
    }
    rows = [df.select(DAY, F.lit(name).alias("report"), F.concat_ws("-", *[F.col(k).cast("string") for k in keys]).alias("key"),
                      report_value(df, value).alias("value")) for name, (df, keys, value) in reports.items()]
    table = rows[0]
    for more in rows[1:]:
        table = table.union(more)
    return table


def report_stored_days(spark: SparkSession, root: str, first_day: dt.date | str | None = None, last_day: dt.date | str | None = None) -> DataFrame:
    """Reports on the days from ``first_day`` to ``last_day`` of the log table under ``root``.

    Only files of these days are read.  With neither limit all days are
    reported, the undated lines too; with one, dated lines only.
    """
    return day_reports(read_parsed(spark, root, chosen_days(first_day, last_day)))


def stored_day_reports(spark: SparkSession, folder: str, root: str | None = None, first_day: dt.date | str | None = None,
                       last_day: dt.date | str | None = None) -> DataFrame:
    """Ingest a folder's lines into a log table and report on its days from there."""
    root = root or work_path(spark, "day-reports")
    merge_lines(spark, shipped_rows(spark, folder), root)
    return report_stored_days(spark, root, first_day, last_day)
