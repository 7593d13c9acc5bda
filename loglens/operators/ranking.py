"""Ordered reports and per-group top-k.

Per-group top-k uses ``row_number`` with a ``<= k`` filter.  Spark turns
that into a partial ``WindowGroupLimit`` that keeps k rows per group in
each task before the shuffle, so a group holding most of the input (INFO
lines) never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.aggregates import error_counts


def sort_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending key order; strings compare bytewise."""
    return df.orderBy(*keys)


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranked(df: DataFrame, order: list, k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows of a small table by ``order``; keep ranks up to ``k``.

    With ``k`` the rows are first cut by a top-k sort, so the numbering
    window only sees k rows.  Without ``k`` the table must be small: here it
    is keyed by clock time, so it has at most 86,400 rows.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def rank_intervals(errors: DataFrame, k: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Number intervals from most to fewest errors, ties by interval start, within each group of ``by``."""
    order = [F.desc("n_errors"), F.asc("interval_start")]
    if not by:
        return ranked(errors, order, k)
    numbered = errors.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint"))
    return numbered if k is None else numbered.where(F.col("rank") <= k)


def rank_error_intervals(logs: DataFrame, seconds: int = 1, k: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Intervals from most to fewest ERROR lines, ties by interval start."""
    return rank_intervals(error_counts(logs, seconds, by), k, by)


def top_error_minutes(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` minutes of the day with the most ERROR lines, days merged."""
    counts = error_counts(logs, 60).withColumnRenamed("interval_start", "minute")
    return ranked(counts, [F.desc("n_errors"), F.asc("minute")], k).select("minute", "n_errors", "rank")


def busiest_seconds(logs: DataFrame, k: int = 10) -> DataFrame:
    """Per dated day, the ``k`` seconds with the most lines."""
    counts = (
        logs.where(F.col("log_date").isNotNull())
        .withColumn("second", F.col("time").substr(1, 8))
        .groupBy("log_date", "second")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return top_k_per_group(counts, ["log_date"], [F.desc("n_lines"), F.asc("second")], k)


def longest_messages_per_level(logs: DataFrame, k: int = 5) -> DataFrame:
    """Per level, the ``k`` longest messages and where they were logged."""
    rows = logs.select("level", "file_path", "line_no", F.length("message").cast("bigint").alias("length"))
    out = top_k_per_group(rows, ["level"], [F.desc("length"), F.asc("file_path"), F.asc("line_no")], k)
    return out.select("level", "rank", "file_path", "line_no", "length")


def repeated_messages(logs: DataFrame, k: int = 10) -> DataFrame:
    """Per level, the ``k`` most frequent exact message texts."""
    counts = logs.groupBy("level", "message").agg(F.count(F.lit(1)).alias("n"))
    out = top_k_per_group(counts, ["level"], [F.desc("n"), F.asc("message")], k)
    return out.select("level", "rank", "message", "n")
