"""Approximate answers in one pass: distinct counts, quantiles, heavy hitters.

These use Spark's mergeable sketches (theta sketches for distinct counts,
Greenwald-Khanna for quantiles, frequent-items sketches for heavy hitters),
whose partial state is combined across tasks, so no group is ever collected
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the values a distinct-count sketch keeps: below that
# many distinct values it counts exactly, above with an error of about 0.5%.
DISTINCT_BITS = 15


def distinct_estimate(df: DataFrame, group: list[str], value: str, out: str, bits: int = DISTINCT_BITS) -> DataFrame:
    """Estimated distinct ``value`` count per group, exact for small groups."""
    # A sketch takes the empty text for no value, so each text gets a mark in front.
    marked = F.concat(F.lit("="), F.col(value))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(marked, bits))
    return df.groupBy(*group).agg(estimate.cast("bigint").alias(out))


def distinct_threads_per_host_day(logs: DataFrame) -> DataFrame:
    """Estimated distinct threads per (host, log_date)."""
    return distinct_estimate(logs, ["host", "log_date"], "thread", "n_threads")


def distinct_messages_per_level(logs: DataFrame) -> DataFrame:
    """Estimated distinct message texts per level."""
    return distinct_estimate(logs, ["level"], "message", "n_distinct")


def message_length_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level: line count and approximate 50th, 90th and 99th length percentiles.

    ``accuracy`` bounds the rank error at ``1 / accuracy`` of the group.
    """
    q = F.percentile_approx(F.length("message"), [0.5, 0.9, 0.99], accuracy)
    out = logs.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("level", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_messages(logs: DataFrame, support: float = 0.001) -> DataFrame:
    """Messages making up about ``support`` of all lines or more, with estimated counts.

    One aggregate tracks the most frequent messages and counts all lines.  The
    sketch tracks ``100 / support`` messages, so an estimate is off by far less
    than half of ``support``; messages estimated at three quarters of it or more
    are returned, which keeps all at ``support`` and none below half of it.
    """
    most = int(1 / support * 4 / 3) + 1
    top = F.expr(f"approx_top_k(message, {most}, {min(1_000_000, int(100 / support))})")
    one = logs.agg(top.alias("_top"), F.count(F.lit(1)).alias("_n"))
    items = one.select("_n", F.explode("_top").alias("_item")).select("_n", "_item.item", "_item.count")
    return items.where(F.col("count") >= 0.75 * support * F.col("_n")).select(F.col("item").alias("message"), F.col("count").alias("n_est"))
