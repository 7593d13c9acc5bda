"""Searching log messages for a table of regular expressions.

The pattern table is configuration: it is read once, each pattern is
checked on the driver, and the valid ones become literal ``rlike`` /
``regexp_extract`` expressions evaluated on every line.  Lines and patterns
are never joined, so no pair table of lines x patterns is built; each task
compiles every pattern once and tests it against its own lines.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PatternSet:
    """Enabled patterns split into usable ones and skipped ones with reasons."""

    valid: list[tuple[int, str]]
    skipped: list[tuple[int, str, str]]


def check_pattern(spark: SparkSession, pattern: str | None) -> str | None:
    """Reason a pattern cannot be used, or None if it can.

    The pattern is compiled by the same regular expressions that search the
    messages.
    """
    if pattern is None or pattern == "":
        return "empty"
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as exc:
        return f"invalid: {exc}"
    return None


def load_patterns(patterns: DataFrame) -> PatternSet:
    """Enabled patterns of a ``(pattern_id, pattern, enabled)`` table, checked.

    Invalid and empty patterns are skipped and logged rather than failing
    the search.  Two ids with the same text both stay.
    """
    enabled = patterns.where(F.col("enabled")).select("pattern_id", "pattern").collect()
    valid, skipped = [], []
    for row in sorted(enabled, key=lambda r: r["pattern_id"]):
        reason = check_pattern(patterns.sparkSession, row["pattern"])
        if reason is None:
            valid.append((row["pattern_id"], row["pattern"]))
        else:
            skipped.append((row["pattern_id"], row["pattern"], reason))
            log.warning("skipping search pattern %s (%r): %s", row["pattern_id"], row["pattern"], reason)
    return PatternSet(valid, skipped)


def skipped_patterns(spark, pattern_set: PatternSet) -> DataFrame:
    """The skipped patterns as a DataFrame, for reporting."""
    return spark.createDataFrame(pattern_set.skipped, "pattern_id bigint, pattern string, reason string")


def pattern_matches(logs: DataFrame, pattern_set: PatternSet) -> DataFrame:
    """One row per (line, pattern) whose message contains a match.

    Adds ``pattern_id`` and ``match`` (the leftmost match) to the line's
    columns.
    """
    if not pattern_set.valid:
        return logs.select("*", F.lit(None).cast("bigint").alias("pattern_id"),
                           F.lit(None).cast("string").alias("match")).where(F.lit(False))
    hits = F.array(*[
        F.when(F.col("message").rlike(p), F.struct(F.lit(pid).cast("bigint").alias("pattern_id"),
                                                   F.regexp_extract(F.col("message"), p, 0).alias("match")))
        for pid, p in pattern_set.valid
    ])
    found = logs.withColumn("_hits", F.filter(hits, lambda h: h.isNotNull()))
    return (found.where(F.size("_hits") > 0)
            .select("*", F.explode("_hits").alias("_hit"))
            .select("*", "_hit.pattern_id", "_hit.match")
            .drop("_hits", "_hit"))


def pattern_hits_by_day_level(matches: DataFrame) -> DataFrame:
    """Matching lines per (log_date, level, pattern_id); a line counts once per pattern."""
    return matches.groupBy("log_date", "level", "pattern_id").agg(F.count(F.lit(1)).alias("n"))
