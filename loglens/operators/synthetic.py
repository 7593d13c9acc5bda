"""Reproducible synthetic log tables, generated in parallel.

A generator configuration (``synth_configs``) sets message length bounds,
the number of records or a duration, the gap between records, a pattern to
plant in a share of messages and a random seed; ``level_ranges`` gives each
level a probability range.  Every random draw is a hash of ``(seed,
purpose, id, position)``, never a stateful generator, so a record depends only
on its id: the output is the same for any partitioning or cluster layout.
Configurations stay a table; its rows are cut into ranges of ids, from which
tasks make records in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import clock_of

# Fallbacks for settings a configuration leaves null, and the smallest
# allowed message length.
DEFAULT_MIN_STRING = 10
DEFAULT_MAX_STRING = 50
DEFAULT_DURATION_MINUTES = 0
DEFAULT_MAX_COUNT = 0
DEFAULT_PERIOD_MS = 1000
DEFAULT_FREQUENCY = 0.05

# Printable characters without space: codes 33 to 126.
FIRST_CHAR = 33
N_CHARS = 94

# Logger name written on every generated record.
GENERATED_LOGGER = "synthetic.Generator"

# Records that a task makes at a time.
BATCH_ROWS = 20_000

# What a draw is for; draws of different purposes are independent.
LEVEL, LENGTH, CHARACTER, REPEATS, ALTERNATIVE, CLASS, PLANTED = range(7)


def validate_configs(configs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Effective settings of every configuration and why it is rejected, if it is.

    Reasons, first failing one wins: ``negative_period``, ``bad_length``,
    ``bad_frequency``, ``no_ranges``, ``open_range`` and ``overlap`` (two
    ranges share more than an endpoint; identical ranges count).  Overlaps
    are found without pairing ranges: sorted by ``lo``, a range overlaps an
    earlier one exactly when its ``lo`` is below the largest earlier ``hi``
    or it repeats the previous range.
    """
    min_s = F.greatest(F.coalesce(F.col("min_string"), F.lit(DEFAULT_MIN_STRING)), F.lit(DEFAULT_MIN_STRING))
    eff = configs.select(
        "config_id",
        min_s.alias("min_string"),
        F.coalesce(F.col("max_string"), F.lit(DEFAULT_MAX_STRING)).alias("max_string"),
        F.coalesce(F.col("duration_minutes"), F.lit(DEFAULT_DURATION_MINUTES)).alias("duration_minutes"),
        F.coalesce(F.col("max_count"), F.lit(DEFAULT_MAX_COUNT)).cast("bigint").alias("max_count"),
        F.coalesce(F.col("period_ms"), F.lit(DEFAULT_PERIOD_MS)).alias("period_ms"),
        F.coalesce(F.col("frequency"), F.lit(DEFAULT_FREQUENCY)).cast("double").alias("frequency"),
        "pattern", "rand_init", "start_ts", "config_name",
    )
    order = Window.partitionBy("config_id").orderBy(F.col("lo").asc_nulls_first(), F.col("hi").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    checked = ranges.select(
        "config_id", "lo", "hi",
        (F.col("lo") < F.max("hi").over(before)).alias("_inside"),
        ((F.col("lo") == F.lag("lo").over(order)) & (F.col("hi") == F.lag("hi").over(order))).alias("_repeat"),
    )
    per_config = checked.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("_n_ranges"),
        F.count_if(F.col("lo").isNull() | F.col("hi").isNull()).alias("_n_open"),
        F.count_if(F.coalesce(F.col("_inside"), F.lit(False)) | F.coalesce(F.col("_repeat"), F.lit(False))).alias("_n_overlap"),
    )
    joined = eff.join(per_config, "config_id", "left")
    reason = (
        F.when(F.col("period_ms") < 0, "negative_period")
        .when(F.col("max_string") < F.col("min_string"), "bad_length")
        .when((F.col("frequency") < 0) | (F.col("frequency") > 1), "bad_frequency")
        .when(F.coalesce(F.col("_n_ranges"), F.lit(0)) == 0, "no_ranges")
        .when(F.col("_n_open") > 0, "open_range")
        .when(F.col("_n_overlap") > 0, "overlap")
    )
    return joined.select(
        "config_id", reason.isNull().alias("valid"), reason.alias("reason"),
        "min_string", "max_string", "period_ms", "max_count", "frequency",
        "duration_minutes", "pattern", "rand_init", "start_ts", "config_name",
    )


@dataclass(frozen=True)
class PatternShape:
    """A pattern of the form ``(alt|alt|...){m,n}``, each alt a run of classes."""

    alternatives: list[list[str]]
    min_repeat: int
    max_repeat: int


def class_chars(body: str) -> str:
    """Characters of a bracket class body such as ``a-c`` or ``x0-3``."""
    out, i = [], 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            out.extend(chr(c) for c in range(ord(body[i]), ord(body[i + 2]) + 1))
            i += 3
        else:
            out.append(body[i])
            i += 1
    return "".join(out)


def pattern_shape(pattern: str | None) -> PatternShape | None:
    """The alternatives and repeat range of a plantable pattern, or None."""
    if not pattern:
        return None
    m = re.fullmatch(r"\((.+)\)\{(\d+),(\d+)\}", pattern)
    if not m:
        return None
    alternatives = []
    for alt in m.group(1).split("|"):
        classes = re.findall(r"\[([^\]]+)\]", alt)
        if not classes or "".join(f"[{c}]" for c in classes) != alt:
            return None
        alternatives.append([class_chars(c) for c in classes])
    lo, hi = int(m.group(2)), int(m.group(3))
    if lo < 1 or hi < lo:
        return None
    return PatternShape(alternatives, lo, hi)


def valid_configs(configs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid configurations as a table: one row of settings each, with its level ranges in ascending ``lo``.

    ``n_rows`` is ``max_count`` if positive, else the duration divided by the
    gap between records.
    """
    checked = validate_configs(configs, ranges).where(F.col("valid"))
    own = ranges.groupBy("config_id").agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "level"))).alias("ranges"))
    by_time = F.call_function("div", F.col("duration_minutes").cast("bigint") * 60_000, F.nullif(F.col("period_ms").cast("bigint"), F.lit(0)))
    n_rows = F.when(F.col("max_count") > 0, F.col("max_count")).otherwise(F.coalesce(by_time, F.lit(0)))
    return checked.join(own, "config_id").select(
        "config_id", n_rows.cast("bigint").alias("n_rows"), F.coalesce("rand_init", F.lit(0)).cast("bigint").alias("seed"),
        "min_string", "max_string", F.col("period_ms").cast("bigint").alias("period_ms"), "frequency", "pattern", "start_ts", "ranges",
    )


def draws(seed: int, purpose: int, ids: np.ndarray, position: np.ndarray | int = 0) -> np.ndarray:
    """Uniform 64-bit draws that depend on seed, purpose, id and position alone."""
    x = np.uint64((seed * 0x9E3779B97F4A7C15 + purpose * 0xD1B54A32D192ED03) % 2**64)
    for part in (ids, position):
        x = x + np.atleast_1d(part).astype(np.uint64) + np.uint64(1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return x


def below(draw: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Whole numbers from 0 to n - 1, from the upper half of each draw."""
    return (((draw >> np.uint64(32)) * np.asarray(n).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)


def share(draw: np.ndarray) -> np.ndarray:
    """Numbers from 0 up to 1."""
    return (draw >> np.uint64(11)) / float(1 << 53)


def levels(seed: int, ids: np.ndarray, ranges: list) -> np.ndarray:
    """The first range in ascending ``lo`` that holds each id's draw gives its level; INFO if none does."""
    u, out = share(draws(seed, LEVEL, ids)), np.full(len(ids), "INFO", object)
    for r in reversed(ranges):
        out[(u >= r["lo"]) & (u <= r["hi"])] = r["level"]
    return out


def texts(seed: int, ids: np.ndarray, shortest: int, longest: int) -> list[str]:
    """Printable characters (codes 33 to 126) with a length in [shortest, longest], for each id."""
    lengths = shortest + below(draws(seed, LENGTH, ids), longest - shortest + 1)
    ends = np.cumsum(lengths)
    position = np.arange(int(ends[-1])) - np.repeat(ends - lengths, lengths)
    codes = FIRST_CHAR + below(draws(seed, CHARACTER, np.repeat(ids, lengths), position), N_CHARS)
    flat = codes.astype(np.uint8).tobytes().decode("ascii")
    return [flat[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]


def instances(seed: int, ids: np.ndarray, shape: PatternShape) -> list[str]:
    """A random text that matches ``shape`` for each id: repeats of randomly chosen alternatives."""
    repeats = shape.min_repeat + below(draws(seed, REPEATS, ids), shape.max_repeat - shape.min_repeat + 1)
    out = []
    for row_id, n in zip(ids, repeats.tolist()):
        units = np.arange(n)
        chosen = below(draws(seed, ALTERNATIVE, row_id, units), len(shape.alternatives)).tolist()
        widest = max(len(a) for a in shape.alternatives)
        picks = share(draws(seed, CLASS, row_id, np.arange(n * widest))).reshape(n, widest).tolist()
        out.append("".join(chars[int(p * len(chars))] for k, pick in zip(chosen, picks) for chars, p in zip(shape.alternatives[k], pick)))
    return out


def generate(configs: DataFrame, with_levels: bool = True, with_text: bool = True, with_pattern: bool = True) -> DataFrame:
    """The records of all configurations: ``config_id``, ``id``, ``level``, ``message``, ``planted`` and ``ts``.

    Each configuration is cut into ranges of ids, and tasks make their ranges
    in batches.  What is not asked for is null.  A pattern of another form than
    ``(alternatives){m,n}`` is never planted.
    """
    begins = F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1, F.lit(BATCH_ROWS)))
    blocks = configs.where(F.col("n_rows") > 0).select("*", begins.alias("begin"))
    # The rows of settings are few and small, so a fixed number of partitions keeps them from being packed into one task.
    blocks = blocks.repartition(4 * configs.sparkSession.sparkContext.defaultParallelism, F.xxhash64("config_id", "begin"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in batch.itertuples():
                ids = np.arange(c.begin, min(c.begin + BATCH_ROWS, c.n_rows))
                out = pd.DataFrame({"config_id": c.config_id, "id": ids, "level": None, "message": None, "planted": False})
                if with_levels:
                    out["level"] = levels(c.seed, ids, c.ranges)
                if with_text:
                    message = texts(c.seed, ids, c.min_string, c.max_string)
                    shape = pattern_shape(c.pattern) if with_pattern else None
                    if shape:
                        planted = share(draws(c.seed, PLANTED, ids)) < c.frequency
                        for i, found in zip(np.flatnonzero(planted).tolist(), instances(c.seed, ids[planted], shape)):
                            half = len(message[i]) // 2
                            message[i] = message[i][:half] + found + message[i][half:]
                        out["planted"] = planted
                    out["message"] = message
                yield out

    return blocks.mapInPandas(rows, "config_id bigint, id bigint, level string, message string, planted boolean")


def with_weighted_level(configs: DataFrame) -> DataFrame:
    """``(config_id, id, level)`` for every valid configuration."""
    return generate(configs, with_text=False).select("config_id", "id", "level")


def with_random_text(configs: DataFrame) -> DataFrame:
    """``(config_id, id, message)`` of random printable text."""
    return generate(configs, with_levels=False, with_pattern=False).select("config_id", "id", "message")


def with_planted_pattern(configs: DataFrame) -> DataFrame:
    """``(config_id, id, message, planted)`` with the pattern planted in a share of rows."""
    return generate(configs, with_levels=False).select("config_id", "id", "message", "planted")


def synthesize_logs(configs: DataFrame) -> DataFrame:
    """Full synthetic log records, one per period step of each configuration."""
    times = configs.select("config_id", "period_ms", "start_ts")
    out = generate(configs).join(times, "config_id")
    out = out.withColumn("ts", F.expr("timestampadd(MILLISECOND, id * period_ms, start_ts)"))
    return out.select(
        "config_id", "id", "ts", F.to_date("ts").alias("log_date"), clock_of(F.col("ts")).alias("time"),
        F.concat(F.lit("sim-"), F.col("config_id").cast("string")).alias("thread"), "level",
        F.lit(GENERATED_LOGGER).alias("logger"), "message", "planted",
    )


def level_mix_check(configs: DataFrame, logs: DataFrame) -> DataFrame:
    """Expected share (range width) versus observed share per (config, level).

    INFO's expected share also holds the part of [0, 1] that no range covers.
    """
    each = configs.select("config_id", F.explode("ranges").alias("r"))
    width = F.greatest(F.lit(0.0), F.least(F.col("r.hi"), F.lit(1.0)) - F.greatest(F.col("r.lo"), F.lit(0.0)))
    widths = each.select("config_id", F.col("r.level").alias("level"), width.alias("width"))
    rest = widths.groupBy("config_id").agg(F.greatest(F.lit(0.0), 1.0 - F.sum("width")).alias("width"))
    widths = widths.unionByName(rest.select("config_id", F.lit("INFO").alias("level"), "width"))
    expected = widths.groupBy("config_id", "level").agg(F.sum("width").alias("expected"))
    counts = logs.groupBy("config_id", "level").agg(F.count(F.lit(1)).alias("n"))
    joined = expected.join(counts, ["config_id", "level"], "left").join(configs.select("config_id", "n_rows"), "config_id")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "config_id", "level", "expected",
        F.when(F.col("n_rows") > 0, n / F.col("n_rows")).otherwise(F.lit(0.0)).alias("observed"), n.alias("n"),
    )
