"""Row-level views of log lines: parsing with status, tokens, audits, rendering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import clock_of
from loglens.functions.layout import KNOWN_LEVELS, VALID_TIME, is_blank, parse_fields, render_line


def parse_logs(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parse a ``line`` column into the log fields.

    ``on_error`` decides what happens to lines that do not follow the
    layout: ``drop`` removes them, ``keep`` keeps them with null fields and
    ``is_parsed`` false, ``fail`` raises an error when one is met.
    """
    if on_error not in ("drop", "keep", "fail"):
        raise ValueError("on_error must be drop, keep or fail")
    fields = parse_fields(F.col("line"))
    out = lines.select("*", *[c.alias(n) for n, c in fields.items()])
    if on_error == "drop":
        return out.where(F.col("is_parsed")).drop("is_parsed")
    if on_error == "fail":
        check = F.when(~F.col("is_parsed"), F.raise_error(F.concat(F.lit("line does not parse: "), F.col("line"))))
        return out.where(F.coalesce(check.isNull(), F.lit(True))).drop("is_parsed")
    return out


def tokens(line):
    """Single-space split of a line after trailing CRs and spaces are removed.

    Empty tokens between adjacent spaces are kept; an empty line is one
    empty token.
    """
    return F.split(F.regexp_replace(line, r"[ \r]+\z", ""), " ", -1)


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Tokens 1, 3 and 6 (null when missing) and the token count of each line."""
    t = tokens(F.col("line"))
    return lines.select(
        "*",
        F.get(t, 0).alias("time_token"),
        F.get(t, 2).alias("level_token"),
        F.get(t, 5).alias("message_token"),
        F.size(t).alias("n_tokens"),
    )


def max_token_length(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Maximum length of token 6, over all lines or per group of ``by``; no row where no line has six tokens.

    ``lines`` have already lost one trailing carriage return; trailing
    spaces are removed before the split.
    """
    text = F.regexp_replace(F.col("line"), r" +\z", "")
    tok = F.get(F.split(text, " ", -1), 5)
    agg = lines.groupBy(*by).agg(F.max(F.length(tok)).cast("bigint").alias("max_length"))
    return agg.where(F.col("max_length").isNotNull())


def audit_lines(status: DataFrame) -> DataFrame:
    """Count lines failing each check of the original line tests.

    ``status`` holds resolved lines with ``is_parsed``.  A missing token
    fails its check.
    """
    t = tokens(F.col("line"))
    time_digits = F.translate(F.get(t, 0), ":.", "")
    bad_time = ~F.coalesce(time_digits.rlike(r"^[0-9]+\z"), F.lit(False))
    bad_level = ~F.coalesce(F.get(t, 2).isin(*KNOWN_LEVELS), F.lit(False))
    return status.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(bad_time).alias("n_bad_time"),
        F.count_if(bad_level).alias("n_bad_level"),
        F.count_if(F.size(t) != 6).alias("n_not_six_tokens"),
        F.count_if(~F.col("is_parsed")).alias("n_unparsed"),
    )


def quarantine_reason(line):
    """Why a line that does not parse was rejected: blank, bad_time or bad_layout."""
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(~line.substr(1, 12).rlike(VALID_TIME), F.lit("bad_time"))
        .otherwise(F.lit("bad_layout"))
    )


def malformed_lines(status: DataFrame) -> DataFrame:
    """Every line that does not parse, with its reason."""
    rejected = status.where(~F.col("is_parsed"))
    return rejected.select("file_path", "line_no", "line", quarantine_reason(F.col("line")).alias("reason"))


def retain_days(df: DataFrame, as_of: str | dt.date, days: int = 100) -> DataFrame:
    """Rows whose ``log_date`` lies in ``[as_of - days, as_of]``; nothing is deleted.

    On a table partitioned by ``log_date`` this is a partition filter.
    """
    end = F.lit(as_of).cast("date")
    return df.where(F.col("log_date").between(F.date_sub(end, days), end))


def render_records(records: DataFrame) -> DataFrame:
    """Add ``log_date`` and the rendered ``line`` of structured records.

    Records carry ``event_ts, thread, level, logger, message``; the time is
    ``event_ts`` truncated to the millisecond.
    """
    line = render_line(clock_of(F.col("event_ts")), F.col("thread"), F.col("level"), F.col("logger"), F.col("message"))
    return records.withColumn("log_date", F.to_date(F.col("event_ts"))).withColumn("line", line)
