"""Lines as a log collector ships them, cleaned into one row per file line.

The collector delivers rows of ``(host, file_path, line_no, line,
shipped_at)``.  Some rows are repeated, some lines are delivered again later,
and stale copies of files ship under hidden or temporary names.  The rules
every job shares:

* rows whose file path has a segment starting with ``_`` or ``.`` are
  skipped, as Hadoop-style readers skip such names;
* each ``(file_path, line_no)`` counts once: the copy with the earliest
  ``shipped_at``, then the smallest line text, wins;
* one trailing carriage return is removed from the line;
* ``log_date`` comes from a file name ending ``.yyyy-MM-dd.log[.gz]``.

Copy resolution is one shuffle keyed by ``(file_path, line_no)`` followed by
a per-key ``row_number`` (a window with no frame).  That key is nearly
unique, so a hot host or file never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.layout import drop_trailing_cr, file_date, is_hidden, parse_fields
from loglens.sources.tables import read_table

LINE_KEY = ("file_path", "line_no")
LOG_COLUMNS = ("file_path", "line_no", "host", "log_date", "time", "thread", "level", "logger", "message")


def shipped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ``log_lines`` table of ``folder``."""
    return read_table(spark, folder, "log_lines")


def visible(rows: DataFrame) -> DataFrame:
    """Drop rows from hidden or temporary files."""
    return rows.where(~is_hidden(F.col("file_path")))


def copy_order() -> list[Column]:
    """Order in which copies of a line compete: earliest ship, then smallest text.

    Copies equal in both (repeated rows) are ordered by host, so the winner
    never depends on the order rows arrive in.
    """
    return [F.col("shipped_at").asc(), F.col("line").asc(), F.col("host").asc()]


def first_copies(rows: DataFrame, key: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Keep the winning copy of each key: the one with no earlier copy.

    Copies are rare (about one row in a hundred), so the rows are shuffled
    and sorted once by key; no per-task pre-limit (which would sort every
    row before the shuffle to drop one in a hundred) is planned.
    """
    w = Window.partitionBy(*key).orderBy(*copy_order())
    earlier = F.lag(F.lit(True)).over(w)
    return rows.withColumn("_earlier", earlier).where(F.col("_earlier").isNull()).drop("_earlier")


def resolved_lines(rows: DataFrame) -> DataFrame:
    """One row per visible file line, carriage return removed, date attached.

    Columns: host, file_path, line_no, line, shipped_at, log_date, and
    ``had_cr``, whether a carriage return was removed (so the shipped text
    can be rebuilt when the line competes with a later copy).
    """
    return clean_lines(first_copies(visible(rows)))


def clean_lines(copies: DataFrame, *further: str) -> DataFrame:
    """The columns of ``resolved_lines`` from the winning copies, and ``further`` columns."""
    return copies.select(
        "host",
        "file_path",
        "line_no",
        drop_trailing_cr(F.col("line")).alias("line"),
        "shipped_at",
        file_date(F.col("file_path")).alias("log_date"),
        F.col("line").endswith("\r").alias("had_cr"),
        *further,
    )


def with_parse(lines: DataFrame) -> DataFrame:
    """Add ``time, thread, level, logger, message, is_parsed`` from ``line``."""
    fields = parse_fields(F.col("line"))
    return lines.select("*", *[c.alias(n) for n, c in fields.items()])


def parsed_status(rows: DataFrame) -> DataFrame:
    """Every resolved line with its parse fields and ``is_parsed`` flag."""
    return with_parse(resolved_lines(rows))


def parsed_logs(rows: DataFrame) -> DataFrame:
    """The log table: one row per resolved line that follows the layout.

    Columns: file_path, line_no, host, log_date, time, thread, level,
    logger, message, plus the raw ``line`` and ``shipped_at``.
    """
    return parsed_status(rows).where(F.col("is_parsed")).drop("is_parsed")


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed log table built from the ``log_lines`` table of ``folder``."""
    return parsed_logs(shipped_rows(spark, folder))
