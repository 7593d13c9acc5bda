"""Column expressions for the application's text log layout.

A log line has one of two layouts:

* with a logger:    ``HH:mm:ss.SSS [thread] LEVEL logger - message``
* without a logger: ``HH:mm:ss.SSS [thread] LEVEL - message``

The level is left-justified and padded to five characters, so INFO and WARN
are followed by two spaces.  Everything here is a built-in Spark expression,
so parsing stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of a line: a valid clock time (hour 00-23, minute and second 00-59,
# three millisecond digits) followed by " [".
TIME_PREFIX = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3} \["

# A valid clock time on its own.
VALID_TIME = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"

# What follows "] ": LEVEL, one or more spaces, an optional LOGGER token and
# its space, then "-" and either the end of the line or " message".  The lazy
# logger group prefers the layout without a logger, so "INFO  - - x" has no
# logger and the message "- x".
TAIL = r"(?s)^(\S+) +(?:(\S+) )??-(?: (.*))?\z"

# Default pattern that the log generator plants in messages.
PLANTED_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# Levels that the original line checks accept.
KNOWN_LEVELS = ("ERROR", "WARN", "DEBUG", "INFO")


def drop_trailing_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return from ``line``."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """True for an empty line or one of only white space (space, tab, CR, LF, FF, VT)."""
    return line.rlike(r"^\s*\z")


def parse_fields(line: Column) -> dict[str, Column]:
    """Split a line into the layout's fields.

    Returns the columns ``time, thread, level, logger, message, is_parsed``.
    The thread is the shortest text before the first "] " and may hold
    spaces.  When a line does not follow the layout every field is null and
    ``is_parsed`` is false.  ``logger`` is null for the layout without one;
    ``message`` is empty when the line ends right after "-".
    """
    close = F.instr(line, "] ")
    # Text after the first "] " (position close + 2 onwards).
    rest = line.substr(close + 2, F.lit(2147483647))
    head_ok = line.rlike(TIME_PREFIX) & (close > 0)
    is_parsed = F.coalesce(head_ok & rest.rlike(TAIL), F.lit(False))

    # Level and logger hold no spaces, so rewriting the tail as
    # "LEVEL LOGGER MESSAGE" and splitting on the first two spaces yields
    # all three fields from one more pass of the regex.
    parts = F.split(F.regexp_replace(rest, TAIL, "$1 $2 $3"), " ", 3)

    def when_parsed(value: Column) -> Column:
        return F.when(is_parsed, value)

    return {
        "time": when_parsed(line.substr(1, 12)),
        "thread": when_parsed(line.substr(F.lit(15), close - 15)),
        "level": when_parsed(parts[0]),
        "logger": when_parsed(F.nullif(parts[1], F.lit(""))),
        "message": when_parsed(parts[2]),
        "is_parsed": is_parsed,
    }


def file_date(file_path: Column) -> Column:
    """Date in a file name ending ``.yyyy-MM-dd.log`` or ``.yyyy-MM-dd.log.gz``.

    Null for other names (the undated current file) and impossible dates.
    """
    text = F.regexp_extract(file_path, r"[^/]*\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.log(?:\.gz)?$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def is_hidden(file_path: Column) -> Column:
    """True when a path segment starts with '_' or '.', names readers skip."""
    return (
        file_path.startswith("_")
        | file_path.startswith(".")
        | (F.instr(file_path, "/_") > 0)
        | (F.instr(file_path, "/.") > 0)
    )


def render_line(time: Column, thread: Column, level: Column, logger: Column, message: Column) -> Column:
    """Format a record in the layout; a null logger drops it and its space.

    The level is left-justified and space-padded to five characters; longer
    levels are kept whole.  Null thread, level or message render as empty.
    """
    lvl = F.coalesce(level, F.lit(""))
    padded = F.when(F.length(lvl) < 5, F.rpad(lvl, 5, " ")).otherwise(lvl)
    logger_part = F.when(logger.isNotNull(), F.concat(logger, F.lit(" "))).otherwise(F.lit(""))
    return F.concat(
        time,
        F.lit(" ["),
        F.coalesce(thread, F.lit("")),
        F.lit("] "),
        padded,
        F.lit(" "),
        logger_part,
        F.lit("- "),
        F.coalesce(message, F.lit("")),
    )
