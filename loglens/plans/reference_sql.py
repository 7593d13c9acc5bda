"""DuckDB SQL stating what the log jobs return, used to check them.

The statements run over views named after the tables (``log_lines``,
``log_events``, ``log_files``, ``events``, ``synth_configs``,
``level_ranges``).  They restate the shared cleaning rules (hidden files
skipped, earliest copy wins, one trailing carriage return removed, the
layout's parse rule) independently of the Spark code, so a disagreement
points at a bug in one of them.
"""

from __future__ import annotations

# Shared cleaning and parsing as common table expressions: ``resolved``
# holds one row per visible file line, ``status`` adds the parse fields and
# ``logs`` keeps the parsed lines.
CLEAN_LINES_CTE = r"""
vis AS (
    SELECT * FROM log_lines WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY shipped_at, line, host) AS copy_no FROM vis
),
resolved AS (
    SELECT host, file_path, line_no, shipped_at,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line,
           try_strptime(nullif(regexp_extract(file_path, '[^/]*\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.log(\.gz)?$', 1), ''),
                        '%Y-%m-%d')::DATE AS log_date
    FROM ranked WHERE copy_no = 1
),
cut AS (
    SELECT *, instr(line, '] ') AS close_pos, substr(line, instr(line, '] ') + 2) AS rest FROM resolved
),
status AS (
    SELECT host, file_path, line_no, shipped_at, line, log_date,
           coalesce(regexp_matches(line, '^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3} \[')
                    AND close_pos > 0
                    AND regexp_matches(rest, '(?s)^(\S+) +(?:(\S+) )??-(?: (.*))?$'), false) AS is_parsed,
           rest, close_pos
    FROM cut
),
parsed AS (
    SELECT host, file_path, line_no, shipped_at, line, log_date, is_parsed,
           CASE WHEN is_parsed THEN substr(line, 1, 12) END AS time,
           CASE WHEN is_parsed THEN substr(line, 15, close_pos - 15) END AS thread,
           CASE WHEN is_parsed THEN regexp_extract(rest, '(?s)^(\S+) +(?:(\S+) )??-(?: (.*))?$', 1) END AS level,
           CASE WHEN is_parsed THEN nullif(regexp_extract(rest, '(?s)^(\S+) +(?:(\S+) )??-(?: (.*))?$', 2), '') END AS logger,
           CASE WHEN is_parsed THEN regexp_extract(rest, '(?s)^(\S+) +(?:(\S+) )??-(?: (.*))?$', 3) END AS message
    FROM status
),
logs AS (
    SELECT * FROM parsed WHERE is_parsed
)
"""

PLANTED = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"


def with_logs(body: str) -> str:
    """A statement over the shared ``resolved``/``parsed``/``logs`` tables."""
    return "WITH " + CLEAN_LINES_CTE + body


LEVEL_COUNTS_SQL = with_logs("SELECT level, count(*) AS n FROM logs GROUP BY level")

TIME_LEVEL_COUNTS_SQL = with_logs("SELECT time, level, count(*) AS n FROM logs GROUP BY time, level")

SECOND_LEVEL_COUNTS_SQL = with_logs(
    "SELECT substr(time, 1, 8) AS interval_start, level, count(*) AS n FROM logs GROUP BY 1, 2")

ERROR_SECOND_COUNTS_SQL = with_logs(
    "SELECT substr(time, 1, 8) AS interval_start, count(*) AS n_errors FROM logs WHERE level = 'ERROR' GROUP BY 1")

INTERVALS_BY_ERROR_COUNT_SQL = with_logs("""
, per_second AS (
    SELECT substr(time, 1, 8) AS interval_start, count(*) AS n_errors FROM logs WHERE level = 'ERROR' GROUP BY 1
)
SELECT n_errors, list_sort(list(interval_start)) AS intervals FROM per_second GROUP BY n_errors""")

MAX_MESSAGE_LENGTH_SQL = with_logs("SELECT level, max(length(message))::BIGINT AS max_length FROM logs GROUP BY level")

MAX_TOKEN_LENGTH_SQL = with_logs("""
, toks AS (
    SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM resolved
)
SELECT max(length(t[6]))::BIGINT AS max_length FROM toks WHERE len(t) >= 6 HAVING max(length(t[6])) IS NOT NULL""")

READ_DAILY_LOGS_SQL = with_logs("SELECT file_path, line_no, log_date, line FROM resolved")

TOKENIZE_LINES_SQL = with_logs("""
, toks AS (
    SELECT file_path, line_no, string_split(regexp_replace(line, '[ \r]+$', ''), ' ') AS t FROM resolved
)
SELECT file_path, line_no,
       t[1] AS time_token,
       CASE WHEN len(t) >= 3 THEN t[3] END AS level_token,
       CASE WHEN len(t) >= 6 THEN t[6] END AS message_token,
       len(t)::INTEGER AS n_tokens
FROM toks""")

AUDIT_LINES_SQL = with_logs("""
, toks AS (
    SELECT is_parsed, string_split(regexp_replace(line, '[ \r]+$', ''), ' ') AS t FROM parsed
)
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE NOT regexp_matches(replace(replace(t[1], ':', ''), '.', ''), '^[0-9]+$')) AS n_bad_time,
       count(*) FILTER (WHERE len(t) < 3 OR t[3] NOT IN ('ERROR', 'WARN', 'DEBUG', 'INFO')) AS n_bad_level,
       count(*) FILTER (WHERE len(t) <> 6) AS n_not_six_tokens,
       count(*) FILTER (WHERE NOT is_parsed) AS n_unparsed
FROM toks""")

DETECT_PATTERN_SQL = with_logs(f"""
SELECT file_path, line_no, level, message, regexp_extract(message, '{PLANTED}', 0) AS match
FROM logs WHERE regexp_matches(message, '{PLANTED}')""")

RETAIN_DAYS_SQL = with_logs("""
SELECT file_path, line_no, log_date, time, level, message FROM logs
WHERE log_date BETWEEN DATE '2025-03-02' - 7 AND DATE '2025-03-02'""")

MAX_DETECTED_LENGTH_SQL = with_logs(f"""
SELECT level, max(length(message))::BIGINT AS max_length FROM logs
WHERE regexp_matches(message, '{PLANTED}') GROUP BY level""")

RANK_ERROR_INTERVALS_SQL = with_logs("""
, per_second AS (
    SELECT substr(time, 1, 8) AS interval_start, count(*) AS n_errors FROM logs WHERE level = 'ERROR' GROUP BY 1
)
SELECT interval_start, n_errors, row_number() OVER (ORDER BY n_errors DESC, interval_start) AS rank FROM per_second""")

TOP_ERROR_MINUTES_SQL = with_logs("""
, per_minute AS (
    SELECT substr(time, 1, 5) || ':00' AS minute, count(*) AS n_errors FROM logs WHERE level = 'ERROR' GROUP BY 1
)
SELECT minute, n_errors, row_number() OVER (ORDER BY n_errors DESC, minute) AS rank
FROM per_minute ORDER BY n_errors DESC, minute LIMIT 20""")

EVENTS_ERROR_MINUTES_SQL = """
WITH per_minute AS (
    SELECT strftime(ts, '%H:%M') || ':00' AS minute, count(*) AS n_errors
    FROM events WHERE ts IS NOT NULL AND event_type = 'error' GROUP BY 1
)
SELECT minute, n_errors, row_number() OVER (ORDER BY n_errors DESC, minute) AS rank
FROM per_minute ORDER BY n_errors DESC, minute LIMIT 20"""

PARSE_WITH_STATUS_SQL = with_logs("""
SELECT file_path, line_no, log_date, line, time, thread, level, logger, message, is_parsed FROM parsed""")

DAILY_LEVEL_COUNTS_SQL = with_logs("SELECT log_date, level, count(*) AS n FROM logs GROUP BY log_date, level")

HOURLY_LEVEL_DISTRIBUTION_SQL = with_logs("""
, per_hour AS (
    SELECT log_date, CAST(substr(time, 1, 2) AS INTEGER) AS hour, level, count(*) AS n
    FROM logs WHERE log_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT log_date, hour, level, n, n / sum(n) OVER (PARTITION BY log_date, hour) AS share FROM per_hour""")

HOST_LEVEL_COUNTS_SQL = with_logs("SELECT host, level, count(*) AS n FROM logs GROUP BY host, level")

THREAD_ERROR_COUNTS_SQL = with_logs("""
SELECT thread, count(*) FILTER (WHERE level = 'ERROR') AS n_errors, count(*) AS n_lines
FROM logs GROUP BY thread HAVING count(*) FILTER (WHERE level = 'ERROR') > 0""")

LOGGER_LEVEL_COUNTS_SQL = with_logs("SELECT logger, level, count(*) AS n FROM logs GROUP BY logger, level")

ERROR_RATE_PER_MINUTE_SQL = with_logs("""
SELECT log_date, substr(time, 1, 5) || ':00' AS minute, count(*) AS n_lines,
       count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
       count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_rate
FROM logs WHERE log_date IS NOT NULL GROUP BY 1, 2""")

BUSIEST_SECONDS_SQL = with_logs("""
, per_second AS (
    SELECT log_date, substr(time, 1, 8) AS second, count(*) AS n_lines FROM logs WHERE log_date IS NOT NULL GROUP BY 1, 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY n_lines DESC, second) AS rank FROM per_second
)
SELECT log_date, second, n_lines, rank::INTEGER AS rank FROM numbered WHERE rank <= 10""")

MESSAGE_LENGTH_STATS_SQL = with_logs("""
SELECT level, count(*) AS n, min(length(message))::BIGINT AS min_length, max(length(message))::BIGINT AS max_length,
       avg(length(message)) AS avg_length
FROM logs GROUP BY level""")

LONGEST_MESSAGES_SQL = with_logs("""
, numbered AS (
    SELECT level, file_path, line_no, length(message)::BIGINT AS length,
           row_number() OVER (PARTITION BY level ORDER BY length(message) DESC, file_path, line_no) AS rank
    FROM logs
)
SELECT level, rank::INTEGER AS rank, file_path, line_no, length FROM numbered WHERE rank <= 5""")

REPEATED_MESSAGES_SQL = with_logs("""
, per_message AS (
    SELECT level, message, count(*) AS n FROM logs GROUP BY level, message
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY n DESC, message) AS rank FROM per_message
)
SELECT level, rank::INTEGER AS rank, message, n FROM numbered WHERE rank <= 10""")

PLANTED_SHARE_SQL = with_logs(f"""
SELECT level, count(*) AS n, count(*) FILTER (WHERE regexp_matches(message, '{PLANTED}')) AS n_planted,
       count(*) FILTER (WHERE regexp_matches(message, '{PLANTED}')) / count(*) AS share
FROM logs GROUP BY level""")

MALFORMED_LINES_SQL = with_logs(r"""
SELECT file_path, line_no, line,
       CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
            WHEN NOT regexp_matches(substr(line, 1, 12), '^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$') THEN 'bad_time'
            ELSE 'bad_layout' END AS reason
FROM parsed WHERE NOT is_parsed""")

HOST_DAY_SUMMARY_SQL = with_logs("""
SELECT host, log_date, count(*) AS n_lines, count(*) FILTER (WHERE NOT is_parsed) AS n_unparsed,
       count(*) FILTER (WHERE level = 'ERROR') AS n_errors, count(*) FILTER (WHERE level = 'WARN') AS n_warn,
       max(length(message))::BIGINT AS max_length, min(time) AS first_time, max(time) AS last_time
FROM parsed GROUP BY host, log_date""")

FILE_LINE_COUNTS_SQL = r"""
WITH per_line AS (
    SELECT file_path, line_no, min(host) AS host, count(*) AS n_rows, count(DISTINCT line) > 1 AS differs
    FROM log_lines GROUP BY file_path, line_no
)
SELECT file_path, min(host) AS host,
       try_strptime(nullif(regexp_extract(file_path, '[^/]*\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.log(\.gz)?$', 1), ''),
                    '%Y-%m-%d')::DATE AS log_date,
       regexp_matches(file_path, '(^|/)[_.]') AS is_hidden,
       sum(n_rows)::BIGINT AS n_rows, count(*) AS n_lines, max(line_no) AS max_line_no,
       count(*) FILTER (WHERE differs) AS n_conflicts
FROM per_line GROUP BY file_path"""

FILE_LISTING_RECONCILIATION_SQL = """
WITH shipped AS (SELECT file_path, count(DISTINCT line_no) AS n_lines FROM log_lines GROUP BY file_path)
SELECT coalesce(f.file_path, s.file_path) AS file_path,
       CASE WHEN f.file_path IS NOT NULL AND s.file_path IS NOT NULL THEN 'both'
            WHEN f.file_path IS NOT NULL THEN 'listed_only' ELSE 'shipped_only' END AS status,
       f.size_bytes, f.modified_at, coalesce(s.n_lines, 0) AS n_lines
FROM log_files f FULL OUTER JOIN shipped s ON f.file_path = s.file_path"""

DEDUPE_LOG_EVENTS_SQL = "SELECT DISTINCT * FROM log_events"

# Name of each job and the statement that states its result.
QUERIES: dict[str, str] = {
    "interval_level_counts": SECOND_LEVEL_COUNTS_SQL,
    "max_token_length_report": MAX_TOKEN_LENGTH_SQL,
    "read_daily_logs": READ_DAILY_LOGS_SQL,
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "audit_lines": AUDIT_LINES_SQL,
    "detect_pattern": DETECT_PATTERN_SQL,
    "retain_days": RETAIN_DAYS_SQL,
    "max_detected_length": MAX_DETECTED_LENGTH_SQL,
    "rank_error_intervals": RANK_ERROR_INTERVALS_SQL,
    "top_error_minutes": TOP_ERROR_MINUTES_SQL,
    "events_error_minutes": EVENTS_ERROR_MINUTES_SQL,
    "parse_logs_with_status": PARSE_WITH_STATUS_SQL,
    "daily_level_counts": DAILY_LEVEL_COUNTS_SQL,
    "hourly_level_distribution": HOURLY_LEVEL_DISTRIBUTION_SQL,
    "host_level_counts": HOST_LEVEL_COUNTS_SQL,
    "thread_error_counts": THREAD_ERROR_COUNTS_SQL,
    "logger_level_counts": LOGGER_LEVEL_COUNTS_SQL,
    "error_rate_per_minute": ERROR_RATE_PER_MINUTE_SQL,
    "busiest_seconds": BUSIEST_SECONDS_SQL,
    "message_length_stats_by_level": MESSAGE_LENGTH_STATS_SQL,
    "longest_messages_per_level": LONGEST_MESSAGES_SQL,
    "repeated_messages": REPEATED_MESSAGES_SQL,
    "planted_pattern_share_by_level": PLANTED_SHARE_SQL,
    "malformed_line_quarantine": MALFORMED_LINES_SQL,
    "host_day_summary": HOST_DAY_SUMMARY_SQL,
    "file_line_counts": FILE_LINE_COUNTS_SQL,
    "file_listing_reconciliation": FILE_LISTING_RECONCILIATION_SQL,
    "dedupe_log_events": DEDUPE_LOG_EVENTS_SQL,
}
