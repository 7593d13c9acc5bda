"""Small hand-made logs with known answers for parsing and the four tasks."""

import pytest

from loglens.functions.layout import PLANTED_PATTERN
from loglens.operators import aggregates as A
from loglens.operators import ranking as R
from loglens.operators import records as P

GOLDEN = [
    "09:00:00.100 [w-1] INFO  app.Core$ - abcdefghijklmnopqrst",
    '09:00:00.100 [w-2] INFO  app.Core$ - k2,"x"',
    "09:00:00.100 [w-1] ERROR app.Core$ - disk",
    "09:00:00.999 [w-1] ERROR app.Core$ - #ae0bf1cg2A5fZ9w#",
    "09:00:01.000 [w-2] ERROR app.Core$ - retry failed on shard seven",
    "09:00:01.500 [w-2] WARN  app.Core$ - slow",
    "09:00:59.999 [w-1] DEBUG app.Core$ - ae0bf1cg2A5f",
    "09:01:00.000 [w-1] ERROR app.Core$ - net",
    "09:01:00.250 [w-1] EROR app.Core$ - typo",
]

# (line, parsed [thread, level, logger, message] or None, tokens [level, message])
EDGES = [
    ("09:00:00.000 [w-1] ERROR - boom", ["w-1", "ERROR", None, "boom"], ["ERROR", None]),
    ("09:00:00.000 [w-1] INFO  - fine", ["w-1", "INFO", None, "fine"], ["INFO", "fine"]),
    ("09:00:00.000 [w-1] INFO  - - dash", ["w-1", "INFO", None, "- dash"], ["INFO", "-"]),
    ("09:00:00.000 [pool 1] ERROR app.Core$ - boom", ["pool 1", "ERROR", "app.Core$", "boom"], ["1]", "-"]),
    ("09:00:00.000 [w-1] ERROR app.Core$ - ", ["w-1", "ERROR", "app.Core$", ""], ["ERROR", None]),
    ("09:00:00.000 [w-1] ERROR app.Core$ - a - b", ["w-1", "ERROR", "app.Core$", "a - b"], ["ERROR", "a"]),
    ("23:59:59.999 [w-1] WARN  app.Core$ - x] ERROR y - z", ["w-1", "WARN", "app.Core$", "x] ERROR y - z"], ["WARN", "-"]),
    ("25:61:00.000 [w-1] ERROR app.Core$ - late", None, ["ERROR", "late"]),
    ("\tat app.Core.run(Core.java:7)", None, [None, None]),
    ("", None, [None, None]),
]


def lines_df(spark, lines):
    rows = [("/logs/app.2025-02-03.log", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


@pytest.fixture(scope="module")
def golden(spark):
    return P.parse_logs(lines_df(spark, GOLDEN))


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_time_level_counts(golden):
    out = as_set(A.time_level_counts(golden), "time", "level", "n")
    assert len(out) == 8
    assert ("09:00:00.100", "INFO", 2) in out
    assert all(n == 1 for t, lv, n in out if (t, lv) != ("09:00:00.100", "INFO"))


def test_interval_level_counts_per_minute(golden):
    out = as_set(A.interval_level_counts(golden, 60), "interval_start", "level", "n")
    assert out == {("09:00:00", "DEBUG", 1), ("09:00:00", "ERROR", 3), ("09:00:00", "INFO", 2),
                   ("09:00:00", "WARN", 1), ("09:01:00", "EROR", 1), ("09:01:00", "ERROR", 1)}


def test_interval_buckets_of_odd_width(spark):
    logs = P.parse_logs(lines_df(spark, ["00:00:06.999 [t] INFO  a - x", "00:00:07.000 [t] INFO  a - x"]))
    out = as_set(A.interval_level_counts(logs, 7), "interval_start", "n")
    assert out == {("00:00:00", 1), ("00:00:07", 1)}


def test_error_counts_and_ranking(golden):
    ranked = [(r["interval_start"], r["n_errors"], r["rank"]) for r in R.rank_error_intervals(golden).collect()]
    assert sorted(ranked, key=lambda x: x[2]) == [("09:00:00", 2, 1), ("09:00:01", 1, 2), ("09:01:00", 1, 3)]


def test_intervals_by_error_count(golden):
    out = {r["n_errors"]: list(r["intervals"]) for r in A.intervals_by_error_count(A.error_counts(golden)).collect()}
    assert out == {1: ["09:00:01", "09:01:00"], 2: ["09:00:00"]}


def test_level_counts(golden):
    assert as_set(A.level_counts(golden), "level", "n") == {
        ("DEBUG", 1), ("EROR", 1), ("ERROR", 4), ("INFO", 2), ("WARN", 1)}


def test_max_length_by_level(golden):
    assert as_set(A.max_length_by_level(golden), "level", "max_length") == {
        ("DEBUG", 12), ("EROR", 4), ("ERROR", 27), ("INFO", 20), ("WARN", 4)}


def test_max_token_length(spark):
    assert [r["max_length"] for r in P.max_token_length(lines_df(spark, GOLDEN)).collect()] == [17]


def test_max_token_length_without_six_tokens_is_empty(spark):
    assert P.max_token_length(lines_df(spark, ["a b c", ""])).count() == 0


def test_max_detected_length(golden):
    assert as_set(A.max_detected_length(golden), "level", "max_length") == {("ERROR", 17)}


def test_detect_pattern_first_instance(golden):
    out = as_set(A.detect_pattern(golden, PLANTED_PATTERN), "line_no", "match")
    assert out == {(4, "ae0bf1cg2A5fZ9w")}


def test_audit_golden(spark):
    status = P.parse_logs(lines_df(spark, GOLDEN), on_error="keep")
    row = P.audit_lines(status).collect()[0].asDict()
    assert row == {"n_lines": 9, "n_bad_time": 0, "n_bad_level": 1, "n_not_six_tokens": 4, "n_unparsed": 0}


def test_edge_cases_parse(spark):
    status = P.parse_logs(lines_df(spark, [e[0] for e in EDGES]), on_error="keep").orderBy("line_no").collect()
    for (line, parsed, _), row in zip(EDGES, status):
        got = [row["thread"], row["level"], row["logger"], row["message"]] if row["is_parsed"] else None
        assert got == parsed, line


def test_edge_cases_tokens(spark):
    toks = P.tokenize_lines(lines_df(spark, [e[0] for e in EDGES])).orderBy("line_no").collect()
    for (line, _, tokens), row in zip(EDGES, toks):
        assert [row["level_token"], row["message_token"]] == tokens, line


def test_audit_edges(spark):
    status = P.parse_logs(lines_df(spark, [e[0] for e in EDGES]), on_error="keep")
    row = P.audit_lines(status).collect()[0].asDict()
    assert row == {"n_lines": 10, "n_bad_time": 2, "n_bad_level": 3, "n_not_six_tokens": 8, "n_unparsed": 3}


def test_parse_on_error_modes(spark):
    df = lines_df(spark, [EDGES[0][0], EDGES[-2][0]])
    assert P.parse_logs(df, "drop").count() == 1
    assert P.parse_logs(df, "keep").count() == 2
    with pytest.raises(Exception):
        P.parse_logs(df, "fail").collect()


def test_quarantine_reasons(spark):
    status = P.parse_logs(lines_df(spark, ["   ", "9:5:3.7 [t] INFO  a - x", "09:00:00.000 [t] broken"]), on_error="keep")
    assert as_set(P.malformed_lines(status), "line_no", "reason") == {(1, "blank"), (2, "bad_time"), (3, "bad_layout")}


def test_render_then_parse_round_trip(spark):
    import datetime as dt

    rows = [(1, dt.datetime(2025, 2, 3, 9, 0, 0, 123999), "pool 1", "INFO", "app.Core$", "a - b"),
            (2, dt.datetime(2025, 2, 3, 23, 59, 59, 999999), "w-1", "ERROR", None, "boom"),
            (3, dt.datetime(2025, 2, 4, 0, 0, 0), "w", "WARNING", "x.Y", "")]
    df = spark.createDataFrame(rows, "event_id bigint, event_ts timestamp_ntz, thread string, level string, "
                                     "logger string, message string")
    rendered = P.render_records(df).orderBy("event_id").collect()
    assert rendered[0]["line"] == "09:00:00.123 [pool 1] INFO  app.Core$ - a - b"
    assert rendered[1]["line"] == "23:59:59.999 [w-1] ERROR - boom"
    assert rendered[2]["line"] == "00:00:00.000 [w] WARNING x.Y - "
    back = P.parse_logs(P.render_records(df).select("event_id", "line")).orderBy("event_id").collect()
    assert [(r["thread"], r["level"], r["logger"], r["message"]) for r in back] == [
        ("pool 1", "INFO", "app.Core$", "a - b"), ("w-1", "ERROR", None, "boom"), ("w", "WARNING", "x.Y", "")]
