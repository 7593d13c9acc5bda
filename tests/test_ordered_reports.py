"""Reports that follow lines in order, against plain Python versions over whole tables."""

import datetime as dt
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from compare import rows_of, spark_rows

from loglens.operators import aggregates, sequences
from loglens.plans import log_reports
from loglens.sources.shipped import read_logs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def logs(request, spark, data_dir):
    return read_logs(spark, os.path.join(data_dir, request.param)).drop("line", "shipped_at").cache()


@pytest.fixture(scope="module")
def rows(logs):
    return sorted(logs.collect(), key=lambda r: (r.file_path, r.line_no))


@pytest.mark.parametrize("slice_lines", [3, 100_000])
def test_lines_before_errors(logs, rows, slice_lines):
    want, threads = [], defaultdict(list)
    for r in rows:
        earlier = threads[r.file_path, r.thread]
        if r.level == "ERROR":
            want += [(r.file_path, r.line_no, k, b.line_no, b.level, b.message) for k, b in enumerate(earlier[:-6:-1], 1)]
        earlier.append(r)
    assert want and spark_rows(sequences.lines_before_errors(logs, 5, slice_lines)) == rows_of(want)


def test_host_error_share_trend(logs, rows):
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.log_date:
            sums[r.host, r.log_date][0] += 1
            sums[r.host, r.log_date][1] += r.level == "ERROR"
    want = []
    for (host, day), (n, errors) in sums.items():
        week = [sums.get((host, day - dt.timedelta(days=k)), (0, 0)) for k in range(1, 8)]
        total, wrong = (sum(part) for part in zip(*week))
        want.append((host, day, n, errors, errors / n, wrong / total if total else None))
    assert spark_rows(aggregates.host_error_share_trend(logs)) == rows_of(want)


def test_error_bursts(logs, rows):
    hosts = defaultdict(list)
    for r in rows:
        if r.level == "ERROR" and r.log_date:
            hosts[r.host].append(dt.datetime.combine(r.log_date, dt.time.fromisoformat(r.time)))
    want = []
    for host, times in hosts.items():
        burst = []
        for at in [*sorted(times), dt.datetime.max]:
            if burst and at - burst[-1] > dt.timedelta(seconds=5):
                want += [(host, burst[0], burst[-1], len(burst))] if len(burst) >= 3 else []
                burst = []
            burst.append(at)
    assert spark_rows(sequences.error_burst_sessions(logs, slice_seconds=60)) == rows_of(want)


def test_incidents(logs, rows):
    bursts = sorted(sequences.error_burst_sessions(logs).collect(), key=lambda b: (b.start_ts, b.host))
    assert bursts
    incidents = []
    for burst in bursts:
        if incidents and burst.start_ts - max(b.end_ts for b in incidents[-1]) <= dt.timedelta(seconds=3600):
            incidents[-1].append(burst)
        else:
            incidents.append([burst])
    errors = [(r.host, dt.datetime.combine(r.log_date, dt.time.fromisoformat(r.time)), r.message) for r in rows if r.level == "ERROR" and r.log_date]
    want = []
    for group in incidents:
        kinds = Counter(re.sub("[0-9]+", "#", m) for b in group for host, at, m in errors if host == b.host and b.start_ts <= at <= b.end_ts)
        main = min(kinds, key=lambda kind: (-kinds[kind], kind.encode()))
        want.append((group[0].start_ts, max(b.end_ts for b in group), len({b.host for b in group}), sum(b.n_errors for b in group), group[0].host, main))
    assert spark_rows(sequences.incident_report(logs, seconds=3600)) == rows_of(want)


@pytest.mark.parametrize("support", [None, 40])
def test_templates(logs, rows, support):
    least = support or max(10, len(rows) / 2000)
    words = Counter(place for r in rows for place in enumerate(r.message.split(" ")))
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        template = " ".join(w if words[k, w] >= least else "<*>" for k, w in enumerate(r.message.split(" ")))
        counts[template][0] += 1
        counts[template][1] += r.level == "ERROR"
    want = defaultdict(lambda: [0, 0])
    for template, (n, errors) in counts.items():
        kept = want[template if n >= least else None]
        kept[0] += n
        kept[1] += errors
    assert len(want) > 1 and spark_rows(aggregates.message_templates(logs, support)) == rows_of([(k, *v) for k, v in want.items()])


def test_timestamps_after_midnight(logs, rows):
    want, latest = [], {}
    for r in rows:
        if r.log_date:
            time = dt.time.fromisoformat(r.time)
            at = dt.datetime.combine(r.log_date, time)
            before = latest.get(r.file_path, at)
            latest[r.file_path] = max(before, at)
            want.append((r.file_path, r.line_no, at + dt.timedelta(days=before - at > dt.timedelta(hours=12))))
    assert spark_rows(sequences.resolve_line_timestamps(logs, slice_lines=7)) == rows_of(want)


def test_silences(logs, rows):
    stamps = {(r.file_path, r.line_no): r.event_ts for r in sequences.resolve_line_timestamps(logs).collect()}
    hosts = defaultdict(set)
    for r in rows:
        if r.log_date:
            hosts[r.host].add(stamps[r.file_path, r.line_no])
    want = []
    for host, times in hosts.items():
        times = sorted(times)
        want += [(host, a, b, (b - a).total_seconds()) for a, b in zip(times, times[1:]) if b - a > dt.timedelta(minutes=60)]
    assert want and spark_rows(sequences.host_silences(logs, slice_hours=5)) == rows_of(want)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_exception_types(spark, folder):
    status = {(r.file_path, r.line_no): r for r in log_reports.parse_logs_with_status(spark, folder).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for t in log_reports.stack_trace_attachment(spark, folder).collect():
        record, names = status[t.file_path, t.line_no], set()
        for line in t.trace.split("\n"):
            text = line.lstrip(" \t").removeprefix("Caused by: ")
            name = re.match("[A-Za-z0-9_$.]*", text)[0]
            if name.endswith(("Exception", "Error")) and text[len(name):][:1] in ("", ":"):
                names.add(name)
        for name in names:
            counts[record.logger, record.log_date][name] += 1
    want = []
    for group, found in counts.items():
        want += [(*group, name, n, k) for k, (name, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0])), 1)]
    assert want and spark_rows(log_reports.exception_type_counts(spark, folder)) == rows_of(want)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_stack_traces(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    status = log_reports.parse_logs_with_status(spark, folder).collect()
    traces, record = defaultdict(list), None
    for r in sorted(status, key=lambda r: (r.file_path, r.line_no)):
        if r.is_parsed:
            record = r
        elif record and record.file_path == r.file_path and r.line.strip(" \t\r\n\f\v"):
            traces[r.file_path, record.line_no, record.level].append(r.line)
    want = [(*key, len(lines), "\n".join(lines)) for key, lines in traces.items()]
    assert want and spark_rows(log_reports.stack_trace_attachment(spark, folder)) == rows_of(want)
