"""Reports on folders of text logs; all lines are made up for the tests."""

import gzip
import os
import tempfile

import pytest

from loglens import __main__ as command

LINES = [f"10:00:0{i % 3}.000 [main] {level} app.Service - {'m' * i}" for i, level in enumerate(["INFO ", "ERROR", "WARN ", "ERROR", "ERROR", "INFO "])]


@pytest.fixture
def logs():
    """Lines in plain and compressed files at several depths, with all kinds of line ends, beside files to skip."""
    root = tempfile.mkdtemp(prefix="loglens-folder-")
    for folder in ("_staging/logs/host/pod", "_staging/logs/_temporary", "_staging/logs/_a=b"):
        os.makedirs(f"{root}/{folder}")
    top = f"{root}/_staging/logs"
    files = {"one.log": f"{LINES[0]}\r\nnot a log line\r\n", "host/two.log": f"{LINES[1]}\r{LINES[2]}", "host/pod/empty.log": ""}
    for name in ("_done", ".one.log.swp", "_temporary/three.log", "_a=b/three.log"):
        files[name] = "\n".join(LINES)
    for name, text in files.items():
        with open(f"{top}/{name}", "wb") as out:
            out.write(text.encode())
    with gzip.open(f"{top}/host/pod/three.log.gz", "wb") as out:
        out.write("\n".join(LINES[3:]).encode() + b"\n\n")
    return top


def test_command_prints_lines_per_report(spark, logs, capsys):
    command.main([logs, f"{logs}-command"])
    assert capsys.readouterr().out.splitlines() == [
        "error_counts\t2", "interval_level_counts\t5", "intervals_by_error_count\t2", "level_counts\t3", "max_length_by_level\t3"]
