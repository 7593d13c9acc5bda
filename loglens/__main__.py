"""Run the log reports from a shell: ``python -m loglens INPUT OUTPUT``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loglens.plans.report_files import report_log_folder
from loglens.session import DEFAULT_CONF


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description="Write the five reports of the four analysis tasks on text log files.")
    parser.add_argument("input", help="a log file, or a folder of log files, plain or gzip")
    parser.add_argument("output", help="a folder that doesn't exist yet; each report becomes a folder in it")
    paths = parser.parse_args(arguments)
    builder = SparkSession.builder.appName("loglens")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    counts = report_log_folder(builder.getOrCreate(), paths.input, paths.output).groupBy("report").count().collect()
    for report, lines in sorted(counts):
        print(f"{report}\t{lines}")


if __name__ == "__main__":
    main()
