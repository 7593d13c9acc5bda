"""Jobs that validate generator configurations and generate synthetic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import records, synthetic
from loglens.session import work_path
from loglens.sources.tables import read_table


def load_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid configurations of a folder's ``synth_configs`` and ``level_ranges``."""
    return synthetic.valid_configs(read_table(spark, folder, "synth_configs"), read_table(spark, folder, "level_ranges"))


def validate_synth_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Every configuration with its effective settings and rejection reason."""
    checked = synthetic.validate_configs(read_table(spark, folder, "synth_configs"), read_table(spark, folder, "level_ranges"))
    return checked.select("config_id", "valid", "reason", "min_string", "max_string", "period_ms", "max_count", "frequency")


def with_weighted_level(spark: SparkSession, folder: str) -> DataFrame:
    """Levels drawn from each valid configuration's probability ranges."""
    return synthetic.with_weighted_level(load_configs(spark, folder))


def with_random_text(spark: SparkSession, folder: str) -> DataFrame:
    """Random printable messages within each configuration's length bounds."""
    return synthetic.with_random_text(load_configs(spark, folder))


def with_planted_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Random messages with the configured pattern planted in a share of them."""
    return synthetic.with_planted_pattern(load_configs(spark, folder))


def synthesize_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Full synthetic log tables of every valid configuration."""
    return synthetic.synthesize_logs(load_configs(spark, folder))


def generated_level_mix_check(spark: SparkSession, folder: str) -> DataFrame:
    """Configured versus generated level shares per configuration."""
    configs = load_configs(spark, folder)
    return synthetic.level_mix_check(configs, synthetic.synthesize_logs(configs))


def generate_log_archive(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Synthesize logs and write them as daily text files per configuration.

    Lines are rendered in the layout with a logger and written under
    ``config_id=<id>/log_date=<date>/``, ordered by time within each file.
    Returns the generated records.
    """
    out = output_dir or work_path(spark, "log-archive")
    logs = synthetic.synthesize_logs(load_configs(spark, folder))
    rendered = records.render_records(logs.withColumnRenamed("ts", "event_ts"))
    (rendered.hint("rebalance", "config_id", "log_date")
     .sortWithinPartitions("config_id", "log_date", "event_ts")
     .select("config_id", "log_date", "line")
     .write.mode("errorifexists").partitionBy("config_id", "log_date").text(out))
    return logs.select("config_id", "id", F.col("ts"), "thread", "level", "logger", "message", "planted")
