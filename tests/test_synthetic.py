"""Synthetic logs: validation, reproducibility and the configured distributions."""

import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import synthetic
from loglens.plans import generation


@pytest.fixture(scope="module")
def configs(spark, sf001):
    return generation.load_configs(spark, sf001)


def test_validation_reasons(spark, sf001):
    out = {r["config_id"]: r for r in generation.validate_synth_configs(spark, sf001).collect()}
    reasons = {cid: r["reason"] for cid, r in out.items()}
    assert reasons[106] == "negative_period"
    assert reasons[107] == "bad_length"
    assert reasons[109] == "bad_frequency"
    assert reasons[108] == "no_ranges"
    assert reasons[114] == "open_range"
    assert reasons[112] == "overlap" and reasons[113] == "overlap"
    for cid in (101, 102, 103, 104, 105, 110, 111):
        assert out[cid]["valid"] and reasons[cid] is None
    assert out[104]["min_string"] == 10
    assert (out[108]["min_string"], out[108]["max_string"], out[108]["period_ms"], out[108]["frequency"]) == (10, 50, 1000, 0.05)


def test_overlap_rules(spark):
    cfg = spark.createDataFrame([(1, "a", 10, 50, 1, 10, 10, "p", 0.1, 1, None)],
                                "config_id bigint, config_name string, min_string int, max_string int, duration_minutes int, "
                                "max_count bigint, period_ms int, pattern string, frequency double, rand_init bigint, start_ts timestamp_ntz")
    cfg = cfg.unionByName(cfg.withColumn("config_id", F.lit(2).cast("bigint"))).unionByName(
        cfg.withColumn("config_id", F.lit(3).cast("bigint")))
    ranges = spark.createDataFrame([
        (1, "ERROR", 0.0, 0.5), (1, "INFO", 0.5, 1.0),      # shared endpoint only
        (2, "INFO", 0.3, 1.0), (2, "INFO", 0.3, 1.0),       # identical ranges
        (3, "ERROR", 0.0, 0.4), (3, "WARN", 0.1, 0.2),      # nested
    ], "config_id bigint, level string, lo double, hi double")
    out = {r["config_id"]: r["reason"] for r in synthetic.validate_configs(cfg, ranges).collect()}
    assert out == {1: None, 2: "overlap", 3: "overlap"}


def test_pattern_shape():
    shape = synthetic.pattern_shape("([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}")
    assert shape.min_repeat == 5 and shape.max_repeat == 15
    assert shape.alternatives[0] == ["abc", "efg", "0123"]
    assert synthetic.pattern_shape(None) is None
    assert synthetic.pattern_shape("abc+") is None


def test_row_counts(configs):
    n = {c.config_id: c.n_rows for c in configs.collect()}
    assert n[101] == 100 and n[102] == 1_000_000 and n[103] == 30 * 60_000 // 5 and n[111] == 5000


def test_same_rows_for_any_batches(configs, monkeypatch):
    small = configs.where("config_id in (101, 104, 111)")
    columns = ["config_id", "id", "ts", "level", "message", "planted"]
    whole = synthetic.synthesize_logs(small).select(*columns).collect()
    monkeypatch.setattr(synthetic, "BATCH_ROWS", 37)
    assert sorted(whole) == sorted(synthetic.synthesize_logs(small).select(*columns).collect())


def test_every_position_takes_all_characters(configs):
    messages = synthetic.with_random_text(configs.where("config_id = 102")).where("id < 20000")
    for position in (1, 2, 7, 10):
        assert messages.select(F.substring("message", position, 1)).distinct().count() == 94


def test_more_than_a_thousand_configurations(spark, configs):
    one = configs.where("config_id = 101").drop("config_id")
    many = spark.range(1500).withColumnRenamed("id", "config_id").crossJoin(one.withColumn("n_rows", F.lit(3).cast("bigint")))
    assert synthetic.with_weighted_level(many).count() == 4500


def test_level_mix_within_bounds(spark, sf001):
    for r in generation.generated_level_mix_check(spark, sf001).collect():
        total = {101: 100, 104: 500, 105: 200}.get(r["config_id"])
        if total is None:
            assert abs(r["observed"] - r["expected"]) <= 0.005, r


def test_text_and_planting(configs):
    big = configs.where("config_id in (102, 111)")
    bounds = big.select("config_id", F.col("min_string").alias("lo"), F.col("max_string").alias("hi"), "frequency", "pattern")
    df = synthetic.with_planted_pattern(big).join(bounds, "config_id")
    plain = synthetic.with_random_text(big).join(bounds, "config_id")
    bad_len = plain.where((F.length("message") < F.col("lo")) | (F.length("message") > F.col("hi"))).count()
    assert bad_len == 0
    assert plain.where(F.col("message").rlike("[^!-~]")).count() == 0
    codes = plain.where("config_id = 102").select(F.explode(F.split("message", "")).alias("c")).distinct().count()
    assert codes == 94
    stats = df.groupBy("config_id").agg(F.avg(F.col("planted").cast("double")).alias("share"), F.first("frequency").alias("f"),
                                        F.count_if(F.col("planted") & ~F.expr("message rlike pattern")).alias("missed"),
                                        F.count(F.lit(1)).alias("n"))
    for r in stats.collect():
        assert r["missed"] == 0
        if r["n"] >= 100_000:
            assert abs(r["share"] - r["f"]) <= 0.005


def test_adjacent_messages_differ(configs):
    msgs = synthetic.with_random_text(configs.where("config_id = 102"))
    prev = msgs.select(F.col("id") + 1, F.col("message").alias("prev")).toDF("id", "prev")
    same = msgs.join(prev, "id").where(F.col("message") == F.col("prev")).count()
    assert same <= 0.001 * 1_000_000
