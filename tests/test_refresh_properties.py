"""Properties of refreshes, restarts and incremental upserts on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from obslayers import jobs
from obslayers.operators.refine import silver_observations
from obslayers.operators.snapshot import continent_summary, gold_latest
from obslayers.plans.incremental import batch_silver_rows, upsert_latest, upsert_silver
from obslayers.sources.tables import Tables


def rows(df, cols=None):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.select(*(cols or df.columns)).collect()),
                  key=repr)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_silver_ignores_input_order_and_partitioning(tables):
    bronze = tables.bronze_readings
    shuffled = bronze.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    assert rows(silver_observations(shuffled)) == rows(silver_observations(bronze))


def test_ingesting_twice_leaves_silver_unchanged(spark, tables):
    once = silver_observations(tables.bronze_readings)
    twice = silver_observations(tables.bronze_readings.unionByName(
        tables.bronze_readings.withColumn("ingested_at",
                                          F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))))
    assert rows(twice) == rows(once)


def test_summary_counts_and_bounds(tables):
    latest = gold_latest(silver_observations(tables.bronze_readings))
    summary = continent_summary(latest)
    assert summary.agg(F.sum("city_count")).first()[0] == latest.count()
    assert latest.select("city").distinct().count() == latest.count()
    bad = summary.where((F.col("min_temperature_celsius") > F.col("avg_temperature_celsius") + 1e-9)
                        | (F.col("avg_temperature_celsius") > F.col("max_temperature_celsius") + 1e-9))
    assert bad.count() == 0


def test_silver_keys_unique(tables):
    silver = silver_observations(tables.bronze_readings)
    assert silver.count() == silver.select("city", "weather_timestamp").distinct().count()


def test_daily_run_counts_add_up(spark, sf001):
    steps = {r["step"]: r["rows"] for r in jobs.daily_refresh_run(spark, sf001).collect()}
    assert steps["attempted"] == steps["succeeded"] + steps["failed"]
    assert steps["landed"] == steps["succeeded"]
    assert list(steps) == ["attempted", "succeeded", "failed", "landed", "bronze_batch", "silver",
                           "gold_latest", "gold_summary"]


def test_full_sample_equals_the_summary(tables):
    from obslayers.operators.approx import sampled_continent_summary
    sampled = sampled_continent_summary(tables.bronze_readings, fraction=1.0).drop("sample_fraction")
    full = continent_summary(gold_latest(silver_observations(tables.bronze_readings)))
    assert rows(sampled) == rows(full)
