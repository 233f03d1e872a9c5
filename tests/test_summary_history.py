"""The history of the continent summary against a rebuild for single days."""

import os

from pyspark.sql import functions as F

from obslayers.operators.refine import silver_observations
from obslayers.operators.snapshot import continent_summary, gold_latest, summary_history
from obslayers.sources.tables import Tables


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_each_day_equals_a_rebuild_from_what_was_ingested_until_then(spark, data_dir):
    bronze = Tables(spark, os.path.join(data_dir, "odd")).bronze_readings
    history = summary_history(bronze).cache()
    days = [r[0] for r in bronze.select(F.to_date("ingested_at")).distinct().orderBy(F.to_date("ingested_at")).collect()]
    assert {r[0] for r in history.select("as_of_day").distinct().collect()} == set(days)
    for day in (days[0], days[len(days) // 2], days[-2], days[-1]):
        known = bronze.where(F.to_date("ingested_at") <= F.lit(day))
        rebuilt = continent_summary(gold_latest(silver_observations(known)))
        assert _rows(history.where(F.col("as_of_day") == F.lit(day)).drop("as_of_day")) == _rows(rebuilt)


def test_no_history_without_bronze(spark, data_dir):
    bronze = Tables(spark, os.path.join(data_dir, "odd")).bronze_readings
    assert summary_history(bronze.limit(0)).count() == 0
