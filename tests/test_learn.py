"""Learned views on made-up readings with a known signal: held-out quality checks."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from obslayers.operators.learn import (next_reading_temperature_model, place_clusters,
                                       rain_occurrence_classifier)
from obslayers.schemas import SILVER_DDL


def _silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_DDL)


def _reading(city, continent, when, temp, hum, wind, precip):
    return (city, "X", continent, 0.0, 0.0, 0.0, when, temp, hum, temp, precip, wind,
            when, dt.datetime(2024, 1, 1), "f")


def test_rain_classifier_learns_humidity(spark):
    rnd = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        hum = rnd.randint(20, 100)
        rows.append(_reading(f"c{i % 30}", "A", start + dt.timedelta(minutes=15 * i),
                             float(rnd.uniform(-5, 30)), hum, float(rnd.uniform(0, 40)),
                             0.5 if hum > 80 else 0.0))
    places = spark.createDataFrame([(f"c{i}", float(i), float(i)) for i in range(30)],
                                   "city string, lat double, lon double")
    out = rain_occurrence_classifier(_silver(spark, rows), places)
    assert out.count() == 3000
    assert out.first()["auc"] > 0.95


def test_next_reading_model_beats_persistence(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for c in range(5):
        for i in range(600):
            t = start + dt.timedelta(hours=i)
            temp = 10 + 8 * math.sin(2 * math.pi * (t.hour / 24.0)) + c
            rows.append(_reading(f"c{c}", "A", t, float(temp), 50, 5.0, 0.0))
    out = next_reading_temperature_model(_silver(spark, rows)).first()
    assert out["rmse"] < out["baseline_rmse"]


def test_clusters_separate_two_climates(spark):
    start = dt.datetime(2024, 1, 1)
    rows, places = [], []
    for c in range(20):
        hot = c < 10
        lat = 5.0 + c * 0.1 if hot else 60.0 + c * 0.1
        places.append((f"c{c}", lat, 20.0))
        for i in range(10):
            rows.append(_reading(f"c{c}", "A", start + dt.timedelta(hours=i),
                                 30.0 if hot else -10.0, 90 if hot else 30, 5.0, 0.0))
    out = place_clusters(spark.createDataFrame(places, "city string, lat double, lon double"),
                         _silver(spark, rows), k=2)
    labels = {r["city"]: r["cluster"] for r in out.collect()}
    hot = {labels[f"c{c}"] for c in range(10)}
    cold = {labels[f"c{c}"] for c in range(10, 20)}
    assert len(hot) == 1 and len(cold) == 1 and hot != cold
    assert out.where(F.col("imputed")).count() == 0
