"""Approximate queries within their stated bounds, and display text against Python."""

import math
import os

import duckdb
from pyspark.sql import functions as F

from obslayers import jobs
from obslayers.sources.tables import Tables


def test_approx_distinct_within_bounds(spark, sf01):
    approx = {r[0]: r[1] for r in jobs.approx_distinct_cities_by_continent(spark, sf01).collect()}
    exact = {r[0]: r[1] for r in jobs.silver_of(Tables(spark, sf01)).groupBy("continent").agg(
        F.count_distinct("city")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.15 * n


def test_approx_quantiles_are_values_near_the_exact_rank(spark, sf01):
    silver = jobs.silver_of(Tables(spark, sf01))
    values = {}
    for r in silver.select("continent", "temperature_celsius").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_temperature_quantiles(spark, sf01).collect():
        group = sorted(values[r["continent"]])
        n = len(group)
        assert r["readings"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in group
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_reporters_never_understate(spark, sf01):
    silver = jobs.silver_of(Tables(spark, sf01))
    exact = {r[0]: r[1] for r in silver.groupBy("city").count().collect()}
    total = sum(exact.values())
    top = {r["city"]: r["approx_readings"] for r in jobs.approx_top_reporting_cities(spark, sf01).collect()}
    assert len(top) == min(10, len(exact))
    for city, n in exact.items():
        if n > 0.01 * total and n >= sorted(exact.values())[-len(top)]:
            assert city in top
    for city, n in top.items():
        assert exact[city] <= n <= exact[city] + 0.001 * total


def test_current_conditions_text_matches_python(spark, sf01):
    path = os.path.join(sf01, "forecast_payloads.parquet")
    rows = duckdb.sql(f"SELECT forecast_id, current.temperature_2m, current.relative_humidity_2m, "
                      f"current.wind_speed_10m FROM read_parquet('{path}')").fetchall()
    got = {r["forecast_id"]: r for r in jobs.current_conditions_text(spark, sf01).collect()}
    for fid, temp, hum, wind in rows:
        r = got[fid]
        assert r["temperature_text"] == (None if temp is None else f"{temp!r} °C")
        assert r["wind_text"] == (None if wind is None else f"{wind!r} km/h")
        if hum is None:
            assert r["humidity_text"] is None
        else:
            assert r["humidity_text"] == (f"{int(hum)}%" if hum.is_integer() else f"{hum!r}%")
