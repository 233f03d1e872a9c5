"""Edge cases of single operators on small rows built here (all values made up)."""

import json

import pytest
from pyspark.sql import functions as F

from obslayers.functions.clock import parse_minute_clock, readable_clock_label
from obslayers.functions.text import fixed_decimals, shortest_decimal, whole_or_shortest
from obslayers.operators.acquire import fetch_outcomes, successful_fetches
from obslayers.operators.refine import silver_observations
from obslayers.operators.snapshot import continent_summary, resolve_column
from obslayers.schemas import bronze_schema


def test_fixed_decimals_ties_to_even_on_binary_value(spark):
    df = spark.createDataFrame([(v,) for v in [0.25, 0.35, 0.45, 2.5, 3.5, -0.4, -0.04,
                                               1234567.25, None]], "x double")
    one = [r[0] for r in df.select(fixed_decimals(F.col("x"), 1)).collect()]
    zero = [r[0] for r in df.select(fixed_decimals(F.col("x"), 0)).collect()]
    assert one[:3] == ["0.2", "0.3", "0.5"]
    assert zero[3:6] == ["2", "4", "-0"]
    assert one[6] == "-0.0" and one[7] == "1234567.2" and one[8] is None


def test_shortest_decimal_and_whole_humidity(spark):
    df = spark.createDataFrame([(21.0,), (-3.5,), (62.0,), (55.5,), (None,)], "x double")
    assert [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()] == [
        "21.0", "-3.5", "62.0", "55.5", None]
    assert [r[0] for r in df.select(whole_or_shortest(F.col("x"))).collect()] == [
        "21", "-3.5", "62", "55.5", None]


def test_clock_label_is_zone_independent(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-07-01T15:05",), ("2024-03-10T02:30",), ("2024-07-01T00:30",),
                                    ("2024-02-30T10:00",), ("2024-07-01T24:00",), ("2024",), ("",)],
                                   "t string")
        out = [r[0] for r in df.select(readable_clock_label(parse_minute_clock(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0] == "Monday, Jul 01 · 03:05 PM"
    assert out[1] == "Sunday, Mar 10 · 02:30 AM"
    assert out[2] == "Monday, Jul 01 · 12:30 AM"
    assert out[3:] == [None, None, None, None]


def _doc(city, time, temp, **extra):
    current = {"time": time, "temperature_2m": temp}
    current.update(extra)
    return {"current": current, "metadata": {"city": city, "extracted_at": "2024-01-01 00:00:00"}}


def test_empty_input_gives_no_summary(spark):
    empty = spark.createDataFrame([], bronze_schema())
    assert continent_summary(silver_observations(empty)).count() == 0


def test_resolve_renamed_humidity_column(spark):
    df = spark.createDataFrame([(1, 2)], "humidity_pct int, relative_humidity_pct int")
    assert resolve_column(df, ["humidity_pct", "relative_humidity_pct"]) == "humidity_pct"


def test_fetch_outcomes_counts_copies_once(spark):
    rows = [(1, "2024-01-01", 200, None, '{"a": 1}'), (1, "2024-01-01", 200, None, '{"a": 1}'),
            (2, "2024-01-01", 200, None, "{}"), (3, "2024-01-01", None, "timeout", None),
            (4, "2024-01-01", 200, None, '{"a": 1,')]
    log = spark.createDataFrame(rows, "fetch_id bigint, run_date string, http_status int, "
                                      "error string, body string").withColumn(
        "run_date", F.col("run_date").cast("date")).withColumn("city", F.lit("X"))
    out = fetch_outcomes(log).first()
    assert (out["attempted"], out["succeeded"], out["failed"]) == (4, 1, 3)
    assert successful_fetches(log).count() == 1


PAYLOAD_DAILY = ("struct<time: array<string>, sunrise: array<string>, sunset: array<string>, "
                 "temperature_2m_max: array<double>, temperature_2m_min: array<double>, "
                 "weathercode: array<int>>")
