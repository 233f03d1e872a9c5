"""Rules of ingestion, silver, upserts and extraction on a few made-up rows."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from obslayers import jobs
from obslayers.operators.acquire import tag_metadata
from obslayers.operators.approx import sampled_continent_summary
from obslayers.operators.refine import dedupe_observations
from obslayers.plans import incremental
from obslayers.schemas import SILVER_COLUMNS, SILVER_DDL
from obslayers.session import RECOMMENDED_CONF, fresh_folder
from obslayers.sources.tables import Tables, scan_table

DOC = {"current": {"time": "2026-07-01T10:00", "temperature_2m": 20.5, "is_day": 1},
       "metadata": {"city": "Oslo"}}


def _docs(spark, bodies):
    rows = [(f"f{i}.json", dt.datetime(2026, 7, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string")


def _silver(spark, rows):
    given = [{"city": c, "weather_timestamp": dt.datetime(2026, 7, 1, h), "temperature_celsius": 1.0,
              "wind_speed_kmh": w} for c, h, w in rows]
    schema = spark.createDataFrame([], SILVER_DDL).schema
    return spark.createDataFrame([tuple(g.get(n) for n in SILVER_COLUMNS) for g in given], schema)


def test_a_real_measure_wins_over_nan_and_nan_over_null(spark):
    rows = _silver(spark, [("a", 1, float("nan")), ("a", 1, 5.0), ("b", 1, None), ("b", 1, float("nan"))])
    kept = {r["city"]: r["wind_speed_kmh"] for r in dedupe_observations(rows).collect()}
    assert kept["a"] == 5.0 and kept["b"] != kept["b"]


def test_a_survivor_keeps_its_values(spark):
    nan, inf = float("nan"), float("inf")
    at, day = dt.datetime(2026, 7, 1, 9, 0, 0, 5), dt.datetime(2026, 7, 1)
    rows = spark.createDataFrame([
        ("a", "x", None, 1.5, nan, None, day, inf, 71, nan, 0.0, 2.5, day, at, "f"),
        ("b", None, "", None, 2.5, 0.0, day, -3.5, None, None, nan, -inf, None, None, None),
        ("", "x", "y", 1.0, 1.0, 1.0, day, 0.0, 0, 1.0, 1.0, nan, day, at, "")], SILVER_DDL)
    kept = dedupe_observations(rows.unionByName(rows))
    assert kept.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.collect()))


def test_rows_compared_for_silver_hold_no_value_twice(spark):
    plan = dedupe_observations(_silver(spark, []).repartition(1).where("city > ''"))._jdf.queryExecution().analyzed().toString()
    compared = next(line for line in plan.splitlines() if "max(struct(" in line)
    assert len(re.findall(r"source_file#\d+", compared)) == 1


def test_a_merge_reads_only_the_cities_it_touches(spark, monkeypatch):
    path = fresh_folder(spark, "silver")
    incremental.merge_into_silver(spark, path, _silver(spark, [("a", 1, 1.0), ("", 1, 1.0), ("c", 1, 1.0)]))
    cities = spark.createDataFrame([("",), ("c",)], "city string")
    touched = incremental._stored_cities(spark, path, cities)
    assert "PartitionFilters: [city" in touched._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(incremental, "LISTED_CITIES", 1)
    whole = incremental._stored_cities(spark, path, cities)
    assert sorted(r["city"] for r in touched.collect()) == sorted(r["city"] for r in whole.collect()) == ["", "c"]


def test_a_merge_keeps_the_other_cities_of_a_partition(spark):
    path = fresh_folder(spark, "silver")
    cities = [f"c{i}" for i in range(600)]
    incremental.merge_into_silver(spark, path, _silver(spark, [(city, 1, 1.0) for city in cities]))
    incremental.merge_into_silver(spark, path, _silver(spark, [("c7", 2, 1.0)]))
    rows = scan_table(spark, path, SILVER_DDL).collect()
    assert sorted(r["city"] for r in rows) == sorted([*cities, "c7"])


def test_only_the_own_metadata_of_a_document_is_replaced(spark):
    # Made-up bodies: nested and listed metadata, an escaped key, brackets and commas in texts.
    rest = {"a": [1, {"metadata": 2}], "b": {"metadata": {"x": "},{"}}, "c": "\\\"metadata\":1,", "d": -1.50}
    for old in ({"x": {"y": 1}}, [1, 2], "text, with } and \"", None, 5):
        for body in (json.dumps({"metadata": old} | rest), json.dumps(rest | {"metadata": old}, indent=2),
                     json.dumps({"metadata": old}), json.dumps(rest | {"metadata": old}).replace('"metadata": ' + json.dumps(old), '"met\\u0061data": ' + json.dumps(old))):
            df = spark.createDataFrame([(body,)], "body string")
            found = df.select(tag_metadata(F.col("body"), *[F.lit(x) for x in ("Oslo", "NO", "Europe", "now")])).first()[0]
            members = json.loads(found, object_pairs_hook=list)
            assert [k for k, _ in members].count("metadata") == 1
            whole = json.loads(found)
            assert whole.pop("metadata")["city"] == "Oslo"
            assert whole == {k: v for k, v in json.loads(body).items() if k != "metadata"}


def test_metadata_is_replaced_not_repeated(spark):
    bodies = ['{"a":1}', '{"metadata":{"city":"x"},"a":1}', '{"a":1, "metadata":{"city":"}"}}', "{}"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    one = [F.lit(x) for x in ("Oslo", "NO", "Europe", "now")]
    for (body,) in df.select(tag_metadata(F.col("body"), *one)).collect():
        assert body.count('"metadata"') == 1 and json.loads(body)["metadata"]["city"] == "Oslo"


def test_a_tenth_of_the_cities_estimates_the_summary(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    full = {r["continent"]: r for r in jobs.continent_summary_preview(spark, tables).collect()}
    found = sampled_continent_summary(Tables(spark, tables).bronze_readings, 0.1).collect()
    large = [r for r in found if full[r["continent"]]["city_count"] > 100]
    assert len(large) >= 5
    for r in large:
        whole = full[r["continent"]]
        assert abs(r["city_count"] - whole["city_count"]) < 0.6 * whole["city_count"]
        assert abs(r["avg_temperature_celsius"] - whole["avg_temperature_celsius"]) < 6
        assert abs(r["avg_humidity_pct"] - whole["avg_humidity_pct"]) < 10


def test_only_local_sessions_get_small_defaults():
    assert not [k for k in RECOMMENDED_CONF if "minPartitionSize" in k or "shuffle.partitions" in k]
