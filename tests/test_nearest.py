"""The nearest tracked city against a comparison with all cities in plain Python."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from obslayers.operators.nearest import (_boxes, _candidates, _cell, _choose, _grouped, _with_vector,
                                         nearest_conditions)

NOW = dt.datetime(2026, 7, 1, 10)
CITY = "city string, latitude float, longitude float, weather_timestamp timestamp_ntz, temperature_celsius float"


def _distance(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _check(spark, places, cities):
    latest = spark.createDataFrame([(*c, NOW, 1.5) for c in cities], CITY)
    gazetteer = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "place_id long, latitude double, longitude double")
    stored = [(r["city"], r["latitude"], r["longitude"]) for r in latest.collect()]
    usable = [c for c in stored if None not in c and abs(c[1]) <= 90 and abs(c[2]) <= 180]
    found = {r["place_id"]: r for r in nearest_conditions(gazetteer, latest).collect()}
    assert len(found) == len(places)
    for i, (lat, lon) in enumerate(places):
        if not usable or not (abs(lat) <= 90 and abs(lon) <= 180):
            assert tuple(found[i])[1:] == (None,) * 4
            continue
        best = min(_distance(lat, lon, *c[1:]) for c in usable)
        ties = [c[0] for c in usable if _distance(lat, lon, *c[1:]) <= best + 1e-6]
        assert found[i]["city"] in ties and abs(found[i]["distance_km"] - best) < 1e-6
        if len({c[1:] for c in usable if c[0] in ties}) == 1:
            assert found[i]["city"] == min(ties)


def test_poles_date_line_and_odd_coordinates(spark):
    places = [(89.9, 10.0), (-90.0, 0.0), (0.0, 179.9), (0.0, -179.9), (51.0, 0.0), (float("nan"), 1.0), (91.0, 1.0),
              (10.0, 180.0), (10.0, -180.0), (51.0, 0.0)]
    cities = [("North", 89.0, -170.0), ("South", -80.0, 90.0), ("West", 0.0, -179.0), ("East", 0.0, 178.0), ("b", 51.0, 0.5),
              ("a", 51.0, 0.5), ("off", 95.0, 0.0), ("unknown", None, 0.0), ("nan", float("nan"), 0.0)]
    _check(spark, places, cities)
    _check(spark, places, [("off", 95.0, 0.0)])
    _check(spark, places, [("only", -33.0, 151.0)])


def test_crowded_cities_and_faraway_places(spark):
    rng = random.Random(6)
    cities = [(f"c{i}", 48 + rng.gauss(0, .01), 2 + rng.gauss(0, .01)) for i in range(400)]
    cities += [(f"d{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(100)]
    cities += [(f"e{i}", 10.0, 20.0) for i in range(100)]
    places = [(48 + rng.gauss(0, .02), 2 + rng.gauss(0, .02)) for _ in range(100)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    _check(spark, places, cities)


def test_places_close_together_are_one_group(spark):
    points = _with_vector(spark.range(200).selectExpr("10 + id / 10000 AS lat", "20 + id / 10000 AS lon"))
    boxes = spark.createDataFrame([(1, 0, True)], "level int, cell long, last boolean")
    assert _grouped(points, boxes).select("group_level", "group_cell").distinct().count() == 1


def test_cities_farther_than_a_known_one_are_not_compared(spark):
    """All cities are in one box; at the city that the box names, no other can be the nearest."""
    cities = _with_vector(spark.range(30).selectExpr("10 + id / 10D AS lat", "20D AS lon", "id AS reading"))
    placed = cities.withColumn("level", F.lit(1)).withColumns({"cell": _cell(F.lit(1)), "parent": F.lit(0)})
    boxes = _boxes(placed)
    found = boxes.select(F.lit(1).alias("group_level"), F.col("cell").alias("group_cell"), F.array(F.struct(
        "level", "cell", *[f"{side}_{a}" for side in ("low", "high", "one") for a in "xyz"])).alias("boxes"))
    places = cities.drop("reading").withColumns({"group_level": F.lit(1), "group_cell": _cell(F.lit(1))})
    compared = {r["lat"]: r for r in _candidates(_choose(places, found), placed).groupBy("lat").agg(
        F.count("*").alias("n"), F.min("distance_km").alias("least")).collect()}
    assert boxes.count() == 1 and len(compared) == 30
    assert min(r["n"] for r in compared.values()) == 1
    assert all(r["least"] == 0 for r in compared.values())


def test_missing_and_repeated_places_and_cities(spark):
    cities = [("a", 51.0, 0.5), ("a", 51.0, 0.5), (None, 52.0, 0.5), ("b", None, None)]
    latest = spark.createDataFrame([(*c, NOW, 1.5) for c in cities], CITY)
    places = spark.createDataFrame([(1, 51.0, 0.5), (1, 51.0, 0.5), (None, 52.0, 0.5), (2, None, 0.0)],
                                   "place_id long, latitude double, longitude double")
    found = [(r["place_id"], r["city"], r["distance_km"]) for r in nearest_conditions(places, latest).collect()]
    assert sorted(found, key=str) == sorted([(1, "a", 0.0), (1, "a", 0.0), (None, None, 0.0), (2, None, None)], key=str)
