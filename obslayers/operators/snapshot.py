"""Silver to gold: each city's latest reading and the continent summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obslayers.functions.clock import instant_to_clock
from obslayers.operators.refine import (drop_incomplete, keep_winner, survivor_rank,
                                        typed_observations)
from obslayers.schemas import SILVER_COLUMNS
from obslayers.session import checkpoint_root


def latest_per_city(silver: DataFrame, key: str = "city",
                    order: str = "weather_timestamp") -> DataFrame:
    """The whole row with the greatest ``order`` value per ``key``.

    No staleness limit: a city that stopped reporting keeps its last reading. The
    aggregation reduces every city to one row per map partition before the
    shuffle, so a city holding a large share of the history does not skew it.
    """
    return keep_winner(silver, [key], [F.col(order).alias("k1")], list(silver.columns))


def resolve_column(df: DataFrame, candidates: list[str]) -> str:
    """The first candidate that the schema has (a renamed column is tolerated)."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"none of {candidates} in {df.columns}")


def continent_summary(latest: DataFrame, by: str | list[str] = "continent") -> DataFrame:
    """Per continent: city count; mean, max and min temperature; mean humidity and wind.

    Computed over the latest rows only. Means skip NULLs and are unrounded; a NULL
    continent is its own group; spelling variants stay separate groups.
    """
    humidity = resolve_column(latest, ["humidity_pct", "relative_humidity_pct"])
    return latest.groupBy(by).agg(
        F.count(F.lit(1)).alias("city_count"),
        F.avg("temperature_celsius").alias("avg_temperature_celsius"),
        F.max("temperature_celsius").alias("max_temperature_celsius"),
        F.min("temperature_celsius").alias("min_temperature_celsius"),
        F.avg(humidity).alias("avg_humidity_pct"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
    )


def gold_latest(silver: DataFrame) -> DataFrame:
    """Gold latest snapshot in the silver column order."""
    return latest_per_city(silver).select(*SILVER_COLUMNS)


def summary_history(bronze: DataFrame) -> DataFrame:
    """The continent summary as it stood after each day of ingestion (UTC), under ``as_of_day``.

    The row that a city shows on a day is the winner of all its rows ingested until then, by the
    rules of silver and of the latest reading. So each city and day is first reduced to one row,
    and a running maximum over the city's days then finds the changes. A change counts on every
    day until the next one. Days on which nothing was ingested have no summary.
    """
    checkpoint_root(bronze.sparkSession)
    day = instant_to_clock(F.col("ingested_at"), 0).cast("date")
    # Numbers of the days of ingestion: one row per calendar day at most.
    days = F.broadcast(bronze.select(day.alias("as_of_day")).distinct().withColumn(
        "n", F.row_number().over(Window.orderBy("as_of_day"))).checkpoint(eager=True))
    valid = drop_incomplete(typed_observations(bronze)).select(*SILVER_COLUMNS)
    rank = F.struct(F.col("weather_timestamp").alias("k0"), *survivor_rank(),
                    F.struct(*[c for c in SILVER_COLUMNS if c != "city"]).alias("row"))
    daily = valid.groupBy("city", day.alias("as_of_day")).agg(F.max(rank).alias("best")).join(days, "as_of_day")
    city = Window.partitionBy("city").orderBy("n")
    shown = daily.select("city", "n", F.max("best").over(city).alias("best"), F.lead("n").over(city).alias("next"))
    last = F.lit(days.agg(F.max("n")).first()[0])
    lasting = shown.select("city", "best.row.*", F.explode(
        F.sequence("n", F.coalesce(F.col("next") - 1, last))).alias("n"))
    return continent_summary(lasting.join(days, "n"), ["as_of_day", "continent"])


def _with_silver(sql: str) -> str:
    from obslayers.operators.refine import SILVER_OBSERVATIONS_SQL
    return f"WITH silver AS ({SILVER_OBSERVATIONS_SQL}), " + sql


# Reference SQL (DuckDB) of the latest rows and the summary, over ``bronze_readings``.
GOLD_LATEST_SQL = _with_silver("""
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY weather_timestamp DESC) AS rn
  FROM silver) WHERE rn = 1)
SELECT * FROM latest
""")

CONTINENT_SUMMARY_SQL = GOLD_LATEST_SQL.replace("SELECT * FROM latest\n", """
, summary AS (
SELECT continent, count(*) AS city_count, avg(temperature_celsius) AS avg_temperature_celsius,
       max(temperature_celsius) AS max_temperature_celsius,
       min(temperature_celsius) AS min_temperature_celsius,
       avg(relative_humidity_pct) AS avg_humidity_pct, avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM latest GROUP BY continent)
SELECT * FROM summary
""")


def with_layers(select: str) -> str:
    """Reference SQL (DuckDB) with the views ``silver``, ``latest`` and ``summary``
    defined over ``bronze_readings``, followed by ``select``."""
    return CONTINENT_SUMMARY_SQL.replace("SELECT * FROM summary\n", select)


# Reference SQL (DuckDB) of the reading of the nearest tracked city, over ``gazetteer`` and ``bronze_readings``.
NEAREST_CONDITIONS_SQL = with_layers("""
, cities AS (
  SELECT *, radians(latitude::DOUBLE) AS a, radians(longitude::DOUBLE) AS b FROM latest
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
usable AS (SELECT place_id, radians(latitude) AS a, radians(longitude) AS b FROM gazetteer
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT p.place_id, c.*, 2 * 6371 * asin(sqrt(least(1, sin((c.a - p.a) / 2) ** 2
            + cos(p.a) * cos(c.a) * sin((c.b - p.b) / 2) ** 2))) AS distance_km
          FROM usable p, cities c),
nearest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, city) AS rn
                           FROM pairs) WHERE rn = 1)
SELECT place_id, city, distance_km, weather_timestamp, temperature_celsius
FROM (SELECT place_id FROM gazetteer) LEFT JOIN nearest USING (place_id)
""")
