"""Dashboard queries over the gold tables.

Headline figures, the continent filter's options, ordered tables and chart
series. Each works on the latest snapshot (one row per city) or the continent
summary, stays a DataFrame (nothing is collected into the driver), and keeps
the display order in an explicit ``position`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.functions.text import fixed_decimals
from obslayers.operators.ordering import top_k, top_k_per_group, with_positions
from obslayers.operators.snapshot import with_layers

ALL = "All"

CITY_TABLE_COLUMNS = ["city", "country", "continent", "temperature_celsius",
                      "apparent_temperature_celsius", "relative_humidity_pct",
                      "precipitation_mm", "wind_speed_kmh", "weather_timestamp"]


def global_kpis(latest: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: cities tracked, mean temperature over cities, continent summary rows.

    The mean is over cities, not over continent means; the row count of the summary
    includes a NULL continent and every spelling variant. Empty input gives 0, NULL, 0.
    """
    continents = summary.select(F.count(F.lit(1))).scalar()
    return latest.agg(
        F.count(F.lit(1)).alias("cities_tracked"),
        F.avg("temperature_celsius").alias("global_avg_temperature"),
    ).select("cities_tracked", "global_avg_temperature", continents.alias("continents"))


def continent_options(latest: DataFrame) -> DataFrame:
    """``All`` at position 1, then each distinct non-NULL continent in code-point order."""
    distinct = latest.select(F.col("continent").alias("option")).where(
        F.col("option").isNotNull()).distinct()
    listed = with_positions(distinct, [F.col("option").asc()], start=2)
    first = latest.sparkSession.createDataFrame([(1, ALL)], "position int, option string")
    return first.unionByName(listed.select("position", "option"))


def warmest_continents(summary: DataFrame) -> DataFrame:
    """The summary ordered by unrounded mean temperature, warmest first, with positions."""
    order = [F.col("avg_temperature_celsius").desc_nulls_last(), F.col("continent").asc_nulls_last()]
    ranked = with_positions(summary, order)
    return ranked.select("position", *summary.columns)


def filter_continent(latest: DataFrame, continent: str = ALL) -> DataFrame:
    """Rows of one continent (exact match), or every row, NULL continents included, for ``All``."""
    if continent == ALL:
        return latest
    return latest.where(F.col("continent") == F.lit(continent))


def city_table(latest: DataFrame, continent: str = ALL) -> DataFrame:
    """The nine display columns of each city in the filter, hottest first, with positions."""
    rows = filter_continent(latest, continent).select(*CITY_TABLE_COLUMNS)
    order = [F.col("temperature_celsius").desc_nulls_last(), F.col("city").asc()]
    return with_positions(rows, order).select("position", *CITY_TABLE_COLUMNS)


def map_points(latest: DataFrame) -> DataFrame:
    """Every city's coordinates widened to double, regardless of any filter."""
    return latest.select("city", F.col("latitude").cast("double").alias("lat"),
                         F.col("longitude").cast("double").alias("lon"))


def continent_series(summary: DataFrame) -> DataFrame:
    """The two chart series as long rows ``(continent, metric, value)``."""
    return summary.unpivot("continent", ["avg_temperature_celsius", "avg_wind_speed_kmh"],
                           "metric", "value")


def summary_report_text(summary: DataFrame) -> DataFrame:
    """The summary as display text: one decimal for temperatures and wind, none for humidity."""
    return summary.select(
        "continent", "city_count",
        fixed_decimals(F.col("avg_temperature_celsius"), 1).alias("avg_temp"),
        fixed_decimals(F.col("max_temperature_celsius"), 1).alias("max_temp"),
        fixed_decimals(F.col("min_temperature_celsius"), 1).alias("min_temp"),
        fixed_decimals(F.col("avg_humidity_pct"), 0).alias("avg_humidity"),
        fixed_decimals(F.col("avg_wind_speed_kmh"), 1).alias("avg_wind"),
    )


def map_tiles(latest: DataFrame, zooms: int = 10) -> DataFrame:
    """The map's points summarised per web map tile, for zoom levels 0 to ``zooms``.

    Each tile that holds a city has its number of cities and the means of their coordinates and
    temperatures. Cities without usable coordinates are left out.
    """
    lat, lon, tiles = F.col("lat"), F.col("lon"), F.pow(F.lit(2), F.col("zoom"))
    points = latest.select(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
                           "temperature_celsius").where(lat.between(-90, 90) & lon.between(-180, 180))
    angle = F.radians(lat)
    # At the south pole the logarithm has no value: the last row of tiles.
    down = F.coalesce((1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2, F.lit(1.0))

    def number(share: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(tiles - 1, F.floor(tiles * share).cast("double"))).cast("int")

    spread = points.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zooms))))
    return spread.groupBy("zoom", number((lon + 180) / 360).alias("x"), number(down).alias("y")).agg(
        F.count("*").alias("cities"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.avg("temperature_celsius").alias("avg_temperature_celsius"))


def format_metrics(df: DataFrame, decimals: dict[str, int]) -> DataFrame:
    """Replace each named numeric column by its display text with that many decimals."""
    return df.select(*[fixed_decimals(F.col(c), decimals[c]).alias(c) if c in decimals
                       else F.col(c) for c in df.columns])


def hottest_cities_top_k(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest cities by latest reading; ties by city."""
    order = [F.col("temperature_celsius").desc_nulls_last(), F.col("city").asc()]
    head = top_k(latest.select("city", "continent", "temperature_celsius", "weather_timestamp"),
                 order, k)
    return head.select("position", "city", "continent", "temperature_celsius", "weather_timestamp")


def top_k_per_continent(latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` warmest cities of each continent (exact values, NULL one group)."""
    order = [F.col("temperature_celsius").desc_nulls_last(), F.col("city").asc()]
    ranked = top_k_per_group(latest.select("continent", "city", "temperature_celsius"),
                             ["continent"], order, k)
    return ranked.select("continent", "position", "city", "temperature_celsius")


def _fmt(x: str, decimals: int) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE format('{{:.{decimals}f}}', {x}::DOUBLE) END"


# Reference SQL (DuckDB) of the dashboard queries, over ``bronze_readings``.
GLOBAL_KPIS_SQL = with_layers("""
SELECT (SELECT count(*) FROM latest) AS cities_tracked,
       (SELECT avg(temperature_celsius) FROM latest) AS global_avg_temperature,
       (SELECT count(*) FROM summary) AS continents
""")

CONTINENT_OPTIONS_SQL = with_layers("""
SELECT 1 AS position, 'All' AS option
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY continent))::INTEGER, continent
FROM (SELECT DISTINCT continent FROM latest WHERE continent IS NOT NULL)
""")

WARMEST_CONTINENTS_SQL = with_layers("""
SELECT row_number() OVER (ORDER BY avg_temperature_celsius DESC NULLS LAST,
                                   continent ASC NULLS LAST)::INTEGER AS position, *
FROM summary
""")

CITY_TABLE_SQL = with_layers("""
SELECT row_number() OVER (ORDER BY temperature_celsius DESC NULLS LAST, city)::INTEGER AS position,
       city, country, continent, temperature_celsius, apparent_temperature_celsius,
       relative_humidity_pct, precipitation_mm, wind_speed_kmh, weather_timestamp
FROM latest
""")

MAP_POINTS_SQL = with_layers("""
SELECT city, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM latest
""")

CONTINENT_SERIES_SQL = with_layers("""
SELECT continent, 'avg_temperature_celsius' AS metric, avg_temperature_celsius AS value FROM summary
UNION ALL
SELECT continent, 'avg_wind_speed_kmh', avg_wind_speed_kmh FROM summary
""")

SUMMARY_REPORT_TEXT_SQL = with_layers(f"""
SELECT continent, city_count,
       {_fmt('avg_temperature_celsius', 1)} AS avg_temp,
       {_fmt('max_temperature_celsius', 1)} AS max_temp,
       {_fmt('min_temperature_celsius', 1)} AS min_temp,
       {_fmt('avg_humidity_pct', 0)} AS avg_humidity,
       {_fmt('avg_wind_speed_kmh', 1)} AS avg_wind
FROM summary
""")

HOTTEST_CITIES_TOP_K_SQL = with_layers("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY temperature_celsius DESC NULLS LAST, city)::INTEGER AS position,
         city, continent, temperature_celsius, weather_timestamp FROM latest)
WHERE position <= 10
""")

TOP_K_PER_CONTINENT_SQL = with_layers("""
SELECT * FROM (
  SELECT continent,
         row_number() OVER (PARTITION BY continent
                            ORDER BY temperature_celsius DESC NULLS LAST, city)::INTEGER AS position,
         city, temperature_celsius FROM latest)
WHERE position <= 3
""")

MAP_TILES_SQL = with_layers("""
, points AS (SELECT latitude::DOUBLE AS lat, longitude::DOUBLE AS lon, temperature_celsius,
                    unnest(range(0, 11))::INTEGER AS zoom FROM latest
             WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT zoom, greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (lon + 180) / 360)))::INTEGER AS x,
       greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)))
         ::INTEGER AS y,
       count(*) AS cities, avg(lat) AS lat, avg(lon) AS lon, avg(temperature_celsius) AS avg_temperature_celsius
FROM points GROUP BY ALL
""")
