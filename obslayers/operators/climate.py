"""Climate statistics over the silver time series.

Grouped aggregations combine partially before their shuffle, so a city or
continent holding most of the history costs one partial row per task. Where a
per-row result needs a per-city statistic (anomaly scores) the statistic is
aggregated first and joined back on the city; adaptive execution broadcasts
that small side or splits a skewed city across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from obslayers.functions.clock import hours_between, instant_to_clock
from obslayers.operators.sequence import previous_in_series
from obslayers.operators.snapshot import with_layers


def _day() -> F.Column:
    return F.col("weather_timestamp").cast("date")


def daily_city_climate(silver: DataFrame) -> DataFrame:
    """Per city and local calendar day: readings, temperature, wind and precipitation stats."""
    return silver.groupBy("city", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature_celsius").alias("min_temperature"),
        F.max("temperature_celsius").alias("max_temperature"),
        F.avg("temperature_celsius").alias("avg_temperature"),
        F.max("wind_speed_kmh").alias("max_wind"),
        F.sum(F.col("precipitation_mm").cast("double")).alias("total_precipitation"))


def continent_daily_trend(silver: DataFrame) -> DataFrame:
    """Per continent and day: distinct reporting cities, readings, mean temperature."""
    return silver.groupBy("continent", _day().alias("day")).agg(
        F.count_distinct("city").alias("cities"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_celsius").alias("avg_temperature"))


def monthly_climate_rollup(silver: DataFrame) -> DataFrame:
    """Per (continent, month), per continent, and overall: readings, mean temperature and
    greatest precipitation. ``level`` 0, 1, 2 tells a NULL continent from a subtotal."""
    month = F.trunc(_day(), "month").alias("month")
    rolled = silver.rollup("continent", month).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature_celsius").alias("avg_temperature"),
        F.max("precipitation_mm").alias("max_precipitation"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "continent", "month", "readings",
                         "avg_temperature", "max_precipitation")


def apparent_temperature_gap(silver: DataFrame) -> DataFrame:
    """Per continent: mean of apparent minus measured temperature, and of its absolute value."""
    both = silver.where(F.col("temperature_celsius").isNotNull()
                        & F.col("apparent_temperature_celsius").isNotNull())
    gap = (F.col("apparent_temperature_celsius").cast("double")
           - F.col("temperature_celsius").cast("double"))
    return both.groupBy("continent").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(gap).alias("mean_gap"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"))


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation; NULL for fewer than two pairs or a zero variance."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def humidity_wind_correlation(silver: DataFrame) -> DataFrame:
    """Per continent: pairs with both humidity and wind, and their Pearson correlation."""
    both = silver.where(F.col("relative_humidity_pct").isNotNull()
                        & F.col("wind_speed_kmh").isNotNull()).select(
        "continent", F.col("relative_humidity_pct").cast("double").alias("h"),
        F.col("wind_speed_kmh").cast("double").alias("w"))
    return both.groupBy("continent").agg(F.count(F.lit(1)).alias("pairs"),
                                         pearson("h", "w").alias("correlation"))


def precipitation_frequency(silver: DataFrame) -> DataFrame:
    """Per city: readings with precipitation, how many were wet, and the wet share."""
    stats = silver.groupBy("city").agg(
        F.count("precipitation_mm").alias("readings"),
        F.count_if(F.col("precipitation_mm") > 0).alias("wet"))
    return stats.withColumn("wet_share", F.try_divide(F.col("wet").cast("double"),
                                                      F.col("readings").cast("double")))


def temperature_change_between_readings(silver: DataFrame) -> DataFrame:
    """Every reading with the same city's previous reading time, temperature change and hours."""
    pairs = previous_in_series(silver.select("city", "weather_timestamp", "temperature_celsius"),
                               "city", "weather_timestamp",
                               ["weather_timestamp", "temperature_celsius"])
    change = (F.col("temperature_celsius").cast("double")
              - F.col("prev_temperature_celsius").cast("double"))
    return pairs.select("city", "weather_timestamp",
                        F.col("prev_weather_timestamp").alias("previous_timestamp"),
                        change.alias("change"),
                        hours_between(F.col("prev_weather_timestamp"),
                                      F.col("weather_timestamp")).alias("hours"))


def city_temperature_percentiles(silver: DataFrame) -> DataFrame:
    """Per city: exact median and 90th percentile (linear interpolation at p*(n-1))."""
    temp = F.col("temperature_celsius").cast("double")
    stats = silver.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile(temp, [0.5, 0.9]).alias("p"))
    return stats.select("city", "readings", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def temperature_anomaly_flags(silver: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` sample deviations from their city's mean temperature.

    Infinite temperatures take no part; cities with fewer than two readings or no
    spread give no rows.
    """
    temp = F.col("temperature_celsius")
    finite = silver.where(~temp.isin(float("inf"), float("-inf"))).select(
        "city", "weather_timestamp", "temperature_celsius")
    stats = finite.groupBy("city").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg(temp.cast("double")).alias("mean"),
                                       F.stddev_samp(temp.cast("double")).alias("sd"))
    stats = stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
    scored = finite.join(stats, "city").withColumn(
        "score", (temp.cast("double") - F.col("mean")) / F.col("sd"))
    return (scored.where(F.abs(temp.cast("double") - F.col("mean")) > F.lit(z) * F.col("sd"))
            .select("city", "weather_timestamp", "temperature_celsius", "score"))


def _registry_leads(places: DataFrame, forecasts: DataFrame, days: int) -> DataFrame:
    """One row per forecast of a registry city and lead day 1..``days``, with its date and high."""
    owned = forecasts.join(
        places.select("city", "lat", "lon"),
        (forecasts["req_latitude"] == places["lat"]) & (forecasts["req_longitude"] == places["lon"]))
    last = F.least(F.lit(days), F.coalesce(F.size(F.col("daily.time")), F.lit(0)) - 1)
    idx = F.explode(F.when(last >= 1, F.sequence(F.lit(1), last))).alias("lead_day")
    date = F.get(F.col("daily.time"), F.col("lead_day"))
    return owned.select("forecast_id", "fetched_at", "city", "daily", idx).select(
        "forecast_id", "fetched_at", "city", F.col("lead_day").cast("int").alias("lead_day"),
        date.alias("forecast_date"), date.try_cast("date").alias("day"),
        F.get(F.col("daily.temperature_2m_max"), F.col("lead_day")).alias("high"))


def _forecast_errors(leads: DataFrame, silver: DataFrame) -> DataFrame:
    """Forecast high minus observed high, for each lead with a high and an observation."""
    observed = silver.groupBy("city", _day().alias("day")).agg(
        F.max("temperature_celsius").cast("double").alias("observed"))
    return leads.where(F.col("high").isNotNull()).join(observed, ["city", "day"]).select(
        "lead_day", "day", (F.col("high") - F.col("observed")).alias("error"))


def forecast_verification(places: DataFrame, forecasts: DataFrame, silver: DataFrame,
                          days: int = 5) -> DataFrame:
    """Per lead day 1..``days``: forecast highs of registry cities against the highest
    observed temperature of that local day; pairs, mean absolute error and bias."""
    errors = _forecast_errors(_registry_leads(places, forecasts, days), silver)
    return errors.groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("error")).alias("mean_abs_error"), F.avg("error").alias("bias"))


def corrected_highs(places: DataFrame, forecasts: DataFrame, silver: DataFrame, days: int = 5) -> DataFrame:
    """Forecast highs of registry cities less the mean error that earlier forecasts had shown.

    Errors of the same lead day count once their day was over everywhere: at least two days before
    the forecast was fetched. So later readings never change a row. The errors are first added up
    by lead day and date; a running sum over that small table then answers every forecast.
    """
    leads = _registry_leads(places, forecasts, days).withColumn(
        "known", F.date_sub(instant_to_clock(F.col("fetched_at"), 0).cast("date"), 2))
    finite = F.abs("error") < float("inf")
    daily = _forecast_errors(leads, silver).where(finite).groupBy("lead_day", "day").agg(
        F.count("*").alias("pairs"), F.sum("error").alias("error"))
    asked = leads.select("lead_day", F.col("known").alias("day"), F.lit(0).cast("long").alias("pairs"), F.lit(0.0).alias("error"))
    until = Window.partitionBy("lead_day").orderBy("day")
    past = daily.unionByName(asked.distinct()).groupBy("lead_day", "day").agg(
        F.sum("pairs").alias("pairs"), F.sum("error").alias("error")).select(
        "lead_day", F.col("day").alias("known"), F.sum("pairs").over(until).alias("past_pairs"),
        F.sum("error").over(until).alias("past_error"))
    bias = F.when(F.col("past_pairs") > 0, F.col("past_error") / F.col("past_pairs")).otherwise(0.0)
    return leads.join(past, ["lead_day", "known"]).select(
        "forecast_id", "city", "lead_day", "forecast_date", "high", "past_pairs", (F.col("high") - bias).alias("corrected_high"))


# Reference SQL (DuckDB) of the climate statistics, over ``bronze_readings``.
DAILY_CITY_CLIMATE_SQL = with_layers("""
SELECT city, weather_timestamp::DATE AS day, count(*) AS readings,
       min(temperature_celsius) AS min_temperature, max(temperature_celsius) AS max_temperature,
       avg(temperature_celsius) AS avg_temperature, max(wind_speed_kmh) AS max_wind,
       sum(precipitation_mm::DOUBLE) AS total_precipitation
FROM silver GROUP BY ALL
""")

CONTINENT_DAILY_TREND_SQL = with_layers("""
SELECT continent, weather_timestamp::DATE AS day, count(DISTINCT city) AS cities,
       count(*) AS readings, avg(temperature_celsius) AS avg_temperature
FROM silver GROUP BY ALL
""")

MONTHLY_CLIMATE_ROLLUP_SQL = with_layers("""
SELECT CASE grouping(continent, date_trunc('month', weather_timestamp)::DATE)
            WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level,
       continent, date_trunc('month', weather_timestamp)::DATE AS month,
       count(*) AS readings, avg(temperature_celsius) AS avg_temperature,
       max(precipitation_mm) AS max_precipitation
FROM silver GROUP BY ROLLUP (continent, date_trunc('month', weather_timestamp)::DATE)
""")

APPARENT_TEMPERATURE_GAP_SQL = with_layers("""
SELECT continent, count(*) AS readings,
       avg(apparent_temperature_celsius::DOUBLE - temperature_celsius::DOUBLE) AS mean_gap,
       avg(abs(apparent_temperature_celsius::DOUBLE - temperature_celsius::DOUBLE)) AS mean_abs_gap
FROM silver WHERE temperature_celsius IS NOT NULL AND apparent_temperature_celsius IS NOT NULL
GROUP BY continent
""")

HUMIDITY_WIND_CORRELATION_SQL = with_layers("""
SELECT continent, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(relative_humidity_pct) > 0
                 AND stddev_samp(wind_speed_kmh) > 0
            THEN corr(relative_humidity_pct::DOUBLE, wind_speed_kmh::DOUBLE) END AS correlation
FROM silver WHERE relative_humidity_pct IS NOT NULL AND wind_speed_kmh IS NOT NULL
GROUP BY continent
""")

PRECIPITATION_FREQUENCY_SQL = with_layers("""
SELECT city, count(precipitation_mm) AS readings, count(*) FILTER (WHERE precipitation_mm > 0) AS wet,
       CASE WHEN count(precipitation_mm) > 0
            THEN (count(*) FILTER (WHERE precipitation_mm > 0))::DOUBLE / count(precipitation_mm) END
         AS wet_share
FROM silver GROUP BY city
""")

TEMPERATURE_CHANGE_BETWEEN_READINGS_SQL = with_layers("""
SELECT city, weather_timestamp,
       lag(weather_timestamp) OVER w AS previous_timestamp,
       temperature_celsius::DOUBLE - lag(temperature_celsius::DOUBLE) OVER w AS change,
       (epoch_us(weather_timestamp) - epoch_us(lag(weather_timestamp) OVER w)) / 3600000000.0 AS hours
FROM silver WINDOW w AS (PARTITION BY city ORDER BY weather_timestamp)
""")

CITY_TEMPERATURE_PERCENTILES_SQL = with_layers("""
SELECT city, count(*) AS readings,
       quantile_cont(temperature_celsius::DOUBLE, 0.5) AS p50,
       quantile_cont(temperature_celsius::DOUBLE, 0.9) AS p90
FROM silver GROUP BY city
""")

TEMPERATURE_ANOMALY_FLAGS_SQL = with_layers("""
, finite AS (SELECT * FROM silver WHERE NOT isinf(temperature_celsius)),
stats AS (SELECT city, count(*) AS n, avg(temperature_celsius::DOUBLE) AS m,
                 stddev_samp(temperature_celsius::DOUBLE) AS sd FROM finite GROUP BY city)
SELECT f.city, f.weather_timestamp, f.temperature_celsius,
       (f.temperature_celsius::DOUBLE - s.m) / s.sd AS score
FROM finite f JOIN stats s USING (city)
WHERE s.n >= 2 AND s.sd > 0 AND abs(f.temperature_celsius::DOUBLE - s.m) > 3 * s.sd
""")

FORECAST_VERIFICATION_SQL = with_layers("""
, leads AS (
  SELECT p.city, i AS lead_day, TRY_CAST(f.daily.time[i + 1] AS DATE) AS day,
         f.daily.temperature_2m_max[i + 1] AS high
  FROM forecast_payloads f JOIN places p ON f.req_latitude = p.lat AND f.req_longitude = p.lon,
       generate_series(1, 5) AS g(i)
  WHERE i < len(f.daily.time) AND f.daily.temperature_2m_max[i + 1] IS NOT NULL),
observed AS (SELECT city, weather_timestamp::DATE AS day, max(temperature_celsius)::DOUBLE AS obs
             FROM silver GROUP BY ALL)
SELECT lead_day::INTEGER AS lead_day, count(*) AS pairs, avg(abs(high - obs)) AS mean_abs_error,
       avg(high - obs) AS bias
FROM leads JOIN observed USING (city, day) GROUP BY lead_day
""")


CORRECTED_HIGHS_SQL = with_layers("""
, leads AS (
  SELECT f.forecast_id, p.city, i::INTEGER AS lead_day, f.daily.time[i + 1] AS forecast_date,
         f.daily.temperature_2m_max[i + 1] AS high, (f.fetched_at AT TIME ZONE 'UTC')::DATE AS fetched
  FROM forecast_payloads f JOIN places p ON f.req_latitude = p.lat AND f.req_longitude = p.lon,
       generate_series(1, 5) AS g(i)
  WHERE i < len(f.daily.time)),
observed AS (SELECT city, weather_timestamp::DATE AS day, max(temperature_celsius)::DOUBLE AS obs FROM silver GROUP BY ALL),
errors AS (SELECT lead_day, day, high - obs AS error FROM leads JOIN observed o
             ON leads.city = o.city AND TRY_CAST(forecast_date AS DATE) = o.day WHERE isfinite(high - obs)),
past AS (SELECT l.lead_day, l.fetched, count(error) AS past_pairs, avg(error) AS bias
         FROM (SELECT DISTINCT lead_day, fetched FROM leads) l
         LEFT JOIN errors e ON e.lead_day = l.lead_day AND e.day <= l.fetched - 2 GROUP BY ALL)
SELECT forecast_id, city, lead_day, forecast_date, high, past_pairs, high - coalesce(bias, 0) AS corrected_high
FROM leads JOIN past USING (lead_day, fetched)
""")


def heat_streaks(silver: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Per city, the longest run of consecutive local days whose highest reading is at
    least ``threshold``: its first and last day and length (earliest run on ties).

    Days are first reduced to one row per city and day; consecutive hot days share
    ``day - row_number`` (gaps and islands), so each run is one aggregation group.
    """
    daily = silver.groupBy("city", _day().alias("day")).agg(
        F.max("temperature_celsius").alias("high"))
    hot = daily.where(F.col("high") >= F.lit(threshold))
    w = Window.partitionBy("city").orderBy("day")
    islands = hot.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("city", "island").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"))
    best = runs.groupBy("city").agg(
        F.max(F.struct(F.col("days"), F.negative(F.datediff(F.col("first_day"), F.lit("1970-01-01"))),
                       F.col("first_day"), F.col("last_day"))).alias("b"))
    return best.select("city", F.col("b.first_day").alias("first_day"),
                       F.col("b.last_day").alias("last_day"), F.col("b.days").alias("days"))


def continent_outlook(places: DataFrame, forecasts: DataFrame, days: int = 5) -> DataFrame:
    """Per continent and lead day 1..``days``: registry cities with a forecast, and the
    mean forecast high and low, from each city's newest forecast (requested at the
    city's registry coordinates)."""
    newest = forecasts.groupBy("req_latitude", "req_longitude").agg(
        F.max(F.struct("fetched_at", "forecast_id", "daily")).alias("f")).select(
        "req_latitude", "req_longitude", F.col("f.daily").alias("daily"))
    owned = places.select("city", "continent", "lat", "lon").join(
        newest, (F.col("lat") == F.col("req_latitude")) & (F.col("lon") == F.col("req_longitude")))
    n = F.coalesce(F.size(F.col("daily.time")), F.lit(0))
    last = F.least(F.lit(days), n - 1)
    idx = F.explode(F.when(last >= 1, F.sequence(F.lit(1), last))).alias("lead_day")
    leads = owned.select("city", "continent", "daily", idx).select(
        "city", "continent", F.col("lead_day").cast("int").alias("lead_day"),
        F.get(F.col("daily.temperature_2m_max"), F.col("lead_day")).alias("high"),
        F.get(F.col("daily.temperature_2m_min"), F.col("lead_day")).alias("low"))
    return leads.groupBy("continent", "lead_day").agg(
        F.count_distinct("city").alias("cities"),
        F.avg("high").alias("mean_high"), F.avg("low").alias("mean_low"))


CONTINENT_OUTLOOK_SQL = """
WITH newest AS (
  SELECT req_latitude, req_longitude, daily FROM (
    SELECT *, row_number() OVER (PARTITION BY req_latitude, req_longitude
                                 ORDER BY fetched_at DESC, forecast_id DESC) AS rn
    FROM forecast_payloads) WHERE rn = 1),
leads AS (
  SELECT p.city, p.continent, i::INTEGER AS lead_day, n.daily.temperature_2m_max[i + 1] AS high,
         n.daily.temperature_2m_min[i + 1] AS low
  FROM places p JOIN newest n ON p.lat = n.req_latitude AND p.lon = n.req_longitude,
       generate_series(1, 5) AS g(i)
  WHERE i < coalesce(len(n.daily.time), 0))
SELECT continent, lead_day, count(DISTINCT city) AS cities, avg(high) AS mean_high,
       avg(low) AS mean_low
FROM leads GROUP BY continent, lead_day
"""
