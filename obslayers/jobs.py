"""Table-level jobs: each takes a session and the folder holding the tables.

Every job reads the named Parquet tables under ``tables_dir`` (``places``,
``bronze_readings``, ``landing_docs``, ``fetch_log``, ``gazetteer``,
``place_searches``, ``forecast_payloads``, ``weather_codes``) and returns a
DataFrame. Jobs that maintain stored layers write them under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslayers.operators import (acquire, approx, climate, forecast, learn, nearest, places, quality,
                                 refine, reports, snapshot, spelling)
from obslayers.plans import dashboard, incremental, refresh
from obslayers.plans.layers import Layers
from obslayers.schemas import SILVER_DDL
from obslayers.session import checkpoint_root, fresh_folder
from obslayers.sources.sinks import LandingZone, overwrite_partitioned, unescape_keys, write_counted
from obslayers.sources.tables import Tables, scan_table


def silver_of(tables: Tables, reuse: bool = False) -> DataFrame:
    """Silver rows computed from the stored bronze history.

    Lazy by default. With ``reuse`` the rows are materialised once (a reliable
    checkpoint in the shared folder), for jobs that read silver more than once;
    deployments read the stored silver layer instead.
    """
    silver = refine.silver_observations(tables.bronze_readings)
    return _materialise(silver) if reuse else silver


def latest_of(tables: Tables, reuse: bool = False) -> DataFrame:
    """Gold latest rows computed from the stored bronze history (see :func:`silver_of`)."""
    latest = snapshot.gold_latest(silver_of(tables))
    return _materialise(latest) if reuse else latest


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def summary_of(tables: Tables) -> DataFrame:
    """Gold summary rows computed from the stored bronze history (lazy, not written)."""
    return snapshot.continent_summary(latest_of(tables))


def _lake(spark: SparkSession, tables_dir: str) -> Layers:
    return Layers.fresh(spark, [Tables(spark, tables_dir).path("bronze_readings")])


def build_silver_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the silver table from bronze and return it as stored."""
    lake = _lake(spark, tables_dir)
    lake.rebuild_silver()
    return lake.silver.read()


def build_gold_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver and the gold latest snapshot; return the snapshot as stored."""
    lake = _lake(spark, tables_dir)
    lake.rebuild_silver()
    lake.rebuild_gold_latest()
    return lake.gold_latest.read()


def build_gold_continent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver and both gold tables; return the continent summary as stored."""
    lake = _lake(spark, tables_dir)
    lake.rebuild_all()
    return lake.gold_summary.read()


def continent_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continent summary as it stood after each day of ingestion."""
    return snapshot.summary_history(Tables(spark, tables_dir).bronze_readings)


def continent_summary_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The central query as one lazy plan: latest reading per city, summarised by continent."""
    return summary_of(Tables(spark, tables_dir))


# --- Registry and fetch log -------------------------------------------------------------

def location_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetchable registry places; places without usable coordinates are
    written to a quarantine table under the shared folder."""
    valid, rejected = acquire.location_registry(Tables(spark, tables_dir).places)
    write_counted(rejected, fresh_folder(spark, "registry-quarantine"))
    return valid


def successful_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded fetches with a usable payload, one row per fetch id."""
    return acquire.successful_fetches(Tables(spark, tables_dir).fetch_log)


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run: places attempted, succeeded and failed."""
    return acquire.fetch_outcomes(Tables(spark, tables_dir).fetch_log)


def extract_to_landing(spark: SparkSession, tables_dir: str, run_date: str | None = None
                       ) -> DataFrame:
    """Replay extraction from the fetch log and land the tagged documents.

    The documents are appended to a landing folder under the shared folder; the
    result lists what was landed.
    """
    t = Tables(spark, tables_dir)
    extracted = acquire.extract_to_landing(t.fetch_log, t.places, run_date).checkpoint(eager=True)
    landing = LandingZone(spark, fresh_folder(spark, "landing"))
    landing.append(extracted.select("file_name", "modified_at", F.col("document").alias("body")))
    return extracted.select("fetch_id", "file_name", "city", "country", "continent",
                            "extracted_at", "weather_time", "temperature_2m")


# --- Landing, bronze and refreshes -------------------------------------------------------

def ingest_landing_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landing document, append the batch to bronze and report its rows."""
    t = Tables(spark, tables_dir)
    batch, _ = refresh.ingest_landing_to_bronze(_lake(spark, tables_dir), t.landing_docs)
    return refresh.batch_report(batch)


def refresh_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refresh over the landing documents: rows written per layer."""
    return refresh.refresh_layers(_lake(spark, tables_dir), Tables(spark, tables_dir).landing_docs)


def compact_bronze_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace bronze by one row per document, with how many rows each one had."""
    return _lake(spark, tables_dir).compact_bronze().select(
        "source_file", "ingested_at", "copies", "metadata.city", "metadata.extracted_at",
        F.col("current.time").alias("weather_time"), "current.temperature_2m")


def withdraw_ingestion_run(spark: SparkSession, tables_dir: str, since: str = "2026-11-20") -> DataFrame:
    """Withdraw the first ingestion run at or after ``since`` (UTC) from all layers."""
    lake = _lake(spark, tables_dir)
    lake.rebuild_all()
    start = F.to_timestamp(F.lit(f"{since} 00:00:00+00:00"))
    run = lake.bronze.read().where(F.col("ingested_at") >= start).agg(F.min("ingested_at")).first()[0]
    return refresh.withdraw_run(lake, run)


def daily_refresh_run(spark: SparkSession, tables_dir: str, run_date: str | None = None
                      ) -> DataFrame:
    """The scheduled run for ``run_date`` (default: the newest run date in the log)."""
    t = Tables(spark, tables_dir)
    if run_date is None:
        newest = t.fetch_log.agg(F.max("run_date")).first()[0]
        run_date = str(newest)
    landing = LandingZone(spark, fresh_folder(spark, "landing"), [t.path("landing_docs")])
    return refresh.daily_refresh_run(_lake(spark, tables_dir), landing, t.fetch_log, t.places,
                                     run_date)


def restart_refresh_after_stop(spark: SparkSession, tables_dir: str,
                               stop_after: str = "silver") -> DataFrame:
    """A refresh stopped after ``stop_after`` and run again; the summary afterwards."""
    docs = Tables(spark, tables_dir).landing_docs
    return refresh.restart_after_stop(_lake(spark, tables_dir), docs, stop_after)


def incremental_silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from bronze, then the landing batch merged in by key."""
    t = Tables(spark, tables_dir)
    path = fresh_folder(spark, "silver")
    overwrite_partitioned(silver_of(t), path, "city")
    batch = refresh.ingest_batch(t.landing_docs, t.bronze_readings.schema).checkpoint(eager=True)
    incremental.upsert_silver(spark, path, batch.drop("file_name"))
    return unescape_keys(scan_table(spark, path, SILVER_DDL), ["city"]).select(
        "city", "weather_timestamp", "temperature_celsius", "extracted_at", "ingested_at",
        "source_file")


def incremental_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold latest built from bronze, then updated from the landing batch's silver
    rows; the continent summary is refreshed afterwards."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, tables_dir)
    lake.gold_latest.publish(latest_of(t))
    batch = refresh.ingest_batch(t.landing_docs, t.bronze_readings.schema).checkpoint(eager=True)
    new_rows = incremental.batch_silver_rows(batch.drop("file_name"))
    incremental.upsert_latest(lake.gold_latest, new_rows)
    incremental.refresh_summary(lake.gold_latest, lake.gold_summary)
    return lake.gold_latest.read().select(
        "city", "weather_timestamp", "temperature_celsius", "continent", "extracted_at",
        "source_file")


# --- Dashboard -----------------------------------------------------------------------------

def global_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities tracked, global mean temperature over cities, and continent summary rows."""
    t = Tables(spark, tables_dir)
    latest = latest_of(t, reuse=True)
    return reports.global_kpis(latest, snapshot.continent_summary(latest))


def continent_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continent filter's choices: 'All', then each continent in code-point order."""
    return reports.continent_options(latest_of(Tables(spark, tables_dir)))


def warmest_continents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continent summary, warmest first, with display positions."""
    return reports.warmest_continents(summary_of(Tables(spark, tables_dir)))


def city_table(spark: SparkSession, tables_dir: str, continent: str = "All") -> DataFrame:
    """Latest reading of every city in a continent (or all), hottest first."""
    return reports.city_table(latest_of(Tables(spark, tables_dir)), continent)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city's latest coordinates as doubles for the map."""
    return reports.map_points(latest_of(Tables(spark, tables_dir)))


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities, mean coordinates and mean temperature per map tile and zoom level."""
    return reports.map_tiles(latest_of(Tables(spark, tables_dir)))


def continent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and mean wind per continent as long chart rows."""
    return reports.continent_series(summary_of(Tables(spark, tables_dir)))


def summary_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continent summary as display text."""
    return reports.summary_report_text(summary_of(Tables(spark, tables_dir)))


def hottest_cities_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hottest cities by latest reading."""
    return reports.hottest_cities_top_k(latest_of(Tables(spark, tables_dir)), k)


def top_k_per_continent(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k warmest cities of each continent by latest reading."""
    return reports.top_k_per_continent(latest_of(Tables(spark, tables_dir)), k)


def dashboard_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard section from stored gold tables, as one long table of sections."""
    lake = _lake(spark, tables_dir)
    lake.rebuild_all()
    return dashboard.dashboard_page(lake.read_latest(), lake.read_summary())


# --- Data quality ----------------------------------------------------------------------------

def quarantine_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that silver rejects, written to a quarantine table and returned."""
    path = fresh_folder(spark, "quarantine")
    rejected = quality.quarantine_invalid_readings(Tables(spark, tables_dir).bronze_readings)
    write_counted(rejected, path)
    return spark.read.schema("source_file string, ingested_at timestamp, reason string, "
                             "raw_time string").parquet(path)


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per validation outcome, duplicates and kept rows."""
    return quality.data_quality_summary(Tables(spark, tables_dir).bronze_readings)


def bronze_duplicate_ingests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files ingested more than once, with how often and when."""
    return quality.bronze_duplicate_ingests(Tables(spark, tables_dir).bronze_readings)


def stale_city_report(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Cities whose latest reading was extracted long before the newest extraction."""
    t = Tables(spark, tables_dir)
    silver = silver_of(t, reuse=True)
    return quality.stale_city_report(snapshot.gold_latest(silver), silver, days)


def registry_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry cities without any valid reading."""
    t = Tables(spark, tables_dir)
    return quality.registry_coverage_gaps(t.places, silver_of(t))


def unregistered_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with valid readings that the registry lacks."""
    t = Tables(spark, tables_dir)
    return quality.unregistered_cities(t.places, silver_of(t))


def coordinate_drift(spark: SparkSession, tables_dir: str, limit_km: float = 10.0) -> DataFrame:
    """Cities whose latest reading lies far from the registry's coordinates."""
    t = Tables(spark, tables_dir)
    return quality.coordinate_drift(t.places, latest_of(t), limit_km)


def late_ingests(spark: SparkSession, tables_dir: str, hours: float = 48.0) -> DataFrame:
    """Landing files first ingested long after their extraction."""
    return quality.late_ingests(Tables(spark, tables_dir).bronze_readings, hours)


def reading_gaps(spark: SparkSession, tables_dir: str, hours: float = 72.0) -> DataFrame:
    """Periods in which a city sent no valid reading for too long."""
    return quality.reading_gaps(silver_of(Tables(spark, tables_dir), reuse=True), hours)


def field_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each payload field is missing in bronze."""
    return quality.field_null_rates(Tables(spark, tables_dir).bronze_readings)


# --- Climate statistics ----------------------------------------------------------------------

def daily_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and local day: readings and temperature, wind and precipitation statistics."""
    return climate.daily_city_climate(silver_of(Tables(spark, tables_dir)))


def continent_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent and day: reporting cities, readings and mean temperature."""
    return climate.continent_daily_trend(silver_of(Tables(spark, tables_dir)))


def monthly_climate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, mean temperature and peak precipitation per continent and month, with subtotals."""
    return climate.monthly_climate_rollup(silver_of(Tables(spark, tables_dir)))


def apparent_temperature_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent: mean and mean absolute gap between felt and measured temperature."""
    return climate.apparent_temperature_gap(silver_of(Tables(spark, tables_dir)))


def humidity_wind_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent: Pearson correlation of humidity and wind speed."""
    return climate.humidity_wind_correlation(silver_of(Tables(spark, tables_dir)))


def precipitation_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: share of valid readings with precipitation."""
    return climate.precipitation_frequency(silver_of(Tables(spark, tables_dir)))


def temperature_change_between_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the change since the city's previous reading."""
    silver = silver_of(Tables(spark, tables_dir), reuse=True)
    return climate.temperature_change_between_readings(silver)


def city_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: exact median and 90th percentile of temperature."""
    return climate.city_temperature_percentiles(silver_of(Tables(spark, tables_dir)))


def temperature_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their city's usual temperature."""
    return climate.temperature_anomaly_flags(silver_of(Tables(spark, tables_dir)))


def forecast_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast highs against observed highs, by lead day."""
    t = Tables(spark, tables_dir)
    return climate.forecast_verification(t.places, t.forecast_payloads, silver_of(t))


def corrected_forecast_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast highs of registry cities, corrected by the mean error known by then."""
    t = Tables(spark, tables_dir)
    return climate.corrected_highs(t.places, t.forecast_payloads, silver_of(t))


def approx_distinct_cities_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting cities per continent."""
    return approx.approx_distinct_cities_by_continent(silver_of(Tables(spark, tables_dir)))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per continent."""
    return approx.approx_temperature_quantiles(silver_of(Tables(spark, tables_dir)))


def approx_top_reporting_cities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The cities with the most valid readings."""
    return approx.approx_top_reporting_cities(silver_of(Tables(spark, tables_dir)), k)


def sampled_continent_summary(spark: SparkSession, tables_dir: str,
                              fraction: float = 0.1) -> DataFrame:
    """The continent summary estimated from a sample of the history."""
    return approx.sampled_continent_summary(Tables(spark, tables_dir).bronze_readings, fraction)


# --- Place search and forecasts --------------------------------------------------------------

def search_places(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """At most k ranked gazetteer places per search."""
    t = Tables(spark, tables_dir)
    return places.search_places(t.place_searches, t.gazetteer, k)


def _matches(t: Tables) -> DataFrame:
    return places.search_places(t.place_searches, t.gazetteer)


def _chosen(t: Tables) -> DataFrame:
    return places.choose_match(t.place_searches, _matches(t))


def _attached(t: Tables) -> DataFrame:
    return places.attach_forecast(_chosen(t), t.forecast_payloads)


def unmatched_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty searches that matched no place."""
    t = Tables(spark, tables_dir)
    return places.unmatched_searches(t.place_searches, _matches(t))


def spelling_suggestions(spark: SparkSession, tables_dir: str, most: int = spelling.MAX_EDITS) -> DataFrame:
    """The closest place name for searches that found nothing."""
    t = Tables(spark, tables_dir)
    return spelling.spelling_suggestions(places.unmatched_searches(t.place_searches, _matches(t)), t.gazetteer, most)


def search_prefix_index(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The best k places for every text that can match one."""
    return places.search_prefix_index(Tables(spark, tables_dir).gazetteer, k)


def nearest_tracked_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of the tracked city nearest to every gazetteer place."""
    t = Tables(spark, tables_dir)
    return nearest.nearest_conditions(t.gazetteer, latest_of(t))


def choose_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One place per search: the only match, else the chosen rank."""
    return _chosen(Tables(spark, tables_dir))


def place_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every offered match."""
    return places.place_labels(_matches(Tables(spark, tables_dir)))


def attach_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast payload requested for each chosen place."""
    return _attached(Tables(spark, tables_dir)).select("query_id", "place_id", "forecast_id")


def search_popularity_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent search texts."""
    return places.search_popularity_top_k(Tables(spark, tables_dir).place_searches, k)


def search_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per hour and the share that found nothing."""
    t = Tables(spark, tables_dir)
    return places.searches_by_hour(t.place_searches, places.unmatched_searches(t.place_searches, _matches(t)))


def search_outcome_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches counted by what happened to them."""
    t = Tables(spark, tables_dir)
    matches = _matches(t)
    chosen = places.choose_match(t.place_searches, matches)
    return places.search_outcome_funnel(t.place_searches, matches, chosen)


def gazetteer_duplicate_groups(spark: SparkSession, tables_dir: str,
                               limit_km: float = 5.0) -> DataFrame:
    """Groups of gazetteer places with one name chained within a distance."""
    return places.gazetteer_duplicate_groups(Tables(spark, tables_dir).gazetteer, limit_km)


def decode_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Icon and label of every daily weather code."""
    t = Tables(spark, tables_dir)
    return forecast.decode_conditions(t.forecast_payloads, t.weather_codes)


def current_conditions_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current readings of every payload as display text."""
    return forecast.current_conditions_text(Tables(spark, tables_dir).forecast_payloads)


def local_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable labels of every payload's local time."""
    return forecast.local_time_labels(Tables(spark, tables_dir).forecast_payloads)


def sun_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's sunrise and sunset clock times of every payload."""
    return forecast.sun_times(Tables(spark, tables_dir).forecast_payloads)


def forecast_days(spark: SparkSession, tables_dir: str, days: int = 5) -> DataFrame:
    """Every forecast unrolled into its coming days."""
    return forecast.forecast_days(Tables(spark, tables_dir).forecast_payloads, days)


def city_condition_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of coming days with one condition, per requested point."""
    t = Tables(spark, tables_dir)
    return forecast.condition_streaks(t.forecast_payloads, t.weather_codes)


def forecast_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-degree high and low text of every forecast day."""
    days = forecast.forecast_days(Tables(spark, tables_dir).forecast_payloads)
    return forecast.forecast_text(days)


def weather_code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each condition label is forecast."""
    t = Tables(spark, tables_dir)
    decoded = forecast.decode_conditions(t.forecast_payloads, t.weather_codes)
    return forecast.weather_code_frequency(decoded)


def daylight_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daylight length of every forecast day."""
    return forecast.daylight_minutes(Tables(spark, tables_dir).forecast_payloads)


def bulk_place_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answered search with its place's five-day outlook."""
    t = Tables(spark, tables_dir)
    return forecast.bulk_place_forecast(_attached(t), t.forecast_payloads, t.weather_codes)


def bulk_current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answered search with its place's current-conditions card."""
    t = Tables(spark, tables_dir)
    return forecast.bulk_current_conditions(_attached(t), t.forecast_payloads)


# --- Learned views -------------------------------------------------------------------------

def place_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Registry places clustered into climate regions."""
    t = Tables(spark, tables_dir)
    return learn.place_clusters(t.places, silver_of(t), k)


def next_reading_temperature_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-temperature model scored on held-out readings."""
    return learn.next_reading_temperature_model(silver_of(Tables(spark, tables_dir), reuse=True))


def rain_occurrence_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain classifier scored on every reading."""
    t = Tables(spark, tables_dir)
    return learn.rain_occurrence_classifier(silver_of(t), t.places)


# --- Further climate views ------------------------------------------------------------------

def heat_streaks(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Per city, the longest run of consecutive days reaching ``threshold`` degrees."""
    return climate.heat_streaks(silver_of(Tables(spark, tables_dir)), threshold)


def continent_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent and lead day, mean forecast high and low of registry cities."""
    t = Tables(spark, tables_dir)
    return climate.continent_outlook(t.places, t.forecast_payloads)
