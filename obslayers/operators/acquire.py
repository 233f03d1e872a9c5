"""Acquisition: the location registry, requests to the weather service, and the
outcome of each request.

Requests run inside Spark tasks (``mapInPandas``) through a *transport*: a
picklable callable from request parameters to the response text. Responses are
materialised once (a reliable checkpoint) before anything reads them, because a
lazy plan would otherwise call the service again on every action or task retry.
"""

from __future__ import annotations

import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslayers.functions.clock import format_clock, instant_to_clock
from obslayers.functions.jsontext import is_nonempty_json_object, without_member
from obslayers.session import checkpoint_root

HOST_OFFSET_SECONDS = 3600  # the extraction host writes its clock at UTC+1

CURRENT_METRICS = "temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,wind_speed_10m"
DAILY_SERIES = "sunrise,sunset,temperature_2m_max,temperature_2m_min,weathercode"

Transport = Callable[[dict], str]


class HttpTransport:
    """GET requests to a JSON weather service; raises on HTTP errors and timeouts."""

    def __init__(self, url: str = "https://api.open-meteo.com/v1/forecast", timeout: float = 10.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, params: dict) -> str:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


def current_request(lat: float, lon: float) -> dict:
    """Parameters of a current-conditions request in the place's own time zone."""
    return {"latitude": lat, "longitude": lon, "current": CURRENT_METRICS, "timezone": "auto"}


def forecast_request(lat: float, lon: float, days: int = 6) -> dict:
    """Parameters of a forecast request: current conditions plus ``days`` daily series."""
    return {"latitude": lat, "longitude": lon, "current": CURRENT_METRICS,
            "daily": DAILY_SERIES, "timezone": "auto", "forecast_days": days}


def location_registry(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tracked places as a typed table, and the rows that cannot be fetched.

    A place needs both coordinates, latitude in [-90, 90] and longitude in
    [-180, 180]. Continent text is not cleaned. A repeated city fails the job.
    """
    typed = places.select(F.col("city").cast("string"), F.col("lat").cast("double"),
                          F.col("lon").cast("double"), F.col("country").cast("string"),
                          F.col("continent").cast("string"))
    repeated = typed.groupBy("city").count().where(F.col("count") > 1).select("city")
    found = repeated.take(1)
    if found:
        raise ValueError(f"city {found[0]['city']!r} appears more than once in the registry")
    ok = (F.col("lat").isNotNull() & F.col("lon").isNotNull()
          & F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))
    return typed.where(ok), typed.where(~ok)


def _fetch_batches(transport: Transport, build: Callable[..., dict], pause: float,
                   on_error: str, lat_col: str, lon_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies, errors, stamps = [], [], []
            for lat, lon in zip(pdf[lat_col], pdf[lon_col]):
                stamps.append(pd.Timestamp.now(tz="UTC"))
                try:
                    lon_value = None if pd.isna(lon) else float(lon)
                    bodies.append(transport(build(float(lat), lon_value)))
                    errors.append(None)
                except Exception as exc:
                    if on_error == "raise":
                        raise
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                if pause:
                    time.sleep(pause)
            out = pdf.copy()
            out["requested_at"] = stamps
            out["body"] = bodies
            out["error"] = errors
            yield out
    return run


def _ship_by_value(transport: Transport) -> None:
    """Serialise the request code and the transport's class with the task itself,
    so executors need neither this package nor the transport's module installed."""
    from pyspark import cloudpickle
    for name in {__name__, type(transport).__module__}:
        module = sys.modules.get(name)
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def fetch_with_transport(targets: DataFrame, transport: Transport, build: Callable[..., dict],
                         lat_col: str = "lat", lon_col: str = "lon", partitions: int | None = None,
                         pause: float = 0.2, on_error: str = "record") -> DataFrame:
    """One request per row of ``targets``; adds ``requested_at``, ``body`` and ``error``.

    Requests are spread over ``partitions`` tasks. All tasks together keep ``pause`` seconds
    between requests on average: each pauses that long times the number of tasks. With
    ``on_error='record'`` a failed request gives a NULL body and its error text and
    the run goes on; with ``'raise'`` it fails the task. The responses are
    checkpointed so that later reads never repeat a request.
    """
    checkpoint_root(targets.sparkSession)
    _ship_by_value(transport)
    n = partitions or max(1, targets.sparkSession.sparkContext.defaultParallelism)
    schema = (targets.schema.simpleString()[len("struct<"):-1]
              + ",requested_at timestamp,body string,error string")
    spread = targets.repartition(n)
    fetched = spread.mapInPandas(
        _fetch_batches(transport, build, pause * n, on_error, lat_col, lon_col), schema)
    return fetched.checkpoint(eager=True)


def fetch_current(locations: DataFrame, transport: Transport, partitions: int | None = None,
                  pause: float = 0.2) -> DataFrame:
    """Current conditions for every registry place; errors are recorded, never raised."""
    return fetch_with_transport(locations, transport, current_request, "lat", "lon",
                                partitions, pause, "record")


def fetch_forecast(points: DataFrame, transport: Transport, days: int = 6,
                   partitions: int | None = None, pause: float = 0.0,
                   on_error: str = "record") -> DataFrame:
    """A ``days``-day forecast per row of ``points`` (``lat``, ``lon``).

    By default a failed request is recorded in ``error``; ``on_error='raise'`` fails
    the job instead, as a single interactive lookup would.
    """
    return fetch_with_transport(points, transport, lambda a, b: forecast_request(a, b, days),
                                "lat", "lon", partitions, pause, on_error)


def is_success(status: str = "http_status", error: str = "error", body: str = "body") -> F.Column:
    """A fetch succeeded when the status is 200, there is no error and the body is a
    JSON object with at least one key (``{}`` is a failure)."""
    return (F.coalesce(F.col(status) == 200, F.lit(False)) & F.col(error).isNull()
            & is_nonempty_json_object(F.col(body)))


def successful_fetches(fetch_log: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The recorded fetches with a usable payload, one row per fetch id, and columns ``also``."""
    return (fetch_log.where(is_success()).dropDuplicates(["fetch_id"])
            .select("fetch_id", "run_date", "city", "body", *also))


def fetch_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Per run date: places attempted, succeeded and failed (repeated rows count once)."""
    once = fetch_log.dropDuplicates(["fetch_id"])
    return once.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(is_success()).alias("succeeded")).withColumn(
        "failed", F.col("attempted") - F.col("succeeded")).select(
        "run_date", "attempted", "succeeded", "failed")


def landing_name(city: F.Column, host_clock: F.Column) -> F.Column:
    """``<lower-cased city>_<yyyyMMdd_HHmmss>.json`` from the host's wall clock."""
    return F.concat(F.lower(city), F.lit("_"), format_clock(host_clock, "yyyyMMdd_HHmmss"),
                    F.lit(".json"))


def tag_metadata(body: F.Column, city: F.Column, country: F.Column, continent: F.Column,
                 extracted_at: F.Column) -> F.Column:
    """The whole JSON body with ``metadata`` set to city, country, continent and
    extraction time, in place of any metadata that the body already has."""
    meta = F.to_json(F.struct(city.alias("city"), country.alias("country"),
                              continent.alias("continent"), extracted_at.alias("extracted_at")),
                     {"ignoreNullFields": "false"})
    own = F.array_contains(F.json_object_keys(body), "metadata")
    plain = F.when(own, without_member(body, "metadata")).otherwise(body)
    head = F.regexp_replace(plain, r"\s*\}\s*\z", "")
    comma = F.when(head.rlike(r"^\s*\{\s*\z"), "").otherwise(",")
    return F.concat(head, comma, F.lit('"metadata":'), meta, F.lit("}"))


def extract_to_landing(fetch_log: DataFrame, places: DataFrame, run_date: str | None = None,
                       host_offset_seconds: int = HOST_OFFSET_SECONDS) -> DataFrame:
    """Replay one extraction from the fetch log: successful fetches of registry cities,
    tagged with registry metadata and named for the landing folder.

    Returns ``fetch_id, file_name, city, country, continent, extracted_at,
    weather_time, temperature_2m, modified_at, document``.
    """
    fetches = successful_fetches(fetch_log.where(
        F.col("run_date") == F.lit(run_date).cast("date")) if run_date else fetch_log, ("requested_at",))
    registry = places.select("city", "country", "continent")
    joined = fetches.join(registry, "city")
    host_clock = instant_to_clock(F.col("requested_at"), host_offset_seconds)
    extracted = format_clock(host_clock, "yyyy-MM-dd HH:mm:ss")
    current = F.from_json(F.col("body"), "current struct<time string, temperature_2m double>",
                          {"allowNonNumericNumbers": "true"})
    return joined.select(
        "fetch_id",
        landing_name(F.col("city"), host_clock).alias("file_name"),
        "city", "country", "continent",
        extracted.alias("extracted_at"),
        current["current"]["time"].alias("weather_time"),
        current["current"]["temperature_2m"].alias("temperature_2m"),
        F.col("requested_at").alias("modified_at"),
        tag_metadata(F.col("body"), F.col("city"), F.col("country"), F.col("continent"),
                     extracted).alias("document"))


# Reference SQL (DuckDB) of the fetch-log queries, over ``fetch_log`` and ``places``.
_OK_SQL = """(http_status = 200 AND error IS NULL AND body IS NOT NULL AND json_valid(body)
  AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0)"""

SUCCESSFUL_FETCHES_SQL = f"""
SELECT DISTINCT fetch_id, run_date, city, body FROM fetch_log WHERE {_OK_SQL}
"""

FETCH_OUTCOMES_SQL = f"""
SELECT run_date, count(*) AS attempted, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) - count(*) FILTER (WHERE ok) AS failed
FROM (SELECT DISTINCT fetch_id, run_date, coalesce({_OK_SQL}, false) AS ok FROM fetch_log)
GROUP BY run_date
"""

LOCATION_REGISTRY_SQL = """
SELECT city, lat, lon, country, continent FROM places
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

EXTRACT_TO_LANDING_SQL = f"""
SELECT f.fetch_id,
       lower(f.city) || '_' || strftime((f.requested_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR,
                                        '%Y%m%d_%H%M%S') || '.json' AS file_name,
       f.city, p.country, p.continent,
       strftime((f.requested_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S')
         AS extracted_at,
       json_extract_string(f.body, '$.current.time') AS weather_time,
       TRY_CAST(json_extract(f.body, '$.current.temperature_2m') AS DOUBLE) AS temperature_2m
FROM (SELECT DISTINCT * FROM fetch_log WHERE {_OK_SQL}) f JOIN places p ON f.city = p.city
"""
