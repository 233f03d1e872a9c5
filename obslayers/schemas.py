"""Declared schemas of the layers.

Every reader in the package takes a declared schema instead of inferring one, so
a scan never makes an extra pass over the data and a field that a batch lacks
still has a stable type (NULL) downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Five current metrics the weather service returns, plus the fields it adds itself.
CURRENT_FIELDS = T.StructType([
    T.StructField("apparent_temperature", T.DoubleType()),
    T.StructField("interval", T.LongType()),
    T.StructField("is_day", T.LongType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("relative_humidity_2m", T.DoubleType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("wind_speed_10m", T.DoubleType()),
])

METADATA_FIELDS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("extracted_at", T.StringType()),
])

# One current-conditions answer as landed (without audit columns).
PAYLOAD = T.StructType([
    T.StructField("current", CURRENT_FIELDS),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("metadata", METADATA_FIELDS),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("utc_offset_seconds", T.LongType()),
])

CORRUPT_COLUMN = "_corrupt_record"

# Audit columns added at ingestion.
AUDIT_FIELDS = [
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
]

SILVER_DDL = (
    "city string, country string, continent string, latitude float, longitude float, "
    "elevation float, weather_timestamp timestamp_ntz, temperature_celsius float, "
    "relative_humidity_pct int, apparent_temperature_celsius float, precipitation_mm float, "
    "wind_speed_kmh float, extracted_at timestamp_ntz, ingested_at timestamp, source_file string"
)

SILVER_COLUMNS = [f.strip().split(" ")[0] for f in SILVER_DDL.split(",")]

SUMMARY_DDL = (
    "continent string, city_count bigint, avg_temperature_celsius double, "
    "max_temperature_celsius float, min_temperature_celsius float, avg_humidity_pct double, "
    "avg_wind_speed_kmh double"
)

SUMMARY_COLUMNS = [f.strip().split(" ")[0] for f in SUMMARY_DDL.split(",")]

# Forecast answer of the search app: current block without the service's extra
# fields, plus five daily series that run in parallel to daily.time.
FORECAST_CURRENT = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("relative_humidity_2m", T.DoubleType()),
    T.StructField("apparent_temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("wind_speed_10m", T.DoubleType()),
])

FORECAST_DAILY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("sunrise", T.ArrayType(T.StringType())),
    T.StructField("sunset", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
    T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
    T.StructField("weathercode", T.ArrayType(T.IntegerType())),
])

FORECAST_PAYLOAD = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("utc_offset_seconds", T.LongType()),
    T.StructField("current", FORECAST_CURRENT),
    T.StructField("daily", FORECAST_DAILY),
])


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """The schema plus the string column that receives unparsable documents."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def bronze_schema() -> T.StructType:
    """Audit columns first, then the payload, then the corrupt-record column."""
    return T.StructType(AUDIT_FIELDS[::-1] + list(PAYLOAD.fields)
                        + [T.StructField(CORRUPT_COLUMN, T.StringType())])
