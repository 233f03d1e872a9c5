"""Bronze to silver: flatten, type, validate and deduplicate readings.

Silver holds one row per (city, weather_timestamp). The plan is a single scan of
bronze with nested-column pruning, a filter, and one aggregation that keeps the
winning row of each key. The aggregation combines partially on the map side,
so a key that is repeated many times (a document ingested again and again) is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslayers.functions.clock import parse_minute_clock, parse_second_clock
from obslayers.schemas import CORRUPT_COLUMN, SILVER_COLUMNS

# Silver columns and the bronze field each one is lifted from.
FIELD_SOURCES = {
    "city": "metadata.city",
    "country": "metadata.country",
    "continent": "metadata.continent",
    "latitude": "latitude",
    "longitude": "longitude",
    "elevation": "elevation",
    "weather_time": "current.time",
    "temperature_celsius": "current.temperature_2m",
    "relative_humidity_pct": "current.relative_humidity_2m",
    "apparent_temperature_celsius": "current.apparent_temperature",
    "precipitation_mm": "current.precipitation",
    "wind_speed_kmh": "current.wind_speed_10m",
    "extracted_text": "metadata.extracted_at",
    "ingested_at": "ingested_at",
    "source_file": "source_file",
}

FLOAT_COLUMNS = ["latitude", "longitude", "elevation", "temperature_celsius",
                 "apparent_temperature_celsius", "precipitation_mm", "wind_speed_kmh"]

# Rejection reasons, in the order they are tested.
REASONS = ("corrupt", "no_city", "bad_time", "no_temperature")


def has_path(schema: T.StructType, path: str) -> bool:
    """Whether a dotted field path exists in a (nested) schema."""
    current: T.DataType = schema
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return False
        current = current[part].dataType
    return True


def field_or_null(df: DataFrame, path: str, dtype: str = "string") -> Column:
    """The field at ``path``, or a typed NULL when this bronze has no such field."""
    if has_path(df.schema, path):
        return F.col(path)
    return F.lit(None).cast(dtype)


def flatten_observations(bronze: DataFrame) -> DataFrame:
    """Lift the nested fields used by silver to flat columns, still untyped.

    ``weather_time`` and ``extracted_text`` keep the stored text; the corrupt-record
    text is kept as ``corrupt_text`` for the rejection reason.
    """
    cols = [field_or_null(bronze, src, "double" if name in FLOAT_COLUMNS
                          or name == "relative_humidity_pct" else "string").alias(name)
            for name, src in FIELD_SOURCES.items()]
    cols.append(field_or_null(bronze, CORRUPT_COLUMN).alias("corrupt_text"))
    return bronze.select(*cols)


def cast_measurements(flat: DataFrame) -> DataFrame:
    """Seven measures to 32-bit float, humidity truncated toward zero to int.

    Values that do not fit (or NaN humidity) become NULL instead of failing the job.
    """
    humidity = F.col("relative_humidity_pct").cast("double")
    out = flat
    for name in FLOAT_COLUMNS:
        out = out.withColumn(name, F.col(name).try_cast("float"))
    return out.withColumn(
        "relative_humidity_pct",
        F.when(~F.isnan(humidity), humidity.try_cast("int")))


def parse_timestamps(flat: DataFrame) -> DataFrame:
    """Observation and extraction times as wall clocks (``timestamp_ntz``), strictly parsed."""
    return (flat
            .withColumn("weather_timestamp", parse_minute_clock(F.col("weather_time")))
            .withColumn("extracted_at", parse_second_clock(F.col("extracted_text"))))


def typed_observations(bronze: DataFrame) -> DataFrame:
    """Every bronze row as a typed silver-shaped row, before validation.

    Keeps ``weather_time`` (the stored text) and ``corrupt_text`` for reporting.
    """
    return parse_timestamps(cast_measurements(flatten_observations(bronze)))


def rejection_reason() -> Column:
    """The first validation rule a typed row breaks, or NULL for a valid row."""
    temp = F.col("temperature_celsius")
    return (F.when(is_valid(), F.lit(None))
            .when(F.col("corrupt_text").isNotNull(), F.lit("corrupt"))
            .when(F.col("city").isNull(), F.lit("no_city"))
            .when(F.col("weather_timestamp").isNull(), F.lit("bad_time"))
            .when(temp.isNull() | F.isnan(temp), F.lit("no_temperature")))


def is_valid() -> Column:
    """A row is kept when city, observation time and a real temperature are present.

    Written as plain predicates so that the null checks reach the Parquet scan.
    """
    temp = F.col("temperature_celsius")
    return (F.col("city").isNotNull() & F.col("weather_timestamp").isNotNull()
            & temp.isNotNull() & ~F.isnan(temp))


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Valid typed rows only; infinity and empty strings stay."""
    return typed.filter(is_valid())


# Measures that decide between duplicates, in this order. Humidity is whole, so it is never NaN.
RANKED_MEASURES = ["temperature_celsius", "relative_humidity_pct", "wind_speed_kmh",
                   "apparent_temperature_celsius", "precipitation_mm"]
RANKED_COLUMNS = ["extracted_at", "source_file", "ingested_at", *RANKED_MEASURES]


def survivor_rank() -> list[Column]:
    """Ordering of duplicates, greatest wins: newest extraction, then greatest
    source file, earliest ingestion, then the least measures; NaN loses to any real
    measure, and NULL always loses.

    :func:`ranked_value` gets the columns back from it, so a row need not hold them twice.
    """
    rank = [F.col("extracted_at"), F.col("source_file"),
            (-F.unix_micros(F.col("ingested_at"))).alias("minus_ingested_at")]
    for name in RANKED_MEASURES:
        value = F.col(name)
        real = ~F.isnan(value)
        rank += [F.when(value.isNotNull(), real).alias(f"real_{name}"), F.when(real, -value).alias(f"minus_{name}")]
    return rank


def ranked_value(name: str, rank: str) -> Column:
    """One of ``RANKED_COLUMNS`` from the struct ``rank``, which begins with :func:`survivor_rank`."""
    if name in ("extracted_at", "source_file"):
        return F.col(f"{rank}.{name}")
    value = -F.col(f"{rank}.minus_{name}")
    if name == "ingested_at":
        return F.timestamp_micros(value)
    if name == "relative_humidity_pct":
        return value
    return F.when(~F.col(f"{rank}.real_{name}"), F.lit(float("nan")).cast("float")).otherwise(value)


def keep_winner(df: DataFrame, keys: list[str], rank: list[Column],
                columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``rank`` struct.

    ``max`` over a struct of (rank fields, row fields) is an ordinary aggregate,
    so Spark combines it partially before the shuffle; ties on the rank are broken
    by the row's own fields, which makes the survivor deterministic.
    """
    payload = [F.col(c) for c in columns if c not in keys]
    best = F.max(F.struct(*rank, F.struct(*payload).alias("row"))).alias("best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"best.row.{c}").alias(c) for c in columns if c not in keys])
            .select(*columns))


def dedupe_observations(valid: DataFrame, keys: tuple[str, ...] = ("city", "weather_timestamp")
                        ) -> DataFrame:
    """One row per (city, weather_timestamp), keeping the survivor of :func:`survivor_rank`."""
    others = [c for c in SILVER_COLUMNS if c not in (*keys, *RANKED_COLUMNS)]
    best = valid.groupBy(*keys).agg(F.max(F.struct(*survivor_rank(), *others)).alias("best"))
    return best.select(*[F.col(c) if c in keys else (
        ranked_value(c, "best") if c in RANKED_COLUMNS else F.col(f"best.{c}")).alias(c) for c in SILVER_COLUMNS])


def silver_observations(bronze: DataFrame) -> DataFrame:
    """The silver time series: typed, validated and deduplicated bronze readings."""
    valid = drop_incomplete(typed_observations(bronze)).select(*SILVER_COLUMNS)
    return dedupe_observations(valid)


def distinct_documents(bronze: DataFrame) -> DataFrame:
    """One row per document with the time of its first ingestion and its number of ``copies``.

    Rows are copies when all columns but ``ingested_at`` are equal, nested fields included. NULL
    equals NULL and NaN equals NaN. Silver is the same with and without the copies, since it
    prefers the earliest ingestion.
    """
    document = [F.col(f"`{c}`") for c in bronze.columns if c != "ingested_at"]
    # Grouping turns -0.0 into 0.0, so the row to keep is taken as it is stored.
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in bronze.columns]), "ingested_at").alias("first")
    return bronze.groupBy(*document).agg(first, F.count("*").alias("copies")).select("first.*", "copies")


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Every bronze row that silver drops before deduplication, with its reason."""
    typed = typed_observations(bronze).withColumn("reason", rejection_reason())
    return typed.filter(F.col("reason").isNotNull()).select(
        "source_file", "ingested_at", "reason", F.col("weather_time").alias("raw_time"))


# Reference SQL (DuckDB) of the silver rows, over the view ``bronze_readings``.
SILVER_OBSERVATIONS_SQL = r"""
WITH typed AS (
  SELECT metadata.city AS city, metadata.country AS country, metadata.continent AS continent,
         TRY_CAST(latitude AS FLOAT) AS latitude, TRY_CAST(longitude AS FLOAT) AS longitude,
         TRY_CAST(elevation AS FLOAT) AS elevation,
         CASE WHEN regexp_full_match(current.time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
              THEN try_strptime(current.time, '%Y-%m-%dT%H:%M') END AS weather_timestamp,
         TRY_CAST(current.temperature_2m AS FLOAT) AS temperature_celsius,
         CASE WHEN NOT isnan(current.relative_humidity_2m)
              THEN TRY_CAST(trunc(current.relative_humidity_2m) AS INTEGER) END AS relative_humidity_pct,
         TRY_CAST(current.apparent_temperature AS FLOAT) AS apparent_temperature_celsius,
         TRY_CAST(current.precipitation AS FLOAT) AS precipitation_mm,
         TRY_CAST(current.wind_speed_10m AS FLOAT) AS wind_speed_kmh,
         CASE WHEN regexp_full_match(metadata.extracted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(metadata.extracted_at, '%Y-%m-%d %H:%M:%S') END AS extracted_at,
         ingested_at, source_file
  FROM bronze_readings
), valid AS (
  SELECT * FROM typed
  WHERE city IS NOT NULL AND weather_timestamp IS NOT NULL
    AND temperature_celsius IS NOT NULL AND NOT isnan(temperature_celsius)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY city, weather_timestamp
    ORDER BY extracted_at DESC NULLS LAST, source_file DESC NULLS LAST, ingested_at ASC NULLS LAST,
             temperature_celsius ASC NULLS LAST, relative_humidity_pct ASC NULLS LAST,
             wind_speed_kmh ASC NULLS LAST, apparent_temperature_celsius ASC NULLS LAST,
             precipitation_mm ASC NULLS LAST, country DESC NULLS LAST,
             continent DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             elevation DESC NULLS LAST) AS rn
  FROM valid)
WHERE rn = 1
"""
