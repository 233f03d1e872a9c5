"""Approximate and sampled summaries for very large histories.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch of
``percentile_approx``: both keep a fixed-size state per group that merges across
tasks, so one pass answers any history size. Top reporters come from an exact
count per city (a partial hash aggregation that spills when needed), which
meets any bound on over- or under-counting, followed by a take-ordered limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslayers.operators.ordering import top_k
from obslayers.operators.refine import silver_observations
from obslayers.operators.snapshot import continent_summary, gold_latest


def approx_distinct_cities_by_continent(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting cities per continent (relative standard error ``rsd``)."""
    return silver.groupBy("continent").agg(
        F.approx_count_distinct("city", rsd).alias("approx_cities"))


def approx_temperature_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per continent: exact reading count and approximate median and 90th percentile.

    Each estimate is an actual value whose rank is within ``1/accuracy`` of ``n``.
    """
    stats = silver.groupBy("continent").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature_celsius", [0.5, 0.9], accuracy).alias("q"))
    return stats.select("continent", "readings", F.col("q")[0].alias("p50"),
                        F.col("q")[1].alias("p90"))


def approx_top_reporting_cities(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most silver rows and their counts (never understated)."""
    counts = silver.groupBy("city").agg(F.count(F.lit(1)).alias("approx_readings"))
    head = top_k(counts, [F.col("approx_readings").desc(), F.col("city").asc()], k)
    return head.select("city", "approx_readings")


def sampled_continent_summary(bronze: DataFrame, fraction: float = 0.1,
                              seed: int = 17) -> DataFrame:
    """The continent summary estimated from a sample of the cities.

    A city is in the sample or not by a hash of its name, with all of its readings, so its
    latest reading is the true one. ``city_count`` is scaled up to all cities;
    ``sample_fraction`` records the fraction used.
    """
    steps = 1_000_000
    sampled = bronze.where(F.pmod(F.xxhash64(F.lit(seed), "metadata.city"), F.lit(steps)) < fraction * steps)
    summary = continent_summary(gold_latest(silver_observations(sampled)))
    return summary.withColumn("city_count", F.round(F.col("city_count") / fraction).cast("long")).withColumn(
        "sample_fraction", F.lit(float(fraction)))
