"""Incremental maintenance of silver and gold latest from a new batch.

Instead of rebuilding silver from all of bronze, the valid rows of a new batch
are merged into the stored silver table: only the partitions of cities that the batch
touches are read, merged with the same survivor rule, staged in a committed folder
(so a stopped write can be finished) and written back with dynamic partition overwrite. Gold latest is updated from the batch's rows and
the stored snapshot alone, without rescanning history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslayers.operators.refine import (dedupe_observations, drop_incomplete, keep_winner,
                                        survivor_rank, typed_observations)
from obslayers.operators.snapshot import continent_summary
from obslayers.schemas import SILVER_COLUMNS, SILVER_DDL
from obslayers.session import join_path
from obslayers.sources.sinks import (SnapshotTable, committed_children, escape_keys, group_name, key_group,
                                     new_version_name, path_exists, unescape_keys, write_counted)
from obslayers.sources.tables import scan_table

# The most partitions of cities that a scan gets as a list.
LISTED_CITIES = 10_000


def batch_silver_rows(batch: DataFrame) -> DataFrame:
    """The valid, deduplicated silver rows of one bronze batch."""
    return dedupe_observations(drop_incomplete(typed_observations(batch)).select(*SILVER_COLUMNS))


def merge_into_silver(spark: SparkSession, silver_path: str, batch_rows: DataFrame) -> int:
    """Upsert silver rows by (city, weather_timestamp) into a city-partitioned table.

    The merged cities are first stored in a committed folder next to the table and then
    replace their partitions. A merge that stopped in between is finished before the next one
    reads the table, so no city loses its history. Returns the rows written to the touched
    partitions. Merging the same rows again changes nothing.
    """
    _finish_merges(spark, silver_path)
    new = batch_rows.select(*SILVER_COLUMNS).checkpoint(eager=True)
    if new.isEmpty():
        return 0
    touched = (_stored_cities(spark, silver_path, new.select("city").distinct())
               if path_exists(spark, silver_path) else spark.createDataFrame([], SILVER_DDL))
    staged = join_path(f"{silver_path}-merges", new_version_name())
    rows = write_counted(dedupe_observations(touched.unionByName(new)), staged, "errorifexists")
    _finish_merges(spark, silver_path)
    return rows


def _stored_cities(spark: SparkSession, silver_path: str, cities: DataFrame) -> DataFrame:
    """Stored silver rows of the partitions that some cities belong to.

    A merge replaces whole partitions, so their other cities come along. The scan gets the
    partitions as a list, so that it opens no others. More than such a list should hold are looked
    up while the whole table is read.
    """
    group = group_name(["city"])
    stored = scan_table(spark, silver_path, f"{SILVER_DDL}, {group} int")
    groups = escape_keys(cities, ["city"]).select(key_group(["city"])).distinct()
    listed = [row[group] for row in groups.limit(LISTED_CITIES + 1).collect()]
    stored = stored.where(F.col(group).isin(listed)) if len(listed) <= LISTED_CITIES else stored.join(
        groups, group, "left_semi")
    return unescape_keys(stored.select(*SILVER_COLUMNS), ["city"])


def _finish_merges(spark: SparkSession, silver_path: str) -> None:
    """Replace the partitions of every stored merge that has no note of having been applied."""
    applied = f"{silver_path}-applied"
    done = {path.rstrip("/").rsplit("/", 1)[-1] for path in committed_children(spark, applied)}
    for staged in committed_children(spark, f"{silver_path}-merges"):
        name = staged.rstrip("/").rsplit("/", 1)[-1]
        if name not in done:
            rows = escape_keys(scan_table(spark, staged, SILVER_DDL), ["city"])
            write_counted(rows, silver_path, "overwrite", ["city"], replace="dynamic")
            # A stop during this note leaves a folder that is not committed, which is written again.
            spark.range(1).write.mode("overwrite").parquet(join_path(applied, name))


def upsert_silver(spark: SparkSession, silver_path: str, batch: DataFrame) -> int:
    """Merge a bronze batch into stored silver, rewriting only the touched cities."""
    return merge_into_silver(spark, silver_path, batch_silver_rows(batch))


def latest_rank() -> list:
    """Newer observation first; for the same observation time, the silver survivor."""
    return [F.col("weather_timestamp").alias("k0")] + survivor_rank()


def upsert_latest(latest_table: SnapshotTable, new_rows: DataFrame) -> int:
    """Update the stored latest snapshot with new silver rows (one row per city).

    A new row replaces the stored one only when it is newer, or equally new and the
    survivor under the silver rule; a late older reading never changes latest.
    """
    stored = latest_table.read()
    combined = stored.unionByName(new_rows.select(*SILVER_COLUMNS))
    updated = keep_winner(combined, ["city"], latest_rank(), SILVER_COLUMNS)
    return latest_table.publish(updated.checkpoint(eager=True))


def refresh_summary(latest_table: SnapshotTable, summary_table: SnapshotTable) -> int:
    """Rebuild the continent summary from the stored latest snapshot."""
    return summary_table.publish(continent_summary(latest_table.read()))
