"""Scans of stored tables.

A table folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads are lazy and columnar: projections and filters applied later reach the
Parquet scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from obslayers.session import join_path


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read the current state of a stored layer.

    With a declared schema the read does not infer anything, partition columns keep
    their declared type (a city named ``007`` stays a string) and the columns come
    back in the declared order instead of partition columns last.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        names = schema.fieldNames() if isinstance(schema, T.StructType) else [
            f.strip().split(" ")[0] for f in schema.split(",")]
        df = df.select(*names)
    return df


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, root).places``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
