"""Compaction of bronze and a refresh from a folder of files."""

import datetime as dt
import json
import os

import pytest

from obslayers.operators.refine import distinct_documents, silver_observations


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_which_rows_are_copies(spark):
    nan, day = float("nan"), dt.datetime(2026, 7, 1)
    rows = [("a", (1.0, "x")), ("a", (1.0, "x")), ("a", (nan, "x")), ("a", (nan, "x")), ("a", (None, "x")), ("a", None),
            ("a", (None, None)), ("a", None), ("A", None), (None, None), (None, None)]
    df = spark.createDataFrame([(f, day + dt.timedelta(hours=i), c) for i, (f, c) in enumerate(rows)],
                               "source_file string, ingested_at timestamp, current struct<t: double, s: string>")
    found = distinct_documents(df).collect()
    assert sorted((r["copies"], r["ingested_at"].hour) for r in found) == [(1, 4), (1, 6), (1, 8), (2, 0), (2, 2), (2, 5), (2, 9)]
