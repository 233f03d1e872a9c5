"""Column functions against Python's own formatting and parsing, on generated values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from obslayers.functions.clock import parse_minute_clock, readable_clock_label
from obslayers.functions.text import fixed_decimals, shortest_decimal

measures = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
quarter_steps = st.integers(min_value=-4000, max_value=4000).map(lambda n: n / 40.0)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(measures, quarter_steps), min_size=1, max_size=200))
def test_fixed_decimals_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(fixed_decimals(F.col("x"), 1).alias("a"),
                    fixed_decimals(F.col("x"), 0).alias("b")).collect()
    for v, row in zip(values, got):
        assert row["a"] == format(v, ".1f")
        assert row["b"] == format(v, ".0f")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.integers(-600, 600).map(lambda n: n / 10.0),
                          st.floats(min_value=-100, max_value=100, allow_nan=False)),
                min_size=1, max_size=200))
def test_shortest_decimal_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()]
    for v, text in zip(values, got):
        assert float(text) == v
        assert "." in text and "E" not in text
        if abs(v) >= 1e-3:
            assert text == repr(v)


clocks = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))


@settings(max_examples=8, deadline=None)
@given(st.lists(clocks, min_size=1, max_size=100))
def test_clock_label_matches_strftime(spark, moments):
    texts = [m.strftime("%Y-%m-%dT%H:%M") for m in moments]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(readable_clock_label(parse_minute_clock(F.col("t")))).collect()]
    for m, label in zip(moments, got):
        assert label == m.replace(second=0, microsecond=0).strftime("%A, %b %d · %I:%M %p")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-T: ", min_size=0, max_size=18), max_size=100))
def test_strict_minute_clock_accepts_only_real_times(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_minute_clock(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        try:
            expected = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M")
            ok = len(text) == 16 and text[4] == "-" and text[7] == "-" and text[10] == "T"
        except ValueError:
            expected, ok = None, False
        assert value == (expected if ok else None)
