"""Text helpers as column expressions: trimming, display numbers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_edges(text: Column) -> Column:
    """Text without white space at either end (tabs, newlines and Unicode spaces too)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def has_text(text: Column) -> Column:
    """Whether anything but white space is in the text, read only as far as its first other character."""
    return text.rlike(r"(?U)\S")


def fixed_decimals(value: Column, decimals: int) -> Column:
    """A number with exactly ``decimals`` digits after the point, for display.

    Rounds to nearest with ties to even, decided on the exact binary value of the
    double (a float is widened first), keeps the sign of a negative value that
    rounds to zero, and writes no grouping separators. NULL stays NULL.
    """
    as_double = value.cast("double")
    text = F.regexp_replace(F.format_number(as_double, decimals), ",", "")
    return (F.when(as_double.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(as_double), F.lit("nan"))
            .when(as_double == F.lit(float("inf")), F.lit("inf"))
            .when(as_double == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(text))


def _expand_exponent(text: Column) -> Column:
    """``d.dddE±x`` (the JVM's shortest form for large and tiny values) as plain digits."""
    sign = F.regexp_extract(text, "^(-?)", 1)
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.|0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    n = F.length(digits)
    plain = (F.when(exponent < 0, F.concat(F.lit("0."), F.lpad(digits, n - exponent - 1, "0")))
             .when(exponent + 1 >= n, F.concat(F.rpad(digits, exponent + 1, "0"), F.lit(".0")))
             .otherwise(F.concat(F.substring(digits, F.lit(1), exponent + 1), F.lit("."),
                                 F.substring(digits, exponent + 2, n))))
    return F.concat(sign, plain)


def decimal_text(text: Column) -> Column:
    """Display form of a double's JVM text (``cast(x as string)``): plain digits for
    exponent notation, ``nan`` and ``inf`` for the special values."""
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(text == F.lit("NaN"), F.lit("nan"))
            .when(text == F.lit("Infinity"), F.lit("inf"))
            .when(text == F.lit("-Infinity"), F.lit("-inf"))
            .when(text.contains("E"), _expand_exponent(text))
            .otherwise(text))


def shortest_decimal(value: Column) -> Column:
    """The shortest decimal text that reads back to the same double, e.g. ``21.0``, ``-3.5``.

    Values the JVM writes in exponent notation are expanded to plain digits. To keep
    generated code small over many columns, project ``cast(x as string)`` first and
    apply :func:`decimal_text` to that column.
    """
    return decimal_text(value.cast("double").cast("string"))


def whole_or_shortest(value: Column) -> Column:
    """Like :func:`shortest_decimal`, without the ``.0`` when the value is whole."""
    return drop_point_zero(shortest_decimal(value))


def drop_point_zero(text: Column) -> Column:
    """``62.0`` as ``62``; other texts unchanged."""
    return F.regexp_replace(text, r"\.0$", "")


def with_unit(text: Column, unit: str) -> Column:
    """``text`` followed by ``unit``; NULL when the text is NULL."""
    return F.when(text.isNotNull(), F.concat(text, F.lit(unit)))
