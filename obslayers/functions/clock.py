"""Wall clocks and instants as column expressions.

Payload times are local wall clocks without an offset, so they are kept as
``timestamp_ntz`` and never pass through the session time zone. Parsing is
strict: the text must have exactly the expected shape before it is cast, because
the cast alone also accepts a bare year. Formatting builds the text from the
clock's fields, which does not depend on the session zone either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes of the two payload clocks.
MINUTE_CLOCK = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"
SECOND_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# English names used by the readable time label.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_minute_clock(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` with a real date and hour 00-23 as ``timestamp_ntz``, else NULL."""
    as_cast = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 5), F.lit(":00"))
    return F.when(text.rlike(MINUTE_CLOCK), as_cast.try_cast("timestamp_ntz"))


def parse_second_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with a real date and time as ``timestamp_ntz``, else NULL."""
    return F.when(text.rlike(SECOND_CLOCK), text.try_cast("timestamp_ntz"))


def ntz_micros(clock: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall clock, counted as if it were UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch(), clock)


def instant_to_clock(instant: Column, offset_seconds: int | Column = 0) -> Column:
    """The wall clock (``timestamp_ntz``) that an instant shows at a fixed UTC offset."""
    offset = offset_seconds if isinstance(offset_seconds, Column) else F.lit(offset_seconds)
    micros = F.unix_micros(instant) + offset.cast("long") * F.lit(1_000_000)
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def clock_to_instant(clock: Column, offset_seconds: int | Column = 0) -> Column:
    """The instant at which a wall clock at a fixed UTC offset shows ``clock``."""
    offset = offset_seconds if isinstance(offset_seconds, Column) else F.lit(offset_seconds)
    return F.timestamp_micros(ntz_micros(clock) - offset.cast("long") * F.lit(1_000_000))


def hours_between(earlier: Column, later: Column) -> Column:
    """Fractional hours from one wall clock (or instant) to another."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(3_600_000_000.0)


def _pad(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def format_clock(clock: Column, pattern: str) -> Column:
    """Render a ``timestamp_ntz`` with a small pattern language, zone-independently.

    Supported tokens: ``yyyy MM dd HH mm ss``; any other character is copied.
    """
    tokens = {
        "yyyy": lambda: _pad(F.year(clock), 4),
        "MM": lambda: _pad(F.month(clock), 2),
        "dd": lambda: _pad(F.dayofmonth(clock), 2),
        "HH": lambda: _pad(F.hour(clock), 2),
        "mm": lambda: _pad(F.minute(clock), 2),
        "ss": lambda: _pad(F.second(clock), 2),
    }
    parts: list[Column] = []
    i = 0
    while i < len(pattern):
        for token, build in tokens.items():
            if pattern.startswith(token, i):
                parts.append(build())
                i += len(token)
                break
        else:
            parts.append(F.lit(pattern[i]))
            i += 1
    return F.when(clock.isNotNull(), F.concat(*parts))


def readable_clock_label(clock: Column) -> Column:
    """``Monday, Jul 01 · 03:05 PM``: weekday, month, day, 12-hour clock, AM or PM."""
    weekday = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(clock))
    month = F.element_at(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), F.month(clock))
    hour = F.hour(clock)
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    half = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(clock.isNotNull(), F.concat(
        weekday, F.lit(", "), month, F.lit(" "), _pad(F.dayofmonth(clock), 2), F.lit(" · "),
        _pad(hour12, 2), F.lit(":"), _pad(F.minute(clock), 2), F.lit(" "), half))
