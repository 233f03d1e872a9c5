"""Column-expression helpers: clocks, display text, distances and JSON checks."""

from obslayers.functions.clock import (clock_to_instant, format_clock, hours_between,
                                       instant_to_clock, parse_minute_clock,
                                       parse_second_clock, readable_clock_label)
from obslayers.functions.text import (fixed_decimals, shortest_decimal, strip_edges,
                                      whole_or_shortest, with_unit)

__all__ = [
    "clock_to_instant", "format_clock", "hours_between", "instant_to_clock",
    "parse_minute_clock", "parse_second_clock", "readable_clock_label",
    "fixed_decimals", "shortest_decimal", "strip_edges",
    "whole_or_shortest", "with_unit",
]
