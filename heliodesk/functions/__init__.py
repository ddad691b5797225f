"""Functions: column expressions and parameter parsing shared across the library."""

from heliodesk.functions.expressions import (
    as_list,
    component_label,
    day_of,
    default_date_range,
    earliest_pick,
    full_name,
    instant,
    midnight,
    parse_day,
    parse_instant,
    picked,
    repick,
    trailing_bounds,
)

__all__ = [
    "as_list",
    "component_label",
    "day_of",
    "default_date_range",
    "earliest_pick",
    "full_name",
    "instant",
    "midnight",
    "parse_day",
    "parse_instant",
    "picked",
    "repick",
    "trailing_bounds",
]
