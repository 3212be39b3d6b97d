"""Column expressions shared by the jobs."""

from sensorloom.functions.display import format_2dp, format_date
from sensorloom.functions.parsing import (
    DAY_FIRST_TIME,
    DECIMAL_NUMBER,
    MISSING_VALUE_TOKENS,
    equals_ignoring_case,
    is_bad_number,
    is_indoor,
    is_missing_token,
    normalise_name,
    parse_day_first,
    parse_decimal,
    side_of,
    stored_length,
    wall_clock,
)

__all__ = [
    "DAY_FIRST_TIME",
    "DECIMAL_NUMBER",
    "MISSING_VALUE_TOKENS",
    "equals_ignoring_case",
    "format_2dp",
    "format_date",
    "is_bad_number",
    "is_indoor",
    "is_missing_token",
    "normalise_name",
    "parse_day_first",
    "parse_decimal",
    "side_of",
    "stored_length",
    "wall_clock",
]
