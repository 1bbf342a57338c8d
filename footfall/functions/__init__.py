"""Column functions: number and time parsing, calendar and clock attributes."""

from footfall.functions.numbers import (
    INT_MAX,
    INT_MIN,
    is_integer_text,
    is_number_text,
    number_value,
    integer_value,
    round_half_away,
)
from footfall.functions.reading_time import parse_reading_time
from footfall.functions.calendar import calendar_attributes, clock_attributes, day_period
from footfall.functions.weather import UNDEFINED_WEATHER, describe_weather_codes

__all__ = [
    "INT_MAX", "INT_MIN", "is_integer_text", "is_number_text", "number_value",
    "integer_value", "round_half_away", "parse_reading_time",
    "calendar_attributes", "clock_attributes", "day_period",
    "UNDEFINED_WEATHER", "describe_weather_codes",
]
