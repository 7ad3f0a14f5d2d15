"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; nothing calls back into Python.
"""

from stormfare.functions.flags import bad_weather, daypart, is_valid_trip
from stormfare.functions.measures import exact_mean, exact_sum
from stormfare.functions.time import ISO_INSTANT_PATTERN, iso_instant, utc_text

__all__ = [
    "ISO_INSTANT_PATTERN",
    "bad_weather",
    "daypart",
    "exact_mean",
    "exact_sum",
    "is_valid_trip",
    "iso_instant",
    "utc_text",
]
