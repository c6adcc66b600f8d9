"""Column helpers and fixed lookup values shared by all jobs."""

from stratus.functions.columns import (
    as_utc_datetime,
    readable_size,
    round_half_even,
    strip_whitespace,
    tenths,
    trim_spaces,
    weather_label,
)
from stratus.functions.constants import (
    EVENT_TYPES,
    SOURCE_TYPES,
    WEATHER_TYPE_LABELS,
)

__all__ = [
    "EVENT_TYPES",
    "SOURCE_TYPES",
    "WEATHER_TYPE_LABELS",
    "as_utc_datetime",
    "readable_size",
    "round_half_even",
    "strip_whitespace",
    "tenths",
    "trim_spaces",
    "weather_label",
]
