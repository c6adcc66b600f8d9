"""Column expressions used across the models.

All helpers return JVM-side expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.constants import WEATHER_TYPE_LABELS


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to the even neighbour."""
    return F.bround(F.col(col) if isinstance(col, str) else col, digits)


def tenths(col: Column | str) -> Column:
    """Recover the integer count of tenths behind a value stored as x / 10."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * 10).cast("long")


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


# Characters Python's str.isspace() accepts: ASCII white space, the
# separators 0x1C-0x1F, NEL and every Unicode space, line or paragraph separator.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_WHITESPACE = rf"^{_WS}+|{_WS}+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind (Unicode aware)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def weather_label(code: Column | str) -> Column:
    """Label of a weather code 0-20; null outside that range."""
    c = F.col(code) if isinstance(code, str) else code
    labels = F.array(*[F.lit(x) for x in WEATHER_TYPE_LABELS])
    return F.when((c >= 0) & (c < len(WEATHER_TYPE_LABELS)), F.element_at(labels, c + 1))


_SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB"]


def readable_size(col: Column | str) -> Column:
    """Byte count rendered with a binary unit, e.g. ``12.30 MiB``."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    expr = F.format_string("%.2f %s", c, F.lit(_SIZE_UNITS[0]))
    for power, unit in enumerate(_SIZE_UNITS[1:], start=1):
        expr = F.when(c >= float(1024**power), F.format_string("%.2f %s", c / float(1024**power), F.lit(unit))).otherwise(expr)
    return expr


def as_utc_datetime(value) -> _dt.datetime:
    """Normalize a timestamp argument to an aware UTC ``datetime``.

    Accepts an aware or naive ``datetime`` (naive means UTC) or an ISO text
    such as ``"2027-01-05 12:00:00"``.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if not isinstance(value, _dt.datetime):
        raise TypeError(f"expected a timestamp, got {value!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)
