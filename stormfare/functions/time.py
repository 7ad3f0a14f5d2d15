"""Parsing and formatting of ISO-8601 instants carried as text in messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant text: a date, 'T' or a space, hours and minutes, optional
# seconds with an optional fraction, and an optional 'Z' or +hh:mm / -hh:mm
# offset. Text without an offset is read as UTC.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Hours and minutes not followed by seconds.
_NO_SECONDS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(?=Z|[+-]|\z)"


def iso_instant(text: Column | str) -> Column:
    """Read ISO-8601 text as a timestamp; anything else, impossible dates included, is NULL.

    Spark's own cast accepts more shapes (a bare date, an hour without
    minutes, leading blanks), so the text is checked against the agreed form
    first. Missing seconds are filled in (Spark's cast does not read minutes
    followed by an offset), and zone-less text gets an explicit ``Z`` so the
    result does not depend on the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    full = F.regexp_replace(c, _NO_SECONDS, "$1:00")
    zoned = F.when(full.rlike(_HAS_OFFSET), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(zoned))


def utc_text(ts: Column | str, fraction: bool = False) -> Column:
    """Format a timestamp as UTC ISO-8601 text ending in ``+00:00``.

    The session time zone must be UTC (see ``stormfare.session.use_utc``).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" if fraction else "yyyy-MM-dd'T'HH:mm:ss"
    return F.concat(F.date_format(c, pattern), F.lit("+00:00"))
