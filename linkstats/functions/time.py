"""Time expressions over epoch-millisecond columns.

Labels never depend on the session time zone: the instant is first turned
into a wall-clock ``TIMESTAMP_NTZ`` in UTC and then converted to the zone
asked for, and labels are cut from its text form.  A repeated wall-clock hour
at a daylight-saving change therefore shares one label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
INTERVALS = ("hour", "day", "week", "month")


def utc_wall_clock(ts_ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", ts_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(ts_ms: Column, timezone: str = "UTC") -> Column:
    """Epoch milliseconds as wall-clock time in ``timezone`` (``TIMESTAMP_NTZ``)."""
    utc = utc_wall_clock(ts_ms)
    if timezone.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc)


def utc_date(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(utc_wall_clock(ts_ms))


def time_label(ts_ms: Column, interval: str = "day", timezone: str = "UTC", iso_year: bool = False) -> Column:
    """Bucket label of an instant.

    ``hour``: ``YYYY-MM-DD HH:00:00``; ``day``: ``YYYY-MM-DD``; ``month``:
    ``YYYY-MM``; ``week``: calendar year, ``-W`` and the two-digit ISO week
    number of the local date (so 2026-12-31 is ``2026-W53`` and 2027-01-01 is
    ``2027-W53``), or with ``iso_year`` the ISO week-numbering year instead
    (2027-01-01 is then ``2026-W53``).
    """
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {INTERVALS}, got {interval!r}")
    text = local_wall_clock(ts_ms, timezone).cast("string")
    if interval == "hour":
        return F.concat(F.substring(text, 1, 13), F.lit(":00:00"))
    if interval == "day":
        return F.substring(text, 1, 10)
    if interval == "month":
        return F.substring(text, 1, 7)
    day = F.to_date(local_wall_clock(ts_ms, timezone))
    year = F.extract(F.lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return F.format_string("%04d-W%02d", year, F.weekofyear(day))
