"""Timestamp handling that does not depend on the session time zone.

Instants are ``timestamp`` (UTC-based); site wall-clock readings are
``timestamp_ntz``.  Conversions go through microseconds since the epoch so
that the result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_UTC_OFFSET_HOURS = -5



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds (negative when end precedes start)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def shift_millis(ts: Column | str, millis: int) -> Column:
    """Add an exact number of milliseconds at microsecond precision."""
    return F.timestamp_add("MICROSECOND", F.lit(millis * 1000), _col(ts))


def site_local_time(ts: Column | str, utc_offset_hours: int = SITE_UTC_OFFSET_HOURS,
                    zone: str | None = None) -> Column:
    """Wall-clock reading at the site as a zoneless timestamp.

    With a fixed offset (the default, no daylight saving) the reading is
    computed in microseconds; with a named ``zone`` the UTC reading is
    converted by ``convert_timezone``.
    """
    micros = epoch_micros(ts)
    if zone is None:
        return F.timestamp_add(
            "MICROSECOND", micros + F.lit(utc_offset_hours * 3_600_000_000), _epoch_ntz())
    utc_reading = F.timestamp_add("MICROSECOND", micros, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_reading)


def site_reading_to_instant(local: Column, utc_offset_hours: int = SITE_UTC_OFFSET_HOURS) -> Column:
    """Inverse of ``site_local_time`` for a fixed offset."""
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), local)
    return F.timestamp_micros(micros - F.lit(utc_offset_hours * 3_600_000_000))


# Text layouts accepted for site-time timestamps, most precise first.
SITE_TIME_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
)


def parse_site_time(text: Column | str,
                    formats: Iterable[tuple[str, str]] = SITE_TIME_FORMATS,
                    utc_offset_hours: int = SITE_UTC_OFFSET_HOURS) -> Column:
    """Parse each value on its own as a site-time reading; bad text gives null.

    Every value is tried against every layout, so a column that mixes layouts
    never loses valid values.  Only text whose shape matches a layout reaches
    the parser, which keeps ANSI mode from raising on junk.
    """
    t = _col(text)
    parsed = None
    for pattern, fmt in formats:
        one = F.when(t.rlike(pattern), F.to_timestamp_ntz(t, F.lit(fmt)))
        parsed = one if parsed is None else F.coalesce(parsed, one)
    return site_reading_to_instant(parsed, utc_offset_hours)


def format_site_time(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
                     utc_offset_hours: int = SITE_UTC_OFFSET_HOURS) -> Column:
    """Render an instant as site wall-clock text."""
    return F.date_format(site_local_time(ts, utc_offset_hours), fmt)
