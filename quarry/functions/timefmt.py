"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def local_day(ts: Column, offset_hours: int) -> Column:
    """``yyyyMMdd`` of the instant ``ts`` on a clock at a fixed UTC offset."""
    seconds = F.unix_seconds(ts) + F.lit(offset_hours * 3600)
    return F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")),
                         "yyyyMMdd")


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def parse_local(text: Column, pattern: str, offset: str) -> Column:
    """Parse wall-clock ``text`` taken at the fixed ``offset`` (like
    ``+0800``) to an instant; null when it is not a valid time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" " + offset)),
                              F.lit(pattern + " Z"))


def wall_clock_micros(ts: Column) -> Column:
    """Epoch microseconds of a zone-less (wall-clock) timestamp read as UTC,
    computed from its fields so the session time zone plays no part."""
    days = F.unix_date(F.to_date(ts)).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (days * 86_400_000_000 + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
            + (seconds * 1_000_000).cast("long"))


def utc_instant(text: str) -> Column:
    """The instant of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` read on the
    UTC clock, whatever the session time zone."""
    stamp = text if len(text) > 10 else f"{text} 00:00:00"
    return F.to_timestamp(F.lit(f"{stamp} +0000"), "yyyy-MM-dd HH:mm:ss Z")
