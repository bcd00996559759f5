"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from speciesmill.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3600, 86400


def to_utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts), DAY * MICROS_PER_SECOND).cast("int")
    )


def truncate_timestamp(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its `seconds`-long interval, such as a minute or an hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format as ISO-8601 in UTC with microsecond precision and no zone suffix, e.g. 2025-01-31T23:59:59.000250."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    return F.concat(
        F.translate(_format_utc_seconds(ts), " ", "T"),
        F.lit("."),
        F.lpad(micros.cast("string"), 6, "0"),
    )


def format_compact_timestamp(ts: Column | str) -> Column:
    """Format in UTC, truncated to seconds, for use in run names, e.g. 20250131_235959."""
    return F.translate(_format_utc_seconds(ts), " -:", "_")


def _format_utc_seconds(ts: Column | str) -> Column:
    # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
