"""Time buckets computed from epoch arithmetic, so that dates and hours are UTC
whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch including the fraction, as a double."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Integer hour of the UTC day, 0-23."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def frac_hour(ts: Column) -> Column:
    """Hour of the UTC day with fractions: 08:30 gives 8.5."""
    return F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000.0)


def minute_bucket(ts: Column) -> Column:
    """floor(epoch seconds / 60)."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
