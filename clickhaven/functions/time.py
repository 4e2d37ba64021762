"""Epoch-millisecond conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def millis_to_date(c: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(c / MS_PER_DAY).cast("int"))


def millis_to_date_str(c: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value as ``yyyy-MM-dd``."""
    return millis_to_date(c).cast("string")


def millis_to_ts(c: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP."""
    return F.timestamp_millis(c)
