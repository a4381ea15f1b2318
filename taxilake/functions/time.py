"""Trip time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds from pickup to dropoff.

    Each wall-clock timestamp is truncated to whole epoch seconds before the
    subtraction, so 10:00:00.9 to 10:00:01.1 is one second. Zero and negative
    values are kept.
    """
    return F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Trip duration in fractional minutes (double)."""
    return duration_seconds(pickup, dropoff) / 60


def in_file_period(pickup: Column, dropoff: Column, year: Column, month: Column) -> Column:
    """The monthly load's period rule: pickup year and dropoff month match the file month.

    The year comes from the pickup and the month from the dropoff, so a trip
    from 31 January to 1 February is not part of January. A null timestamp
    fails the rule.
    """
    return (F.year(pickup) == year.cast("int")) & (F.month(dropoff) == month.cast("int"))
