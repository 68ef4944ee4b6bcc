"""Epoch handling: seconds or milliseconds to a UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values above this are read as milliseconds when the unit is detected.
MS_THRESHOLD = 1e12

# Representable range of the timestamps the jobs produce, in microseconds
# since 1970-01-01 UTC: from 1677-09-22 00:00:00 up to, not including,
# 2262-04-12 00:00:00. Values outside give NULL.
MIN_MICROS = -9223286400000000
END_MICROS = 9223372800000000

UNITS = ("auto", "s", "ms")


def check_unit(unit: str) -> str:
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")
    return unit


def detected_unit(batch_max_epoch: Column) -> Column:
    """'ms' when the largest epoch of a batch exceeds 1e12, else 's'."""
    return F.when(batch_max_epoch > MS_THRESHOLD, F.lit("ms")).otherwise(F.lit("s"))


def epoch_to_timestamp(epoch: Column, unit: Column) -> Column:
    """Epoch (DOUBLE) in ``unit`` ('s' or 'ms') to TIMESTAMP, truncated to microseconds.

    NULL when the epoch is NULL or the instant is outside the supported range.
    """
    micros = F.when(unit == "ms", epoch * 1e3).otherwise(epoch * 1e6)
    in_range = (micros >= F.lit(float(MIN_MICROS))) & (micros < F.lit(float(END_MICROS)))
    return F.when(in_range, F.timestamp_micros(micros.cast("long")))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch; independent of the session time zone."""
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """Day number of the UTC calendar date; independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")
