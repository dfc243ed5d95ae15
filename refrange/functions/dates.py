"""Date and time expressions for survey nights. Timestamps are NTZ, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for the given datetime."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def pass_night() -> Column:
    """Return the start date of a pass's night. Nights run from noon (inclusive) to the next noon (exclusive)."""
    return F.when(F.col("pass_time") < "12", F.date_sub("date_start", 1)).otherwise(
        F.col("date_start")
    )


def pass_hour() -> Column:
    return F.substring("pass_time", 1, 2).cast("int")


def seconds_since_noon() -> Column:
    """Return the pass time in seconds since the start of its night (noon)."""
    minute, second = (
        F.substring("pass_time", start, 2).cast("int") for start in (4, 7)
    )
    return (pass_hour() + 12) % 24 * 3600 + minute * 60 + second


def timestamp_in_night(night: Column, seconds: Column) -> Column:
    """Return the timestamp ``seconds`` after noon on the date ``night``."""
    return night.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(12), secs=seconds
    )
