"""Calendar parts of zoneless timestamps and batch numbers of source files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(ts: Column | str) -> list[Column]:
    """Year, month (1-12) and hour of day (0-23) as written, without a zone shift.

    The readings carry zoneless timestamps, so extraction never depends on the
    session time zone.  A null timestamp gives null parts.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        F.hour(ts).cast("int").alias("hour"),
    ]


def batch_of_file(file_name: Column | str) -> Column:
    """The YYYYMM number in a monthly file name such as ``traffic_density_202106.csv``."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(file_name, r"traffic_density_([0-9]{6})", 1)
    return F.when(digits != "", digits.cast("int"))


def month_file_name(year: Column, month: Column) -> Column:
    """The monthly source file name, ``traffic_density_YYYYMM.csv``."""
    return F.format_string("traffic_density_%04d%02d.csv", year, month)


def hour_start(ts: Column | str) -> Column:
    """The zoneless timestamp truncated to its hour, without passing through any time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return from_epoch_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zoneless timestamp, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """The zoneless timestamp ``seconds`` after 1970-01-01 00:00."""
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def as_instant(ts: Column | str) -> Column:
    """A zoneless timestamp as an instant at the same UTC wall time, for event-time watermarks.

    Built from epoch microseconds, so no session time zone (and no daylight
    saving gap) is involved; :func:`as_wall_time` inverts it exactly.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)
    return F.timestamp_micros(micros)


def as_wall_time(instant: Column) -> Column:
    """The zoneless timestamp of an instant made by :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def wall_time(moment: dt.datetime) -> Column:
    """A zoneless timestamp literal for a naive datetime, whatever the session or process zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment:%Y-%m-%d %H:%M:%S}'")
