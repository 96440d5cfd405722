"""Staging: loaded readings in lower case with calendar parts and a batch.

The batch is the YYYYMM of the source file, not of the timestamp, so a
reload of one file replaces exactly the rows that file delivered, even when
some of them belong to a neighbouring month or have no timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import batch_of_file, calendar_parts

MEASURES = ["minimum_speed", "maximum_speed", "average_speed", "number_of_vehicles"]
STAGED_COLUMNS = ["date_time", "year", "month", "hour", "latitude", "longitude", "geohash",
                  *MEASURES]
RAW_COLUMNS = ["DATE_TIME", "LONGITUDE", "LATITUDE", "GEOHASH", "MINIMUM_SPEED",
               "MAXIMUM_SPEED", "AVERAGE_SPEED", "NUMBER_OF_VEHICLES"]


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name in lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def stage_readings(readings: DataFrame) -> DataFrame:
    """Staged readings: the 11 staged columns plus ``batch``; nothing dropped or fixed."""
    low = lowercase_columns(readings)
    return low.select(
        F.col("date_time"),
        *calendar_parts("date_time"),
        "latitude", "longitude", "geohash", *MEASURES,
        batch_of_file("source_file").alias("batch"),
    )
