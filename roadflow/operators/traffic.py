"""Traffic figures of sites and districts that correct for how readings are spread over time."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import from_epoch_seconds, hour_start
from roadflow.functions.geohash import site_key
from roadflow.operators.faults import merged_fault_intervals
from roadflow.operators.joins import join_small_side
from roadflow.operators.timeseries import value_at_rank
from roadflow.sinks.store import materialize

# The most vehicles that one hour of a site can hold; more is a sensor's error code.
MOST_VEHICLES = 20_000
FREE_FLOW_PERCENT = 85
EPOCH = dt.datetime(1970, 1, 1)


def _plausible(vehicles: str) -> Column:
    return F.col(vehicles).between(0, MOST_VEHICLES)


def annual_daily_traffic(readings: DataFrame) -> DataFrame:
    """Average daily traffic per site and year, as if no hour were missing.

    Hours are averaged by day type (weekend or not) and hour of day first, and
    the 24 means of a type add up to its day; five weekdays and two weekend
    days make a week.  A day type that lacks an hour of the day has no volume.
    Repeated rows count once, whatever file they came in.
    """
    rows = (readings.where(F.col("GEOHASH").isNotNull() & F.col("DATE_TIME").isNotNull()
                           & _plausible("NUMBER_OF_VEHICLES"))
            .drop("SOURCE_FILE").withColumn("GEOHASH", site_key("GEOHASH")).distinct())
    volumes = rows.groupBy(F.col("GEOHASH").alias("geohash"), hour_start("DATE_TIME").alias("hour")).agg(
        F.sum("NUMBER_OF_VEHICLES").alias("volume"))
    weekend = F.dayofweek(F.to_date("hour")).isin(1, 7)
    means = volumes.groupBy("geohash", F.year("hour").alias("year"), weekend.alias("weekend"),
                            F.hour("hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("volume").alias("volume"))

    def day(of_type: Column) -> Column:
        return F.when(F.count_if(of_type) == 24, F.sum(F.when(of_type, F.col("volume"))))

    return means.groupBy("geohash", "year").agg(
        F.sum("hours").alias("hours_counted"), day(~F.col("weekend")).alias("weekday_volume"),
        day(F.col("weekend")).alias("weekend_volume")).withColumn(
        "aadt", (5 * F.col("weekday_volume") + 2 * F.col("weekend_volume")) / 7)


def free_flow_speeds(readings: DataFrame) -> DataFrame:
    """``geohash`` and ``free_flow``: the speed that 85 percent of a site's readings don't exceed."""
    speeds = (readings.where(F.col("GEOHASH").isNotNull() & (F.col("AVERAGE_SPEED") > 0))
              .groupBy(F.col("GEOHASH").alias("geohash"), F.col("AVERAGE_SPEED").alias("speed"))
              .agg(F.count(F.lit(1)).alias("c")))
    rank = F.floor((F.col("n") * FREE_FLOW_PERCENT + 99) / 100)
    return value_at_rank(speeds, ["geohash"], "speed", {"free_flow": rank}).select("geohash", "free_flow")


def travel_time_index(enriched: DataFrame, free_flow: DataFrame) -> DataFrame:
    """How much longer trips take than in free flow, per district and month, weighted by vehicles.

    ``free_flow`` should be a stored table with a row per site.  Readings
    faster than free flow count as free flow, so the index is never below 1.
    """
    rows = enriched.where(F.col("date_time").isNotNull() & (F.col("average_speed") > 0)
                          & _plausible("number_of_vehicles"))
    delay = F.greatest(F.col("free_flow") / F.col("average_speed"), F.lit(1.0))
    return join_small_side(rows, free_flow, "geohash").groupBy("district", "year", "month").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("number_of_vehicles").alias("vehicles"),
        F.sum(delay * F.col("number_of_vehicles")).alias("_delayed")).select(
        "district", "year", "month", "n_readings", "vehicles",
        F.try_divide("_delayed", F.col("vehicles")).alias("travel_time_index"))


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(ts))


def loaded_months(readings: DataFrame) -> DataFrame:
    """``year`` and ``month`` of each loaded file's name, with the month's first hour and the one after its last.

    Hours are counted from 1970.  There is one row per month, so the table stays small.
    """
    names = readings.select(F.regexp_extract("SOURCE_FILE", "traffic_density_([0-9]{6})", 1).alias("m")).distinct()
    found = []
    for name in sorted(r.m for r in names.collect() if re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", r.m or "")):
        year, month = int(name[:4]), int(name[4:])
        start, end = dt.datetime(year, month, 1), dt.datetime(year + month // 12, month % 12 + 1, 1)
        found.append((year, month, (start - EPOCH) // dt.timedelta(hours=1), (end - EPOCH) // dt.timedelta(hours=1)))
    return readings.sparkSession.createDataFrame(found, "year int, month int, start long, end long")


def site_downtime_by_month(readings: DataFrame, reports: DataFrame, store_dir: str) -> DataFrame:
    """Hours without a reading per site and loaded month, split by whether a fault report covers them.

    Months count from the site's first reading on.  Fault intervals are cut to
    months and counted in whole hours, less those with a reading, so missing
    hours are never listed one by one.
    """
    hour = F.floor(_micros("DATE_TIME") / 3_600_000_000)
    seen = materialize(readings.where(F.col("GEOHASH").isNotNull() & F.col("DATE_TIME").isNotNull())
                       .select(site_key("GEOHASH").alias("geohash"), hour.alias("h")).distinct(),
                       f"{store_dir}/site_hours")
    first = seen.groupBy("geohash").agg(F.min("h").alias("first"))
    grid = (first.join(F.broadcast(loaded_months(readings)), F.col("end") > F.col("first"))
            .withColumn("start", F.greatest("start", "first")))
    at = from_epoch_seconds(F.col("h") * 3600)
    faults = materialize(
        merged_fault_intervals(reports.withColumn("geohash", site_key("geohash"))).select(
            "geohash", F.ceil(_micros("fault_from") / 3_600_000_000).alias("fault_start"),
            F.ceil(_micros("fault_to") / 3_600_000_000).alias("fault_end")), f"{store_dir}/fault_hours")
    in_fault = join_small_side(seen, faults, "geohash", "left_semi",
                               extra=(F.col("h") >= F.col("fault_start")) & (F.col("h") < F.col("fault_end")))

    def per_month(hours: DataFrame, name: str) -> DataFrame:
        return hours.groupBy("geohash", F.year(at).alias("year"), F.month(at).alias("month")).agg(
            F.count(F.lit(1)).alias(name))

    covered = (grid.join(faults, "geohash")
               .select("geohash", "year", "month", (F.least("end", "fault_end") - F.greatest("start", "fault_start")).alias("n"))
               .where("n > 0").groupBy("geohash", "year", "month").agg(F.sum("n").alias("covered")))
    keys = ["geohash", "year", "month"]
    joined = (grid.join(per_month(seen, "reported"), keys, "left").join(covered, keys, "left")
              .join(per_month(in_fault, "reported_in_fault"), keys, "left")
              .na.fill(0, ["reported", "covered", "reported_in_fault"]))
    return joined.select(
        *keys, (F.col("end") - F.col("start")).alias("hours"), F.col("reported").alias("hours_reported"),
        (F.col("covered") - F.col("reported_in_fault")).alias("fault_hours")).withColumn(
        "unexplained_hours", F.col("hours") - F.col("hours_reported") - F.col("fault_hours"))
