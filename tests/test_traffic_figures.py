"""Figures corrected for missing hours, on small made-up readings."""

from __future__ import annotations

import datetime as dt

from roadflow.operators.traffic import annual_daily_traffic, free_flow_speeds, site_downtime_by_month, travel_time_index
from roadflow.sinks.store import new_run_dir

SCHEMA = ("DATE_TIME timestamp_ntz, LONGITUDE float, LATITUDE float, GEOHASH string, MINIMUM_SPEED int, "
          "MAXIMUM_SPEED int, AVERAGE_SPEED int, NUMBER_OF_VEHICLES int, SOURCE_FILE string")


def reading(moment, vehicles=10, key="sxk9aa", speed=50, file="traffic_density_202101.csv"):
    return moment, 29.0, 41.0, key, 10, 90, speed, vehicles, file


def test_daily_traffic_weighs_weekdays_and_weekends_and_ignores_repeated_files(spark):
    monday, saturday = dt.datetime(2021, 1, 4), dt.datetime(2021, 1, 9)
    rows = [reading(monday + dt.timedelta(hours=h), 100) for h in range(24)]
    rows += [reading(monday + dt.timedelta(days=1, hours=3), 300)]  # hour 3 now has a mean of 200
    rows += [reading(saturday + dt.timedelta(hours=h), 30, key=" SXK9AA") for h in range(24)]
    rows += [reading(monday, 65535), reading(monday, None), reading(None), reading(monday, 7, key=None)]
    once = annual_daily_traffic(spark.createDataFrame(rows, SCHEMA)).collect()
    again = annual_daily_traffic(spark.createDataFrame(
        rows + [(*r[:-1], "traffic_density_202102.csv") for r in rows], SCHEMA)).collect()
    assert [tuple(r) for r in once] == [("sxk9aa", 2021, 49, 2500.0, 720.0, (5 * 2500 + 2 * 720) / 7)] == [
        tuple(r) for r in again]
    partly = annual_daily_traffic(spark.createDataFrame(rows[1:], SCHEMA)).first()
    assert (partly.weekday_volume, partly.weekend_volume, partly.aadt) == (None, 720.0, None)


def test_downtime_splits_missing_hours_by_fault_reports(spark):
    start = dt.datetime(2021, 1, 30, 12)
    rows = [reading(start + dt.timedelta(hours=h, minutes=5)) for h in (0, 1, 5)]
    rows += [reading(start + dt.timedelta(hours=1), key="SXK9AA "), reading(None, file="traffic_density_202102.csv")]
    faults = [(1, "sxk9aa", start + dt.timedelta(hours=1, minutes=30), start + dt.timedelta(hours=4), "STUCK"),
              (2, " SXK9AA", start + dt.timedelta(hours=3), start + dt.timedelta(hours=7), "STUCK"),
              (3, "sxk9aa", dt.datetime(2021, 1, 31, 22), dt.datetime(2021, 2, 1, 3), "STUCK"),
              (4, "sxk9aa", dt.datetime(2020, 12, 1), dt.datetime(2020, 12, 9), "STUCK")]
    reports = spark.createDataFrame(
        faults, "report_id long, geohash string, fault_from timestamp_ntz, fault_to timestamp_ntz, fault_code string")
    got = site_downtime_by_month(spark.createDataFrame(rows, SCHEMA), reports, new_run_dir(spark, "downtime-test"))
    # From 12:00 on 30 January 36 hours are left; 14 to 18 without 17, and 22 and 23 on the 31st, are faults.
    assert sorted(map(tuple, got.collect())) == [
        ("sxk9aa", 2021, 1, 36, 3, 6, 27), ("sxk9aa", 2021, 2, 672, 0, 3, 669)]


def test_travel_time_index_is_one_at_free_flow(spark):
    monday = dt.datetime(2021, 1, 4)
    readings = spark.createDataFrame([reading(monday, 5, speed=s) for s in [20] * 3 + [80] * 17] + [
        reading(monday, 5, speed=-1), reading(monday, 5, speed=None)], SCHEMA)
    free_flow = free_flow_speeds(readings)
    assert free_flow.first().free_flow == 80
    enriched = readings.selectExpr("DATE_TIME AS date_time", "2021 AS year", "1 AS month", "GEOHASH AS geohash",
                                   "AVERAGE_SPEED AS average_speed", "NUMBER_OF_VEHICLES AS number_of_vehicles", "'d' AS district")
    row = travel_time_index(enriched, free_flow).first()
    assert (row.n_readings, row.vehicles, row.travel_time_index) == (20, 100, (3 * 4 + 17) / 20)
    fast = travel_time_index(enriched.where("average_speed = 80"), free_flow).first()
    assert fast.travel_time_index == 1.0
    idle = travel_time_index(enriched.selectExpr("* EXCEPT (number_of_vehicles)", "0 AS number_of_vehicles"), free_flow)
    assert idle.first().travel_time_index is None
