"""Operators on small hand-built rows, including odd ones (nulls, repeats, bad text)."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from roadflow.operators import quality, reports, sites, timeseries
from roadflow.operators.staging import stage_readings
from roadflow.plans.staging import read_staged, store_staged
from roadflow.sources.landing import read_monthly_csv

RAW = ("DATE_TIME timestamp_ntz, LONGITUDE float, LATITUDE float, GEOHASH string, "
       "MINIMUM_SPEED int, MAXIMUM_SPEED int, AVERAGE_SPEED int, NUMBER_OF_VEHICLES int, "
       "SOURCE_FILE string")
T0 = dt.datetime(2020, 1, 1)


def _h(n: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_centroid_label_and_null_positions(spark):
    df = raw(spark, [
        (_h(0), 28.8116455078125, 41.0, "a", 1, 2, 3, 4, "traffic_density_202001.csv"),
        (_h(1), 28.8116455078125, 41.0, "a", 1, 2, 3, 4, "traffic_density_202001.csv"),
        (_h(2), 28.8116455078125, 44.0, "a", 1, 2, 3, 4, "traffic_density_202001.csv"),
        (_h(0), 29.0, None, "b", 1, 2, 3, 4, "traffic_density_202001.csv"),
        (None, None, None, "GEOHASH", None, None, None, None, "traffic_density_202001.csv"),
    ])
    got = {r.geohash: r for r in sites.site_centroids(stage_readings(df)).collect()}
    assert got["a"].latitude == 42.0
    assert got["a"].coordinates == "42.0,28.8116455078125"
    assert got["a"].n_readings == 3
    assert got["b"].coordinates is None
    assert got["GEOHASH"].coordinates is None


def test_district_match_is_exact_and_folding_is_tolerant(spark):
    district = "Kâğıthane/İlvaşehir, Tarvenya"
    # Made-up addresses for the test: one exact, one without accents, one decomposed,
    # one upper case with doubled spaces, and one naming two districts.
    addresses = {
        "s1": f"Yol 1, {district}",
        "s2": "Yol 2, Kagithane/Ilvasehir, Tarvenya",
        "s3": "Yol 3, " + unicodedata.normalize("NFD", district),
        "s4": "YOL 4, KÂĞITHANE/İLVAŞEHİR,  TARVENYA",
        "s5": f"Yol 5, {district} | Bademlik/İlvaşehir, Tarvenya",
    }
    centroids = spark.createDataFrame(
        [(g, 41.0, 29.0, "41.0,29.0", 1) for g in addresses],
        "geohash string, latitude double, longitude double, coordinates string, n_readings long")
    addr = spark.createDataFrame(
        [(g, 1, T0, a, 1) for g, a in addresses.items()],
        "geohash string, request_id long, requested_at timestamp_ntz, location string, n_requests long")
    districts = spark.createDataFrame([(district,), ("Bademlik/İlvaşehir, Tarvenya",)], "district string")
    exact = sorted((r.geohash, r.district) for r in
                   sites.tag_site_districts(centroids, addr, districts).collect())
    assert exact == [("s1", district), ("s5", "Bademlik/İlvaşehir, Tarvenya"), ("s5", district)]
    folded = {r.geohash for r in sites.tag_districts_normalized(centroids, addr, districts).collect()
              if r.district == district}
    assert folded == {"s1", "s2", "s3", "s4", "s5"}


def test_each_measure_skips_only_its_own_nulls(spark):
    enriched = spark.createDataFrame([
        (2020, 1, 0, "d", "c", "l", 10, None, 5, 1),
        (2020, 1, 0, "d", "c", "l", 50, None, 7, 99),
        (None, None, None, "d", "c", "l", 1, 2, 3, 4),
    ], "year int, month int, hour int, district string, coordinates string, location string, "
       "average_speed int, minimum_speed int, maximum_speed int, number_of_vehicles int")
    got = {(r.year, r.month): r for r in reports.report_district_monthly(enriched).collect()}
    jan = got[(2020, 1)]
    assert jan.avg_average_speed_km_h == 30.0
    assert jan.avg_minimum_speed_km_h is None
    assert jan.avg_number_of_vehicles == 50.0
    assert (None, None) in got
    base = reports.base_sums(enriched)
    rolled = {(r.year, r.month): r for r in
              reports.rollup_averages(base, reports.DISTRICT_MONTHLY_KEYS).collect()}
    assert rolled[(2020, 1)].avg_average_speed_km_h == jan.avg_average_speed_km_h
    assert rolled[(2020, 1)].avg_minimum_speed_km_h is None


def test_empty_input_gives_empty_reports_with_schemas(spark):
    enriched = spark.createDataFrame([], "date_time timestamp_ntz, year int, month int, hour int, "
                                         "geohash string, minimum_speed int, maximum_speed int, "
                                         "average_speed int, number_of_vehicles int, district string, "
                                         "coordinates string, location string")
    out = reports.report_site_hourly(enriched)
    assert out.count() == 0
    assert out.columns == ["coordinates", "district", "location", "hour", "month", "year",
                           *reports.AVERAGE_COLUMNS]


def test_gap_fill_interpolates_three_hours_but_not_four(spark):
    values = {0: 10, 4: 50, 9: 0, 10: None}
    df = raw(spark, [(_h(h), 1.0, 1.0, "g", 1, 1, 1, v, "traffic_density_202001.csv")
                     for h, v in values.items()])
    got = {int((r.date_time - T0).total_seconds() // 3600): (r.vehicles, r.filled)
           for r in timeseries.hourly_gap_fill(df).collect()}
    assert len(got) == 11
    assert got[1] == (20.0, True) and got[3] == (40.0, True)
    assert got[5] == (None, False) and got[8] == (None, False)
    assert got[10] == (None, False)


def test_congestion_runs_end_at_missing_hours(spark):
    speeds = {0: 10, 1: 20, 2: 40, 3: 10, 5: 5, 6: 29}
    df = raw(spark, [(_h(h), 1.0, 1.0, "g", 1, 1, s, 1, "traffic_density_202001.csv")
                     for h, s in speeds.items()])
    got = sorted((r.start_hour, r.hours, r.lowest_speed) for r in
                 timeseries.congestion_episodes(df).collect())
    assert got == [(_h(0), 2, 10.0), (_h(3), 1, 10.0), (_h(5), 2, 5.0)]


def test_calendar_parts_ignore_the_session_zone(spark):
    df = raw(spark, [(_h(1), 1.0, 1.0, "g", 1, 1, 1, 1, "traffic_density_202001.csv")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = stage_readings(df).first()
            assert (r.year, r.month, r.hour, r.batch) == (2020, 1, 1, 202001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reloading_a_batch_replaces_only_that_batch(spark, scratch):
    jan = raw(spark, [(_h(0), 1.0, 1.0, "g", 1, 1, 1, 1, "traffic_density_202001.csv")])
    feb = raw(spark, [(_h(800), 1.0, 1.0, "g", 1, 1, 1, 2, "traffic_density_202002.csv"),
                      (None, None, None, "g", 1, 1, 1, 3, "traffic_density_202002.csv")])
    path = f"{scratch}/staged"
    store_staged(stage_readings(jan.unionByName(feb)), path)
    store_staged(stage_readings(feb), path)
    store_staged(stage_readings(feb), path)
    got = sorted((r.batch, r.number_of_vehicles) for r in read_staged(spark, path).collect())
    assert got == [(202001, 1), (202002, 2), (202002, 3)]


def test_typed_csv_read_is_permissive_and_rejects_swapped_headers(spark, scratch):
    good = f"{scratch}/traffic_density_202001.csv"
    with open(good, "w") as fh:
        fh.write("DATE_TIME,LONGITUDE,LATITUDE,GEOHASH,MINIMUM_SPEED,MAXIMUM_SPEED,AVERAGE_SPEED,"
                 "NUMBER_OF_VEHICLES\n")
        fh.write("2020-01-01T00:00:00,28.8116455078125,41.0806274414063,sxk3xw,134,18,81,132\n")
        fh.write("2020-01-01T01:00:00,28.5,41.0,sxk3xw,81.0,x,81,132\n")
        fh.write("2020-01-01T02:00:00,28.5,41.0,sxk3xw,1\n")
    rows = sorted(read_monthly_csv(spark, [good]).collect(), key=lambda r: r.DATE_TIME)
    assert len(rows) == 3
    assert (rows[0].MINIMUM_SPEED, rows[0].MAXIMUM_SPEED) == (134, 18)
    assert rows[1].MINIMUM_SPEED is None and rows[1].MAXIMUM_SPEED is None
    assert rows[1].AVERAGE_SPEED == 81
    assert rows[2].MAXIMUM_SPEED is None and rows[2].NUMBER_OF_VEHICLES is None
    assert rows[0].SOURCE_FILE == "traffic_density_202001.csv"
    swapped = f"{scratch}/traffic_density_202002.csv"
    with open(swapped, "w") as fh:
        fh.write("DATE_TIME,LATITUDE,LONGITUDE,GEOHASH,MINIMUM_SPEED,MAXIMUM_SPEED,AVERAGE_SPEED,"
                 "NUMBER_OF_VEHICLES\n")
        fh.write("2020-02-01T00:00:00,41.0,28.5,sxk3xw,1,2,3,4\n")
    with pytest.raises(Exception):
        read_monthly_csv(spark, [swapped]).collect()


def test_robust_scores_use_exact_medians(spark):
    counts = [10, 10, 11, 12, 12, 13, 1000]
    df = raw(spark, [(T0 + dt.timedelta(days=i), 1.0, 1.0, "g", 1, 1, 1, v,
                      "traffic_density_202001.csv") for i, v in enumerate(counts)]
             + [(T0, 1.0, 1.0, "g", 1, 1, 1, 1000, "traffic_density_202001.csv")])
    got = timeseries.anomaly_scores(df).collect()
    assert len(got) == 2
    assert {(r.median, r.mad) for r in got} == {(12.0, 1.5)}
    assert got[0].z == pytest.approx((1000 - 12) / (1.4826 * 1.5))


def test_merging_newer_answers_equals_a_full_rebuild(spark, odd_dir):
    from roadflow.sources import tables
    geocodes = tables.geocodes(spark, odd_dir)
    times = sorted(r.requested_at for r in geocodes.select("requested_at").collect())
    cut = times[len(times) // 2]
    older = geocodes.where(geocodes.requested_at < cut)
    newer = geocodes.where(geocodes.requested_at >= cut)
    stored = sites.address_history(older)
    merged = sites.merge_address_history(stored, newer)
    want = sites.address_history(geocodes)
    key = lambda r: (r.geohash, r.valid_from)
    got_rows = sorted(merged.collect(), key=key)
    want_rows = sorted(want.collect(), key=key)
    assert [tuple(r) for r in got_rows] == [tuple(r) for r in want_rows]


def test_text_behind_a_json_object_is_malformed(spark):
    from roadflow.streaming.live import is_json_object

    texts = {'{"a":1}': True, ' {"a":[1,{"b":2}]} ': True, '{"a":1} junk': False, '{"a":1}}': False,
             '{"a":1}]': False, '{"a":1}, {"b":2}': False, '[{"a":1}]': False, '"a"': False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "payload string")
    got = {r.payload: r.ok for r in rows.select("payload", is_json_object(F.col("payload")).alias("ok")).collect()}
    assert got == texts


def test_csv_timestamps_with_t_or_space(spark, scratch):
    from roadflow.sources.landing import read_monthly_csv

    head = "DATE_TIME,LONGITUDE,LATITUDE,GEOHASH,MINIMUM_SPEED,MAXIMUM_SPEED,AVERAGE_SPEED,NUMBER_OF_VEHICLES\n"
    path = f"{scratch}/traffic_density_202001.csv"
    with open(path, "w") as f:
        f.write(head + "2020-01-01T00:00:00,29,41,sxk9ab,1,2,3,4\n2020-01-01 01:00:00,29,41,sxk9ab,1,2,3,4\n")
    assert sorted(r.DATE_TIME.hour for r in read_monthly_csv(spark, path).collect()) == [0, 1]


def test_reissue_without_rows_empties_its_month(spark, tiny_dir):
    from roadflow.operators.staging import stage_readings
    from roadflow.plans.ingest import reload_reissued
    from roadflow.plans.staging import store_staged
    from roadflow.sinks.store import new_run_dir
    from roadflow.sources import tables

    path = f"{new_run_dir(spark, 'empty-reissue')}/staged"
    store_staged(stage_readings(tables.readings(spark, tiny_dir)), path)
    header = ("DATE_TIME,LONGITUDE,LATITUDE,GEOHASH,MINIMUM_SPEED,MAXIMUM_SPEED,AVERAGE_SPEED,"
              "NUMBER_OF_VEHICLES")
    feed = spark.createDataFrame([("traffic_density_202103_reissue_001.csv", 1, header)],
                                 "file_name string, line_no long, line string")
    for _ in range(2):
        batches = {r.batch for r in reload_reissued(spark, path, feed).select("batch").distinct().collect()}
        assert 202103 not in batches and 202102 in batches


def test_key_with_trailing_newline_is_not_canonical(spark):
    from roadflow.functions.geohash import CANONICAL_PATTERN

    rows = spark.createDataFrame([("sxk9bc",), ("sxk9bc\n",)], "k string")
    assert [r[0] for r in rows.select(F.col("k").rlike(CANONICAL_PATTERN)).collect()] == [True, False]


def test_repeats_are_counted_in_more_shares_for_more_readings(spark, monkeypatch):
    monkeypatch.setattr(quality, "READINGS_PER_SHARE", 10)
    rows = [(_h(i % 90), 28.5, None, "a", 1, 2, 3, 4, "traffic_density_202001.csv") for i in range(100)]
    counted = quality.dedupe_readings(raw(spark, rows))
    assert counted.rdd.getNumPartitions() == 11
    assert sorted(r.copies for r in counted.collect()) == [1] * 80 + [2] * 10
