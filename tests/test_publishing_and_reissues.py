"""Named tables, appended and compared months, and addresses from the nearest known cell."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadflow.functions.geohash import ALPHABET, with_cell_bounds
from roadflow.operators.gazetteer import locate_all_sites
from roadflow.operators.reissues import COMPARED_COLUMNS, reissue_diff
from roadflow.operators.staging import stage_readings
from roadflow.plans import ingest, jobs, named_tables
from roadflow.plans.enrichment import enrichment_of
from roadflow.plans.staging import append_staged, read_staged, store_staged
from roadflow.sinks.store import new_run_dir, write_counted, write_parquet
from roadflow.sources import tables
from tests.support import assert_same_rows, spark_rows


def test_named_tables_hold_the_reports_in_any_format_and_replace_each_other(spark, tiny_dir, scratch):
    e = enrichment_of(spark, tiny_dir, "named-tables-test")
    names = {"reports_full": "trips", "reports_overall": "city"}
    first = named_tables.publish_named_tables(e, scratch, "traffic_test", names, "orc").collect()
    assert {r.table_name for r in first} == {f"traffic_test.{n}" for n in (
        "trips", "reports_avg", "reports_district", "reports_location", "city")}
    stored = spark.table("traffic_test.trips").select(*e.enriched.columns)
    assert_same_rows(spark_rows(stored), spark_rows(e.enriched))
    assert spark.sql("SHOW PARTITIONS traffic_test.trips").count() > 12
    again = named_tables.publish_named_tables(e, scratch, "traffic_test", names, "parquet").collect()
    assert [r.row_count for r in again] == [r.row_count for r in first]
    assert {r.format for r in again} == {"parquet"}
    assert "parquet" in spark.sql("DESCRIBE EXTENDED traffic_test.trips").where(
        "col_name = 'Provider'").first().data_type.lower()
    assert_same_rows(spark_rows(spark.table("traffic_test.trips").select(*e.enriched.columns)), spark_rows(e.enriched))


def test_a_failed_publish_leaves_the_old_table_and_foreign_tables_are_refused(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS traffic_test")
    named_tables.save_as_table(spark.range(3), "traffic_test", "kept", scratch, "parquet")
    with pytest.raises(Exception, match="broken row"):
        named_tables.save_as_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(
            F.raise_error(F.lit("broken row"))).alias("id")), "traffic_test", "kept", scratch, "parquet")
    assert spark.table("traffic_test.kept").count() == 3
    spark.sql("DROP TABLE IF EXISTS traffic_test.theirs")
    spark.range(2).write.saveAsTable("traffic_test.theirs")
    with pytest.raises(ValueError):
        named_tables.save_as_table(spark.range(3), "traffic_test", "theirs", scratch, "parquet")
    assert spark.table("traffic_test.theirs").count() == 2


def test_rows_are_counted_while_they_are_written(spark, scratch):
    for n in (0, 1000):
        rows = spark.range(n).repartition(5)
        assert write_counted(rows, lambda df: write_parquet(df, f"{scratch}/n{n}")) == n
        assert spark.read.schema("id long").parquet(f"{scratch}/n{n}").count() == n


def test_appending_leaves_stored_files_and_adds_rows_every_time(spark, tiny_dir, scratch):
    from pathlib import Path

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(scratch, "staged").rglob("*.parquet")}

    path = f"{scratch}/staged"
    store_staged(stage_readings(tables.readings(spark, tiny_dir)), path)
    parsed, _ = ingest.parse_feed(tables.feed_lines(spark, tiny_dir), scratch)
    before, n_old, n_new = files(), read_staged(spark, path).count(), parsed.count()
    for times in (1, 2):
        append_staged(parsed, path)
        assert before.items() <= files().items()
        assert read_staged(spark, path).count() == n_old + times * n_new
    broken = parsed.withColumn("hour", F.when(F.col("line_no") > 20, F.raise_error(F.lit("broken row"))).cast("int"))
    held = files()
    with pytest.raises(Exception, match="broken row"):
        append_staged(broken, path)
    assert files() == held


def _bag(rng: random.Random, n: int):
    """Made-up rows of few distinct values, so that many repeat or share their site and hour."""
    return [(rng.choice([202103, 202205]), rng.choice([None, "2021-03-01 10:00:00", "2021-03-01 10:30:00", "2021-03-02 00:00:00"]),
             rng.choice([None, "sxk9aa", "SXK9AA ", "sxk9ab", "GEOHASH"]), rng.choice([None, 41.0]), 29.0, 1, 2,
             rng.choice([None, 30]), 5) for _ in range(n)]


@pytest.mark.parametrize("seed,n_old,n_new", [(1, 300, 280), (2, 50, 400), (3, 0, 30), (4, 30, 0)])
def test_reissue_diff_pairs_rows_as_a_greedy_matching_does(spark, seed, n_old, n_new):
    rng = random.Random(seed)
    old, new = _bag(rng, n_old), [r for r in _bag(rng, n_new) if r[2] != "GEOHASH"]
    schema = ("batch int, t string, geohash string, latitude float, longitude float, minimum_speed int, "
              "maximum_speed int, average_speed int, number_of_vehicles int")

    def frame(rows):
        return spark.createDataFrame(rows, schema).withColumn("date_time", F.col("t").cast("timestamp_ntz")).select(
            "batch", *COMPARED_COLUMNS)

    batches = spark.createDataFrame([(202103,), (202205,), (202301,)], "batch int")
    got = {r.batch: tuple(r)[1:] for r in reissue_diff(frame(old), frame(new), batches).collect()}
    for batch in (202103, 202205, 202301):
        a = Counter(r for r in old if r[0] == batch and r[2] != "GEOHASH")
        b = Counter(r for r in new if r[0] == batch)
        same = a & b

        def left(rows):
            return Counter((r[1] and r[1][:13], r[2] and r[2].strip().lower()) for r in (rows - same).elements())

        only_a, only_b = left(a), left(b)
        changed = sum((only_a & only_b).values())
        assert got[batch] == (sum(a.values()), sum(b.values()), sum(same.values()), changed,
                              sum(only_a.values()) - changed, sum(only_b.values()) - changed)


def test_a_reissue_with_the_same_rows_changes_no_report(spark, tiny_dir, scratch):
    """The re-issued lines are written from the loaded months, in the order of the file's fields."""
    readings = tables.readings(spark, tiny_dir).where("GEOHASH <> 'GEOHASH' OR GEOHASH IS NULL")
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (
        "DATE_TIME", "LONGITUDE", "LATITUDE", "GEOHASH", "MINIMUM_SPEED", "MAXIMUM_SPEED", "AVERAGE_SPEED", "NUMBER_OF_VEHICLES")]
    month = readings.where("SOURCE_FILE = 'traffic_density_202103.csv'")
    lines = month.where("DATE_TIME IS NOT NULL AND GEOHASH = lower(trim(GEOHASH))")
    kept = readings.where("SOURCE_FILE <> 'traffic_density_202103.csv'").unionByName(lines)
    kept.write.parquet(f"{scratch}/readings.parquet")
    lines.select(F.lit("traffic_density_202103_reissue_001.csv").alias("file_name"),
                 F.monotonically_increasing_id().alias("line_no"), F.concat_ws(",", *fields).alias("line")
                 ).write.parquet(f"{scratch}/feed_lines.parquet")
    for name in ("geocodes", "districts"):
        tables.read_table(spark, tiny_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    assert lines.count() > 50
    assert jobs.report_revisions(spark, scratch).count() == 0
    diff = jobs.reissue_diff(spark, scratch).first()
    assert diff.unchanged == diff.old_rows == diff.new_rows == lines.count()


def _haversine(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("n_known", [0, 1, 150])
def test_nearest_known_cell_equals_a_search_of_all(spark, n_known):
    """Cells all over the globe, some next to each other, so near, far and tied neighbours occur."""
    rng = random.Random(n_known)
    near = ["sxk9" + a + b for a in ALPHABET[:6] for b in ALPHABET]
    pool = near + ["".join(rng.choice(ALPHABET) for _ in range(6)) for _ in range(200)]
    sites = rng.sample(pool, 120) + ["000000", "zzzzzz", "bpbpbp"]
    known = rng.sample(pool, n_known)
    keys = [s.upper() + " " if i % 7 == 0 else s for i, s in enumerate(sites)] + ["GEOHASH", "ailo12", None, ""]
    readings = spark.createDataFrame([(k,) for k in keys], "GEOHASH string")
    addresses = spark.createDataFrame([(k, f"street {k}") for k in known] + [("sxk900", None), ("SXK900", "x")],
                                      "geohash string, location string")
    got = {r.geohash: r for r in locate_all_sites(readings, addresses, new_run_dir(spark, "nearest-test")).collect()}
    assert got.keys() == set(keys[:len(sites)])
    centres = {r.g: (math.radians(r.lat), math.radians(r.lon)) for r in with_cell_bounds(
        spark.createDataFrame([(c,) for c in {*sites, *known}], "g string"), "g").selectExpr(
        "g", "(_cell_lat_min + _cell_lat_max) / 2 AS lat", "(_cell_lon_min + _cell_lon_max) / 2 AS lon").collect()}
    for key, site in zip(keys, sites):
        if not known:
            assert got[key][1:] == (None, None, None)
            continue
        distances = {k: _haversine(centres[site], centres[k]) for k in known}
        least = min(distances.values())
        want = min(k for k, d in distances.items() if d < least + 1e-6)
        assert (got[key].address_cell, got[key].location) == (want, f"street {want}")
        assert got[key].distance_km == pytest.approx(distances[want], abs=1e-6)
