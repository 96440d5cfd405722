"""Plan shapes and the large-input paths of size-checked joins."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from roadflow.operators import reports
from roadflow.operators.enrich import enrich
from roadflow.operators.joins import join_small_side, substring_join
from roadflow.operators.quality import clean_readings, dedupe_readings
from roadflow.operators.sites import located_sites, site_addresses, site_centroids
from roadflow.operators.staging import stage_readings
from roadflow.operators.timeseries import hourly_gap_fill
from roadflow.plans import jobs
from roadflow.plans.enrichment import enrichment_of
from roadflow.plans.quality import quarantine, store_classified
from roadflow.sinks.store import gathered
from roadflow.sources import tables
from tests.support import assert_same_rows, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_broadcasts_prunes_and_stays_in_the_jvm(spark, tiny_dir):
    plan = _plan(reports.report_district_monthly(jobs.enriched_of(spark, tiny_dir, "plan_test")))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan
    assert "LATITUDE" not in plan and "SOURCE_FILE" not in plan


def test_salted_join_equals_broadcast_join(spark, tiny_dir):
    e = enrichment_of(spark, tiny_dir, "salted-join-test")
    small = spark_rows(enrich(e.staged, e.tagged, e.tagged_rows))
    salted = join_small_side(
        e.staged.select("date_time", "year", "month", "hour", "geohash", "minimum_speed",
                        "maximum_speed", "average_speed", "number_of_vehicles"),
        e.tagged, "geohash", "inner", max_broadcast_rows=0, salts=7)
    plan = _plan(salted)
    assert "BroadcastHashJoin" not in plan or "_salt" in plan
    got = spark_rows(salted.select(*e.enriched.columns))
    assert_same_rows(got, small)


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
def test_salted_join_keeps_join_semantics(spark, how):
    big = spark.createDataFrame([(k, i) for i, k in enumerate("aaaaabbc")] + [(None, 99)],
                                "k string, i int")
    small = spark.createDataFrame([("a", 1), ("c", 3), ("d", 4)], "k string, v int")
    want = spark_rows(big.join(small, "k", how))
    got = spark_rows(join_small_side(big, small, "k", how, max_broadcast_rows=0, salts=3))
    assert_same_rows(got, want)


def test_blocked_substring_join_equals_nested_loop(spark, tiny_dir):
    staged = stage_readings(tables.readings(spark, tiny_dir))
    located = located_sites(site_centroids(staged), site_addresses(tables.geocodes(spark, tiny_dir)))
    districts = tables.districts(spark, tiny_dir)
    loop = substring_join(located, districts, "location", "district")
    blocked = substring_join(located, districts, "location", "district", max_broadcast_rows=0)
    cols = ["geohash", "district"]
    assert_same_rows(spark_rows(blocked.select(*cols)), spark_rows(loop.select(*cols)))


def test_an_empty_pattern_occurs_in_every_text_by_both_ways(spark):
    texts = spark.createDataFrame([("abcdef",), ("",), (None,)], "text string")
    patterns = spark.createDataFrame([("",), ("cde",), (None,)], "pattern string")
    for limit in (0, 10):
        got = substring_join(texts, patterns, "text", "pattern", max_broadcast_rows=limit).collect()
        assert sorted(map(tuple, got)) == [("", ""), ("abcdef", ""), ("abcdef", "cde")]


def test_quarantined_rows_are_read_from_their_own_folders(spark, tiny_dir, scratch):
    stored = store_classified(tables.readings(spark, tiny_dir), f"{scratch}/classified")
    assert re.search(r"PartitionFilters: \[[^\]]*outcome", _plan(quarantine(stored)))


def test_a_salted_side_is_never_broadcast(spark):
    big = spark.range(100).select(F.col("id").alias("k"), F.col("id").alias("v"))
    small = spark.range(50).select(F.col("id").alias("k"), F.lit(1).alias("w"))
    for extra in (None, F.col("v") >= F.col("w")):
        joined = join_small_side(big, small, "k", max_broadcast_rows=10, extra=extra)
        assert "Broadcast" not in _plan(joined)
        assert joined.count() == (50 if extra is None else 49)


@pytest.mark.parametrize("operator", [dedupe_readings, clean_readings])
def test_readings_are_dealt_out_once_before_repeats_are_joined(spark, tiny_dir, operator):
    plan = _plan(operator(tables.readings(spark, tiny_dir)))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def test_a_gap_filled_series_needs_no_join(spark, tiny_dir):
    assert "Join" not in _plan(hourly_gap_fill(tables.readings(spark, tiny_dir)))


def test_a_stored_month_is_spread_over_tasks(spark):
    rows = spark.range(0, 10_000, 1, 1).select("id", F.lit(202001).alias("batch"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in gathered(rows, ["batch"]).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 10_000 and max(sizes) < 5_000
