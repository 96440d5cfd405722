"""The live-feed streams: reruns over the same checkpoints add nothing and lose nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadflow.plans import jobs
from roadflow.sinks.store import new_run_dir
from roadflow.streaming import live
from tests.support import assert_same_rows, spark_rows


def test_rerun_resumes_from_checkpoints_without_duplicates(spark, tiny_dir):
    root = new_run_dir(spark, "live-rerun-test")
    parsed, quarantine = live.parse_live_feed(spark, tiny_dir, root)
    first = spark_rows(live.read_parsed(spark, parsed))
    first_bad = spark.read.parquet(quarantine).count()
    counts = spark_rows(live.hourly_site_counts(spark, parsed, root))
    latest = spark_rows(live.latest_per_site(spark, parsed, root))
    sessions = spark_rows(live.sensor_sessions(spark, parsed, root))
    live.parse_live_feed(spark, tiny_dir, root)
    assert_same_rows(spark_rows(live.read_parsed(spark, parsed)), first)
    assert spark.read.parquet(quarantine).count() == first_bad
    assert_same_rows(spark_rows(live.hourly_site_counts(spark, parsed, root)), counts)
    assert_same_rows(spark_rows(live.latest_per_site(spark, parsed, root)), latest)
    assert_same_rows(spark_rows(live.sensor_sessions(spark, parsed, root)), sessions)


def test_one_row_per_message_id(spark, odd_dir):
    parsed = jobs.live_parse_messages(spark, odd_dir)
    assert parsed.count() == parsed.select("msg_id").distinct().count()
    bad = jobs.live_malformed_messages(spark, odd_dir)
    assert bad.count() == bad.select("msg_id").distinct().count()
    assert parsed.join(bad, "msg_id").count() == 0


def test_feed_in_several_files_and_batches_equals_one_pass(spark, tiny_dir, scratch):
    """Files read in reverse order hold late, early and out-of-order messages."""
    from roadflow.sources import tables
    from roadflow.streaming import live

    feed = tables.live_readings(spark, tiny_dir)
    folder, root = f"{scratch}/data", f"{scratch}/run"
    days = sorted(r.d for r in feed.selectExpr("to_date(received_at) AS d").distinct().collect())
    for part in (days[1::2], days[::2]):
        chosen = feed.where(F.to_date("received_at").isin(part))
        chosen.coalesce(1).write.mode("append").parquet(f"{folder}/live_readings.parquet")
        parsed, _ = live.parse_live_feed(spark, folder, root)
        counts = live.late_policy_counts(spark, parsed, root)
    whole, _ = live.parse_live_feed(spark, tiny_dir, f"{scratch}/whole")
    want = live.late_policy_counts(spark, whole, f"{scratch}/whole")
    assert live.read_parsed(spark, parsed).count() == live.read_parsed(spark, whole).count() > 0
    assert sorted(map(str, counts.collect())) == sorted(map(str, want.collect()))


def _feed(spark, folder, messages):
    """Adds a file of made-up messages (id, arrival, payload) to the feed."""
    spark.createDataFrame([(i, at, "sxk9aa", payload) for i, at, payload in messages],
                          "msg_id long, received_at string, geohash string, payload string").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(
        f"{folder}/live_readings.parquet")


def _payload(hour, vehicles):
    return f'{{"date_time": "2022-12-01T{hour:02d}:00:00", "geohash": "sxk9aa", "number_of_vehicles": {vehicles}}}'


def test_windows_close_once_and_leave_no_state(spark, scratch):
    folder, root = f"{scratch}/data", f"{scratch}/run"

    def counts():
        parsed, _ = live.parse_live_feed(spark, folder, root)
        rows = live.late_policy_counts(spark, parsed, root).collect()
        return {r.window_start.hour: (r.accepted, r.late, r.vehicles) for r in rows}

    def stored(name, schema=live.LATE_POLICY_SCHEMA):
        rows = live.read_appended(spark, f"{root}/late_policy_counts/{name}", schema).collect()
        return [(r.window_start.hour, r.accepted, r.late, r.vehicles) for r in rows]

    def open_hours():
        rows = live.read_keyed(spark, f"{root}/late_policy_counts/open", live.OPEN_WINDOW_SCHEMA).collect()
        return {r.window_start.hour for r in rows if r.window_start}

    _feed(spark, folder, [(1, "2022-12-01 05:10:00", _payload(5, 10)), (2, "2022-12-01 06:10:00", _payload(5, 1))])
    assert counts() == {5: (2, 0, 11)}
    assert (stored("closed"), open_hours()) == ([], {5})
    _feed(spark, folder, [(3, "2022-12-01 08:00:01", _payload(7, 4)), (4, "2022-12-01 09:00:00", _payload(5, 7))])
    assert counts() == {5: (2, 1, 11), 7: (1, 0, 4)}
    assert (stored("closed"), stored("late"), open_hours()) == ([(5, 2, 0, 11)], [(5, 0, 1, None)], {7})
    _feed(spark, folder, [(5, "2022-12-02 00:00:00", _payload(5, 7)), (2, "2022-12-01 06:10:00", _payload(5, 1))])
    assert counts() == {5: (2, 2, 11), 7: (1, 0, 4)}  # a redelivered message counts for nothing
    assert (sorted(stored("closed")), open_hours()) == ([(5, 2, 0, 11), (7, 1, 0, 4)], set())
    assert counts() == {5: (2, 2, 11), 7: (1, 0, 4)}


def test_completion_adds_only_hours_without_a_file_and_nothing_twice(spark, scratch):
    from roadflow.operators.staging import STAGED_COLUMNS
    from roadflow.plans.staging import store_staged
    from roadflow.streaming import completion

    folder, root = f"{scratch}/data", f"{scratch}/run"
    row = spark.range(1).selectExpr("TIMESTAMP_NTZ '2022-12-01 05:30:00' AS date_time", "' SXK9AA' AS geohash", "202212 AS batch")
    nothing = [F.lit(None).cast("float" if c.endswith("tude") else "int").alias(c)
               for c in STAGED_COLUMNS if c not in ("date_time", "geohash")]
    store_staged(row.select("*", *nothing), f"{root}/staged")
    completion.store_file_hours(row, f"{root}/hours")

    def added():
        parsed, _ = live.parse_live_feed(spark, folder, root)
        completion.add_missing_hours(spark, parsed, f"{root}/hours", root)
        rows = completion.read_completed(spark, f"{root}/staged", root).collect()
        assert sum(r.msg_id is None for r in rows) == 1
        return sorted(r.msg_id for r in rows if r.msg_id is not None)

    _feed(spark, folder, [(1, "2022-12-01 05:10:00", _payload(5, 10)), (2, "2022-12-01 06:10:00", _payload(6, 1)),
                          (3, "2022-12-01 06:10:00", _payload(6, 1))])
    assert added() == [2, 3]
    _feed(spark, folder, [(3, "2022-12-01 06:10:00", _payload(6, 1)), (4, "2022-12-01 09:00:00", _payload(7, 7))])
    assert added() == [2, 3, 4]
    assert added() == [2, 3, 4]
