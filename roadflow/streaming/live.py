"""The live feed: parsing, quarantine and stateful per-site and per-district views.

The raw feed is read as a stream.  A first pair of streaming queries parses
each message and writes typed readings and the quarantine of unparseable
messages to Parquet sinks (exactly once, through the sinks' commit logs);
downstream views read the parsed table as a stream in turn.  Every query
keeps a checkpoint, so a stopped query resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.functions.calendar import as_instant, as_wall_time, hour_start, wall_time
from roadflow.operators.joins import join_small_side
from roadflow.operators.timeseries import value_at_rank

LIVE_SCHEMA = "msg_id bigint, received_at timestamp_ntz, geohash string, payload string"
PARSED_COLUMNS = ["msg_id", "received_at", "date_time", "geohash", "latitude", "longitude",
                  "minimum_speed", "maximum_speed", "average_speed", "number_of_vehicles"]
PARSED_SCHEMA = ("msg_id bigint, received_at timestamp_ntz, date_time timestamp_ntz, "
                 "geohash string, latitude double, longitude double, minimum_speed int, "
                 "maximum_speed int, average_speed int, number_of_vehicles int")
QUARANTINE_COLUMNS = ["msg_id", "received_at", "geohash", "payload"]
_PAYLOAD_FIELDS = ("date_time", "geohash", "latitude", "longitude", "minimum_speed",
                   "maximum_speed", "average_speed", "number_of_vehicles")


def live_stream(spark: SparkSession, folder: str, name: str = "live_readings") -> DataFrame:
    """The live feed table ``<folder>/<name>.parquet``, a file or a folder of files, as a stream."""
    reader, table = spark.readStream.schema(LIVE_SCHEMA), f"{folder.rstrip('/')}/{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def is_json_object(payload: Column) -> Column:
    """True when the whole payload is one JSON object.

    The parser stops after the first value, so text behind the object shows
    only where the payload is put into an array and into another object: no
    text can continue both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    inner = F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(payload).isNotNull() & alone & inner, F.lit(False))


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def parse_payload(messages: DataFrame) -> DataFrame:
    """Typed readings from valid JSON payloads (batch or stream).

    Fields are read as text first, so one bad field never voids the others:
    integers accept a JSON integer or a string holding only an integer, and
    date_time accepts only ``YYYY-MM-DDTHH:MM:SS``.
    """
    schema = ", ".join(f"{f} string" for f in _PAYLOAD_FIELDS)
    j = F.from_json(F.col("payload"), schema)
    parsed = messages.where(is_json_object(F.col("payload"))).select(
        "msg_id", "received_at", j.alias("j"))
    dt_text = F.col("j.date_time")
    return parsed.select(
        "msg_id", "received_at",
        F.when(dt_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
               F.regexp_replace(dt_text, "T", " ").try_cast("timestamp_ntz")).alias("date_time"),
        F.col("j.geohash").alias("geohash"),
        F.col("j.latitude").try_cast("double").alias("latitude"),
        F.col("j.longitude").try_cast("double").alias("longitude"),
        *[_integer(F.col(f"j.{f}")).alias(f) for f in _PAYLOAD_FIELDS[4:]])


def malformed(messages: DataFrame) -> DataFrame:
    return messages.where(~is_json_object(F.col("payload"))).select(*QUARANTINE_COLUMNS)


def _dedupe(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies.

    A first copy may be read at any time, so the ids seen stay in the query's
    state; a cluster keeps them on disk with the RocksDB state store.
    """
    return messages.dropDuplicates(["msg_id"])


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def parse_live_feed(spark: SparkSession, folder: str, root: str) -> tuple[str, str]:
    """Stream the feed into ``<root>/parsed`` and ``<root>/quarantine``; return both paths.

    Both are Parquet sinks, which commit each micro-batch exactly once; with
    the checkpoints below ``root`` a rerun resumes without loss or duplicates.
    """
    feed = _dedupe(live_stream(spark, folder))
    parsed_q = (parse_payload(feed).writeStream.format("parquet")
                .option("checkpointLocation", f"{root}/_checkpoints/parsed")
                .outputMode("append").trigger(availableNow=True).start(f"{root}/parsed"))
    run_to_end(parsed_q)
    bad_q = (malformed(feed).writeStream.format("parquet")
             .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
             .outputMode("append").trigger(availableNow=True).start(f"{root}/quarantine"))
    run_to_end(bad_q)
    return f"{root}/parsed", f"{root}/quarantine"


def parsed_stream(spark: SparkSession, parsed_path: str) -> DataFrame:
    return spark.readStream.schema(PARSED_SCHEMA).parquet(parsed_path)


def read_parsed(spark: SparkSession, parsed_path: str) -> DataFrame:
    return spark.read.schema(PARSED_SCHEMA).parquet(parsed_path).select(*PARSED_COLUMNS)


def located(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("geohash").isNotNull() & F.col("date_time").isNotNull())


# --- keyed tables upserted per micro-batch ---

def stored_versions(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """The numbers of the micro-batches (below ``before`` only) that wrote a folder of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    versions = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(hpath)
                if s.getPath().getName().startswith("version=")]
    return sorted(v for v in versions if before is None or v < before)


def read_keyed(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The latest version of a keyed table (versions below ``before`` only), or None."""
    versions = stored_versions(spark, path, before)
    return spark.read.schema(schema).parquet(f"{path}/version={versions[-1]}") if versions else None


def read_appended(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows that all micro-batches (below ``before`` only) added to a table; none if it has no rows yet."""
    versions = stored_versions(spark, path, before)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/version={v}" for v in versions])


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what micro-batch ``batch_id`` gives; a replay of the batch writes the same folder again."""
    df.write.mode("overwrite").parquet(f"{path}/version={batch_id}")


def upsert_batch(path: str, keys: list[str], schema: str,
                 combine: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that merges each micro-batch into a versioned keyed table.

    Batch n reads the latest version below n, merges, and overwrites version
    n, so replaying a batch after a restart writes the same version again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_keyed(spark, path, schema, before=batch_id)
        merged = combine(current, batch) if current is not None else batch
        write_version(merged, path, batch_id)
    return handle


def replace_keys(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that replaces the rows of every key present in the batch."""
    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        return current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    return combine


def upsert_stream(updates: DataFrame, table: str, checkpoint: str, keys: list[str], schema: str,
                  combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Run an aggregation in update mode, merging each batch's updated rows into ``table``.

    Update mode emits every group whose value changed, so the table holds the
    final result however the input is split into micro-batches.
    """
    q = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(upsert_batch(table, keys, schema, combine or replace_keys(keys)))
         .trigger(availableNow=True).start())
    run_to_end(q)


def accumulate_stream(messages: DataFrame, totals: Callable[[DataFrame], DataFrame], table: str,
                      checkpoint: str, keys: list[str], schema: str) -> None:
    """Add the ``totals`` of each micro-batch to the stored ones.

    The sums live in the table, so the query needs no streaming state, and a
    message counts whenever it is read.
    """
    def add(current: DataFrame, batch: DataFrame) -> DataFrame:
        return current.unionByName(batch).groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in current.columns if c not in keys])

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, keys, schema, add)(totals(batch), batch_id)

    run_to_end(messages.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(handle).trigger(availableNow=True).start())


# --- views ---

def hourly_site_counts(spark: SparkSession, parsed_path: str, root: str) -> DataFrame:
    """Messages, vehicles and mean speed per site and event hour, accepting all late data.

    The aggregation has no watermark, so a message counts however late it
    comes; each micro-batch's updated groups replace their rows in the table.
    """
    schema = ("geohash string, window_start timestamp_ntz, messages bigint, vehicles bigint, "
              "avg_average_speed double")
    agg = (located(parsed_stream(spark, parsed_path))
           .groupBy("geohash", F.window("date_time", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("messages"),
                F.sum("number_of_vehicles").cast("long").alias("vehicles"),
                F.avg("average_speed").alias("avg_average_speed"))
           .select("geohash", F.col("w.start").alias("window_start"), "messages", "vehicles",
                   "avg_average_speed"))
    table = f"{root}/hourly_site_counts"
    upsert_stream(agg, table, f"{root}/_checkpoints/hourly_site_counts", ["geohash", "window_start"],
                  schema)
    return read_keyed(spark, table, schema)


LATE_POLICY_SCHEMA = ("geohash string, window_start timestamp_ntz, accepted bigint, late bigint, "
                      "vehicles bigint")
OPEN_WINDOW_SCHEMA = LATE_POLICY_SCHEMA + ", clock timestamp_ntz"


def _window_sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("geohash", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("accepted", "late", "vehicles")])


def late_policy_counts(spark: SparkSession, parsed_path: str, root: str,
                       allowance: str = "2 hours") -> DataFrame:
    """Hourly site counts accepting a message only within ``allowance`` after its hour closes.

    The only state is a table of open windows and the latest arrival seen.
    Once that arrival is past a window's allowance, the window's counts are
    written to ``closed`` and leave the state.  Late messages go to ``late`` as
    they come and never reopen a window.  Whether a message is late depends on
    its own arrival; should one that was on time be read after its window
    closed, as when files are read out of order, ``closed`` gets a further row
    for it, and the counts returned are sums over the rows of a window.
    """
    tables = {name: f"{root}/late_policy_counts/{name}" for name in ("open", "closed", "late")}
    ends = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {allowance}")
    on_time = F.col("received_at") <= ends
    messages = located(parsed_stream(spark, parsed_path)).withColumn("window_start", hour_start("date_time"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = batch.groupBy("geohash", "window_start").agg(
            F.count_if(on_time).alias("accepted"), F.count_if(~on_time).alias("late"),
            F.sum(F.when(on_time, F.col("number_of_vehicles"))).cast("long").alias("vehicles"),
            F.max("received_at").alias("clock")).persist()
        before = read_keyed(session, tables["open"], OPEN_WINDOW_SCHEMA, before=batch_id)
        known = counts if before is None else counts.unionByName(before)
        clock = known.agg(F.max("clock").alias("clock"))
        accepted = _window_sums(known.where("accepted > 0").withColumn("late", F.lit(0).cast("long")))
        timed = accepted.crossJoin(F.broadcast(clock))  # one row
        write_version(timed.where(F.col("clock") > ends).drop("clock"), tables["closed"], batch_id)
        write_version(counts.where("late > 0").select(
            "geohash", "window_start", F.lit(0).cast("long").alias("accepted"), "late",
            F.lit(None).cast("long").alias("vehicles")), tables["late"], batch_id)
        # A row without a window keeps the clock when no window is open.
        keeper = clock.select(*[F.lit(None).cast(t).alias(c) for c, t in (
            field.split() for field in LATE_POLICY_SCHEMA.split(", "))], "clock")
        write_version(timed.where(F.col("clock") <= ends).unionByName(keeper), tables["open"], batch_id)
        counts.unpersist()

    run_to_end(messages.writeStream.option("checkpointLocation", f"{root}/_checkpoints/late_policy_counts")
               .foreachBatch(handle).trigger(availableNow=True).start())
    still_open = read_keyed(spark, tables["open"], OPEN_WINDOW_SCHEMA)
    rows = read_appended(spark, tables["closed"], LATE_POLICY_SCHEMA).unionByName(
        read_appended(spark, tables["late"], LATE_POLICY_SCHEMA))
    if still_open is not None:
        rows = rows.unionByName(still_open.where("window_start IS NOT NULL").drop("clock"))
    return _window_sums(rows)


def latest_per_site(spark: SparkSession, parsed_path: str, root: str) -> DataFrame:
    """A keyed table with each site's latest message by event time, upserted per batch."""
    cols = ["geohash", "date_time", "msg_id", "received_at", "number_of_vehicles", "average_speed"]
    schema = ("geohash string, date_time timestamp_ntz, msg_id bigint, received_at timestamp_ntz, "
              "number_of_vehicles int, average_speed int")
    table = f"{root}/latest_per_site"

    def newest(rows: DataFrame) -> DataFrame:
        best = F.max(F.struct("date_time", "received_at", "msg_id", "number_of_vehicles",
                              "average_speed")).alias("b")
        return rows.groupBy("geohash").agg(best).select(
            "geohash", "b.date_time", "b.msg_id", "b.received_at", "b.number_of_vehicles",
            "b.average_speed")

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        return newest(current.unionByName(batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, ["geohash"], schema, merge)(newest(batch.select(*cols)), batch_id)

    q = (located(parsed_stream(spark, parsed_path)).writeStream
         .option("checkpointLocation", f"{root}/_checkpoints/latest_per_site")
         .foreachBatch(handle).trigger(availableNow=True).start())
    run_to_end(q)
    return read_keyed(spark, table, schema)


def merge_sessions(items: DataFrame, gap_hours: int) -> DataFrame:
    """Sessions from items (geohash, s, l, n): intervals or single messages with counts.

    An item opens a new session when it starts more than ``gap_hours`` after
    the latest end seen so far for its site.  Windows run per site over its
    sessions and new messages only.
    """
    w = Window.partitionBy("geohash").orderBy("s", "l")
    reach = F.max("l").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("s") > reach + F.expr(f"INTERVAL {gap_hours} HOURS")), 1) \
        .otherwise(0)
    marked = items.withColumn("_open", opens)
    grouped = marked.withColumn("_grp", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("geohash", "_grp").agg(
        F.min("s").alias("session_start"),
        (F.max("l") + F.expr("INTERVAL 1 HOUR")).alias("session_end"),
        F.sum("n").cast("long").alias("messages")).drop("_grp")


def sensor_sessions(spark: SparkSession, parsed_path: str, root: str,
                    gap_hours: int = 3) -> DataFrame:
    """Runs of a sensor's messages whose event hours are at most ``gap_hours`` apart.

    Sessions are kept in a keyed table rather than in streaming state: each
    micro-batch re-groups its messages together with the stored sessions of
    the sites it touches, which joins, extends or bridges sessions exactly.
    """
    schema = ("geohash string, session_start timestamp_ntz, session_end timestamp_ntz, "
              "messages bigint")
    table = f"{root}/sensor_sessions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.groupBy("geohash", F.col("date_time").alias("s")).agg(F.count("*").alias("n"))
                 .select("geohash", "s", F.col("s").alias("l"), "n"))
        current = read_keyed(batch.sparkSession, table, schema, before=batch_id)
        if current is None:
            merged = merge_sessions(fresh, gap_hours)
        else:
            sites = fresh.select("geohash").distinct()
            touched = current.join(sites, "geohash", "left_semi")
            kept = current.join(sites, "geohash", "left_anti")
            old = touched.select("geohash", F.col("session_start").alias("s"),
                                 (F.col("session_end") - F.expr("INTERVAL 1 HOUR")).alias("l"),
                                 F.col("messages").alias("n"))
            merged = kept.unionByName(merge_sessions(old.unionByName(fresh), gap_hours))
        write_version(merged, table, batch_id)

    q = (located(parsed_stream(spark, parsed_path)).writeStream
         .option("checkpointLocation", f"{root}/_checkpoints/sensor_sessions")
         .foreachBatch(handle).trigger(availableNow=True).start())
    run_to_end(q)
    return read_keyed(spark, table, schema)


def sliding_district_volume(spark: SparkSession, parsed_path: str, tagged: DataFrame,
                            root: str) -> DataFrame:
    """Vehicles per district in three-hour windows sliding by one hour.

    The stream joins the stored tagged-site table; a two-district site counts in
    both.  Messages count in all their windows however late they come.
    """
    msgs = parsed_stream(spark, parsed_path).where(F.col("date_time").isNotNull())
    joined = msgs.join(tagged.select("geohash", "district"), "geohash", "inner")

    def totals(batch: DataFrame) -> DataFrame:
        window = F.window(as_instant("date_time"), "3 hours", "1 hour")
        return (batch.groupBy("district", window.alias("w"))
                .agg(F.count("*").alias("messages"), F.sum("number_of_vehicles").cast("long").alias("vehicles"))
                .select("district", as_wall_time(F.col("w.start")).alias("window_start"), "messages", "vehicles"))

    schema = "district string, window_start timestamp_ntz, messages bigint, vehicles bigint"
    table = f"{root}/sliding_district_volume"
    accumulate_stream(joined, totals, table, f"{root}/_checkpoints/sliding_district_volume",
                      ["district", "window_start"], schema)
    return read_keyed(spark, table, schema)


def fault_alerts(spark: SparkSession, parsed_path: str, faults: DataFrame, root: str) -> DataFrame:
    """Live messages from sites with a fault report covering the message's hour.

    A stream-static join keyed on the site with a time-range condition.
    """
    reports = faults.select(
        F.col("geohash").alias("_fg"), "report_id", "fault_from", "fault_to",
        F.upper(F.trim("fault_code")).alias("fault_code"))
    reports = reports.where(F.col("fault_to").isNull() | (F.col("fault_to") > F.col("fault_from")))
    msgs = located(parsed_stream(spark, parsed_path))
    cond = ((F.col("geohash") == F.col("_fg")) & (F.col("fault_from") <= F.col("date_time"))
            & (F.col("fault_to").isNull() | (F.col("fault_to") > F.col("date_time"))))
    alerts = msgs.join(reports, cond, "inner").select(
        "msg_id", "geohash", "date_time", "report_id", "fault_code")
    out = f"{root}/fault_alerts"
    q = (alerts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/_checkpoints/fault_alerts")
         .trigger(availableNow=True).start(out))
    run_to_end(q)
    return spark.read.parquet(out)


def usual_speeds(readings: DataFrame, before: dt.datetime) -> DataFrame:
    """Mean speed per site and hour of day over the readings before a moment."""
    rows = readings.where(F.col("GEOHASH").isNotNull() & (F.col("DATE_TIME") < wall_time(before))
                          & (F.col("AVERAGE_SPEED") > 0))
    return rows.groupBy(F.col("GEOHASH").alias("geohash"), F.hour("DATE_TIME").alias("hour")).agg(
        F.avg("AVERAGE_SPEED").alias("usual_speed"))


def congestion_alerts(spark: SparkSession, parsed_path: str, usual: DataFrame, root: str,
                      share: float = 0.5) -> DataFrame:
    """Live messages whose speed is below ``share`` of what is usual for the site and hour of day.

    ``usual`` is a stored table with a row per site and hour of day.  Every
    message is judged once, however late it comes.
    """
    messages = located(parsed_stream(spark, parsed_path)).where("average_speed > 0").withColumn(
        "hour", F.hour("date_time"))
    alerts = join_small_side(messages, usual, ["geohash", "hour"]).where(
        F.col("average_speed") < share * F.col("usual_speed")).select(
        "msg_id", "geohash", "date_time", "average_speed", "usual_speed")
    out = f"{root}/congestion_alerts"
    run_to_end(alerts.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{root}/_checkpoints/congestion_alerts")
               .trigger(availableNow=True).start(out))
    return spark.read.schema(alerts.schema).parquet(out)


# --- reports over the parsed table ---

def arrival_delays(parsed: DataFrame) -> DataFrame:
    """Per event day: messages, late and early arrivals, largest and lower-median delay.

    The delay runs from the end of the message's hour to its arrival.  The
    lower median comes from a per-day histogram of delays, not a sort of rows.
    """
    msgs = parsed.where(F.col("date_time").isNotNull())
    hour_end = hour_start("date_time") + F.expr("INTERVAL 1 HOUR")
    delays = msgs.select(
        F.to_date("date_time").alias("day"),
        (F.timestamp_diff("MICROSECOND", hour_end, F.col("received_at")) / 1e6).alias("delay"))
    hist = delays.groupBy("day", "delay").agg(F.count(F.lit(1)).alias("c"))
    med = value_at_rank(hist, ["day"], "delay", {"median": F.ceil(F.col("n") / 2)})
    stats = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > 7200).alias("late"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.max("delay").alias("max_delay_s"))
    return stats.join(med.select("day", F.col("median").alias("median_delay_s")), "day").select(
        "day", "messages", "late", "early", "max_delay_s", "median_delay_s")


def file_reconciliation(parsed: DataFrame, readings: DataFrame, year: int = 2022,
                        month: int = 12) -> DataFrame:
    """Live messages against the monthly file's readings per site and hour."""
    live = located(parsed).groupBy("geohash", "date_time").agg(
        F.count(F.lit(1)).alias("live_msgs"),
        F.sum("number_of_vehicles").cast("long").alias("live_vehicles"))
    ts = F.col("DATE_TIME")
    files = (readings.where(F.col("GEOHASH").isNotNull() & ts.isNotNull()
                            & (F.year(ts) == year) & (F.month(ts) == month))
             .groupBy(F.col("GEOHASH").alias("geohash"), ts.alias("date_time"))
             .agg(F.count(F.lit(1)).alias("file_rows"),
                  F.sum("NUMBER_OF_VEHICLES").cast("long").alias("file_vehicles")))
    both = live.join(files, ["geohash", "date_time"], "full")
    lm = F.coalesce("live_msgs", F.lit(0)).cast("long")
    fr = F.coalesce("file_rows", F.lit(0)).cast("long")
    status = (F.when(fr == 0, "live_only").when(lm == 0, "file_only")
              .when((lm == fr) & F.col("live_vehicles").eqNullSafe(F.col("file_vehicles")), "equal")
              .otherwise("different"))
    return both.select("geohash", "date_time", lm.alias("live_msgs"), fr.alias("file_rows"),
                       "live_vehicles", "file_vehicles", status.alias("status"))
