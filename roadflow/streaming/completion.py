"""Completing the staged readings with live messages for hours that no monthly file holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import calendar_parts, hour_start
from roadflow.functions.geohash import site_key
from roadflow.operators.staging import MEASURES, STAGED_COLUMNS
from roadflow.plans.staging import STAGED_SCHEMA, read_staged
from roadflow.sinks.store import distinct_gathered, write_parquet
from roadflow.streaming.live import located, parsed_stream, read_appended, run_to_end, write_version

COMPLETED_SCHEMA = STAGED_SCHEMA + ", msg_id bigint"
_SITE_HOUR = ["site", "site_hour"]


def _with_site_hour(rows: DataFrame) -> DataFrame:
    """Adds the site and hour of a row, and the month as a number by which hours are stored."""
    hour = hour_start("date_time")
    return rows.select("*", site_key("geohash").alias("site"), hour.alias("site_hour"),
                       (F.year(hour) * 100 + F.month(hour)).alias("site_month"))


def store_file_hours(staged: DataFrame, path: str) -> None:
    """Store which hours of which sites the monthly files hold, by month."""
    hours = _with_site_hour(located(staged)).select(*_SITE_HOUR, "site_month")
    write_parquet(distinct_gathered(hours, ["site_month"]), path, ["site_month"])


def add_missing_hours(spark: SparkSession, parsed_path: str, hours_path: str, root: str) -> None:
    """Stream the messages of site-hours that no file holds into ``<root>/live_rows``.

    A micro-batch reads the stored hours of its own months only.  Its rows go
    to a folder of its own, so a batch that runs again replaces them, and the
    checkpoint keeps messages from being read twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        held = batch.sparkSession.read.schema(
            "site string, site_hour timestamp_ntz, site_month int").parquet(hours_path)
        months = [row.site_month for row in batch.select("site_month").distinct().collect()]
        missing = batch.join(held.where(F.col("site_month").isin(months)).drop("site_month"), _SITE_HOUR, "left_anti")
        write_version(missing.select(
            "date_time", *calendar_parts("date_time"), F.col("latitude").cast("float").alias("latitude"),
            F.col("longitude").cast("float").alias("longitude"), "geohash", *MEASURES,
            (F.year("date_time") * 100 + F.month("date_time")).alias("batch"), "msg_id"), f"{root}/live_rows", batch_id)

    run_to_end(_with_site_hour(located(parsed_stream(spark, parsed_path))).writeStream
               .option("checkpointLocation", f"{root}/_checkpoints/live_rows")
               .foreachBatch(handle).trigger(availableNow=True).start())


def read_completed(spark: SparkSession, staged_path: str, root: str) -> DataFrame:
    """The staged rows of the files, with a null ``msg_id``, and the live rows that complete them."""
    columns = [*STAGED_COLUMNS, "batch", "msg_id"]
    files = read_staged(spark, staged_path).withColumn("msg_id", F.lit(None).cast("long"))
    return files.select(*columns).unionByName(
        read_appended(spark, f"{root}/live_rows", COMPLETED_SCHEMA).select(*columns))
