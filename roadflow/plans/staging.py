"""Storing staged readings by batch, and the monthly file manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import month_file_name
from roadflow.operators.staging import STAGED_COLUMNS
from roadflow.sinks.store import gathered

STAGED_SCHEMA = ("date_time timestamp_ntz, year int, month int, hour int, latitude float, "
                 "longitude float, geohash string, minimum_speed int, maximum_speed int, "
                 "average_speed int, number_of_vehicles int, batch int")

DEFAULT_YEARS = (2020, 2021, 2022)
DEFAULT_MONTHS = tuple(range(1, 13))


def store_staged(staged: DataFrame, path: str, file_per_batch: bool = False) -> None:
    """Write staged rows partitioned by batch, replacing only the batches present.

    Loading a month again replaces that month's partition and leaves every
    other batch as it was, so reruns and reloads never duplicate rows.  Rows
    read from one file per batch (``file_per_batch``) lie together already and
    are written where they are read; others are gathered first.
    """
    rows = staged.select(*STAGED_COLUMNS, "batch")
    ((rows if file_per_batch else gathered(rows, ["batch"])).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def append_staged(staged: DataFrame, path: str) -> None:
    """Add rows to the store; everything already there stays as it is.

    New files go beside the old ones and become visible when the whole write
    commits, so retried tasks and a failed write add nothing.  Appending the
    same rows again adds them once more.
    """
    (gathered(staged.select(*STAGED_COLUMNS, "batch"), ["batch"])
     .write.mode("append").partitionBy("batch").parquet(path))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The stored staged rows with ``batch`` read back from the partition folders."""
    return (spark.read.schema(STAGED_SCHEMA).option("basePath", path).parquet(path)
            .select(*STAGED_COLUMNS, "batch"))


def month_manifest(spark: SparkSession, years: Sequence[int] = DEFAULT_YEARS,
                   months: Sequence[int] = DEFAULT_MONTHS) -> DataFrame:
    """One row per chosen year and month: year, month, file_name, batch."""
    ys = spark.createDataFrame([(int(y),) for y in years], "year int")
    ms = F.explode(F.array(*[F.lit(int(m)) for m in months])).alias("month")
    grid = ys.select("year", ms)
    return grid.select("year", "month",
                       month_file_name(F.col("year"), F.col("month")).alias("file_name"),
                       (F.col("year") * 100 + F.col("month")).cast("int").alias("batch"))


def monthly_file_manifest(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest with how many rows each expected file has loaded (0 when none)."""
    loaded = readings.groupBy(F.col("SOURCE_FILE").alias("file_name")).agg(
        F.count(F.lit(1)).alias("loaded_rows"))
    return (manifest.join(loaded, "file_name", "left")
            .select("year", "month", "file_name", "batch",
                    F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows")))


def source_file_uris(readings: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                     months: Sequence[int] = DEFAULT_MONTHS,
                     base: str = "https://data.example.org/download") -> DataFrame:
    """The URI of each expected monthly file, and whether no reading names it as its source yet."""
    expected = month_manifest(readings.sparkSession, years, months).distinct().withColumn(
        "uri", F.concat_ws("/", F.lit(base), "year", "file_name"))
    loaded = readings.select(F.col("SOURCE_FILE").alias("file_name"), F.lit(True).alias("loaded")).distinct()
    return expected.join(loaded, "file_name", "left").select(
        "year", "month", "file_name", "uri", F.col("loaded").isNull().alias("to_fetch"))
