"""Reading the input tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of whatever a job
selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
FEED_LINES = "feed_lines"
LIVE_READINGS = "live_readings"
GEOCODES = "geocodes"
DISTRICTS = "districts"
FAULT_REPORTS = "fault_reports"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named table of a data folder (SRC-4 style Parquet scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LIVE_READINGS)


def geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GEOCODES)


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district dimension: one ``district`` string per row."""
    return read_table(spark, data_dir, DISTRICTS).select("district")


def fault_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FAULT_REPORTS)
