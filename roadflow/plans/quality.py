"""Quality jobs that store their split of the readings.

Readings are classified in one scan and written once, partitioned by outcome
(``clean`` or the failed check), so quarantined and clean rows are stored
apart without a second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import batch_of_file
from roadflow.operators.quality import (
    READING_COLUMNS, classify_readings, clean_from_classified, reason_counts,
)

CLEAN_COLUMNS = ["date_time", "latitude", "longitude", "geohash", "minimum_speed",
                 "maximum_speed", "average_speed", "number_of_vehicles", "source_file"]


def store_classified(readings: DataFrame, path: str) -> DataFrame:
    """Write readings partitioned by ``outcome`` and return the stored, classified rows."""
    classified = classify_readings(readings).select(
        *READING_COLUMNS, F.coalesce("reason", F.lit("clean")).alias("outcome"))
    # Dealt out first, so that no task sorts a whole large file by outcome.
    classified.repartition(*READING_COLUMNS).write.mode("overwrite").partitionBy("outcome").parquet(path)
    spark = readings.sparkSession
    # The reason comes from the partition column alone, so a filter on it prunes folders.
    return (spark.read.schema(classified.schema).option("basePath", path).parquet(path)
            .select(*READING_COLUMNS, F.nullif("outcome", F.lit("clean")).alias("reason")))


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def store_clean(classified: DataFrame, path: str) -> DataFrame:
    """Write clean readings partitioned by source month and return the stored rows.

    The shuffle that finds repeats also gathers rows by month, a month over
    several tasks, so the number of files follows the data and not tasks times months.
    """
    clean = clean_from_classified(classified).withColumn("batch", batch_of_file("source_file"))
    clean.write.mode("overwrite").partitionBy("batch").parquet(path)
    spark = classified.sparkSession
    return (spark.read.schema(clean.schema).option("basePath", path).parquet(path)
            .select(*CLEAN_COLUMNS))


def counts_per_reason(classified: DataFrame) -> DataFrame:
    return reason_counts(classified)
