"""Sampling and one-pass sketches over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.quality import READING_COLUMNS


def sample_readings(readings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each reading independently with probability ``fraction`` (Bernoulli sampling).

    The draw depends on the seed, the file's name and the row's place in it, so
    the same files give the same rows however Spark splits them.  ``readings``
    must come straight from a file scan.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return readings.where(drawn < F.lit(int(fraction * (1 << 40)))).select(*READING_COLUMNS)


def approx_heavy_sites(readings: DataFrame, report_share: float = 0.015,
                       counters: int = 10_000) -> DataFrame:
    """Sites holding a large share of readings, from one pass with bounded memory.

    Spark's frequent-items sketch tracks ``counters`` sites at most.  With the
    defaults every site with 2% of rows is found, none under 1% is, and
    estimates are within 0.1% of all rows.
    """
    most = int(1 / report_share) + 1
    found = readings.where("GEOHASH is not null").agg(
        F.expr(f"approx_top_k(GEOHASH, {most}, {counters})").alias("top"), F.count("*").alias("n"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * report_share)
            .select(F.col("item").alias("geohash"), F.col("count").cast("double").alias("est_rows")))
