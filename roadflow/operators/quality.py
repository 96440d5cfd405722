"""Data-quality checks on loaded readings: validity, repeats, stray rows, profiles.

Every check is a grouped aggregation or a per-row expression, so each runs in
one scan with partial aggregation; none depends on the size of a single site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import batch_of_file
from roadflow.functions.geohash import inside_bounds, is_canonical, with_cell_bounds
from roadflow.sinks.store import distinct_gathered

READING_COLUMNS = ["DATE_TIME", "LONGITUDE", "LATITUDE", "GEOHASH", "MINIMUM_SPEED",
                   "MAXIMUM_SPEED", "AVERAGE_SPEED", "NUMBER_OF_VEHICLES", "SOURCE_FILE"]
FIELDS = READING_COLUMNS[:8]
# Columns that group rows as they are; floats are normalized first, which would shuffle the rows again.
EXACT_COLUMNS = [c for c in READING_COLUMNS if c not in ("LONGITUDE", "LATITUDE")]
# Readings that one task holds at most, about, when repeats are counted.
READINGS_PER_SHARE = 500_000
# Valid ranges of the measures, inclusive.
SPEED_RANGE = (0, 250)
VEHICLE_RANGE = (0, 20000)
# Validity checks in the order they are applied; a row is labelled with the first it fails.
CHECK_ORDER = ("header_artifact", "no_geohash", "bad_geohash", "no_time", "wrong_file",
               "no_position", "cell_mismatch", "out_of_range")


def _outside(c: Column, lo: int, hi: int) -> Column:
    return c.isNotNull() & ((c < lo) | (c > hi))


def failed_check() -> Column:
    """The first validity check a raw reading fails, or null when it passes all.

    Expects the cell columns of :func:`with_cell_bounds` on GEOHASH.
    """
    g = F.col("GEOHASH")
    ts = F.col("DATE_TIME")
    data_batch = F.year(ts) * 100 + F.month(ts)
    file_batch = batch_of_file("SOURCE_FILE")
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    out_of_range = (_outside(F.col("MINIMUM_SPEED"), *SPEED_RANGE)
                    | _outside(F.col("MAXIMUM_SPEED"), *SPEED_RANGE)
                    | _outside(F.col("AVERAGE_SPEED"), *SPEED_RANGE)
                    | _outside(F.col("NUMBER_OF_VEHICLES"), *VEHICLE_RANGE))
    return (F.when(g == "GEOHASH", "header_artifact")
            .when(g.isNull(), "no_geohash")
            .when(~is_canonical(g), "bad_geohash")
            .when(ts.isNull(), "no_time")
            .when(~file_batch.eqNullSafe(data_batch), "wrong_file")
            .when(lat.isNull() | lon.isNull(), "no_position")
            .when(~inside_bounds(lat, lon), "cell_mismatch")
            .when(out_of_range, "out_of_range"))


def classify_readings(readings: DataFrame) -> DataFrame:
    """Raw readings with ``reason``: the first failed check, or null for a clean row."""
    return with_cell_bounds(readings, "GEOHASH").select(*READING_COLUMNS,
                                                        failed_check().alias("reason"))


def quarantine_bad_readings(readings: DataFrame) -> DataFrame:
    """Every reading that fails a check, repeats kept, labelled with the first failure."""
    return classify_readings(readings).where(F.col("reason").isNotNull())


def clean_from_classified(classified: DataFrame) -> DataFrame:
    """Passing rows once each, lower-case, with the two speed bounds put in order.

    Exact repeats collapse before the bounds are ordered, so rows that only
    become equal through ordering stay separate.
    """
    passing = distinct_gathered(classified.where(F.col("reason").isNull()).select(*READING_COLUMNS), ["SOURCE_FILE"])
    lo, hi = F.col("MINIMUM_SPEED"), F.col("MAXIMUM_SPEED")
    both = lo.isNotNull() & hi.isNotNull()
    return passing.select(
        F.col("DATE_TIME").alias("date_time"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        F.col("GEOHASH").alias("geohash"),
        F.when(both, F.least(lo, hi)).otherwise(lo).alias("minimum_speed"),
        F.when(both, F.greatest(lo, hi)).otherwise(hi).alias("maximum_speed"),
        F.col("AVERAGE_SPEED").alias("average_speed"),
        F.col("NUMBER_OF_VEHICLES").alias("number_of_vehicles"),
        F.col("SOURCE_FILE").alias("source_file"),
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    return clean_from_classified(classify_readings(readings))


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per failed check (``clean`` for passing rows)."""
    return classified.groupBy(F.coalesce("reason", F.lit("clean")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def stray_month_rows(readings: DataFrame) -> DataFrame:
    """Readings filed under another month than their timestamp's, per file and actual month."""
    ts = F.col("DATE_TIME")
    rows = readings.where(ts.isNotNull()).select(
        F.col("SOURCE_FILE").alias("source_file"),
        batch_of_file("SOURCE_FILE").alias("file_batch"),
        (F.year(ts) * 100 + F.month(ts)).cast("int").alias("data_batch"))
    return (rows.where(~F.col("file_batch").eqNullSafe(F.col("data_batch")))
            .groupBy("source_file", "file_batch", "data_batch")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (nulls equal) with its number of copies.

    Few readings repeat, so they are dealt out by content before any is
    counted.  There are more shares for more readings, so what a task holds
    doesn't grow with them.
    """
    shares = readings.count() // READINGS_PER_SHARE + 1
    return readings.repartition(shares, *EXACT_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_readings_by_file(readings: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows, repeated rows and the most copies of one row."""
    copies = dedupe_readings(readings)
    return (copies.groupBy(F.col("SOURCE_FILE").alias("source_file"))
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeated"),
                 F.max("copies").cast("long").alias("max_copies")))


def speed_order_check(readings: DataFrame) -> DataFrame:
    """Per file: how often minimum exceeds maximum and the average lies outside both."""
    lo, hi, avg = F.col("MINIMUM_SPEED"), F.col("MAXIMUM_SPEED"), F.col("AVERAGE_SPEED")
    both = lo.isNotNull() & hi.isNotNull()
    outside = both & avg.isNotNull() & ((avg < F.least(lo, hi)) | (avg > F.greatest(lo, hi)))
    return readings.groupBy(F.col("SOURCE_FILE").alias("source_file")).agg(
        F.count_if(both).alias("n_both"),
        F.count_if(both & (lo > hi)).alias("n_min_above_max"),
        F.count_if(outside).alias("n_avg_outside"))


def profile_source_files(readings: DataFrame) -> DataFrame:
    """Per file and field: rows, nulls and distinct non-null values."""
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in FIELDS)
    long = readings.select("SOURCE_FILE", F.expr(f"stack({len(FIELDS)}, {pairs}) AS (field, value)"))
    return long.groupBy(F.col("SOURCE_FILE").alias("source_file"), "field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.countDistinct("value").alias("n_distinct"))


def geohash_key_issues(readings: DataFrame) -> DataFrame:
    """Non-canonical site keys with their canonical candidate and whether it exists."""
    keys = (readings.where(F.col("GEOHASH").isNotNull())
            .groupBy(F.col("GEOHASH").alias("geohash")).agg(F.count(F.lit(1)).alias("n_rows")))
    issues = keys.where(~is_canonical(F.col("geohash"))).withColumn(
        "candidate", F.lower(F.regexp_replace("geohash", r"^\s+|\s+$", "")))
    seen = keys.select(F.col("geohash").alias("candidate"), F.lit(True).alias("candidate_seen"))
    return (issues.join(seen, "candidate", "left")
            .select("geohash", "candidate",
                    is_canonical(F.col("candidate")).alias("candidate_valid"),
                    F.coalesce("candidate_seen", F.lit(False)).alias("candidate_seen"),
                    "n_rows"))


def position_cell_check(readings: DataFrame) -> DataFrame:
    """Per file: rows checked against their cell, rows outside it, and those that fit swapped."""
    g, lat, lon = F.col("GEOHASH"), F.col("LATITUDE"), F.col("LONGITUDE")
    checked = is_canonical(g) & lat.isNotNull() & lon.isNotNull()
    outside = checked & ~inside_bounds(lat, lon)
    swapped = outside & inside_bounds(lon, lat)
    return with_cell_bounds(readings, "GEOHASH").groupBy(F.col("SOURCE_FILE").alias("source_file")).agg(
        F.count_if(F.coalesce(checked, F.lit(False))).alias("checked"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("outside"),
        F.count_if(F.coalesce(swapped, F.lit(False))).alias("swapped_fit"))
