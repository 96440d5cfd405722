"""What a re-issue changes: in the rows of a month, and in the reports built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import hour_start
from roadflow.functions.geohash import site_key
from roadflow.operators.joins import join_small_side
from roadflow.operators.reports import DISTRICT_MONTHLY_KEYS
from roadflow.operators.staging import MEASURES

COMPARED_COLUMNS = ["date_time", "geohash", "latitude", "longitude", *MEASURES]
REVISED_MEASURES = {"number_of_vehicles": "avg_vehicles", "average_speed": "avg_speed"}
HEADER_KEY = "GEOHASH"  # the site key of a header line that was loaded as data


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)


def reissue_diff(staged: DataFrame, reissued: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows unchanged, changed, removed and added in each re-issued batch.

    Both versions are bags of rows: repeats count and null equals null.  Equal
    rows pair off as unchanged.  What is left of a site and hour pairs off as
    changed, as far as both versions have rows; the rest was removed or added.
    Only counts per distinct row are shuffled, so a hot site is no burden.
    """
    old = join_small_side(staged.where(~F.col("geohash").eqNullSafe(HEADER_KEY)), batches, "batch", "left_semi")
    both = (old.select("batch", *COMPARED_COLUMNS, F.lit(1).alias("old_rows"), F.lit(0).alias("new_rows"))
            .unionByName(reissued.select("batch", *COMPARED_COLUMNS, F.lit(0).alias("old_rows"),
                                         F.lit(1).alias("new_rows"))))
    rows = both.groupBy("batch", *COMPARED_COLUMNS).agg(_total("old_rows"), _total("new_rows")).withColumn(
        "unchanged", F.least("old_rows", "new_rows"))
    site_hours = rows.groupBy("batch", site_key("geohash").alias("site"), hour_start("date_time").alias("hour")).agg(
        _total("old_rows"), _total("new_rows"), _total("unchanged")).withColumn(
        "changed", F.least("old_rows", "new_rows") - F.col("unchanged"))
    counts = site_hours.groupBy("batch").agg(*map(_total, ("old_rows", "new_rows", "unchanged", "changed")))
    zero = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("old_rows", "new_rows", "unchanged", "changed")}
    return batches.join(counts, "batch", "left").select("batch", *zero.values()).select(
        "*", (F.col("old_rows") - F.col("unchanged") - F.col("changed")).alias("removed"),
        (F.col("new_rows") - F.col("unchanged") - F.col("changed")).alias("added"))


def _district_sums(enriched: DataFrame, version: str) -> DataFrame:
    """Readings, and sums and non-null counts of the revised measures, per district and month."""
    values = [F.count(F.lit(1)).alias("readings")]
    for measure in REVISED_MEASURES:
        values += [F.sum(measure).alias(f"sum_{measure}"), F.count(measure).alias(f"n_{measure}")]
    sums = enriched.groupBy(*DISTRICT_MONTHLY_KEYS).agg(*values)
    return sums.select(*DISTRICT_MONTHLY_KEYS, F.struct(
        *[c for c in sums.columns if c not in DISTRICT_MONTHLY_KEYS]).alias(version))


def report_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """District-month figures that differ between two versions of the enriched readings.

    A group counts as changed if its rows, or a measure's sum or number of
    values, changed; a version without the group has no readings and null means.
    """
    both = _district_sums(old, "old").unionByName(_district_sums(new, "new"), allowMissingColumns=True)
    groups = both.groupBy(*DISTRICT_MONTHLY_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    changed = groups.where(~F.col("old").eqNullSafe(F.col("new")))
    figures = [F.coalesce(f"{v}.readings", F.lit(0)).alias(f"{v}_readings") for v in ("old", "new")]
    for measure, name in REVISED_MEASURES.items():
        figures += [F.try_divide(F.col(f"{v}.sum_{measure}"), F.col(f"{v}.n_{measure}")).alias(f"{v}_{name}")
                    for v in ("old", "new")]
    return changed.select("district", "year", "month", *figures)
