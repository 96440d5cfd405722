"""Reports over enriched readings and the dashboard questions built on them.

All averages are unweighted means of readings, each measure skipping only its
own nulls, and never an average of finer averages.  Roll-ups from a shared
base carry sums and counts per measure, which reproduce a direct ``avg``
exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each measure of a reading and the name of its average in the reports.
MEASURE_AVERAGES = (
    ("number_of_vehicles", "avg_number_of_vehicles"),
    ("minimum_speed", "avg_minimum_speed_km_h"),
    ("maximum_speed", "avg_maximum_speed_km_h"),
    ("average_speed", "avg_average_speed_km_h"),
)
AVERAGE_COLUMNS = [a for _, a in MEASURE_AVERAGES]
SITE_HOURLY_KEYS = ["coordinates", "district", "location", "hour", "month", "year"]
DISTRICT_MONTHLY_KEYS = ["district", "month", "year"]
OVERALL_MONTHLY_KEYS = ["year", "month"]


def averages() -> list[Column]:
    return [F.avg(m).alias(a) for m, a in MEASURE_AVERAGES]


def report_site_hourly(enriched: DataFrame) -> DataFrame:
    """The four averages per site, district, address, hour of day, month and year."""
    return enriched.groupBy(*SITE_HOURLY_KEYS).agg(*averages())


def report_district_monthly(enriched: DataFrame) -> DataFrame:
    """The four averages per district, month and year."""
    return enriched.groupBy(*DISTRICT_MONTHLY_KEYS).agg(*averages())


def report_location_counts(enriched: DataFrame) -> DataFrame:
    """Number of enriched readings per address."""
    return enriched.groupBy("location").agg(F.count(F.lit(1)).alias("count"))


def report_overall_monthly(enriched: DataFrame) -> DataFrame:
    """The four averages per year and month over all tagged sites."""
    return enriched.groupBy(*OVERALL_MONTHLY_KEYS).agg(*averages())


def hour_of_day_profile(enriched: DataFrame) -> DataFrame:
    """Readings and the four averages per year and hour of day."""
    return enriched.groupBy("year", "hour").agg(F.count(F.lit(1)).alias("n_readings"),
                                                *averages())


def map_points(enriched: DataFrame) -> DataFrame:
    """One point per tagged site and district with its overall averages."""
    return enriched.groupBy("coordinates", "district", "location").agg(
        F.count(F.lit(1)).alias("n_readings"), *averages())


# --- shared base for publishing: sums and counts at the finest report grain ---

def base_sums(enriched: DataFrame) -> DataFrame:
    """Row count and, per measure, the sum and count of non-null values at the site-hourly grain."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m, _ in MEASURE_AVERAGES:
        aggs.append(F.sum(F.col(m).cast("long")).alias(f"sum_{m}"))
        aggs.append(F.count(m).alias(f"cnt_{m}"))
    return enriched.groupBy(*SITE_HOURLY_KEYS).agg(*aggs)


def _rolled_averages() -> list[Column]:
    return [F.try_divide(F.sum(f"sum_{m}").cast("double"), F.sum(f"cnt_{m}").cast("double")).alias(a)
            for m, a in MEASURE_AVERAGES]


def rollup_averages(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The four averages at a coarser grain, from the sums and counts of :func:`base_sums`."""
    return base.groupBy(*keys).agg(*_rolled_averages())


def rollup_counts(base: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return base.groupBy(*keys).agg(F.sum("n_rows").cast("long").alias(name))


def site_hourly_from_base(base: DataFrame) -> DataFrame:
    return base.select(*SITE_HOURLY_KEYS, *[
        F.try_divide(F.col(f"sum_{m}").cast("double"), F.col(f"cnt_{m}").cast("double")).alias(a)
        for m, a in MEASURE_AVERAGES])


# --- one roll-up table with subtotals ---

ROLLUP_LEVELS = (
    ("district_month", ("district", "year", "month")),
    ("district_year", ("district", "year")),
    ("district", ("district",)),
    ("month", ("year", "month")),
    ("year", ("year",)),
    ("all", ()),
)


def report_rollup(enriched: DataFrame) -> DataFrame:
    """District-month figures with subtotals per district-year, district, year-month, year and overall.

    One grouping-sets aggregation: rows are expanded per level before the
    partial aggregation, so the shuffle carries one row per group and level.
    """
    cols = ["district", "year", "month"]
    sets = [list(keys) for _, keys in ROLLUP_LEVELS]
    gid = F.grouping_id(*cols)
    grouped = enriched.groupingSets(sets, *cols).agg(
        F.count(F.lit(1)).alias("n_readings"), *averages(), gid.alias("_gid"))
    code_to_level = F.lit(None).cast("string")
    for name, keys in ROLLUP_LEVELS:
        code = sum(1 << (2 - i) for i, c in enumerate(cols) if c not in keys)
        code_to_level = F.when(F.col("_gid") == code, F.lit(name)).otherwise(code_to_level)
    return grouped.select(code_to_level.alias("level"), *cols, "n_readings", *AVERAGE_COLUMNS)


# --- dashboard series ---

def month_year_comparison(overall: DataFrame, measure: str = "avg_number_of_vehicles",
                          years: Sequence[int] = (2020, 2021, 2022)) -> DataFrame:
    """One row per calendar month, one column ``y<year>`` per chosen year for one measure."""
    if measure not in AVERAGE_COLUMNS:
        raise ValueError(f"measure must be one of {AVERAGE_COLUMNS}")
    years = [int(y) for y in years]
    pivoted = (overall.where(F.col("month").isNotNull())
               .groupBy("month").pivot("year", years).agg(F.first(measure)))
    return pivoted.select("month", *[F.col(f"`{y}`").cast("double").alias(f"y{y}") for y in years])


def site_time_series(site_hourly: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Rows of the site-hourly report for chosen labels, sorted for plotting."""
    rows = site_hourly if labels is None else site_hourly.where(F.col("coordinates").isin(list(labels)))
    return rows.orderBy(*[F.col(c).asc_nulls_first()
                          for c in ("coordinates", "district", "year", "month", "hour")])


def district_time_series(district_monthly: DataFrame) -> DataFrame:
    """Monthly series per district with the first day of the month as ``period``."""
    rows = district_monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return (rows.select("district", F.make_date("year", "month", F.lit(1)).alias("period"),
                        *AVERAGE_COLUMNS)
            .orderBy("district", "period"))


def district_speed_trend(monthly: DataFrame) -> DataFrame:
    """Least-squares slope of the monthly mean speed per district, in km/h a month.

    Months weigh the same and missing ones leave a gap.  A slope under 1e-9 is 0,
    and a district with a single month has none.
    """
    points = monthly.where("year is not null and month is not null and avg_average_speed_km_h is not null")
    x = 12 * (F.col("year") - 2000) + F.col("month")
    fitted = points.groupBy("district").agg(
        F.count("*").alias("n_months"), F.regr_slope("avg_average_speed_km_h", x).alias("fit"))
    slope = F.when(F.col("n_months") > 1, F.when(F.abs("fit") < 1e-9, 0.0).otherwise(F.col("fit")))
    return fitted.select("district", "n_months", slope.alias("slope_km_h_per_month"),
                         (slope < 0).alias("slowing"))
