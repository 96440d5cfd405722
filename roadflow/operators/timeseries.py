"""Per-site time series over raw readings.

Every operator first reduces readings to one row per site and timestamp (or
per site, hour of day and value) with a partially aggregated group-by, and
only then runs windows per site.  A site's window therefore holds at most one
row per hour of the period, however many detectors or repeated rows the site
has, so a hot toll-plaza cell never puts all its readings into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.functions.calendar import epoch_seconds, from_epoch_seconds, hour_start
from roadflow.operators.joins import join_small_side

HOUR = 3600
VEHICLE_RANGE = (0, 20000)


def site_rows(readings: DataFrame, *conditions: Column) -> DataFrame:
    """Readings with a site and a time: geohash, date_time and the raw measures."""
    cond = F.col("GEOHASH").isNotNull() & F.col("DATE_TIME").isNotNull()
    for c in conditions:
        cond = cond & c
    return readings.where(cond).select(
        F.col("GEOHASH").alias("geohash"), F.col("DATE_TIME").alias("date_time"),
        F.col("NUMBER_OF_VEHICLES").alias("vehicles"), F.col("AVERAGE_SPEED").alias("speed"),
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"))


def _valid_vehicles() -> Column:
    v = F.col("NUMBER_OF_VEHICLES")
    return v.isNotNull() & (v >= VEHICLE_RANGE[0]) & (v <= VEHICLE_RANGE[1])


# --- hour-of-day shapes ---

def rush_hour_peaks(readings: DataFrame) -> DataFrame:
    """Each site's busiest and quietest hour of day by mean vehicle count."""
    rows = site_rows(readings, F.col("NUMBER_OF_VEHICLES").isNotNull())
    per_hour = rows.groupBy("geohash", F.hour("date_time").alias("hod")).agg(
        F.avg("vehicles").alias("mean"))
    per_site = per_hour.groupBy("geohash").agg(
        F.max(F.struct(F.col("mean"), (-F.col("hod")).alias("neg_hod"))).alias("peak"),
        F.min(F.struct(F.col("mean"), F.col("hod"))).alias("quiet"),
        F.count(F.lit(1)).cast("int").alias("hours_seen"))
    return per_site.select(
        "geohash", (-F.col("peak.neg_hod")).cast("int").alias("peak_hour"),
        F.col("peak.mean").alias("peak_avg"), F.col("quiet.hod").cast("int").alias("quiet_hour"),
        F.col("quiet.mean").alias("quiet_avg"), "hours_seen")


def hour_matrix_pivot(readings: DataFrame) -> DataFrame:
    """One row per site, columns h00 to h23 with the mean vehicle count at that hour of day."""
    rows = site_rows(readings).withColumn("hod", F.hour("date_time"))
    pivoted = rows.groupBy("geohash").pivot("hod", list(range(24))).agg(F.avg("vehicles"))
    return pivoted.select("geohash", *[F.col(f"`{h}`").alias(f"h{h:02d}") for h in range(24)])


# --- exact order statistics from value histograms ---

def value_at_rank(hist: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """Per group, the value at each 1-based rank of the sorted multiset given by (value, c) counts.

    The window runs over distinct values of one group, not over its rows.
    ``ranks`` maps output names to rank expressions over the group size ``n``.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    cum = hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
              .withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    return cum.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.min(F.when(F.col("cum") >= rank, F.col(value))).alias(name)
          for name, rank in ranks.items()])


def _median_ranks() -> dict[str, Column]:
    n = F.col("n")
    return {"lo": F.floor((n + 1) / 2), "hi": F.floor(n / 2) + 1}


def site_speed_percentiles(readings: DataFrame, percents: Sequence[int] = (10, 50, 90)) -> DataFrame:
    """Nearest-rank percentiles of average speed per site: value at rank ceil(p * n)."""
    rows = readings.where(F.col("GEOHASH").isNotNull() & (F.col("AVERAGE_SPEED") >= 0))
    hist = rows.groupBy(F.col("GEOHASH").alias("geohash"), F.col("AVERAGE_SPEED").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    n = F.col("n")
    ranks = {f"p{p}": F.floor((n * p + 99) / 100) for p in percents}
    out = value_at_rank(hist, ["geohash"], "v", ranks)
    return out.select("geohash", "n", *[F.col(f"p{p}").cast("int").alias(f"p{p}") for p in percents])


def anomaly_scores(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Readings whose vehicle count is far from the site's usual count at that hour of day.

    Robust z = (value - median) / (1.4826 * MAD) per site and hour of day;
    medians come from value histograms, so they are exact without sorting a
    group's rows.  Rows with |z| above ``threshold`` are returned, repeats kept.
    """
    rows = site_rows(readings, _valid_vehicles()).withColumn("hod", F.hour("date_time"))
    keys = ["geohash", "hod"]
    hist = rows.groupBy(*keys, F.col("vehicles").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    med = value_at_rank(hist, keys, "v", _median_ranks()).select(
        *keys, ((F.col("lo") + F.col("hi")) / 2.0).alias("median"))
    dev = (hist.join(med, keys).groupBy(*keys, F.abs(F.col("v") - F.col("median")).alias("d"))
           .agg(F.sum("c").alias("c")))
    mad = value_at_rank(dev, keys, "d", _median_ranks()).select(
        *keys, ((F.col("lo") + F.col("hi")) / 2.0).alias("mad"))
    stats = med.join(mad, keys).where(F.col("mad") > 0).checkpoint()  # counted, then joined
    scored = join_small_side(rows, stats, keys, "inner")
    z = (F.col("vehicles") - F.col("median")) / (F.lit(1.4826) * F.col("mad"))
    return (scored.withColumn("z", z).where(F.abs(F.col("z")) > threshold)
            .select("geohash", "date_time", F.col("vehicles").alias("number_of_vehicles"),
                    "median", "mad", "z"))


# --- hourly series ---

def hourly_vehicles(readings: DataFrame) -> DataFrame:
    """Per site and timestamp: vehicle sum (0 if all null), mean (null if none) and rows."""
    rows = site_rows(readings)
    return rows.groupBy("geohash", "date_time").agg(
        F.coalesce(F.sum(F.col("vehicles").cast("long")), F.lit(0).cast("long")).alias("vehicles_hour"),
        F.avg("vehicles").alias("mean_vehicles"),
        F.count(F.lit(1)).alias("rows"))


def rolling_24h_volume(readings: DataFrame) -> DataFrame:
    """Vehicles per site and reported hour, and over the trailing 24 hours by clock time."""
    hourly = hourly_vehicles(readings).withColumn("_s", epoch_seconds("date_time"))
    w = Window.partitionBy("geohash").orderBy("_s").rangeBetween(-23 * HOUR, 0)
    return hourly.select(
        "geohash", "date_time", "vehicles_hour",
        F.sum("vehicles_hour").over(w).cast("long").alias("vehicles_24h"),
        F.sum("rows").over(w).cast("long").alias("readings_24h"))


def congestion_episodes(readings: DataFrame, below: float = 30.0) -> DataFrame:
    """Maximal runs of consecutive hours whose mean speed is under ``below`` km/h, per site."""
    rows = site_rows(readings, F.col("AVERAGE_SPEED") >= 0)
    hourly = rows.groupBy("geohash", "date_time").agg(F.avg("speed").alias("speed"))
    congested = hourly.where(F.col("speed") < below).withColumn("_s", epoch_seconds("date_time"))
    w = Window.partitionBy("geohash").orderBy("_s")
    runs = congested.withColumn("_run", F.col("_s") - F.row_number().over(w) * HOUR)
    return runs.groupBy("geohash", "_run").agg(
        F.min("date_time").alias("start_hour"), F.max("date_time").alias("end_hour"),
        F.count(F.lit(1)).cast("int").alias("hours"), F.min("speed").alias("lowest_speed")
    ).drop("_run")


def site_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Hours reported per site and its longest run of missing hours."""
    hours = site_rows(readings).select("geohash", "date_time").distinct() \
        .withColumn("_s", epoch_seconds("date_time"))
    w = Window.partitionBy("geohash").orderBy("_s")
    gaps = hours.withColumn("_gap", (F.col("_s") - F.lag("_s").over(w)) / HOUR - 1) \
                .withColumn("_gap_start", F.lag("date_time").over(w) + F.expr("INTERVAL 1 HOUR"))
    per_site = gaps.groupBy("geohash").agg(
        F.min("date_time").alias("first_hour"), F.max("date_time").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_present"),
        F.min(F.when(F.col("_gap") > 0, F.struct((-F.col("_gap")).alias("neg"),
                                                   F.col("_gap_start").alias("start")))).alias("best"))
    return per_site.select(
        "geohash", "first_hour", "last_hour", "hours_present",
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("long").alias("longest_gap_hours"),
        F.col("best.start").cast("timestamp_ntz").alias("gap_start"))


def hourly_gap_fill(readings: DataFrame, max_gap: int = 3) -> DataFrame:
    """Every whole hour from a site's first to last reading, short gaps interpolated.

    A run of at most ``max_gap`` absent hours between two present hours with
    values is filled on the straight line between them.
    """
    hourly = hourly_vehicles(readings).select("geohash", "date_time",
                                              F.col("mean_vehicles").alias("value"))
    # Each present hour brings the absent ones up to the next, so the full series is never shuffled or joined.
    site = Window.partitionBy("geohash")
    series = site.orderBy("date_time")
    micros = F.timestamp_diff("MICROSECOND", F.min("date_time").over(site), F.col("date_time"))
    whole = hourly.select("*", (micros % (HOUR * 1_000_000) == 0).alias("_whole"),
                          F.max("date_time").over(site).alias("_end")).where("_whole")
    hour = F.expr("INTERVAL 1 HOUR")
    known = whole.select("*", F.lead("date_time").over(series).alias("_next"), F.lead("value").over(series).alias("_v"))
    full = known.select("*", F.explode(F.sequence(
        "date_time", F.coalesce(F.col("_next") - hour, "_end"), hour)).alias("_hour"))
    s, start, end = (epoch_seconds(c) for c in ("_hour", "date_time", "_next"))
    absent = F.col("_hour") > F.col("date_time")
    can = F.coalesce(absent & ((end - start) / HOUR - 1 <= max_gap) & F.col("value").isNotNull() & F.col("_v").isNotNull(),
                     F.lit(False))
    interp = F.col("value") + (F.col("_v") - F.col("value")) * (s - start) / (end - start)
    return full.select("geohash", F.col("_hour").alias("date_time"),
                       F.when(~absent, F.col("value")).when(can, interp).alias("vehicles"), can.alias("filled"))


def monthly_completeness(readings: DataFrame) -> DataFrame:
    """Share of each month's hours in which a site reported at least once."""
    rows = site_rows(readings)
    per = rows.groupBy("geohash", F.year("date_time").cast("int").alias("year"),
                       F.month("date_time").cast("int").alias("month")).agg(
        F.countDistinct(hour_start("date_time")).alias("hours_present"))
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return per.select("geohash", "year", "month", "hours_present",
                      (days * 24).cast("int").alias("hours_in_month"),
                      (F.col("hours_present") / (days * 24)).alias("completeness"))
