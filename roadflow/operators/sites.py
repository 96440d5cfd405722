"""Sites: centroids, geocoded addresses and district tags.

The readings are reduced to one row per site before anything expensive
happens; geocoding and district matching then work on sites, never on
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.functions.text import coordinate_label, fold
from roadflow.operators.joins import substring_join

TAGGED_SITE_COLUMNS = ["district", "geohash", "coordinates", "location"]


def site_centroids(staged: DataFrame) -> DataFrame:
    """Mean position of each site's readings and its ``lat,lon`` label.

    ``staged`` has the lower-case staged columns geohash, latitude, longitude.
    One row per distinct geohash text (case and spaces matter), null included.
    The mean runs over readings, repeats counting, each axis skipping its own
    nulls.  The grouping is partially aggregated before the shuffle, so a hot
    site costs one row per task, not all its readings in one task.
    """
    grouped = staged.groupBy("geohash").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return grouped.select(
        "geohash",
        "latitude",
        "longitude",
        coordinate_label(F.col("latitude"), F.col("longitude")).alias("coordinates"),
        "n_readings",
    )


def site_addresses(geocodes: DataFrame) -> DataFrame:
    """One address per geocoded site: the first answer of its latest usable response.

    Usable means status ``OK`` with a non-empty result list.  The latest is
    chosen by requested_at, then the larger request_id, with a single
    aggregation (the max of an ordered struct) instead of a sort per site.
    """
    usable = (F.col("status") == "OK") & (F.size("results") > 0)
    first = F.try_element_at(F.col("results"), F.lit(1))
    pick = F.when(usable, F.struct(
        F.col("requested_at"), F.col("request_id"),
        first["formatted_address"].alias("location")))
    grouped = geocodes.groupBy("geohash").agg(
        F.max(pick).alias("chosen"),
        F.count(F.lit(1)).alias("n_requests"),
    )
    return grouped.where(F.col("chosen").isNotNull()).select(
        "geohash",
        F.col("chosen.request_id").alias("request_id"),
        F.col("chosen.requested_at").alias("requested_at"),
        F.col("chosen.location").alias("location"),
        "n_requests",
    )


def located_sites(centroids: DataFrame, addresses: DataFrame) -> DataFrame:
    """Sites with a label and a non-null address: geohash, coordinates, location."""
    sites = centroids.where(F.col("geohash").isNotNull() & F.col("coordinates").isNotNull())
    located = addresses.where(F.col("location").isNotNull()).select("geohash", "location")
    return sites.select("geohash", "coordinates").join(located, "geohash", "inner")


def tag_site_districts(centroids: DataFrame, addresses: DataFrame,
                       districts: DataFrame) -> DataFrame:
    """Pair each located site with every district whose full text occurs in its address.

    Matching compares code points exactly.  A site without a match is absent;
    one whose address names two districts appears twice.
    """
    located = located_sites(centroids, addresses)
    pairs = substring_join(located, districts.select("district"), "location", "district")
    return pairs.select(*TAGGED_SITE_COLUMNS)


def tag_districts_normalized(centroids: DataFrame, addresses: DataFrame,
                             districts: DataFrame) -> DataFrame:
    """Like :func:`tag_site_districts`, but ignoring case, accents, form and spacing.

    Both sides are folded once (per site and per district), and the folded
    texts are matched by exact substring; the stored texts are returned.
    """
    located = located_sites(centroids, addresses).withColumn("_folded_location", fold("location"))
    folded = districts.select("district").withColumn("_folded_district", fold("district"))
    pairs = substring_join(located, folded, "_folded_location", "_folded_district")
    return pairs.select(*TAGGED_SITE_COLUMNS)


def unmatched_sites(readings: DataFrame, centroids: DataFrame, addresses: DataFrame,
                    tagged: DataFrame) -> DataFrame:
    """Sites that enrichment loses or duplicates, with the first reason and readings affected."""
    per_site = (readings.where(F.col("GEOHASH").isNotNull())
                .groupBy(F.col("GEOHASH").alias("geohash"))
                .agg(F.count(F.lit(1)).alias("readings")))
    matched = tagged.groupBy("geohash").agg(F.count(F.lit(1)).cast("int").alias("n_districts"))
    labels = centroids.select("geohash", "coordinates")
    addr = addresses.select("geohash", F.lit(True).alias("has_address"), "location")
    joined = (per_site.join(labels, "geohash", "left")
              .join(addr, "geohash", "left")
              .join(matched, "geohash", "left"))
    n = F.coalesce(F.col("n_districts"), F.lit(0))
    reason = (F.when(F.col("coordinates").isNull(), "no_coordinates")
              .when(F.col("has_address").isNull(), "no_address")
              .when(F.col("location").isNull(), "null_address")
              .when(n == 0, "no_district")
              .when(n >= 2, "many_districts"))
    return (joined.where(n != 1)
            .select("geohash", reason.alias("reason"), "readings",
                    F.when(reason == "many_districts", n).otherwise(F.lit(0)).alias("districts")))


def site_registry(readings: DataFrame) -> DataFrame:
    """Every non-null site key with first and last reading, activity counts and files."""
    return (readings.where(F.col("GEOHASH").isNotNull())
            .groupBy(F.col("GEOHASH").alias("geohash"))
            .agg(F.min("DATE_TIME").alias("first_seen"),
                 F.max("DATE_TIME").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.countDistinct("DATE_TIME").alias("n_hours"),
                 F.countDistinct("SOURCE_FILE").alias("n_files"),
                 F.count_if(F.col("NUMBER_OF_VEHICLES").isNull()).alias("n_null_vehicles")))


def usable_answers(geocodes: DataFrame) -> DataFrame:
    """Usable geocoder answers: geohash, requested_at, request_id, location."""
    usable = (F.col("status") == "OK") & (F.size("results") > 0)
    return geocodes.where(usable).select(
        "geohash", "requested_at", "request_id",
        F.try_element_at(F.col("results"), F.lit(1))["formatted_address"].alias("location"))


def address_versions(answers: DataFrame) -> DataFrame:
    """Collapse ordered answers into address versions with validity ranges.

    ``answers`` holds geohash, requested_at, request_id, location and an
    ``answers`` weight (1 for a raw answer).  Consecutive equal addresses
    (nulls equal) form one version; valid_to is the next version's start.
    The window runs per site over its answers only, which grow with requests
    to the geocoder, not with readings.
    """
    order = Window.partitionBy("geohash").orderBy("requested_at", "request_id")
    prev = F.lag("location").over(order)
    first = F.row_number().over(order) == 1
    starts = F.when(first | ~prev.eqNullSafe(F.col("location")), 1).otherwise(0)
    marked = answers.withColumn("_start", starts)
    numbered = marked.withColumn(
        "_version", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("geohash", "_version").agg(
        F.min("requested_at").alias("valid_from"),
        F.first("location", ignorenulls=False).alias("location"),
        F.sum("answers").cast("long").alias("answers"))
    by_start = Window.partitionBy("geohash").orderBy("valid_from")
    nxt = F.lead("valid_from").over(by_start)
    return versions.select(
        "geohash", "valid_from", nxt.alias("valid_to"), "location",
        nxt.isNull().alias("is_current"), "answers")


def address_history(geocodes: DataFrame) -> DataFrame:
    """Slowly changing address dimension built from all geocoder answers."""
    return address_versions(usable_answers(geocodes).withColumn("answers", F.lit(1).cast("long")))


def merge_address_history(stored: DataFrame, new_geocodes: DataFrame) -> DataFrame:
    """Merge geocoder responses newer than everything in ``stored`` into the dimension.

    Each stored version re-enters as one answer weighted by its answer count
    at its valid_from, so the new answers extend the current version when they
    repeat its address, or close it and open a new version when they differ.
    """
    keep = stored.select(
        "geohash", F.col("valid_from").alias("requested_at"),
        F.lit(None).cast("long").alias("request_id"), "location", "answers")
    fresh = usable_answers(new_geocodes).withColumn("answers", F.lit(1).cast("long"))
    return address_versions(keep.unionByName(fresh))
