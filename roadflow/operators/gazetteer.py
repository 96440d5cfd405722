"""Addresses for every site, from the nearest site cell whose address is known.

Cells with an address are placed in nested cubes around the globe.  A search
starts with one cube that holds everything and goes down level by level,
keeping only cubes that may hold the nearest cell, so each position meets a
few cubes however many cells there are and however far away the nearest one is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from roadflow.functions.geohash import is_canonical, site_key, with_cell_bounds
from roadflow.operators.joins import join_small_side
from roadflow.sinks.store import materialize

AXES = ("x", "y", "z")
# Cube sides in kilometres, each a quarter of the one before; the first cube holds the globe.
SIDES_KM = tuple(16384.0 / 4 ** level for level in range(8))
# Cells less than a millimetre farther than the nearest one count as equally near.
TIE_KM = 1e-6
# Room for rounding when cubes are ruled out.
SLACK_KM = 1e-5


def with_position(cells: DataFrame, cell: str) -> DataFrame:
    """Adds the centre of a canonical geohash cell, in degrees and on the globe."""
    bounded = with_cell_bounds(cells, cell)
    centred = bounded.select(*cells.columns,
                             ((F.col("_cell_lat_min") + F.col("_cell_lat_max")) / 2).alias("latitude"),
                             ((F.col("_cell_lon_min") + F.col("_cell_lon_max")) / 2).alias("longitude"))
    phi, lam, r = F.radians("latitude"), F.radians("longitude"), F.lit(EARTH_RADIUS_KM)
    return centred.select("*", (r + r * F.cos(phi) * F.cos(lam)).alias("x"),
                          (r + r * F.cos(phi) * F.sin(lam)).alias("y"), (r + r * F.sin(phi)).alias("z"))


def _cube(side: float, prefix: str) -> list[Column]:
    return [F.floor(F.col(a) / side).cast("long").alias(f"{prefix}{a}") for a in AXES]


def _to_cube(side: float) -> tuple[Column, Column]:
    """Straight distances from a point to the nearest and to the farthest point of a cube."""
    def along(axis: str) -> tuple[Column, Column]:
        low = F.col(f"in_{axis}") * side - F.col(axis)
        high = low + side
        return F.greatest(low, -high, F.lit(0.0)), F.greatest(F.abs(low), F.abs(high))

    def length(sides: list[Column]) -> Column:
        return F.sqrt(reduce(lambda a, b: a + b, [s * s for s in sides]))

    near, far = zip(*(along(a) for a in AXES))
    return length(list(near)), length(list(far))


def nearest_cells(cells: DataFrame, known: DataFrame, known_rows: int) -> DataFrame:
    """``cell``, the nearest of the ``known`` geohash cells and its distance between centres.

    Of equally near cells the smallest geohash is taken.  ``known`` has the
    position columns of :func:`with_position` and ``known_rows`` rows.
    """
    per_cell = Window.partitionBy("cell")
    found = cells.withColumns({f"in_{a}": F.lit(0).cast("long") for a in AXES})
    for side in SIDES_KM[1:]:
        parts = known.select(*_cube(side * 4, "in_"), *_cube(side, "part_")).distinct()
        inner = join_small_side(found, parts, [f"in_{a}" for a in AXES], small_rows=known_rows).select(
            *cells.columns, *[F.col(f"part_{a}").alias(f"in_{a}") for a in AXES])
        least, most = _to_cube(side)
        found = (inner.withColumn("least", least).withColumn("reach", F.min(most).over(per_cell))
                 .where(F.col("least") <= F.col("reach") + SLACK_KM).drop("least", "reach"))
    places = known.select(*_cube(SIDES_KM[-1], "in_"), F.col("geohash").alias("address_cell"),
                          F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"))
    pairs = join_small_side(found, places, [f"in_{a}" for a in AXES], small_rows=known_rows).select(
        "cell", "address_cell", haversine_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"),
                                             F.col("to_lon")).alias("distance_km"))
    tied = pairs.withColumn("nearest", F.min("distance_km").over(per_cell)).where(
        F.col("distance_km") < F.col("nearest") + TIE_KM)
    return tied.groupBy("cell").agg(F.min(F.struct("address_cell", "distance_km")).alias("best")).select(
        "cell", "best.address_cell", "best.distance_km")


def locate_all_sites(readings: DataFrame, addresses: DataFrame, store_dir: str) -> DataFrame:
    """Every site with its own recorded address, or else that of the nearest cell that has one.

    A site is a distinct geohash text of the readings that names a six-character
    cell, whatever its case and surrounding white space.  ``addresses`` has one
    ``location`` per ``geohash``.  Without any usable address all sites have nulls.
    """
    sites = materialize(readings.select(F.col("GEOHASH").alias("geohash")).distinct()
                        .withColumn("cell", site_key("geohash")).where(is_canonical(F.col("cell"))),
                        f"{store_dir}/site_cells")
    known = materialize(with_position(
        addresses.where(F.col("location").isNotNull() & is_canonical(F.col("geohash")))
        .select("geohash", "location"), "geohash"), f"{store_dir}/known_cells")
    own = known.select(F.col("geohash").alias("cell"), F.col("geohash").alias("address_cell"),
                       F.lit(0.0).alias("distance_km"))
    others = sites.select("cell").distinct().join(own, "cell", "left_anti")
    found = own.unionByName(nearest_cells(with_position(others, "cell"), known.drop("location"), known.count()))
    located = found.join(known.select(F.col("geohash").alias("address_cell"), "location"), "address_cell")
    return sites.join(located, "cell", "left").select("geohash", "address_cell", "location", "distance_km")
