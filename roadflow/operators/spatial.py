"""Neighbourhoods of sites: nearest sites and corridors of nearby sites.

Sites are placed on a sphere as 3-D points and bucketed into cubes.  Every
point within chord distance s of a site lies in the 27 cubes of side s
around it, at any latitude, so candidate pairs come from an equi-join on cube
keys instead of comparing all pairs.
"""

from __future__ import annotations

from itertools import count

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from roadflow.operators.joins import join_small_side
from roadflow.sinks.store import materialize

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def located_centroids(centroids: DataFrame) -> DataFrame:
    """Sites with a position: geohash, latitude, longitude and unit-sphere 3-D coordinates."""
    sites = centroids.where(F.col("geohash").isNotNull() & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
    phi, lam = F.radians("latitude"), F.radians("longitude")
    r = F.lit(EARTH_RADIUS_KM)
    return sites.select("geohash", "latitude", "longitude",
                        (r * F.cos(phi) * F.cos(lam)).alias("x"),
                        (r * F.cos(phi) * F.sin(lam)).alias("y"),
                        (r * F.sin(phi)).alias("z"))


def _cube(side: float) -> list[Column]:
    return [F.floor(F.col(a) / side).cast("long").alias(f"c{a}") for a in ("x", "y", "z")]


def candidate_pairs(queries: DataFrame, sites: DataFrame, side: float) -> DataFrame:
    """Each query site paired with every other site in its 27 surrounding cubes of ``side`` km."""
    q = queries.select("geohash", "latitude", "longitude", *_cube(side))
    offsets = F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS]))
    probes = q.select("geohash", "latitude", "longitude", "cx", "cy", "cz", offsets.alias("o")) \
        .select("geohash", "latitude", "longitude", (F.col("cx") + F.col("o")[0]).alias("cx"),
                (F.col("cy") + F.col("o")[1]).alias("cy"), (F.col("cz") + F.col("o")[2]).alias("cz"))
    s = sites.select(F.col("geohash").alias("neighbour"), F.col("latitude").alias("n_lat"),
                     F.col("longitude").alias("n_lon"), *_cube(side))
    pairs = probes.join(s, ["cx", "cy", "cz"]).where(F.col("geohash") != F.col("neighbour"))
    return pairs.select("geohash", "neighbour",
                        haversine_km(F.col("latitude"), F.col("longitude"), F.col("n_lat"),
                                     F.col("n_lon")).alias("distance_km"))


def _covered_km(side: float) -> float:
    """Great-circle distance surely inside the 27 cubes of ``side`` km around a point."""
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, side / (2 * EARTH_RADIUS_KM)))


def nearest_sites(centroids: DataFrame, k: int = 5, start_km: float = 1.0,
                  store_dir: str | None = None) -> DataFrame:
    """For each site, the ``k`` nearest other sites by great-circle distance, ties by geohash.

    Rounds double the cube side.  A site is settled in a round once it has k
    candidates and the k-th lies within the distance the cubes surely cover,
    so no site outside them can be nearer; the rest go on to the next round.
    """
    sites = located_centroids(centroids)
    if store_dir:
        sites = materialize(sites, f"{store_dir}/sites_xyz")
    n_sites = sites.count()
    want = min(k, max(n_sites - 1, 0))
    remaining = sites
    settled: list[DataFrame] = []
    side = start_km
    rnd = 0
    while True:
        last = side >= 4 * EARTH_RADIUS_KM
        pairs = candidate_pairs(remaining, sites, side)
        w = Window.partitionBy("geohash").orderBy("distance_km", "neighbour")
        ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        per_site = ranked.groupBy("geohash").agg(
            F.count(F.lit(1)).alias("_n"), F.max("distance_km").alias("_kth"))
        ok = per_site.where((F.col("_n") >= want) & (F.lit(last) | (F.col("_kth") <= _covered_km(side))))
        done = ranked.join(ok.select("geohash"), "geohash", "left_semi")
        if store_dir:
            done = materialize(done, f"{store_dir}/nearest_round_{rnd}")
        settled.append(done.select("geohash", "rank", "neighbour", "distance_km"))
        remaining = remaining.join(ok.select("geohash"), "geohash", "left_anti")
        if store_dir:
            remaining = materialize(remaining, f"{store_dir}/remaining_round_{rnd}")
        if last or want == 0 or remaining.count() == 0:
            break
        side *= 2
        rnd += 1
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def close_pairs(centroids: DataFrame, within_km: float = 1.0) -> DataFrame:
    """Pairs of sites (u < v) whose centroids are at most ``within_km`` apart."""
    sites = located_centroids(centroids)
    pairs = candidate_pairs(sites, sites, within_km)
    return (pairs.where((F.col("distance_km") <= within_km) & (F.col("geohash") < F.col("neighbour")))
            .select(F.col("geohash").alias("u"), F.col("neighbour").alias("v")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, store_dir: str) -> DataFrame:
    """The smallest node of each node's connected component (node, label).

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label.  Labels are stored every round to cut the lineage.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    both = materialize(both, f"{store_dir}/edges")
    labels = materialize(nodes.select(F.col("node"), F.col("node").alias("label")),
                         f"{store_dir}/labels_0")
    for rnd in count(1):
        nbr = (both.join(labels.withColumnRenamed("node", "v"), "v")
               .groupBy("u").agg(F.min("label").alias("nbr_label")))
        step = (labels.join(nbr.withColumnRenamed("u", "node"), "node", "left")
                .select("node", F.least("label", F.coalesce("nbr_label", "label")).alias("label")))
        hop = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.col("b.label")).alias("label"))
        new = materialize(hop, f"{store_dir}/labels_{rnd}")
        changed = (new.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).count())
        labels = new
        if changed == 0:
            break
    return labels


def site_corridors(centroids: DataFrame, store_dir: str, within_km: float = 1.0) -> DataFrame:
    """Corridors: connected components of sites within ``within_km`` of each other."""
    sites = located_centroids(centroids).select(F.col("geohash").alias("node"))
    labels = connected_components(sites, close_pairs(centroids, within_km), store_dir)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return join_small_side(labels, sizes, "label").select(
        F.col("node").alias("geohash"), F.col("label").alias("corridor"), "size")
