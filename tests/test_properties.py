"""Jobs without one exact answer, checked against brute force and their stated bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadflow.functions.geo import EARTH_RADIUS_KM
from roadflow.plans import jobs
from roadflow.sources import tables

FOLDERS = ["tiny_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_sites_meet_share_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys = [r[0] for r in tables.readings(spark, data_dir).where(F.col("GEOHASH").isNotNull())
            .select("GEOHASH").collect()]
    exact = Counter(keys)
    n = len(keys)
    got = {r.geohash: r.est_rows for r in jobs.approx_heavy_sites(spark, data_dir).collect()}
    for site, c in exact.items():
        if c >= 0.02 * n:
            assert site in got
        if c < 0.01 * n:
            assert site not in got
    for site, est in got.items():
        assert abs(est - exact[site]) <= 0.005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_reproducible_and_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    f = 0.01
    a = jobs.sample_readings(spark, data_dir)
    b = jobs.sample_readings(spark, data_dir)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    sizes = {r.SOURCE_FILE: r["count"] for r in
             tables.readings(spark, data_dir).groupBy("SOURCE_FILE").count().collect()}
    kept = Counter(r.SOURCE_FILE for r in a.collect())
    for name, size in sizes.items():
        bound = 4 * math.sqrt(size * f * (1 - f)) + 2
        assert abs(kept.get(name, 0) - size * f) <= bound


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_corridors_match_brute_force_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sites = {r.geohash: (r.latitude, r.longitude) for r in
             jobs.site_centroids(spark, data_dir).collect()
             if r.geohash is not None and r.latitude is not None and r.longitude is not None}
    parent = {s: s for s in sites}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    names = sorted(sites)
    for i, u in enumerate(names):
        for v in names[i + 1:]:
            if _haversine(sites[u], sites[v]) <= 1.0:
                parent[find(u)] = find(v)
    groups: dict[str, list[str]] = {}
    for s in names:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.geohash: (r.corridor, r.size) for r in jobs.site_corridors(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_sites_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.approx_distinct_sites(spark, data_dir)
    exact = (jobs.enrich_readings(spark, data_dir)
             .where(F.col("year").isNotNull() & F.col("month").isNotNull())
             .groupBy("district", "year", "month")
             .agg(F.countDistinct("geohash").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = got.join(exact, ["district", "year", "month"], "full").collect()
    for r in rows:
        assert r.n_readings == r.n
        assert abs(r.approx_sites - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_speed_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values: dict[str, list[int]] = {}
    for r in (jobs.enrich_readings(spark, data_dir).where(F.col("average_speed") >= 0)
              .select("district", "average_speed").collect()):
        values.setdefault(r.district, []).append(r.average_speed)
    for r in jobs.approx_speed_quantiles(spark, data_dir).collect():
        vs = values[r.district]
        n = len(vs)
        assert r.n == n
        for p, v in ((0.5, r.q50), (0.9, r.q90)):
            assert v in vs
            assert sum(x <= v for x in vs) >= p * n - 0.01 * n
            assert sum(x < v for x in vs) <= p * n + 0.01 * n
