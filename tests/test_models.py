"""Learned views checked against the quality each promises."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from roadflow.plans import jobs
from roadflow.sources import tables


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_profile_clusters_are_a_fixed_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.geohash: r.cluster for r in jobs.site_profile_clusters(spark, data_dir).collect()}
    pivot = jobs.hour_matrix_pivot(spark, data_dir).collect()
    profiles = {}
    for r in pivot:
        vals = [r[f"h{h:02d}"] for h in range(24)]
        if any(v is None for v in vals) or sum(vals) <= 0:
            continue
        mean = sum(vals) / 24
        profiles[r.geohash] = [v / mean for v in vals]
    assert set(got) == set(profiles)
    if len(profiles) >= 8:
        assert set(got.values()) == set(range(8))
    centres = {}
    for c in set(got.values()):
        members = [profiles[g] for g, k in got.items() if k == c]
        centres[c] = [sum(m[i] for m in members) / len(members) for i in range(24)]
    for g, p in profiles.items():
        d = {c: math.dist(p, centre) for c, centre in centres.items()}
        assert d[got[g]] <= min(d.values()) + 1e-9


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir", "large_dir"])
def test_forecast_beats_last_month_mean(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fc = jobs.vehicle_forecast(spark, data_dir)
    v = F.col("NUMBER_OF_VEHICLES")
    nov = (tables.readings(spark, data_dir)
           .where(F.col("GEOHASH").isNotNull() & F.col("DATE_TIME").isNotNull()
                  & (F.year("DATE_TIME") == 2022) & (F.month("DATE_TIME") == 11) & v.between(0, 20000))
           .groupBy(F.col("GEOHASH").alias("geohash"), F.dayofweek("DATE_TIME").alias("dow"),
                    F.hour("DATE_TIME").alias("hod"))
           .agg(F.avg(v).alias("baseline")))
    rows = (fc.withColumn("dow", F.dayofweek("date_time")).withColumn("hod", F.hour("date_time"))
            .join(nov, ["geohash", "dow", "hod"]).collect())
    assert all(r.predicted >= 0 for r in fc.collect())
    if rows:
        ours = sum(abs(r.predicted - r.actual) for r in rows) / len(rows)
        base = sum(abs(r.baseline - r.actual) for r in rows) / len(rows)
        assert ours <= base


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_fault_detector_ranks_faulty_hours_first(spark, request, folder):
    scored = jobs.fault_detector(spark, request.getfixturevalue(folder)).cache()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.where(F.year("date_time") != 2022).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(
        scored.withColumn("y", F.col("label").cast("double")))
    assert auc >= 0.75
