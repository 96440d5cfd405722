"""The enrichment stage: sites, addresses, district tags and enriched readings.

The tagged-site table is stored before it is joined, so the join never waits
on (or recomputes) site aggregation and geocoding, and its row count is known
before choosing the join strategy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.enrich import enrich
from roadflow.operators.joins import DEFAULT_BROADCAST_ROWS
from roadflow.operators.sites import site_addresses, site_centroids, tag_site_districts
from roadflow.operators.staging import stage_readings
from roadflow.sinks.store import materialize, new_run_dir
from roadflow.sources import tables


@dataclass
class Enrichment:
    staged: DataFrame
    centroids: DataFrame
    addresses: DataFrame
    tagged: DataFrame
    tagged_rows: int
    enriched: DataFrame
    store_dir: str
    by_batch: bool = False  # whether each stored file behind ``enriched`` holds few months


def build_enrichment(staged: DataFrame, geocodes: DataFrame, districts: DataFrame,
                     store_dir: str, stored_by_batch: bool = False) -> Enrichment:
    """Sites, addresses and stored district tags for ``staged`` readings, and the lazy join.

    Readings that are ``stored_by_batch`` lie together by month, and stay so
    unless there are too many sites for a broadcast join.
    """
    centroids = materialize(site_centroids(staged), f"{store_dir}/sites")
    addresses = site_addresses(geocodes)
    tagged = materialize(tag_site_districts(centroids, addresses, districts),
                         f"{store_dir}/tagged_sites")
    n = tagged.count()
    return Enrichment(staged, centroids, addresses, tagged, n, enrich(staged, tagged, n), store_dir,
                      stored_by_batch and n <= DEFAULT_BROADCAST_ROWS)


def enrichment_of(spark: SparkSession, data_dir: str, name: str) -> Enrichment:
    """Enrichment of a data folder's readings, storing into a fresh run folder."""
    staged = stage_readings(tables.readings(spark, data_dir))
    return build_enrichment(staged, tables.geocodes(spark, data_dir),
                            tables.districts(spark, data_dir), new_run_dir(spark, name))


def enriched_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return enrichment_of(spark, data_dir, name).enriched
