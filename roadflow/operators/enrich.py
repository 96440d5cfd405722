"""Enrichment: readings joined to their site's label, address and district."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadflow.operators.joins import join_small_side
from roadflow.operators.staging import MEASURES

ENRICHED_COLUMNS = ["date_time", "year", "month", "hour", "geohash", *MEASURES,
                    "district", "coordinates", "location"]


def enrich(staged: DataFrame, tagged: DataFrame, tagged_rows: int | None = None) -> DataFrame:
    """Inner-join staged readings to tagged sites on exact geohash text.

    Readings of untagged sites are lost; readings of a site tagged with two
    districts appear twice.  ``tagged`` should be a stored table: its size
    decides between a broadcast and a salted shuffle join.
    """
    joined = join_small_side(staged.select("date_time", "year", "month", "hour", "geohash",
                                           *MEASURES),
                             tagged, "geohash", "inner", small_rows=tagged_rows)
    return joined.select(*ENRICHED_COLUMNS)
