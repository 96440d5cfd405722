"""Reverse geocoding of sites with a caller-supplied resolver.

The resolver is built once per task and called once per distinct site label
on the executors (mapInPandas), never per reading and never on the driver.
Answers are meant to be stored right away, so later joins and retries do not
call the outside service again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Resolver = Callable[[str], "str | None"]


def _resolve_with(make_resolver: Callable[[], Resolver]):
    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolver = make_resolver()
        for pdf in batches:
            locations = []
            for label in pdf["coordinates"]:
                try:
                    locations.append(resolver(label))
                except LookupError:
                    locations.append(None)
            yield pd.DataFrame({"geohash": pdf["geohash"], "coordinates": pdf["coordinates"],
                                "location": pd.Series(locations, dtype=object)})
    return resolve


def reverse_geocode(centroids: DataFrame, make_resolver: Callable[[], Resolver],
                    tasks: int | None = None) -> DataFrame:
    """geohash, coordinates and the resolver's address for every labelled site.

    Sites without a label are skipped; a resolver that finds nothing returns
    None (or raises LookupError), which gives a null address.
    """
    sites = (centroids.where(F.col("geohash").isNotNull() & F.col("coordinates").isNotNull())
             .select("geohash", "coordinates"))
    if tasks:
        sites = sites.repartition(tasks)
    return sites.mapInPandas(_resolve_with(make_resolver),
                             "geohash string, coordinates string, location string")
