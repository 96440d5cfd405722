"""Geohash keys: the canonical form and the cell a key decodes to.

Geohash is a public encoding: base-32 characters whose bits alternate between
longitude and latitude, longitude first.  Six characters carry 30 bits, 15 for
each axis.  Decoding is written as plain column arithmetic so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in code order (value 0 to 31).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
CANONICAL_PATTERN = "^[" + ALPHABET + "]{6}\\z"
LENGTH = 6


def is_canonical(key: Column) -> Column:
    """Exactly six lower-case characters of the geohash alphabet; null stays null."""
    return key.rlike(CANONICAL_PATTERN)


def site_key(key: Column | str) -> Column:
    """A site key without surrounding white space, in lower case; null stays null."""
    return F.lower(F.regexp_replace(key, r"^\s+|\s+$", ""))


def _axis_bits(code: Column, positions: tuple[int, ...]) -> Column:
    """The bits of a 5-bit character code at the given positions (0 = most significant)."""
    out = F.lit(0)
    for pos in positions:
        out = out * 2 + F.shiftright(code, 4 - pos).bitwiseAND(1)
    return out


def with_cell_bounds(df: DataFrame, key: str, prefix: str = "_cell_") -> DataFrame:
    """Add the cell of a canonical key as ``<prefix>lat_min``, ``lat_max``, ``lon_min``, ``lon_max``.

    Character i holds overall bits 5i to 5i+4; even overall bits are
    longitude.  Character codes are computed once as columns, and each axis
    index is assembled from a few shifts of them, which keeps the generated
    code small.  Non-canonical keys give meaningless bounds; callers check
    :func:`is_canonical` first.
    """
    codes = [f"{prefix}c{i}" for i in range(LENGTH)]
    with_codes = df.select("*", *[
        (F.instr(F.lit(ALPHABET), F.substring(F.col(key), i + 1, 1)) - 1).alias(codes[i])
        for i in range(LENGTH)])
    lon_idx = F.lit(0).cast("long")
    lat_idx = F.lit(0).cast("long")
    for i, name in enumerate(codes):
        c = F.col(name)
        if i % 2 == 0:
            lon_idx = lon_idx * 8 + _axis_bits(c, (0, 2, 4))
            lat_idx = lat_idx * 4 + _axis_bits(c, (1, 3))
        else:
            lon_idx = lon_idx * 4 + _axis_bits(c, (1, 3))
            lat_idx = lat_idx * 8 + _axis_bits(c, (0, 2, 4))
    half = LENGTH * 5 // 2
    lon_step = 360.0 / (1 << half)
    lat_step = 180.0 / (1 << half)
    indexed = with_codes.select("*", lon_idx.alias(f"{prefix}lon_i"), lat_idx.alias(f"{prefix}lat_i"))
    lon_min = F.lit(-180.0) + F.col(f"{prefix}lon_i").cast("double") * F.lit(lon_step)
    lat_min = F.lit(-90.0) + F.col(f"{prefix}lat_i").cast("double") * F.lit(lat_step)
    bounded = indexed.select(
        "*", lat_min.alias(f"{prefix}lat_min"), (lat_min + F.lit(lat_step)).alias(f"{prefix}lat_max"),
        lon_min.alias(f"{prefix}lon_min"), (lon_min + F.lit(lon_step)).alias(f"{prefix}lon_max"))
    return bounded.drop(*codes, f"{prefix}lon_i", f"{prefix}lat_i")


def inside_bounds(lat: Column, lon: Column, prefix: str = "_cell_") -> Column:
    """True when the point lies in the closed cell added by :func:`with_cell_bounds`."""
    lat = lat.cast("double")
    lon = lon.cast("double")
    return ((lat >= F.col(f"{prefix}lat_min")) & (lat <= F.col(f"{prefix}lat_max"))
            & (lon >= F.col(f"{prefix}lon_min")) & (lon <= F.col(f"{prefix}lon_max")))
