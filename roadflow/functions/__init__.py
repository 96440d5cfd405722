"""Column-level helpers: calendar parts, geohash cells, text and distances."""
