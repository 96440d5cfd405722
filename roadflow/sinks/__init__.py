"""Sinks: Parquet stores in the cluster's shared folder and published tables."""
