"""Sources: Parquet tables, typed CSV files, re-issued feed lines, manifests."""
