"""roadflow: Spark jobs for hourly road-sensor readings.

The library loads monthly sensor files, gives each sensor site a centroid,
an address and a district, and publishes reports of vehicle counts and
speeds by site, district, hour of day, month and year.  Every operator is a
plain function from DataFrames to a DataFrame; the ``plans`` package wires
them into jobs that read a folder of Parquet tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
