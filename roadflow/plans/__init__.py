"""Plans: jobs that read a folder of tables, run operators and store results.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that store
tables write them below the cluster's shared folder (``spark.checkpoint.dir``).
"""
