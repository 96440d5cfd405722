"""Where jobs keep what they store, and how they write it.

Stored tables go below the shared folder the cluster names in
``spark.checkpoint.dir``; the library never falls back to a machine-local
folder.  Every write is an overwrite of a path the job owns, so a task or
job that is retried after an executor loss leaves the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "roadflow stores intermediate tables below spark.checkpoint.dir; "
            "set it to a folder every executor can reach")
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/roadflow/{name}-{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting place of a published table, which the next run replaces."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/roadflow/tables/{name}"


def gathered(rows: DataFrame, by: list[str], parts: int = 32) -> DataFrame:
    """Rows gathered by the columns that partition a stored table, each value spread over ``parts`` tasks.

    A partitioned write sorts what a task holds.  That is then a share of one
    or a few values, not a whole large input file, and files stay few.
    """
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in by]), F.lit(parts))
    return rows.repartition(*by, part)


def distinct_gathered(rows: DataFrame, by: list[str], parts: int = 1024) -> DataFrame:
    """Distinct rows, gathered by ``by`` in the same shuffle, in tasks of about equal size."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).alias("_part")
    return rows.select("*", part).repartitionByRange(*by, "_part").distinct().drop("_part")


@contextmanager
def small_scans(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Tasks read at most ``size`` of stored files meanwhile, about two million readings.

    A partitioned write sorts what a task holds, which then fits in memory.
    """
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  dynamic: bool = False) -> None:
    """Overwrite ``path`` with ``df``; with ``dynamic`` only the partitions written are replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote, counted as they pass by."""
    passed = Observation()
    write(df.observe(passed, F.count(F.lit(1)).alias("n_rows")))
    return passed.get.get("n_rows", 0)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table, cutting the lineage."""
    write_parquet(df, path, partition_by)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)
