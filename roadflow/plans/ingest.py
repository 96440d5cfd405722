"""Loading re-issued files: parse, quarantine, merge into staged months, resume.

Stores are Parquet folders below the shared folder.  Staged rows are
partitioned by batch (the source month), so a re-issued month replaces its
partition alone.  Loads of individual files are made restartable with a
commit log: a file's rows become visible only once its commit is recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import batch_of_file
from roadflow.operators.joins import join_small_side
from roadflow.operators.staging import STAGED_COLUMNS
from roadflow.plans.staging import STAGED_SCHEMA, read_staged, store_staged
from roadflow.sinks.store import materialize
from roadflow.sources.feed import (
    INGESTED_COLUMNS, bind_fields, classify_lines, file_headers, line_problem, parse_bound,
)

INGESTED_SCHEMA = "file_name string, line_no bigint, " + STAGED_SCHEMA


def parse_feed(feed: DataFrame, store_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and quarantined lines of the feed, from one binding of fields.

    With ``store_dir`` the per-file header table is stored first, so its size
    check and its broadcast read the stored rows instead of rescanning lines.
    """
    classified = classify_lines(feed)
    headers = file_headers(classified)
    if store_dir:
        headers = materialize(headers, f"{store_dir}/file_headers")
    bound = bind_fields(classified, headers)
    parsed = parse_bound(bound)
    quarantined = (bound.select("file_name", "line_no", line_problem().alias("reason"), "line")
                   .where(F.col("reason").isNotNull()))
    return parsed, quarantined


def ingest_feed(feed: DataFrame, root: str) -> DataFrame:
    """Write parsed rows by batch and the quarantine beside them; return the stored rows."""
    parsed, quarantined = parse_feed(feed, root)
    (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{root}/staged"))
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    spark = feed.sparkSession
    return (spark.read.schema(INGESTED_SCHEMA).option("basePath", f"{root}/staged")
            .parquet(f"{root}/staged").select(*INGESTED_COLUMNS))


def reissued_batches(feed: DataFrame) -> DataFrame:
    """Batches (YYYYMM) that have at least one re-issued file."""
    return (feed.select(batch_of_file("file_name").alias("batch"))
            .where(F.col("batch").isNotNull()).distinct())


def merge_reissued(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Staged rows of months without a re-issue, plus every parsed row of re-issued months."""
    parsed, _ = parse_feed(feed)
    batches = reissued_batches(feed)
    kept = join_small_side(staged.select(*STAGED_COLUMNS, "batch"), batches, "batch", "left_anti")
    return kept.unionByName(parsed.select(*STAGED_COLUMNS, "batch"))


def reload_reissued(spark: SparkSession, staged_path: str, feed: DataFrame) -> DataFrame:
    """Replace the stored partitions of re-issued months with the re-issue; keep all others.

    Only the re-issued batch partitions are overwritten; a re-issue without a
    single row leaves its month empty.  Running it again with
    the same re-issue writes the same partitions again, so nothing doubles.
    """
    parsed, _ = parse_feed(feed)
    store_staged(parsed.select(*STAGED_COLUMNS, "batch"), staged_path)
    emptied = reissued_batches(feed).join(parsed.select("batch").distinct(), "batch", "left_anti")
    nothing = read_staged(spark, staged_path).select(*STAGED_COLUMNS).where("false")
    for row in emptied.collect():  # one row per month at most
        nothing.write.mode("overwrite").parquet(f"{staged_path}/batch={row.batch}")
    return read_staged(spark, staged_path)


# --- restartable load of re-issued files ---

def _committed_dir(store: str) -> str:
    return f"{store}/_committed"


def committed_files(spark: SparkSession, store: str) -> DataFrame:
    """File names whose rows were committed to ``store``."""
    path = _committed_dir(store)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(path).distinct()


def read_ingest_store(spark: SparkSession, store: str) -> DataFrame:
    """Rows of committed files only; output of an uncommitted load stays invisible."""
    rows = (spark.read.schema(INGESTED_SCHEMA).option("basePath", f"{store}/rows")
            .parquet(f"{store}/rows"))
    return (rows.join(committed_files(spark, store), "file_name", "left_semi")
            .select(*INGESTED_COLUMNS))


def resume_ingest(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Load every file of ``feed`` not yet committed to ``store``, then commit those files.

    All pending files are written in one job with dynamic partition overwrite
    keyed by file name, so partial output a stopped run left for a file is
    replaced, and files already committed are not touched.  The commit log is
    appended only after the job has committed, so a stop at any point leads a
    restart to rewrite exactly the uncommitted files.
    """
    committed = committed_files(spark, store)
    pending = feed.join(committed, "file_name", "left_anti")
    parsed, _ = parse_feed(pending)
    (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(f"{store}/rows"))
    newly = pending.select("file_name").distinct()
    newly.write.mode("append").parquet(_committed_dir(store))
    return read_ingest_store(spark, store)


# --- monthly CSV files ---

def ingest_monthly_files(spark: SparkSession, paths: list[str], staged_path: str,
                         header: bool = True) -> DataFrame:
    """Load monthly CSV files in one scan into the staged store, one batch per source file.

    Each file's rows replace that file's batch partition (dynamic overwrite),
    so loading a month again, or rerunning after a failure, never duplicates
    rows and leaves other months untouched.
    """
    from roadflow.operators.staging import stage_readings
    from roadflow.sources.landing import read_monthly_csv
    store_staged(stage_readings(read_monthly_csv(spark, paths, header)), staged_path, file_per_batch=True)
    return read_staged(spark, staged_path)


def refresh_from_files(spark: SparkSession, paths: list[str], feed: DataFrame,
                       geocodes: DataFrame, districts: DataFrame, root: str) -> dict[str, int]:
    """The whole flow from monthly files: stage, merge re-issues, enrich, publish five tables."""
    from roadflow.plans.enrichment import build_enrichment
    from roadflow.plans.reporting import publish
    ingest_monthly_files(spark, paths, f"{root}/staged")
    merged = reload_reissued(spark, f"{root}/staged", feed)
    e = build_enrichment(merged, geocodes, districts, root, stored_by_batch=True)
    return publish(e, f"{root}/published")
