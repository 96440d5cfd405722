"""Publishing the enriched readings and reports as catalog tables under chosen names.

Every publish writes new files and then points the catalog's names at them.
Readers see the old table until the new one is complete, and a publish that
fails leaves the old one in place.  Files of earlier versions stay where they
are, for the storage's own retention rules to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadflow.plans.enrichment import Enrichment
from roadflow.plans.reporting import MAX_RECORDS_PER_FILE, REPORT_TABLES, by_month, reports_of


def _quoted(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def save_as_table(df: DataFrame, dataset: str, name: str, folder: str, file_format: str,
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` below ``folder`` and give it the catalog name ``dataset.name``; return the table.

    A table of that name is replaced if its files lie outside the warehouse, as
    those written here do.  One whose files belong to the catalog is refused,
    since replacing it would delete them.
    """
    spark = df.sparkSession
    target = _quoted(dataset, name)
    if spark.catalog.tableExists(target) and spark.catalog.getTable(target).tableType != "EXTERNAL":
        raise ValueError(f"{dataset}.{name} is not a table published here; choose another name")
    version = uuid.uuid4().hex
    incoming = _quoted(dataset, f"{name}_{version}")
    (df.write.format(file_format).partitionBy(*partition_by)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .option("path", f"{folder}/{name}/{version}").saveAsTable(incoming))
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"ALTER TABLE {incoming} RENAME TO {target}")
    return spark.table(target).select(*df.columns)


def publish_named_tables(enrichment: Enrichment, folder: str, dataset: str = "dataset",
                         names: Mapping[str, str] | None = None, file_format: str = "parquet") -> DataFrame:
    """Publish the five tables in the catalog; return each one's name, format and rows read by name.

    ``names`` maps default table names to chosen ones.  ``file_format`` is any
    format the session can write and read without loss, such as parquet or orc.
    The enriched readings are partitioned by the year and month of date_time.
    """
    spark = enrichment.enriched.sparkSession
    chosen = {name: (names or {}).get(name, name) for name in REPORT_TABLES}
    if len({name.lower() for name in chosen.values()}) < len(chosen):
        raise ValueError("each table needs a name of its own")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(dataset)}")
    full = save_as_table(by_month(enrichment.enriched), dataset, chosen["reports_full"], folder, file_format,
                         ("year", "month"))
    for name, report in reports_of(full, enrichment.store_dir).items():
        save_as_table(report, dataset, chosen[name], folder, file_format)
    return table_counts(spark, dataset, list(chosen.values()), file_format)


def table_counts(spark: SparkSession, dataset: str, names: list[str], file_format: str) -> DataFrame:
    """``table_name``, ``format`` and ``row_count`` of catalog tables, counted by reading them by name."""
    return spark.createDataFrame(
        [(f"{dataset}.{name}", file_format.lower(), spark.table(_quoted(dataset, name)).count()) for name in names],
        "table_name string, format string, row_count bigint")
