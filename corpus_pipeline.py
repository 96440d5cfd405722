"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, documents, data_dir) and returns a DataFrame that is
stored as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import jobs, mixing, near_duplicates, packing, secrets, toxicity
from roadflow.sinks.store import materialize, new_run_dir
from roadflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, read_table(spark, data_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, near_duplicates.near_duplicate_classes(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts and counts their characters anew."""
    clean = secrets.redact(secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources to flatten the mix, in its order; every document stays."""
    return (mixing.mix_sources(docs, tokenizer_path=jobs.tokenizer_path()).repartitionByRange("position").sortWithinPartitions("position")
            .select(*docs.columns))


def in_stored_order(stored: DataFrame) -> DataFrame:
    """The rows of a stored table in the order of its files; a plain scan begins with the largest file."""
    return (stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
            .repartitionByRange("_file", "_row").sortWithinPartitions("_file", "_row").drop("_file", "_row"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences, in the order of the mix."""
    return packing.pack_documents(in_stored_order(docs), jobs.tokenizer_path(), jobs.PACKING_END)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` of a data folder; returns the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{i}-{name.replace(' ', '-')}")
    return docs
