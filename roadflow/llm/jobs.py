"""Jobs ``(spark, data_dir) -> DataFrame`` over the text tables of a data folder.

The tokenizer's folder comes from the environment variable TOKENIZER_DIR
unless it is given.  Files go below the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (
    licenses, mixing, near_duplicates, nearest, packing, secrets, token_alignment, token_counts, token_records, warc,
)
from roadflow.llm.quality import fit_quality_model, score_quality
from roadflow.llm.toxicity import fit_toxicity_model, score_toxicity
from roadflow.sinks.store import new_run_dir
from roadflow.sources.tables import read_table

TOKENIZER_FILE, OTHER_TOKENIZER_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
RECORD_END, PACKING_END = 2, 1


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, with the counts behind the verdict."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents, read_table(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of equal or nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all documents as token records, then lists what the files hold."""
    folder = new_run_dir(spark, "token-records")
    manifest = token_records.write_token_records(
        read_table(spark, data_dir, "documents"), folder, tokenizer_path(), RECORD_END)
    return token_records.read_token_records(manifest, folder)


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all pages in WARC archives, then lists their records."""
    folder = new_run_dir(spark, "web-archive")
    return warc.read_warc(warc.write_warc(read_table(spark, data_dir, "pages"), folder), folder)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that each document holds."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the confirmed toxic ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents,
                          fit_toxicity_model(documents, read_table(spark, data_dir, "labels")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each base kind a document holds, and where all of them are."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in secrets.BASE_RULES]

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(secrets.span_text(of(*base)), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), PACKING_END)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every vector whose id is divisible by 100."""
    vectors = nearest.scaled_vectors(read_table(spark, data_dir, "embeddings"))
    index = nearest.build_index(vectors, new_run_dir(spark, "vector-index"))
    return nearest.search(index, vectors.where("vec_id % 100 = 0"), 10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents and their positions in the mix, small sources up to twice."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), tokenizer_path=tokenizer_path())
    return mixed.select("doc_id", "source", "pass_no", "block_rank", "position")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document."""
    return token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path(name=OTHER_TOKENIZER_FILE))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())
