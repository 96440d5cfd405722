"""Bounded, reproducible samples of documents for fitting a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def pick(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, the same ones for the same ``doc_id`` values."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def with_texts(picked: DataFrame, documents: DataFrame) -> DataFrame:
    """Adds ``text`` to a sample that ``pick`` bounded, which is why it may be broadcast."""
    return (documents.select("doc_id", "text")
            .join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id"))
