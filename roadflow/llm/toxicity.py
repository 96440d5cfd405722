"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Clean labels are never needed: the classifier minimises the non-negative
risk of positive-unlabelled learning, with the share of toxic texts as its
class prior.  Its features are the distinct words of a text and their first
letters, so inflected and compound forms of a term are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.linear import SparseRows, fit_non_negative_pu, sigmoid
from roadflow.llm.samples import held_out, pick, with_texts
from roadflow.llm.words import WordCache, release_kept

BUCKET_BITS = 20
PREFIXES = (5, 7)
EDGES = ".,;:!?\"'()[]{}#*$%&|<>"


def distinct_words(text: str | None) -> set[str]:
    """The lower-case words of a text, without punctuation at their ends."""
    words = {w.strip(EDGES) for w in set((text or "").lower().split())}
    words.discard("")
    return words


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of the word and of its first letters."""
    shift = 64 - BUCKET_BITS
    return (xxhash.xxh3_64_intdigest(word) >> shift,
            *(xxhash.xxh3_64_intdigest(word[:n], n) >> shift for n in PREFIXES if len(word) >= n))


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from text to the probability that it is toxic."""
        release_kept()
        known = dict(zip(self.features.tolist(), self.weights.tolist()))
        cache = WordCache(lambda words: [sum(known.get(f, 0.0) for f in word_features(w))
                                         for w in words])

        def score(text: str | None) -> float:
            words = distinct_words(text)
            cache.add(words)
            return float(sigmoid(sum(map(cache.__getitem__, sorted(words))) + self.bias))

        return score


def _selected(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Features that only toxic texts seem to have.

    Such a feature is 1 / ``prior`` times as frequent in toxic texts as in
    unlabelled ones.  Those that reach 0.4 of that ratio are taken, if four
    toxic texts have them and the z-score of their log odds is over 4.
    """
    size = 1 << BUCKET_BITS
    p, u = (np.bincount(np.concatenate(x), minlength=size) for x in (positive, unlabelled))
    odds = (np.log((p + 0.5) / (len(positive) - p + 0.5))
            - np.log((u + 0.5) / (len(unlabelled) - u + 0.5)))
    z = odds / np.sqrt(1 / (p + 0.5) + 1 / (u + 0.5))
    ratio = (p / len(positive)) / ((u + 1) / len(unlabelled))
    return np.flatnonzero((p >= 4) & (z > 4) & (ratio > 0.4 / prior))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_toxic: int = 4000,
                       max_unlabelled: int = 16000) -> ToxicityModel:
    """Learns from ``max_toxic`` confirmed toxic and ``max_unlabelled`` other texts at most.

    Labels of held-out documents are not read.  The unlabelled texts are drawn
    from all documents that are not held out, whatever their label says.  Without
    a confirmed toxic text the model gives every text a score of nearly 0.
    """
    learns = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    prior = learns.agg(F.avg("toxic")).first()[0]
    nothing = ToxicityModel(np.empty(0, np.int64), np.empty(0), -8.0)
    if not prior:
        return nothing
    toxic = pick(learns.where("toxic = 1").select("doc_id"), max_toxic)
    others = pick(documents.where(~held_out(F.col("doc_id"))).select("doc_id"), max_unlabelled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array([f for w in distinct_words(t) for f in word_features(w)], np.int32)
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))],
                ["doc_id", "features"])

    def collected(sample: DataFrame) -> list[np.ndarray]:
        table = (with_texts(sample, documents).select(F.col("doc_id").cast("long"), "text")
                 .mapInArrow(features, "doc_id long, features array<int>").toArrow().sort_by("doc_id"))
        return [x.values.to_numpy() for x in table["features"]]

    positive, unlabelled = collected(toxic), collected(others)
    if not positive or not unlabelled:
        return nothing
    chosen = _selected([np.unique(x) for x in positive], [np.unique(x) for x in unlabelled],
                       float(prior))
    place = np.full(1 << BUCKET_BITS, -1)
    place[chosen] = np.arange(len(chosen))

    def rows(texts: list[np.ndarray]) -> SparseRows:
        kept = [place[x][place[x] >= 0] for x in texts]
        return SparseRows.of(kept, [np.ones(len(x)) for x in kept])

    weights, bias = fit_non_negative_pu(rows(positive), rows(unlabelled), min(float(prior), 0.99),
                                        len(chosen))
    return ToxicityModel(chosen, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, whether its label was held out, its score and the predicted class.

    Null and empty texts get the score of a text without any toxic term.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            scores = [of(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([of(t.as_py()) < threshold for t in batch.column("text")],
                                        pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
