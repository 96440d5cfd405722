"""Text quality: repetition and length rules, then a calibrated linear classifier.

The classifier is a logistic regression over hashed word unigrams, word
bigrams and character trigrams.  It learns from a bounded sample of labelled
documents, and a part of that sample that it does not learn from turns its
output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.linear import SparseRows, fit_calibration, fit_logistic, sigmoid
from roadflow.llm.samples import pick, with_texts
from roadflow.llm.words import run_codes, word_codes

BUCKET_BITS = 16
BUCKETS = 3 << BUCKET_BITS
SCALE = 32.0
SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
WINDOW = 8

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, features: np.ndarray, values: np.ndarray) -> float:
        """The probability that a text is of good quality."""
        logit = float(self.weights[features] @ values) + self.bias
        return float(sigmoid(self.slope * logit + self.offset))


def _buckets(codes: np.ndarray, family: int) -> np.ndarray:
    mixed = codes * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (family << BUCKET_BITS)


def text_features(data: bytes, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and the share that each occurrence has in its family."""
    families = [_buckets(codes, 0), _buckets(run_codes(codes, 2), 1)]
    if len(data) >= 3:
        b = np.frombuffer(data, np.uint8).astype(np.uint64)
        families.append(_buckets((b[:-2] << np.uint64(16)) | (b[1:-1] << np.uint64(8)) | b[2:], 2))
    values = [np.full(len(f), SCALE / len(f)) for f in families if len(f)]
    if not values:
        return np.empty(0, np.int64), np.empty(0)
    return np.concatenate(families), np.concatenate(values)


def text_stats(data: bytes, words: list[bytes], codes: np.ndarray) -> tuple[int, ...]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    characters = len(data) - int(counts[0x80:0xC0].sum()) - int(counts[SPACES].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    windows = run_codes(codes, WINDOW)
    if len(windows) > 1:
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        if same.any():
            twice = np.zeros(len(windows), bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            edges = np.zeros(len(words) + 1, np.int64)
            at = np.flatnonzero(twice)
            edges[at] += 1
            edges[at + WINDOW] -= 1
            repeated = int((np.cumsum(edges) > 0).sum())
    return (len(words), characters, int(counts[SYMBOLS].sum()), len(lines) - len(set(lines)),
            repeated)


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = 4000) -> QualityModel:
    """Learns good (1) from bad (0) ``labels.quality``, from ``max_rows`` labelled rows at most.

    A fifth of the sample only calibrates.  With labels of one class or none
    the model returns the same probability, near that class, for every text.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = with_texts(pick(known, max_rows), documents)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, values = [], []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode()
                f, v = text_features(data, word_codes(data.split()))
                f, inverse = np.unique(f, return_inverse=True)
                found.append(f.astype(np.int32))
                values.append(np.bincount(inverse, weights=v, minlength=len(f)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array(found, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                ["doc_id", "quality", "features", "values"])

    table = (sample.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
             .mapInArrow(features, "doc_id long, quality int, features array<int>, values array<float>")
             .toArrow().sort_by("doc_id"))
    y = table["quality"].to_numpy().astype(float)
    if len(set(y)) < 2:
        only = float(y[0]) if len(y) else 1.0
        return QualityModel(np.zeros(BUCKETS), 0.0, 1.0, 4.0 if only else -4.0)
    rows = SparseRows.of([x.values.to_numpy() for x in table["features"]],
                         [x.values.to_numpy() for x in table["values"]])
    calibrates = np.arange(len(y)) % 5 == 0
    learns = np.flatnonzero(~calibrates)
    if len(set(y[learns])) < 2 or len(set(y[calibrates])) < 2:
        learns, calibrates = np.arange(len(y)), np.ones(len(y), bool)
    weights, bias = fit_logistic(rows.take(learns), y[learns], BUCKETS)
    slope, offset = fit_calibration(
        rows.take(np.flatnonzero(calibrates)).logits(weights, bias), y[calibrates])
    return QualityModel(weights, bias, slope, offset)


def score_quality(documents: DataFrame, model: QualityModel, min_words: int = 20,
                  max_repeated: float = 0.3, min_probability: float = 0.5) -> DataFrame:
    """Counts, rule outcome and verdict for each document.

    ``base_failed`` marks texts of fewer than ``min_words`` words, or with more
    than ``max_repeated`` of their words in repeated eight-word windows.  The
    others are kept if the model gives them ``min_probability`` or more.  Null
    and empty texts have no words and fail.  Each row is judged by itself, so
    repeated rows give repeated results.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats, chances = [], []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode()
                words = data.split()
                codes = word_codes(words)
                stats.append(text_stats(data, words, codes))
                chances.append(model.probability(*text_features(data, codes)))
            columns = np.array(stats, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(chances, pa.float64())],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "probability"])

    scored = (documents.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(score, f"doc_id long, {STATS}, probability double"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > F.lit(round(100 * max_repeated)) * F.col("n_words")))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "probability"))
