"""Finds licence notices in texts by MinHash over text windows.

A text is read in overlapping windows of at most three times the length of the
notice looked for.  If the notice lies in a window, the two share a third of
their shingles or more, and 32 MinHash bands of one value each miss such a pair
with a chance of (2/3)^32, about two in a million.  What the bands retrieve is then checked exactly: the share of
the notice's shingles that the window holds.  The shingles that tell a notice
from those of related licences, such as its version, must all be there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.license_texts import NOTICES
from roadflow.llm.words import WordCache, run_codes, word_codes

BANDS = 32
SHINGLE = 2
RELATED = 0.5
FOUND = "doc_id long, license string, notice string, first_word long, containment double"
MULTIPLIERS = np.random.default_rng(3).integers(0, 2 ** 31, (BANDS, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
WORD = re.compile(r"[^\W_]+")


def hashed(codes: np.ndarray) -> np.ndarray:
    """One row of hashes per band."""
    mixed = (codes >> np.uint64(32)).astype(np.uint32) * MULTIPLIERS
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x9E3779B1)
    return mixed


def merged(blocks: np.ndarray) -> np.ndarray:
    """The minimum of each two neighbouring blocks; a last one alone stays as it is."""
    pairs = np.minimum(blocks[:, :-1:2], blocks[:, 1::2])
    return np.concatenate([pairs, blocks[:, -1:]], axis=1) if blocks.shape[1] % 2 else pairs


class NoticeFinder:
    """Looks for a fixed set of notices in one text after another."""

    def __init__(self, notices: tuple[tuple[str, str], ...], min_containment: float):
        self._least = min_containment
        self._cache = WordCache(lambda words: word_codes([w.encode() for w in words]).tolist())
        self._by_step = defaultdict(list)
        sets = [(license_id, set(self._shingles(notice).tolist())) for license_id, notice in notices]
        self._known = np.array(sorted(set().union(*(own for _, own in sets))), np.uint64)
        self._holds = np.array([np.isin(self._known, list(own)) for _, own in sets], np.float32)
        self._sizes = self._holds.sum(1)
        for at, (license_id, notice) in enumerate(notices):
            shingles = self._shingles(notice)
            if not len(shingles):
                raise ValueError(f"a notice needs {SHINGLE} words or more: {notice!r}")
            step = 1 << max(len(shingles) - 1, 1).bit_length() - 1
            own = sets[at][1]
            telling = self._numbered(notice).union(*(
                own - other for name, other in sets
                if name != license_id and len(own & other) >= RELATED * len(own)))
            self._by_step[step].append((at, license_id, notice, np.unique(shingles),
                                        np.array(sorted(telling), np.uint64), hashed(shingles).min(1)))

    def _shingles(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        self._cache.add(set(words))
        return run_codes(np.fromiter(map(self._cache.__getitem__, words), np.uint64, len(words)), SHINGLE)

    def _numbered(self, notice: str) -> set[int]:
        """The shingles that end in a number, which is that of a version."""
        words = WORD.findall(notice.lower())
        return {code for code, word in zip(self._shingles(notice).tolist(), words[SHINGLE - 1:]) if word.isdigit()}

    def _possible(self, shingles: np.ndarray) -> np.ndarray:
        """Whether the text as a whole holds enough of each notice."""
        at = np.minimum(np.searchsorted(self._known, shingles), len(self._known) - 1)
        present = np.zeros(len(self._known), np.float32)
        present[at[self._known[at] == shingles]] = 1
        return self._holds @ present >= self._least * self._sizes - 1e-3

    def find(self, text: str | None) -> Iterator[tuple[str, str, int, float]]:
        """License, notice, first word of its best window and containment of each notice found."""
        shingles = self._shingles(text or "")
        if not len(shingles):
            return
        possible = self._possible(shingles)
        if not possible.any():
            return
        blocks, step = hashed(shingles), 1
        while step <= max(self._by_step):
            notices = [n for n in self._by_step.get(step, ()) if possible[n[0]]]
            if notices:
                padded = np.concatenate([blocks, blocks[:, -1:], blocks[:, -1:]], axis=1)
                windows = np.minimum(np.minimum(padded[:, :-2], padded[:, 1:-1]), padded[:, 2:])
            for _, license_id, notice, wanted, telling, signature in notices:
                best = (0.0, 0)
                for window in np.flatnonzero((windows == signature[:, None]).any(0)):
                    part = shingles[window * step:(window + 3) * step]
                    share = float(np.isin(wanted, part).mean())
                    if np.isin(telling, part).all():
                        best = max(best, (share, -int(window) * step))
                if best[0] and best[0] >= self._least:
                    yield license_id, notice, -best[1], best[0]
            blocks, step = merged(blocks), 2 * step


def find_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                  min_containment: float = 0.9) -> DataFrame:
    """One row for each document and notice of which it holds ``min_containment`` or more.

    The words that tell the notice from those of related licences must all be there.
    ``first_word`` is where the window that holds most of the notice begins.
    Case and punctuation don't matter.  Null, empty and unlicensed texts give
    no row; repeated rows give repeated results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, min_containment)
        for batch in batches:
            rows = [(doc_id.as_py(), *found) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                    for found in finder.find(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.float64()))],
                [f.split()[0] for f in FOUND.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND)
