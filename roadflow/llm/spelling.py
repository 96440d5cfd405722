"""Groups spelling variants: words one letter apart, led to their most frequent form.

Two words one edit apart share their first half or their last half, so the
vocabulary is dealt out by halves and sorted.  Each sorted list is scanned for
all of its words at once: a row of the edit matrix is computed once for a
prefix that adjacent words share, only its cells near the diagonal are kept,
and ranges whose shared prefix already needs two edits are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_HELD = 500_000
QUERIES_AT_ONCE = 50_000
ROWS_AT_ONCE = 200_000

# Latin letters of one byte stay, with A-Z in lower case; all else parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def latin_words(text: str) -> list[bytes]:
    """The runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a text, with A-Z in lower case, as Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            long = [w for w in counts if len(w) >= min_length]
            found = pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in long], pa.string()),
                 pa.array([counts[w] for w in long], pa.int64())], ["word", "n"])
            counts.clear()
            return found

        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(latin_words(text.as_py() or ""))
                if len(counts) > WORDS_HELD:
                    yield flushed()
        yield flushed()

    return (documents.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _halves(word: Column) -> Column:
    """Where a word is compared: with words of its length and one more, and as the longer one of such a pair.

    Each place has the shorter word's ``length``, the ``side`` of the shared
    half, that ``half``, and the ``rest``, read away from the half.
    """
    places = []
    for longer in (0, 1):
        length = F.length(word) - longer
        first = F.floor(length / 2).cast("int")
        for side, text, kept in ((0, word, first), (1, F.reverse(word), length - first)):
            places.append(F.struct(length.alias("length"), F.lit(side).alias("side"),
                                   F.substring(text, F.lit(1), kept).alias("half"),
                                   F.substring(text, kept + 1, F.length(word)).alias("rest")))
    return F.array(*places)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n`` for all pairs of words exactly one edit apart, in both directions.

    A task holds the words of one length that share a half, which are bounded
    by how many words a language builds from it, not by their occurrences.
    """
    placed = (vocabulary.select("word", "n", F.explode(_halves(F.col("word"))).alias("at"))
              .select("at.*", "word", "n").repartition("length", "side", "half")
              .sortWithinPartitions("length", "side", "half", "rest"))
    return placed.mapInArrow(_pairs_in_lists, "word string, near string, near_n long")


def _pairs_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs in sorted rows, searched in pieces that end where a half does."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if held.num_rows >= ROWS_AT_ONCE:
            starts = _list_starts(held)
            if starts[-1]:
                yield from _pairs(held.slice(0, starts[-1]))
                held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield from _pairs(held)


def _list_starts(rows: pa.Table) -> np.ndarray:
    """The first row of each list, that is of each length, side and half."""
    new = np.zeros(rows.num_rows, bool)
    new[0] = True
    for name in ("length", "side", "half"):
        codes = rows.column(name).combine_chunks().dictionary_encode().indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    starts = _list_starts(rows)
    sizes = np.diff(starts, append=rows.num_rows)
    lists = np.repeat(starts, sizes)
    ends = lists + np.repeat(sizes, sizes)
    words, counts = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
    length, side = rows.column("length").to_numpy(), rows.column("side").to_numpy()
    kinds = np.flatnonzero((np.diff(length, prepend=-1) != 0) | (np.diff(side, prepend=-1) != 0))
    for a, b in zip(kinds, [*kinds[1:], rows.num_rows]):  # lists of one length and side lie together
        rest = rows.column("rest").slice(a, b - a).to_pylist()
        scan = SortedScan(rest, lists[a:b] - a, ends[a:b] - a, int(length[a]), bool(side[a]))
        for found, near in scan.pairs():
            found, near = pa.array(found + a), pa.array(near + a)
            yield pa.RecordBatch.from_arrays([words.take(found), words.take(near), counts.take(near)],
                                             ["word", "near", "near_n"])


class SortedScan:
    """Finds words one edit apart in sorted lists whose words share a half.

    ``rest`` holds what follows the shared half; ``lo`` and ``hi`` bound each
    word's list.  The rests are as long as the shorter words' or one longer.
    """

    def __init__(self, rest: list[str], lo: np.ndarray, hi: np.ndarray, length: int, from_end: bool):
        half = length // 2
        self._short = half if from_end else length - half
        sizes = np.fromiter(map(len, rest), np.int64, len(rest))
        self._letters = np.zeros((len(rest), self._short + 1), np.uint32)
        self._letters[np.arange(self._short + 1) < sizes[:, None]] = np.frombuffer(
            "".join(rest).encode("utf-32-le"), np.uint32)
        self._is_short = sizes == self._short
        self._lo, self._hi, self._from_end = lo, hi, from_end
        differs = self._letters[1:] != self._letters[:-1]
        shared = np.where(differs.any(axis=1), differs.argmax(axis=1), self._short + 1)
        self._shared = np.concatenate(([0], shared))  # letters in common with the word before
        self._shared[lo == np.arange(len(lo))] = -1

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of words and of their near words, each pair in both directions."""
        asked = np.flatnonzero(self._is_short & (self._hi - self._lo > 1))
        for at in range(0, len(asked), QUERIES_AT_ONCE):
            query, near = self._search(asked[at:at + QUERIES_AT_ONCE])
            longer = ~self._is_short[near]  # the other short words ask for themselves
            yield np.concatenate((query, near[longer])), np.concatenate((near, query[longer]))

    def _search(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lo, hi = self._lo[query], self._hi[query]
        # Edits between as many letters of both, and between one letter less of the query.
        even, behind = np.zeros(len(query), np.int8), np.full(len(query), 2, np.int8)
        for depth in range(self._short + 1):
            # Ranges that share one more letter start where adjacent words part.
            parts = np.flatnonzero(self._shared <= depth)
            first, last = np.searchsorted(parts, lo), np.searchsorted(parts, hi)
            n = last - first
            of = np.repeat(np.arange(len(query)), n)
            child = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[of]
            lo, hi = parts[child], np.minimum(np.append(parts[1:], len(self._shared))[child], hi[of])
            query = query[of]
            letter = self._letters[lo, depth]
            before = self._letters[query, depth - 1] if depth else np.zeros(len(query), np.uint32)
            behind = np.minimum(even[of] + 1, behind[of] + (before != letter))
            even = even[of] + (self._letters[query, depth] != letter)
            # In the last place only longer words have a letter, and the query has none.
            alive = np.minimum(even, behind) <= 1
            if depth == self._short:
                alive = np.where(letter == 0, even == 1, behind == 1)
            query, lo, hi, even, behind = (x[alive] for x in (query, lo, hi, even, behind))
        if self._from_end:  # pairs that share their first half too are found there
            new = self._is_short[lo] | (self._letters[lo, 1:] != self._letters[query, :-1]).any(axis=1)
            query, lo = query[new], lo[new]
        return query, lo


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it; every round doubles the steps taken.

    A form is at least twice as frequent as its word, so paths are short and end.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")).checkpoint()


def group_spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3,
                            times: int = 2) -> DataFrame:
    """The words of all texts with the more frequent word that each is probably a variant of.

    ``form`` is the most frequent word exactly one inserted, deleted or replaced
    letter away (of equally frequent ones the first in code-point order), if it
    occurs at least ``times`` as often; else it is null.  ``root`` is where the
    forms lead to, ``n_near`` counts the words one letter away, and ``n`` and
    ``form_n`` are occurrences.  Words shorter than ``min_length`` or rarer than
    ``min_count`` take no part.  Only ``text`` is read; null and empty texts
    have no words, and no documents give no rows.
    """
    vocabulary = count_words(documents, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    known = vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
