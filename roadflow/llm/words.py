"""Words of a text, their hashes, and a bounded cache of what is computed per word.

Words are the runs between ASCII white space.  Corpora repeat their words, so
per-word work (features, token ids) is done once per distinct word and task.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Collection, Iterable
from itertools import filterfalse

import numpy as np
import xxhash

CACHED_WORDS = 400_000
_kept: dict = {}


def kept(make: Callable, *args):
    """What ``make`` returns for ``args``, kept in this Python process for its later tasks.

    Only the last such object stays, so a process that runs one job after
    another doesn't hold the words of them all.
    """
    if (make, args) not in _kept:
        release_kept()
        _kept[make, args] = make(*args)
    return _kept[make, args]


def release_kept() -> None:
    """Frees what ``kept`` holds, for tasks that need the memory for words of their own."""
    if _kept:
        _kept.clear()
        gc.collect()  # its caches refer back to it


def word_codes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` consecutive words; none if there are fewer."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(length):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
        mixed ^= mixed >> np.uint64(29)
    return mixed


class WordCache(dict):
    """Maps words to values that ``compute`` returns for a list of new words.

    ``add`` makes sure that the given words are present.  The cache starts
    afresh once it holds ``limit`` words, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = CACHED_WORDS):
        super().__init__()
        self._compute, self._limit = compute, limit

    def add(self, words: Collection) -> None:
        new = set(filterfalse(self.__contains__, words))
        if not new:
            return
        if len(self) + len(new) > self._limit:
            self.clear()
            new = set(words)
        new = list(new)
        self.update(zip(new, self._compute(new)))
