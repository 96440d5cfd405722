"""How many tokens each document has, by merging many words at once in arrays.

The merges of a byte-level BPE file are applied here without building tokens:
the symbols of many pre-tokens lie in one ragged array, and each round applies
the lowest-ranked pair of every pre-token at the same time.  What survives is
counted.  A pre-token is merged once per distinct word and process.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tokens import pieces
from roadflow.llm.words import WordCache, kept

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
TEXTS_AT_ONCE = 500
CACHED_WORDS = 800_000
BYTES_AT_ONCE = 1 << 20
NO_PAIR = np.int32(2**31 - 1)

# The split that byte-level BPE files of this kind make before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts as a byte-level BPE file splits them, special tokens included."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            described = json.load(file)
        splitter, model = described["pre_tokenizer"] or {}, described["model"]
        if (described["normalizer"] or model["type"] != "BPE" or splitter.get("type") != "ByteLevel"
                or splitter["add_prefix_space"] or not splitter["use_regex"] or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in described["added_tokens"])):
            raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE file")
        special = [regex.escape(t["content"]) for t in described["added_tokens"]]
        self._special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, self._merged = (np.array([ids[t] for t in tokens], np.int64) for tokens in (
            (a for a, _ in merges), (b for _, b in merges), (a + b for a, b in merges)))
        keys = left << 32 | right
        self._rank_of_key = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._rank_of_key]
        self._byte_ids = np.array([ids[c] for c in byte_symbols()], np.int64)
        self._byte_ranks = self._ranks(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256))
        self._after_space = WordCache(lambda new: self._count_pieces([" " + p for p in new]), CACHED_WORDS)
        self._at_start = WordCache(self._count_pieces, CACHED_WORDS // 4)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; ``NO_PAIR`` if it never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._rank_of_key[at], NO_PAIR)

    def surviving_symbols(self, words: list[bytes]) -> np.ndarray:
        """How many symbols are left of each word once no pair of it merges."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self._byte_ids[raw]
        ranks = np.full(len(raw), NO_PAIR)
        ranks[:-1] = np.where(word[1:] == word[:-1], self._byte_ranks[(raw[:-1] << 8) + raw[1:]], NO_PAIR)
        merged_in = [word[:0]]
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            keep = np.repeat(lowest < NO_PAIR, lengths)  # finished words leave
            at = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & keep)
            at = _every_other_of_runs(at)
            merged_in.append(word[at])
            symbols[at] = self._merged[ranks[at]]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            changed = np.concatenate((at, at[at > 0] - 1))
            after = np.minimum(changed + 1, len(word) - 1)
            ranks[changed] = np.where((word[changed] == word[after]) & (after > changed),
                                      self._ranks(symbols[changed], symbols[after]), NO_PAIR)
        return sizes - np.bincount(np.concatenate(merged_in), minlength=len(words))

    def _count_pieces(self, new: list[str]) -> Iterator[int]:
        """The number of tokens of each piece of text."""
        found = [PRE_TOKENS.findall(piece) for piece in new]
        words = [w.encode() for w in chain.from_iterable(found)]
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(words)]
        counts = [self.surviving_symbols(words[a:b]) for a, b in zip(cuts, cuts[1:])]
        upto = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        last = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        return iter(np.diff(upto[last], prepend=0).tolist())

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts = [self._special.split(text) for text in texts]
        cut = [[pieces(part) for part in some] for some in parts]
        self._at_start.add({first for some in cut for first, _ in some})
        self._after_space.add(set().union(*(rest for some in cut for _, rest in some)))
        return [len(some) - 1 + sum(self._at_start[first] + sum(map(self._after_space.__getitem__, rest))
                                    for first, rest in some) for some in cut]


def _every_other_of_runs(at: np.ndarray) -> np.ndarray:
    """Leaves out positions whose pair overlaps the one merged before it, as in ``aaa``."""
    follows = np.diff(at, prepend=-2) == 1
    if not follows.any():
        return at
    index = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(follows, 0, index))
    return at[(index - run_start) % 2 == 0]


def token_counter(tokenizer_path: str) -> TokenCounter:
    """The counter of this Python process, so that later tasks find its words known."""
    return kept(TokenCounter, tokenizer_path)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    Tokens are those that the tokenizers library gives for the whole text with
    its default handling of special tokens, whose strings count as one token.
    A null text counts as empty: no bytes, no tokens.  Every row gives one row,
    repeated and null ids included; other columns are not read.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_path)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = pc.fill_null(batch.column("text"), "")
                tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), tokens,
                     pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, COUNT_SCHEMA)
