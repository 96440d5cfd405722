"""Token ids of whole texts, with the work done once per distinct word.

A byte-level BPE file never joins a word with the single space that follows
it, so a text can be cut before such spaces and the ids of each piece kept.
Where white space comes in longer runs the text stays in one piece.  New pieces
are encoded many at once, as one line of words: only the first token of each
starts with a space, which tells where its ids begin.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadflow.llm.words import WordCache, kept

# Spark runs a task per core, so threads within a task would only get in each other's way.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

TEXTS_AT_ONCE = 200
CACHED_WORDS = 900_000
WORDS_PER_LINE = 2000
LONG_SPACE = re.compile(r"\s\s")
SPACE = "\u0120"  # how byte-level vocabularies write a space
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class TokenEncoder:
    """Encodes texts as a tokenizer file does.

    Strings of special tokens in a text give those tokens, which is the
    library's default, or with ``special_as_text`` those of ordinary text.
    """

    def __init__(self, tokenizer_path: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.model._resize_cache(0)  # words come here once, so its own cache only costs time
        tokens = self._tokenizer.get_vocab()
        self.largest_id = max(tokens.values())
        self._starts_with_space = np.zeros(self.largest_id + 1, bool)
        self._starts_with_space[[i for token, i in tokens.items() if token.startswith(SPACE)]] = True
        self._after_space = WordCache(self._encode_words, CACHED_WORDS)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_words(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of each piece after a space."""
        for at in range(0, len(pieces), WORDS_PER_LINE):
            line = pieces[at:at + WORDS_PER_LINE]
            text = " " + " ".join(line)
            if text.count(" ") == len(line) and all(line):  # as nearly always, no piece holds a space
                ids = self._encode(text)
                data, starts = ids.tobytes(), np.flatnonzero(self._starts_with_space[ids]) * ids.itemsize
                yield from (data[a:b] for a, b in pairwise([*starts.tolist(), len(data)]))
                continue
            whole = ["" if " " in piece else piece for piece in line]
            ids = self._encode("".join(" " + piece for piece in whole if piece))
            ends = iter([*np.flatnonzero(self._starts_with_space[ids])[1:].tolist(), len(ids)])
            start = 0
            for piece, plain in zip(line, whole):
                if plain:
                    end = next(ends)
                    yield ids[start:end].tobytes()
                    start = end
                else:
                    yield self._encode(" " + piece).tobytes()

    def ids(self, batch: pa.RecordBatch, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each ``doc_id`` of a batch with the ids of its ``text``, then ``end_id``.

        The ids are little-endian unsigned 32-bit integers; a null text has none of its own.
        """
        end = end_id.to_bytes(4, "little")
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            cut = [pieces(text or "") for text in part.column("text").to_pylist()]
            self._after_space.add(list(chain.from_iterable(rest for _, rest in cut)))
            for doc_id, (first, rest) in zip(part.column("doc_id").to_pylist(), cut):
                yield doc_id, np.frombuffer(b"".join(
                    (self._encode(first).tobytes(), *map(self._after_space.__getitem__, rest), end)), "<u4")


def token_encoder(tokenizer_path: str) -> TokenEncoder:
    """The encoder of this Python process, so that later tasks find its words known."""
    return kept(TokenEncoder, tokenizer_path)


def pieces(text: str) -> tuple[str, list[str]]:
    """The text up to the first cut, and the pieces that follow a single space."""
    plain = text == text.strip() and not LONG_SPACE.search(text)
    first, *rest = text.split(" ") if plain else SINGLE_SPACE.split(text)
    return first, rest
