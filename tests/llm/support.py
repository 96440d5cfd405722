"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ture", "es") for b in ("ran", "del", "po", "shi")
         for c in ("", "n", "ta", "ver")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts, source="a", extra=""):
    rows = [(i, t, None, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "one", "İstanbul ıßé 😀 word", "a  b \t c\n\n d ", "x" * 5000,
             prose(1, 300), prose(1, 300), "<|endoftext|> it's 12345 don't stop   end\x1c y"]
