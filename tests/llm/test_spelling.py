"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from roadflow.llm.spelling import group_spelling_variants
from tests.llm.support import ODD_TEXTS, documents


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_length, min_count):
    lower = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_length}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    rows = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = form.get(word), root, n, len(near[word]), counts.get(form.get(word))
    return rows


def check(spark, texts, min_length=5, min_count=3):
    docs = documents(spark, texts).withColumnRenamed("lang", "word").withColumnRenamed("source", "n")
    got = group_spelling_variants(docs, min_length, min_count).collect()
    assert len({r.word for r in got}) == len(got)
    assert {r.word: tuple(r)[1:] for r in got} == expected(texts, min_length, min_count)
    return got


def test_variants_equal_those_of_all_pairs(spark):
    """Few letters make many words near each other; their made-up frequencies lead over several steps."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randrange(4, 9))) for _ in range(700)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "colour", "color", "Colour", "COLOR", "ÿÿÿÿÿ", "×÷×÷×"]
    texts = [" ".join(rng.choices(words, [1 / (1 + i % 90) for i in range(len(words))], k=400)) for _ in range(40)]
    found = check(spark, texts)
    assert any(r.form and r.root != r.form for r in found)


def test_short_words_and_single_letters_can_take_part(spark):
    check(spark, ["a b ab ba abc a a b i I in an on one", "x y xy"], min_length=1, min_count=1)


def test_odd_texts_very_long_words_and_no_texts(spark):
    long = "abc" * 4000
    found = check(spark, [*ODD_TEXTS * 3, f"{long} {long}x", f"{long} {long}x", f"{long} {long}x {long} {long} {long}"])
    assert {r.word: r.form for r in found}[long + "x"] == long
    assert check(spark, []) == check(spark, [None, "", "12 34"]) == []
