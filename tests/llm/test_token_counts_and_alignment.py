"""Token counts and alignments against the tokenizers themselves, on odd and random texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadflow.llm import jobs
from roadflow.llm.token_alignment import align_tokens
from roadflow.llm.token_counts import TokenCounter, byte_symbols, count_tokens
from tests.llm.support import ODD_TEXTS, documents, prose

CHARACTERS = "ab  \n\t .,1é中▁xyzst<|end>😀' 　\x1f\x00\r"
SPECIAL = ["<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "<s> </s> <unk> <0x41>", "▁", "a▁b c", "x\0y z"]


def random_texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(CHARACTERS) for _ in range(rng.randrange(50))) for _ in range(n)]


def test_counts_equal_those_of_the_tokenizer(spark):
    texts = [*ODD_TEXTS, *SPECIAL, *random_texts(800), "ab" * 40_000, " ".join("é" * k for k in range(60))]
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    docs = documents(spark, texts).withColumnRenamed("lang", "n_tokens")
    got = {r.doc_id: tuple(r)[1:] for r in count_tokens(docs, jobs.tokenizer_path(), limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 100), text


def test_counts_of_every_kind_of_character():
    """A few neighbours around every 37th code point, so the split into words is compared over all scripts."""
    texts = [f"a{chr(c)}b1 {chr(c)}{chr(c)} x{chr(c)} y" for c in range(1, 0x110000, 37) if not 0xD800 <= c < 0xE000]
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    want = [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert TokenCounter(jobs.tokenizer_path()).count(texts) == want


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["one two"])
    assert count_tokens(docs.union(docs), jobs.tokenizer_path()).count() == 2
    assert count_tokens(documents(spark, []), jobs.tokenizer_path()).count() == 0


def other_path():
    return jobs.tokenizer_path(name=jobs.OTHER_TOKENIZER_FILE)


def expected_alignment(texts):
    """Groups and links found token by token over the whole texts."""
    a, b = Tokenizer.from_file(jobs.tokenizer_path()), SentencePieceProcessor(model_file=other_path())
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_symbols())}
    found, links = {}, {}
    for i, text in enumerate(texts):
        found[i], links[i] = [0, 0, 0, 0, 0, 0, ""], []
        if not text:
            continue
        encoded, spans = a.encode(" " + text, add_special_tokens=False), ([], [])
        pieces = [bytes(byte_of[c] for c in t) for t in encoded.tokens], [
            bytes([int(b.id_to_piece(p)[3:5], 16)]) if b.is_byte(p) else b.id_to_piece(p).replace("▁", " ").encode()
            for p in b.encode(text)]
        if {b"".join(p) for p in pieces} != {(" " + text).encode()}:
            continue
        for side, ids, parts in zip(spans, (encoded.ids, b.encode(text)), pieces):
            at = 0
            for token, part in zip(ids, parts):
                side.append((at, at + len(part), token))
                at += len(part)
        links[i] = [(x, y) for s, e, x in spans[0] for u, v, y in spans[1] if s < v and u < e]
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(t) for _, e, t in side if start < e <= end) for side in spans)
                  for start, end in zip([0, *ends], ends)]
        found[i] = [len(spans[0]), len(spans[1]), len(groups), len(links[i]), 0, 0, sha256(";".join(groups).encode()).hexdigest()]
    documents_with = Counter(pair for some in links.values() for pair in set(some))
    most = defaultdict(int)
    for (x, _), n in documents_with.items():
        most[x] = max(most[x], n)
    for i, some in links.items():
        found[i][4:6] = sum(documents_with[p] == most[p[0]] for p in some), sum(documents_with[p] for p in some)
    return found


@pytest.mark.parametrize("texts", [[*(t for t in ODD_TEXTS if not t or len(t) < 3000), *SPECIAL, *random_texts(500)],
                                   [prose(i % 7, 30 + i) for i in range(40)], [None, ""], []])
def test_alignment_equals_one_made_token_by_token(spark, texts):
    docs = documents(spark, texts).withColumnRenamed("lang", "block").withColumnRenamed("source", "pair")
    got = {r.doc_id: list(r)[1:] for r in align_tokens(docs, jobs.tokenizer_path(), other_path()).collect()}
    assert got == expected_alignment(texts)
