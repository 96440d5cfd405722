"""Token ids, their files and their packing against the tokenizer itself."""

from __future__ import annotations

import os
import random
import struct
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadflow.llm import jobs, packing, token_records
from roadflow.llm.token_counts import token_counter
from roadflow.llm.tokens import TokenEncoder, token_encoder
from roadflow.llm.toxicity import ToxicityModel
from roadflow.sinks.store import new_run_dir
from tests.llm.support import ODD_TEXTS, documents, prose


def expected_ids(text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_records_round_trip(spark):
    docs = documents(spark, ODD_TEXTS + [prose(i, 40) for i in range(30)]).withColumnRenamed("lang", "ids")
    folder = new_run_dir(spark, "records-test")
    manifest = token_records.write_token_records(docs, folder, jobs.tokenizer_path(), 2)
    got = sorted(token_records.read_token_records(manifest, folder).collect())
    start = 0
    for row, doc in zip(got, sorted(docs.collect()), strict=True):
        ids = expected_ids(doc.text, 2)
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_special_tokens_count_as_such_unless_asked_otherwise():
    path, text = jobs.tokenizer_path(), "a <|endoftext|> b<|endoftext|>, c."
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    tokenizer = Tokenizer.from_file(path)
    for as_text in (False, True):
        tokenizer.encode_special_tokens = as_text
        (_, ids), = TokenEncoder(path, as_text).ids(batch, 9)
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 9]
        assert (50256 in ids) is not as_text


def test_words_with_punctuation_are_encoded_as_by_the_tokenizer():
    rng, tokenizer = random.Random(4), Tokenizer.from_file(jobs.tokenizer_path())
    parts = ["ab", "É", "ß", "中", "x²", "9", "_", "'s", "'", "e\u0301", ",", ".", "...", "$#", "\n", "\u00a0", "’t"]
    texts = [" ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(6)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    for text, (_, ids) in zip(texts, TokenEncoder(jobs.tokenizer_path()).ids(batch, 1)):
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text


def test_ids_of_large_vocabularies_are_kept_whole(spark):
    folder, end = new_run_dir(spark, "records-test"), 70_000
    manifest = token_records.write_token_records(documents(spark, ["a b"]), folder, jobs.tokenizer_path(), end)
    assert manifest.first().width == 4
    row = token_records.read_token_records(manifest, folder).first()
    assert row.ids_crc32 == zlib.crc32(expected_ids("a b", end).tobytes())


def test_no_documents_give_no_records_and_no_pieces(spark):
    docs = documents(spark, [])
    folder = new_run_dir(spark, "records-test")
    manifest = token_records.write_token_records(docs, folder, jobs.tokenizer_path(), 2)
    assert token_records.read_token_records(manifest, folder).count() == 0
    assert packing.pack_documents(docs, jobs.tokenizer_path(), 1).count() == 0


def test_damaged_record_is_noticed():
    import io

    good = token_records.frame(b"payload")
    assert token_records.read_frame(io.BytesIO(good)) == b"payload"
    for at in range(len(good)):
        bad = bytearray(good)
        bad[at] ^= 1
        with pytest.raises((ValueError, struct.error)):
            token_records.read_frame(io.BytesIO(bytes(bad)))


def test_packed_pieces_hold_every_id_once(spark):
    docs = documents(spark, ODD_TEXTS + [prose(i, i * 40) for i in range(60)])
    pieces = packing.pack_documents(docs, jobs.tokenizer_path(), 1, size=256, open_windows=4).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append(p)
    for doc in docs.collect():
        ids, at = expected_ids(doc.text, 1), 0
        for p in sorted(by_doc[doc.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for window in by_window.values():
        at = 0
        for p in sorted(window, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256


def test_little_padding_and_bounded_windows():
    rng, packer = random.Random(3), packing.WindowPacker(2048, 64, 16)
    total = 0
    for i in range(5000):
        length = int(rng.lognormvariate(6, 1.2)) + 1
        total += length
        packer.add(length, (0, i))
        assert len(packer._windows) <= 64
    packer.finish()
    used = defaultdict(int)
    for _, length, sequence, _ in packer.closed:
        used[sequence] += length
    assert sum(used.values()) == total
    padding = sum(2048 - n for n in used.values() if n & (n - 1))
    assert padding < 0.005 * total


def test_a_process_holds_the_words_of_one_job_at_a_time():
    path = jobs.tokenizer_path()
    counter = weakref.ref(token_counter(path))
    assert token_counter(path) is counter()
    encoder = weakref.ref(token_encoder(path))
    assert counter() is None and token_encoder(path) is encoder()
    ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0).scorer()
    assert encoder() is None
