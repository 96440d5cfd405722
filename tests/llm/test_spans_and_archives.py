"""Secrets, licence notices, WARC archives, vector search and mixing against plain versions.

All credentials are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from roadflow.llm import jobs, licenses, mixing, nearest, secrets, warc
from roadflow.llm.license_texts import NOTICES
from roadflow.sinks.store import new_run_dir
from tests.llm.support import ODD_TEXTS, documents, prose

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)


def plain_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


SECRETS = ["token: secret: abcdefgh12", "PassWord = 'hunter2hunter2' é😀 API_KEY:abcdefgh", "token=short",
           "AKIA" + "A1" * 8 + " AKIA12", "x" + "0f" * 20 + "g" + "ab" * 16, "token = \"" + "0a" * 20 + "\" tail",
           "apikey:abcdefgh,apikey:abcdefgh passwd=" + "k" * 90, "no secrets here, just a token"]


def test_secrets_match_the_expressions(spark):
    texts = ODD_TEXTS + SECRETS + [" ".join(SECRETS)]
    docs = documents(spark, texts)
    found = secrets.find_secrets(docs, secrets.BASE_RULES)
    assert found.columns == [*docs.columns, "secrets"]
    for row in found.collect():
        assert [tuple(s) for s in row.secrets] == plain_spans(row.text or "")
    for row in secrets.redact(found).collect():
        text, at, out = texts[row.doc_id], 0, ""
        for start, _, end, _ in plain_spans(text or ""):
            if start > at or at == 0:
                out += text[at:start] + "[SECRET]"
            at = max(at, end)
        assert row.text == (text if not at else out + text[at:])
    assert secrets.find_secrets(documents(spark, [])).count() == 0


def test_private_keys_go_whole(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\nMIIE+/ab\nQQ==\n-----END RSA PRIVATE KEY-----"
    texts = [f"before {key} after", f"{key}\n{key}", "-----BEGIN PRIVATE KEY----- isn't followed by one"]
    clean = secrets.redact(secrets.find_secrets(documents(spark, texts))).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["before [SECRET] after", "[SECRET]\n[SECRET]",
                                       "[SECRET] isn't followed by one"]


def test_trigram_queries():
    query = {r.kind: secrets.trigram_query(r.pattern) for r in secrets.RULES}
    assert query["hex"] == frozenset()
    assert query["access"] == {frozenset({"aki", "kia"})}
    assert frozenset({"api", "key"}) in query["assign"] and frozenset({"tok", "oke", "ken"}) in query["assign"]


def test_notices_are_found_wherever_they_stand(spark):
    rng, texts, wanted = random.Random(2), [None, "", "License", prose(1, 500)], []
    for i in range(200):
        name, notice = NOTICES[i % len(NOTICES)]
        before = prose(i, rng.randrange(400))
        texts.append(f"{before}\n{notice.upper() if i % 3 else notice}. {prose(-i, rng.randrange(200))}")
        wanted.append((len(texts) - 1, name, notice))
    got = licenses.find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license, r.notice) for r in got) == wanted


def test_a_notice_is_not_taken_for_that_of_a_related_licence(spark):
    header = ("under the terms of the GNU General Public License as published by the Free Software Foundation, "
              "either version {} of the License, or (at your option) any later version.")
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {header.format(2): {"GPL-2.0"}, header.format(3): {"GPL-3.0"}, header.format(4): set(),
             "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
             creative.format(""): {"CC-BY-4.0"}, creative.format("-NonCommercial"): {"CC-BY-NC-4.0"},
             creative.format("-ShareAlike"): {"CC-BY-SA-4.0"}, creative.format("-NoDerivatives"): {"CC-BY-ND-4.0"},
             creative.format("-NonCommercial-ShareAlike"): {"CC-BY-NC-SA-4.0"}}
    found = defaultdict(set)
    for row in licenses.find_licenses(documents(spark, list(texts))).collect():
        found[row.doc_id].add(row.license)
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_each_usual_licence_line_is_found(spark):
    lines = {"All rights reserved.": "All rights reserved", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1"}
    rows = licenses.find_licenses(documents(spark, [f"{prose(i, 90)}\n{x}" for i, x in enumerate(lines)])).collect()
    assert [r.license for r in sorted(rows)] == list(lines.values())


def test_archive_round_trip(spark):
    page = ["<p>a</p>", None, "", "<p>é</p>", "<p>a</p>", "", "<p>a</p>", "x" * 100_000]
    rows = [(i, None if i % 3 else f"http://a.example/{i}", page[i % len(page)]) for i in range(3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    folder = new_run_dir(spark, "warc-test")
    manifest = warc.write_warc(pages, folder, max_file_bytes=20_000)
    assert manifest.count() > 8
    got = {r.page_id: r for r in warc.read_warc(manifest, folder).collect()}
    first = {}
    for i, _, html in rows:
        payload = (html or "").encode()
        origin = first.setdefault(payload, i)
        assert tuple(got[i]) == (i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                 "response" if origin == i else "revisit", None if origin == i else origin)
    assert len(got) == len(rows)
    empty, folder = pages.where("false"), new_run_dir(spark, "warc-test")
    assert warc.read_warc(warc.write_warc(empty, folder), folder).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(3000, 12)) / 4)]
    vectors[300:1300] = [(i, vectors[7][1]) for i in range(300, 1300)]
    vectors += [(3000, None), (3001, [None] * 12), (3002, [float("nan")] * 12), (3003, [float("inf")] * 12)]
    rows = nearest.scaled_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    index = nearest.build_index(rows, new_run_dir(spark, "index-test"), pivots=8)
    got = defaultdict(list)
    for r in sorted(nearest.search(index, rows.where("vec_id % 100 = 0"), 10).collect()):
        got[r.query_id].append((r.vec_id, r.score))
    x = np.floor(np.array([v for _, v in vectors[:3000]], np.float32).astype(float) * 1024).astype(np.int64)
    assert set(got) == set(range(0, 3000, 100))
    for q in got:
        scores = x @ x[q]
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert got[q] == [(i, int(scores[i])) for i in best]
    none = rows.where("false")
    assert nearest.search(nearest.build_index(none, new_run_dir(spark, "index-test")), none).count() == 0


def test_exponent_meets_limit_and_entropy():
    tokens = {"a": 9000, "b": 900, "c": 100}
    weights = mixing.tempered(tokens, mixing.find_exponent(tokens, max_repetition=3))
    assert math.isclose(max(mixing.repetitions(tokens, weights).values()), 3, rel_tol=1e-6)
    weights = mixing.tempered(tokens, mixing.find_exponent(tokens, target_entropy=0.9))
    assert math.isclose(mixing.entropy(weights), 0.9, rel_tol=1e-6)


def test_mix_keeps_all_rows_and_meets_the_weights(spark):
    big = documents(spark, [prose(i, 20) for i in range(6000)], "big")
    small = documents(spark, [prose(i, 20) for i in range(3000)] + [None, ""], None)
    docs = big.union(small.selectExpr("doc_id + 10000", "text", "lang", "source", "7 as pass_no"))
    docs = docs.withColumnRenamed("n_chars", "pass_no")
    mixed = mixing.mix_sources(docs, max_repetition=1.5).collect()
    uses = Counter(r.doc_id for r in mixed)
    assert len(uses) == 9002 and all(uses[i] == 1 for i in range(6000))
    assert abs(sum(uses[i] for i in uses if i >= 10000) / 3002 - 1.5) < 0.05
    share = sum(r.source == "big" for r in mixed) / len(mixed)
    for part in range(5):  # every stretch of the mix has the weights of the whole
        stretch = [r.source == "big" for r in mixed if part <= 5 * r.position < part + 1]
        assert abs(sum(stretch) / len(stretch) - share) < 0.03
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_a_source_without_spaces_gets_its_true_weight(spark):
    """Both sources have the same words, but one writes them without spaces."""
    texts = [" ".join(["中文", "字"] * 20)] * 60, ["中文字" * 20] * 60
    docs = documents(spark, texts[0], "spaced").union(documents(spark, texts[1], "joined"))
    rows = mixing.mix_sources(docs, tokenizer_path=jobs.tokenizer_path()).groupBy("source").count().collect()
    uses = {r.source: r["count"] for r in rows}
    assert uses["spaced"] == 60 and 60 <= uses["joined"] < 90
    by_spaces = {r.source: r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert by_spaces["joined"] > 110


def test_columns_with_clashing_names_stay(spark):
    docs = documents(spark, ["password=abcdefgh1", "plain"])
    for name in ("kinds", "_id", "uses", "use", "row", "name", "block", "_use"):
        docs = docs.withColumn(name, F.lit(name))
    found = secrets.find_secrets(docs)
    assert found.columns == [*docs.columns, "secrets"]
    assert {r.doc_id: len(r.secrets) for r in found.collect()} == {0: 1, 1: 0}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "pass_no", "block_rank", "position"]
    assert {(r.doc_id, r.row, r.uses) for r in mixed.collect()} == {(0, "row", "uses"), (1, "row", "uses")}


def test_pages_that_share_an_id_keep_their_own_content(spark):
    pages = spark.createDataFrame([(1, None, "one"), (5, None, "one"), (5, None, "two"), (6, None, "two")],
                                  "page_id long, url string, html string")
    folder = new_run_dir(spark, "archive-test")
    rows = warc.read_warc(warc.write_warc(pages, folder), folder).collect()
    assert sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to or 0) for r in rows) == sorted([
        (1, warc.payload_digest(b"one"), "response", 0), (5, warc.payload_digest(b"one"), "revisit", 1),
        (5, warc.payload_digest(b"two"), "response", 0), (6, warc.payload_digest(b"two"), "revisit", 5)])
