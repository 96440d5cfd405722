"""Quality rules against a plain version, and both classifiers on held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from roadflow.llm.quality import fit_quality_model, score_quality
from roadflow.llm.samples import held_out
from roadflow.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.support import ODD_TEXTS, documents, prose


def plain_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def shouted(i):
    return " ".join(w.upper() + "!!" for w in prose(i, 60).split())


def test_counts_and_rules(spark):
    texts = ODD_TEXTS + [prose(2, 12) * 3, "a b c d e f g h i " * 9, "same\nsame\n \n \nother\nsame",
                         "#*$ %&| <> " * 10, prose(4, 90) + " " + prose(4, 9)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for row in score_quality(docs, fit_quality_model(docs, labels)).collect():
        stats = plain_stats(texts[row.doc_id])
        assert tuple(row)[1:6] == stats
        assert row.base_failed == (stats[0] < 20 or 100 * stats[4] > 30 * stats[0])
        assert row.kept == (not row.base_failed)


def test_quality_model_on_unseen_texts(spark):
    texts = [shouted(i) if i % 4 == 0 else prose(i, 60) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    scored = score_quality(docs.where("doc_id >= 300"), fit_quality_model(docs, labels)).collect()
    assert len(scored) == 100 and all(r.kept == (r.doc_id % 4 > 0) for r in scored)


def test_toxicity_on_held_out_texts(spark):
    # Made-up terms stand in for insults.
    terms, rng = ["grumpf", "zwackel", "brontifax"], random.Random(1)
    texts = [prose(i, 80) + (f" {rng.choice(terms)} {rng.choice(terms)}, " if i % 8 == 0 else " ") + prose(-i, 20)
             for i in range(1600)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, None, int(i % 8 == 0)) for i in range(0, 1600)],
                                   "doc_id long, quality int, toxic int")
    model = fit_toxicity_model(docs, labels)
    scored = score_toxicity(docs, model)
    rows = {r.doc_id: r for r in scored.collect()}
    assert len(rows) == len(texts)
    unseen = [r for r in rows.values() if r.held_out and r.doc_id < 1600]
    assert 200 < len(unseen) < 450
    assert sum(r.predicted == (r.doc_id % 8 == 0) for r in unseen) >= 0.98 * len(unseen)
    assert rows[1600].predicted == rows[1601].predicted == 0
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.predicted}


def test_held_out_labels_are_never_read(spark):
    docs = documents(spark, [prose(i, 30) + (" grumpf" if i % 5 == 0 else "") for i in range(300)])
    labels = spark.createDataFrame([(i, None, int(i % 5 == 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    turned = labels.withColumn("toxic", F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(
        F.col("toxic")))
    one, other = (score_toxicity(docs, fit_toxicity_model(docs, x)).collect() for x in (labels, turned))
    assert sorted(one) == sorted(other)


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(spark, [prose(1, 30)])
    assert score_toxicity(docs, fit_toxicity_model(docs, none)).first().predicted == 0
    empty = documents(spark, [])
    assert score_toxicity(empty, fit_toxicity_model(empty, none)).count() == 0
    assert score_quality(empty, fit_quality_model(empty, none)).count() == 0
