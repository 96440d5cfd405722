"""The order in which the corpus pipeline hands documents on."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from roadflow.sinks.store import materialize
from tests.llm.support import documents, prose


def test_packing_gets_the_documents_in_the_order_of_the_mix(spark, scratch):
    big = documents(spark, [prose(i, 20) for i in range(3000)], "big")
    small = documents(spark, [prose(i, 20) for i in range(1000)], "small").selectExpr(
        "doc_id + 10000 as doc_id", "text", "lang", "source", "n_chars")
    stored = materialize(corpus_pipeline.mixed_sources(spark, big.union(small), ""), f"{scratch}/mix")
    assert stored.columns == big.columns
    rows = corpus_pipeline.in_stored_order(stored).collect()
    places = defaultdict(list)
    for place, row in enumerate(rows):
        places[row.doc_id].append(place)
    assert len(places) == 4000 and len(rows) == 5000
    assert min(p[1] - p[0] for p in places.values() if len(p) == 2) > 50  # copies are far apart
    for at in range(0, 5000, 500):
        assert 0.3 < sum(r.source == "small" for r in rows[at:at + 500]) / 500 < 0.5
    packed = corpus_pipeline.packed(spark, stored, "").where("start = 0").select("doc_id", "sequence_id").collect()
    assert len(packed) == 5000
    first = [r.doc_id for r in sorted(packed, key=lambda r: r.sequence_id)[:500]]
    assert 0.3 < sum(i >= 10000 for i in first) / 500 < 0.5


LABELS = "doc_id long, quality int, toxic int"


def test_all_stages_run_and_keep_clean_documents(spark, scratch):
    """Made-up texts: the toxic ones share a few words, and one credential is invented."""
    texts = [prose(i, 60) for i in range(300)] + [f"{prose(i, 40)} vilest brute scum filth {prose(i + 900, 9)}" for i in range(100)]
    texts += [texts[0], texts[1] + " end", "password = abcdefgh12 " + prose(5000, 50), None, ""]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(300 <= i < 400)) for i in range(400)], LABELS).write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(kept & set(range(300))) > 290 and not kept & {400, 401}
    assert len(kept & set(range(300, 400))) < 50 and 402 in kept


def test_empty_tables_give_no_sequences(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
