"""Near-duplicate classes against all pairs compared."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.near_duplicates import (
    SAMPLES, SKETCH_BITS, document_frequencies, idf_weights, keep_one_of_each, keys_to_compare, near_duplicate_classes,
    pairs_to_compare, rarest_shingles, sharing_a_band, shingles, weighted_jaccard, weighted_samples,
)
from tests.llm.support import WORDS, documents, prose


def edited(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
    return " ".join(words)


def test_copies_are_found_and_others_left_alone(spark):
    texts, group = [], []
    for i in range(60):
        base = prose(i, 200)
        copies = [base, *[edited(base, 100 * i + k, 2) for k in range(i % 4)], *[base] * (i % 3)]
        texts += copies
        group += [i] * len(copies)
    shared = prose(999, 60)
    texts += [f"{prose(1000 + i, 150)} {shared}" for i in range(20)]  # share a passage, no more
    group += range(100, 120)
    docs = documents(spark, texts)
    classes = near_duplicate_classes(docs)
    found = {r.doc_id: r.class_id for r in classes.collect()}
    first = {g: group.index(g) for g in group}
    assert found == {i: first[g] for i, g in enumerate(group)}
    kept = keep_one_of_each(docs, classes)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(first.values())


def test_no_link_is_lost_among_loosely_alike_texts(spark):
    rng, texts = random.Random(8), [prose(5, 200)]
    while len(texts) < 150:  # each text stems from an earlier one, so most pairs are alike but not enough
        texts.append(edited(rng.choice(texts), len(texts), rng.randrange(2, 9)))
    docs = documents(spark, texts)
    idf = idf_weights(*document_frequencies(docs.select("text")))
    sets = []
    for text in texts:
        codes, counts = shingles(text)
        sets.append((codes, counts * idf[(codes >> np.uint64(64 - SKETCH_BITS)).astype(int)]))
    wanted = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if weighted_jaccard(sets[b], sets[a]) >= 0.8 and wanted[a] != wanted[b]:
                low, high = sorted((wanted[a], wanted[b]))
                wanted = [low if w == high else w for w in wanted]
    assert 5 < len(set(wanted)) < 145
    for rounds in (4, 1):  # few rounds leave more pairs to the last comparison, but lose none
        found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs, rounds=rounds).collect()}
        assert found == dict(enumerate(wanted))


def test_texts_meet_only_where_enough_follows_their_first_common_shingle(spark):
    template, texts = prose(7, 200), []
    for i in range(150):
        texts.append(edited(template, i, 5))
        if i % 5 == 0:
            texts.append(edited(texts[-1], 1000 + i, 2) + " end" * (i % 4))
    docs = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    cells, number = document_frequencies(docs)
    idf = idf_weights(cells, number)
    members = (rarest_shingles(docs, cells, idf, 0.8).withColumn("class", F.col("id")).withColumn("short", F.lit(b""))
               .cache())
    other = members.select("key", F.col("id").alias("first"))
    sharing = {(r.id, r.first) for r in members.join(other, "key").where("id > first").select("id", "first").distinct().collect()}
    met = {(r.id, r.first) for r in
           pairs_to_compare(members, 0.8).select("id", F.col("first.id").alias("first")).distinct().collect()}
    members.unpersist()
    sets = [(codes, counts * idf[(codes >> np.uint64(64 - SKETCH_BITS)).astype(int)]) for codes, counts in map(shingles, texts)]
    similar = {(a, b) for a in range(len(texts)) for b in range(a) if weighted_jaccard(sets[a], sets[b]) >= 0.8}
    assert len(similar) >= 30 and similar <= met
    assert len(met - similar) < len(sharing - similar) / 10


def test_no_link_is_lost_in_a_large_family_with_one_template(spark):
    template, texts = prose(6, 400), []
    for i in range(800):  # two texts each that also share a passage; all others are just not alike enough
        texts += [f"{template} text{2 * i + k} {prose(10_000 + 2 * i + k, 11)} {prose(i + 100, 16)}" for k in range(2)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_keys_with_the_same_members_are_compared_once(spark):
    groups = {1: [10, 11, 12], 2: [10, 11, 12], 3: [10, 11], 4: [10, 12], 5: [13, 14], 6: [10, 11, 12]}
    classes = {10: 10, 11: 11, 12: 10, 13: 13, 14: 13}
    members = spark.createDataFrame([(k, i, classes[i], bytes([i])) for k, ids in groups.items() for i in ids],
                                    "key long, id long, class long, short binary")
    assert sorted(r.key for r in keys_to_compare(members).collect()) == [1, 3]


def test_only_documents_with_a_common_band_meet(spark):
    keys = {i: [1000 * i + k for k in range(2 * SAMPLES // 3)] for i in range(5)}
    keys[3][4] = keys[1][4]
    signatures = spark.createDataFrame([(i, k, b"") for i, k in keys.items()], "id long, keys array<long>, short binary")
    assert sorted(r.id for r in sharing_a_band(signatures).collect()) == [1, 3]


def test_repeated_rows_stay_once(spark):
    docs = documents(spark, ["one two", "three"])
    docs = docs.union(docs)
    assert sorted(r.doc_id for r in keep_one_of_each(docs, near_duplicate_classes(docs)).collect()) == [0, 1]


def test_odd_rows(spark):
    docs = documents(spark, [None, None, "", "", "one two", "one two", "three", " "])
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7}
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_samples_agree_as_often_as_the_similarity():
    rng = np.random.default_rng(1)
    codes = np.sort(rng.integers(0, 2 ** 63, 3000).astype(np.uint64))
    agree, alike = [], []
    for i in range(40):
        a, b = np.sort(rng.choice(3000, 900, False)), np.sort(rng.choice(3000, 2600, False))
        weights = rng.choice([0.5, 0.8, 1.0, 2.0], 3000).astype(np.float32)
        agree.append((weighted_samples(codes[a], weights[a]) == weighted_samples(codes[b], weights[b])).mean())
        alike.append(weighted_jaccard((codes[a], weights[a]), (codes[b], weights[b])))
    assert abs(np.mean(agree) - np.mean(alike)) < 0.03


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(50)]
    star = [(100, 100 + i) for i in range(1, 40)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {100 + i: 100 for i in range(40)}
