"""Groups documents whose wording is nearly the same.

Texts become weighted sets of five-word shingles (TF-IDF).  Improved consistent
weighted sampling draws the same samples from two sets as often as their
weighted Jaccard similarity says.  Documents that agree in a band of samples
meet in rounds: each one is compared with the most similar of a few members of
other classes, one drawn from each of its bands, and linked classes merge.  A
group of n documents thus needs about n comparisons a round, whatever its size.
Documents that still share bands with other classes then meet over their rarest
shingles in the same way, since two texts that are similar enough always share
one of those.  After those rounds every pair of different classes that shares a
rare shingle is compared, unless what follows its first common shingle weighs
too little for the sizes of the two texts.  So no link depends on what the
rounds drew.  Each comparison uses the whole texts.  Equal texts are joined
before all this.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.words import run_codes, word_codes
from roadflow.operators.joins import join_small_side

SHINGLE = 5
SAMPLES = 36
BAND = 3
SKETCH_BITS = 20
SKETCH_PARTS = 64
RARE = 0.01
SALTS = 1  # Spark splits what is skewed; copies of the small side would cost more than they spread
PARTNERS = 4  # that each document is compared with in a round
SLACK = 1e-4  # for sums in single precision
ROUND_MARGIN = 0.25  # by which the share of equal samples may fall short of the similarity in a round
LAST_MARGIN = 0.45  # the same in the last comparison: six standard deviations of that share
SIZE_STEP = 1.1  # between the classes of size in which texts meet in the last comparison
BROADCAST_IDS = 1_000_000

_draws = np.random.default_rng(5)
GAMMA = _draws.gamma(2, 1, 1 << 16).astype(np.float32) + np.float32(1e-6)
LOG_C = np.log(_draws.gamma(2, 1, 1 << 16) + 1e-12).astype(np.float32)
KEYS = _draws.integers(0, 2 ** 31, (SAMPLES, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs; short texts are one shingle."""
    codes = word_codes(text.lower().encode().split())
    return np.unique(run_codes(codes, min(SHINGLE, max(len(codes), 1))), return_counts=True)


def _cells(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts fall into each cell of a hashed table of shingles, and the number of texts.

    The table has the same size for any corpus.  Its cells also count other
    shingles that hash to them; ``idf_weights`` takes off what the average cell has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, rows = np.zeros(1 << SKETCH_BITS, np.int64), 0
        for batch in batches:
            found = [_cells(shingles(text.as_py())[0]) for text in batch.column("text")]
            if found:
                cells += np.bincount(np.concatenate(found), minlength=len(cells))
            rows += len(found)
        if rows:
            parts = np.split(cells, SKETCH_PARTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([rows] * SKETCH_PARTS, pa.int64()),
                 pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "n", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = {}, {}
        for batch in batches:
            for part, n, cells in zip(*(batch.column(c).to_pylist() for c in ("part", "n", "cells"))):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, np.int64)
                rows[part] = rows.get(part, 0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array(rows.values(), pa.int64()),
             pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "n", "cells"])

    kind = "part int, n long, cells binary"
    found = (texts.select("text").mapInArrow(count, kind).repartition(SKETCH_PARTS, "part")
             .mapInArrow(add, kind).collect())
    total = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.int64)
    for row in found:
        total[row.part] = np.frombuffer(row.cells, np.int64)
    return total.reshape(-1), max((r.n for r in found), default=0)


def idf_weights(cells: np.ndarray, texts: int) -> np.ndarray:
    """A weight for each cell: 1 up to a share ``RARE`` of the texts, then falling to 1/2.

    A copied passage thus counts in full, and one that is everywhere counts half.
    """
    own = np.clip(cells - cells.mean(), 1, max(texts, 1))
    return (0.5 + 0.5 * np.minimum(1, np.log(max(texts, 1) / own) / -np.log(RARE))).astype(np.float32)


def weighted_samples(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The samples of a weighted set, as the bits of each smallest draw.

    Two sets have the same draw where they sampled the same shingle at the same
    level of weight.
    """
    mixed = (codes >> np.uint64(32)).astype(np.uint32) * KEYS
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(16)
    at = (mixed >> np.uint32(16)).astype(np.intp)
    beta = (mixed & np.uint32(0xFFFF)).astype(np.float32)
    beta *= np.float32(2 ** -16)
    gamma, out = GAMMA.take(at, mode="clip"), LOG_C.take(at, mode="clip")
    level = 1 - beta
    other = np.flatnonzero(weights != 1)  # a weight of 1 always falls on level 0
    if len(other):
        level[:, other] += np.floor(np.log(weights[other]) / gamma[:, other] + beta[:, other])
    out -= gamma * level
    return out.min(1).view(np.uint32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over total weight of two sets of (sorted codes, weights)."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][at_a], b[1][at_b]).sum())
    return shared / max(float(a[1].sum()) + float(b[1].sum()) - shared, 1e-12)


def _signatures(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for node, text in zip(batch.column("id"), batch.column("text")):
                codes, counts = shingles(text.as_py())
                if len(codes):
                    ids.append(node.as_py())
                    found.append(weighted_samples(codes, counts * idf[_cells(codes)]))
            drawn = np.array(found, np.uint32).reshape(-1, SAMPLES).astype(np.uint64)
            narrow = np.stack([run_codes(x.T, BAND)[0] for x in
                               np.split(drawn, SAMPLES // BAND, axis=1)], 1)
            wide = narrow + np.roll(narrow, 1, axis=1) * np.uint64(0xD6E8FEB86659FD93)
            band = np.arange(2 * SAMPLES // BAND, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            keys = (np.concatenate([narrow, wide], 1) ^ band).view(np.int64)
            short = (drawn * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(list(keys), pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in short], pa.binary())], ["id", "keys", "short"])

    return texts.mapInArrow(sample, "id long, keys array<long>, short binary")


def sharing_a_band(signatures: DataFrame) -> DataFrame:
    """The stored signatures that have a band in common with another document's; most have none.

    The wide keys need no look, since each one holds a narrow key.
    """
    bands = signatures.select(F.explode(F.slice("keys", 1, SAMPLES // BAND)).alias("key"), "id")
    shared = (bands.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("key").checkpoint())
    ids = join_small_side(bands, shared, "key", salts=SALTS).select("id").distinct().checkpoint()
    return _chosen(signatures, ids, "left_semi")


def _moved(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows, with ``class`` replaced by the component that it is in, if any."""
    return (join_small_side(rows, classes.withColumnRenamed("node", "class"), "class", "left", salts=SALTS)
            .withColumn("class", F.coalesce("component", "class")).select(*rows.columns))


def _chosen(texts: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The texts whose id is in the stored ``ids`` (left_semi) or is not (left_anti), which move only if ids are many."""
    return join_small_side(texts, ids, "id", how, max_broadcast_rows=BROADCAST_IDS, salts=SALTS)


def _hooked(links: DataFrame) -> DataFrame:
    """Each linked class with the smallest one two steps away at most; further rounds merge the rest."""
    both = links.select(F.col("a").alias("node"), "b").union(links.select(F.col("b").alias("node"), F.col("a").alias("b")))
    step = both.groupBy("node").agg(F.least(F.min("b"), F.col("node")).alias("near"))
    return step.join(step.select(F.col("node").alias("near"), F.col("near").alias("component")), "near").select(
        "node", "component")


def _mixed(members: DataFrame, turn: int) -> DataFrame:
    """One member for each key whose members are of several classes, another one every turn.

    It is drawn among members, not classes, so documents soon meet the large classes.
    """
    place = F.struct(F.xxhash64("id", "key", F.lit(turn)).alias("place"), "id", "class", "short")
    return (members.groupBy("key").agg(F.min(place).alias("first"), F.min("class").alias("low"), F.max("class").alias("high"))
            .where("low < high").select("key", "first"))


def _meetings(members: DataFrame, least: float) -> DataFrame:
    """The members with that of their key if it is of another class and their samples agree often enough."""
    offered = members.where("first.class <> class").select(
        F.col("id").alias("a"), F.col("class").alias("class_a"), "short", F.col("first.id").alias("b"),
        F.col("first.class").alias("class_b"), F.col("first.short").alias("short_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SAMPLES)
                    for c in ("short", "short_b"))
            agree = (a == b).mean(1)
            met = batch.select(["a", "b", "class_a", "class_b"]).append_column("agree", pa.array(agree))
            yield met.filter(pa.array(agree >= least))

    return offered.mapInArrow(compare, "a long, b long, class_a long, class_b long, agree double")


def rarest_shingles(texts: DataFrame, cells: np.ndarray, idf: np.ndarray, similarity: float) -> DataFrame:
    """The rarest shingles of each text, up to the weight that a similar text may lack.

    ``size`` is the weight of the whole text.  ``most`` is that of the largest
    similar text whose first common shingle can be this one, since they share no
    more than what follows it here.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [np.empty((2, 0), np.int64)], [np.empty((2, 0), np.float32)]
            for node, text in zip(batch.column("id"), batch.column("text")):
                codes, counts = shingles(text.as_py())
                order = np.lexsort((codes, cells[_cells(codes)]))
                rest = (counts * idf[_cells(codes)])[order].astype(float)[::-1].cumsum()[::-1]
                rest = rest[:int((rest >= similarity * rest[0] * (1 - SLACK)).sum())]
                found.append(np.stack([codes[order[:len(rest)]].view(np.int64), np.full(len(rest), node.as_py())]))
                most = rest * (1 + 1 / similarity) * (1 + 2 * SLACK) - rest[0]
                sizes.append(np.stack([np.full(len(rest), rest[0]), most]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for part in (found, sizes) for x in np.concatenate(part, 1)], ["key", "id", "size", "most"])

    return texts.select("id", "text").mapInArrow(scan, "key long, id long, size float, most float")


def _verified(pairs: DataFrame, n_pairs: int, texts: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The stored pairs (a, b, ...) whose whole texts are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = texts.join(F.broadcast(ids) if 2 * n_pairs <= BROADCAST_IDS else ids, "id", "left_semi")
    columns = pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: OrderedDict = OrderedDict()

        def weighted(node: int, text: str) -> tuple[np.ndarray, np.ndarray]:
            if node not in known:
                codes, counts = shingles(text)
                known[node] = codes, counts * idf[_cells(codes)]
                if len(known) > 64:
                    known.popitem(last=False)
            return known[node]

        for batch in batches:
            same = [weighted_jaccard(weighted(b.as_py(), tb.as_py()), weighted(a.as_py(), ta.as_py())) >= least
                    for a, b, ta, tb in zip(*(batch.column(c) for c in ("a", "b", "text_a", "text_b")))]
            yield batch.select(columns).filter(pa.array(same, pa.bool_()))

    return (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(compare, pairs.schema))


def _merge_in_rounds(members: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float,
                     partners: list[int]) -> tuple[DataFrame, DataFrame]:
    """Links documents over shared keys; returns the members of keys still split, and all links between classes.

    ``members`` has key, id, class and short samples; ``partners`` says how many
    others a document is compared with in each round.  A pair is compared once.
    """
    links = tried = None
    for turn, most_partners in enumerate(partners):
        split = _mixed(members, turn).checkpoint()
        n_split = split.count()
        members = join_small_side(members, split, "key", small_rows=n_split, salts=SALTS)
        met = _meetings(members, similarity - ROUND_MARGIN)
        if tried is not None:
            met = met.join(tried, (F.greatest("a", "b") == tried["high"]) & (F.least("a", "b") == tried["low"]), "left_anti")
        # The member that most keys offer comes first, then the one whose samples agree most.
        met = met.groupBy("a", "class_a", "b", "class_b").agg(F.count("*").alias("keys"), F.max("agree").alias("agree"))
        most = F.slice(F.sort_array(F.collect_list(F.struct("keys", "agree", "b", "class_b")), asc=False), 1, most_partners)
        best = (met.groupBy("a", "class_a").agg(most.alias("most")).select("a", "class_a", F.explode("most").alias("best"))
                .select(F.struct(F.col("a").alias("id"), F.col("class_a").alias("class")).alias("x"),
                        F.struct(F.col("best.b").alias("id"), F.col("best.class_b").alias("class")).alias("y"))
                .select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct()
                .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"),
                        F.col("x.class").alias("class_a"), F.col("y.class").alias("class_b")).checkpoint())
        now = best.select(F.col("a").alias("high"), F.col("b").alias("low"))
        tried = now if tried is None else tried.union(now)
        members = members.drop("first")
        n_pairs = best.count() if n_split else 0
        if not n_pairs:
            break
        new = _verified(best, n_pairs, texts, idf, similarity).select(
            F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct().checkpoint()
        links = new if links is None else links.union(new)
        members = _moved(members, _hooked(new)).checkpoint()
    return members, links


def keys_to_compare(members: DataFrame, order: str = "key") -> DataFrame:
    """The keys whose members are of several classes, but only the first of those that have the same members.

    A passage that some documents share gives them many keys, and each would offer the same pairs.
    The first key is that of the least ``order``.
    """
    member = F.xxhash64("id", "class", "short").cast("decimal(38,0)")
    groups = (members.groupBy("key")
              .agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("id").alias("first"),
                   F.max("id").alias("last"), F.count("*").alias("n"), F.sum(member).alias("members"),
                   F.min(F.expr(order)).alias("order"))
              .where("low < high"))
    return groups.groupBy("low", "high", "first", "last", "n", "members").agg(
        F.min(F.struct("order", "key")).alias("least")).select("least.key")


def pairs_to_compare(members: DataFrame, similarity: float) -> DataFrame:
    """The stored members of rare shingles, each with any ``first`` of another class that it may be similar to.

    Texts only meet others of a size that allows for the similarity, given how
    much of each follows the shingle.  All pairs that are similar enough do.
    """
    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    least, own = size_class(F.col("size") * similarity * (1 - SLACK)), size_class(F.col("size"))
    largest = size_class(F.least(F.col("most"), F.col("size") / similarity * (1 + SLACK)))
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(least, F.greatest(least, largest))))
    first = met.select("key", F.col("own").alias("other"), F.col("other").alias("own"),
                       F.struct("id", "class", "short", "size", "most").alias("first"))
    return met.join(first, ["key", "own", "other"]).where(
        "id > first.id and class <> first.class and most >= first.size and first.most >= size")


def _remaining_links(members: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Links between classes among all members that share a key."""
    keys = keys_to_compare(members, "-most").checkpoint()  # more follows the rarest of several shingles
    apart = join_small_side(members, keys, "key", salts=SALTS).checkpoint()
    pairs = (_meetings(pairs_to_compare(apart, similarity), similarity - LAST_MARGIN)
             .drop("agree").distinct().checkpoint())
    return _verified(pairs, pairs.count(), texts, idf, similarity).select(
        F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct().checkpoint()


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8, rounds: int = 4) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of the documents linked to it.

    Two documents are linked if their texts are equal or their weighted Jaccard
    similarity is ``similarity`` or more.  Case and white space don't matter for
    the latter.  A null text is in a class of its own; empty texts are equal to
    each other, and texts without a word are like no others.  There is one row
    per distinct ``doc_id``, and repeated rows fall into one.  The ``rounds``
    merge most groups cheaply; all pairs they leave open are compared after them.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where(
        "id is not null and text is not null")
    digests = texts.select("id", F.sha1(F.encode("text", "UTF-8")).alias("digest"))
    first = (digests.groupBy("digest").agg(F.min("id").alias("b"), F.max("id").alias("last"))
             .where("b < last").select("digest", "b").checkpoint())
    equal = (join_small_side(digests, first, "digest", salts=SALTS).where("id <> b")
             .select(F.col("id").alias("a"), "b").distinct().checkpoint())
    copies = equal.select(F.col("a").alias("id"))
    cells, number = document_frequencies(_chosen(texts, copies, "left_anti"))
    idf = idf_weights(cells, number)
    signatures = _chosen(_signatures(texts, idf), copies, "left_anti").checkpoint()
    keyed = sharing_a_band(signatures).select(F.explode("keys").alias("key"), "id", F.col("id").alias("class"), "short")
    apart, links = _merge_in_rounds(keyed, texts, idf, similarity, [1] + [PARTNERS] * (rounds - 1))

    left = apart.select("id", "class", "short").distinct().checkpoint()
    rare = rarest_shingles(_chosen(texts, left.select("id"), "left_semi"), cells, idf, similarity).join(left, "id").checkpoint()
    open_still, more = _merge_in_rounds(rare, texts, idf, similarity, [PARTNERS] * (rounds - 2))
    last = _remaining_links(open_still, texts, idf, similarity)
    found = documents.select(F.col("doc_id").cast("long")).distinct().withColumn("class", F.col("doc_id"))
    for new in (links, more, last):
        equal = equal if new is None else equal.union(new)
    return _moved(found, connected_components(equal)).withColumnRenamed("class", "class_id")


def keep_one_of_each(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents that give their class its id, and those in no class.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    gone = classes.where("class_id <> doc_id").select(F.col("doc_id").alias("_gone"))
    kept = documents.join(gone, documents["doc_id"].cast("long") == gone["_gone"], "left_anti")
    repeated = documents.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
