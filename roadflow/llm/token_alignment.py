"""Aligns the tokens of two tokenizers over the same texts and counts which ids go together.

Both tokenizers start a token at every single space, so a text is cut there
and the alignment of a piece worked out once per distinct piece.  Most groups
pair one id with the other vocabulary's id for the same bytes; documents with
such a pair are counted in vectors as long as the vocabulary, and only other
pairs are shuffled.  Documents travel in blocks that name each of their pairs once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadflow.llm.token_counts import byte_symbols
from roadflow.llm.tokens import pieces
from roadflow.llm.words import WordCache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task has one core

PIECES_PER_LINE = 2000
CACHED_PIECES = 500_000
PIECES_PER_BLOCK = 400_000
PIECE_SPACE = "▁"  # how sentencepiece vocabularies write a space

DOCUMENT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
BLOCK_SCHEMA = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                "n_links array<long>, groups_sha256 array<string>, links binary, same array<int>, "
                "same_docs array<int>, pairs array<long>, pair_docs array<int>")
ALIGNED_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                  "count_sum long, groups_sha256 string")


class Aligner:
    """Aligns a byte-level BPE file (A) with a sentencepiece model (B) on a space and the text.

    A pair of ids is written as ``a * n_pieces + b``.  ``same_bytes`` has the
    id in B with the bytes of each id in A, or -1.
    """

    def __init__(self, bpe_path: str, piece_path: str):
        self._a = Tokenizer.from_file(bpe_path)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=piece_path)
        byte_of = {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        bytes_a = [b""] * self._a.get_vocab_size()
        for token, i in vocabulary.items():
            bytes_a[i] = b"".join(map(byte_of.__getitem__, token))
        self.n_pieces = self._b.get_piece_size()
        self._bytes_b = [self._piece_bytes(i) for i in range(self.n_pieces)]
        if any(b" " in piece.lstrip(b" ") for piece in self._bytes_b):
            raise ValueError(f"{piece_path} has pieces that reach over a space")
        plain = {piece: i for i, piece in enumerate(self._bytes_b) if not self._b.is_byte(i) and piece}
        self.same_bytes = np.array([plain.get(token, -1) for token in bytes_a])
        self._sizes_a, self._sizes_b = (np.array([len(t) for t in tokens]) for tokens in (bytes_a, self._bytes_b))
        # Each id in A, then each in B, as text: first within a group's side, then ending it.
        self._written = [f"{i}{end}" for ids, ends in ((len(bytes_a), ",|"), (self.n_pieces, ",;"))
                         for end in ends for i in range(ids)]
        self._pieces = WordCache(self._align, CACHED_PIECES)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self._b.is_control(i) or self._b.is_unknown(i):
            return b""
        return piece.replace(PIECE_SPACE, " ").encode()

    def _align(self, new: list[str]) -> Iterator[tuple | None]:
        """What ``_aligned_line`` gives for each piece; those that can follow each other share lines."""
        plain = [piece for piece in new if piece == piece.strip()]
        found = {}
        for at in range(0, len(plain), PIECES_PER_LINE):
            line = plain[at:at + PIECES_PER_LINE]
            aligned = self._aligned_line(line)
            if aligned is None:  # one of them does not survive; look at each alone
                aligned = [(self._aligned_line([piece]) or [None])[0] for piece in line]
            found.update(zip(line, aligned))
        for piece in new:
            yield found[piece] if piece in found else (self._aligned_line([piece]) or [None])[0]

    def _aligned_line(self, line: list[str]) -> list[tuple] | None:
        """For each piece after a space: its groups as text, its pairs, and its tokens in A and B.

        None if the tokens' bytes are not those of the line.
        """
        text = " " + " ".join(line)
        a = np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self._b.encode(text[1:], num_threads=1), np.int64)  # it adds the first space
        if b"".join(map(self._bytes_b.__getitem__, b.tolist())) != text.encode():
            return None
        end_a, end_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        # Every stretch between two token ends lies in one token of each side: these are the links.
        closes_a = end_b[np.searchsorted(end_b, end_a)] == end_a
        closes_b = end_a[np.searchsorted(end_a, end_b)] == end_b
        ends = np.sort(np.concatenate((end_a, end_b[~closes_b])))
        pairs = a[np.searchsorted(end_a, ends)] * self.n_pieces + b[np.searchsorted(end_b, ends)]
        group = np.concatenate([np.cumsum(closes) - closes for closes in (closes_a, closes_b)])
        side = np.repeat((0, 1), (len(a), len(b)))
        size_a = len(self._sizes_a)
        written = np.concatenate((a + size_a * closes_a, b + 2 * size_a + self.n_pieces * closes_b))
        in_order = written[np.argsort(group * 2 + side, kind="stable")]
        texts = list(map(self._written.__getitem__, in_order.tolist()))

        upto = np.cumsum([len(piece.encode()) + 1 for piece in line])
        last_a, last_b, last = (np.searchsorted(e, upto, "right") for e in (end_a, end_b, ends))
        raw, found = pairs.tobytes(), []
        from_a = from_b = start = 0
        for to_a, to_b, stop in zip(last_a.tolist(), last_b.tolist(), last.tolist()):
            found.append(("".join(texts[from_a + from_b:to_a + to_b]), raw[8 * start:8 * stop],
                          to_a - from_a, to_b - from_b))
            from_a, from_b, start = to_a, to_b, stop
        return found

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, tuple[bytes, ...], int, int]]:
        """Groups as text, pairs of each piece, and tokens in A and B of each text; empty if it has none."""
        cut = [[first, *rest] if text else [] for text in texts for first, rest in [pieces(text or "")]]
        self._pieces.add(set().union(*cut))
        for some in cut:
            aligned = list(map(self._pieces.__getitem__, some))
            if not aligned or None in aligned:
                yield "", (), 0, 0
            else:
                groups, pairs, n_a, n_b = zip(*aligned)
                yield "".join(groups)[:-1], pairs, sum(n_a), sum(n_b)


@lru_cache(maxsize=1)
def aligner(bpe_path: str, piece_path: str) -> Aligner:
    """The aligner of this Python process, so that later tasks find its pieces known."""
    return Aligner(bpe_path, piece_path)


def _block(number: int, rows: list[tuple], pairs: list[tuple[bytes, ...]], tools: Aligner) -> pa.RecordBatch:
    """One row for some documents: their links point into the distinct pairs of the block."""
    known = list(set().union(*pairs))
    distinct, at = np.unique(np.frombuffer(b"".join(known), np.int64), return_inverse=True)
    is_same = tools.same_bytes[distinct // tools.n_pieces] == distinct % tools.n_pieces
    order = np.argsort(~is_same, kind="stable")  # pairs of the same bytes come first
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    raw = place[at].tobytes()
    ends = np.cumsum([len(p) // 2 for p in known]).tolist()  # four bytes where a pair has eight
    places = {p: raw[end - len(p) // 2:end] for p, end in zip(known, ends)}

    links = [b"".join(map(places.__getitem__, some)) for some in pairs]
    n_links = [len(some) // 4 for some in links]
    docs, last = np.zeros(len(distinct), np.int32), np.zeros(len(distinct), np.int64)
    for some in links:
        linked = np.frombuffer(some, np.int32)
        index = np.arange(len(linked))
        last[linked] = index
        docs[linked[last[linked] == index]] += 1  # each pair once per document
    n_same = int(is_same.sum())
    distinct = distinct[order]
    doc_id, n_a, n_b, n_groups, digest = zip(*rows)
    row = [number, doc_id, n_a, n_b, n_groups, n_links, digest, b"".join(links),
           (distinct[:n_same] // tools.n_pieces).astype(np.int32), docs[:n_same], distinct[n_same:], docs[n_same:]]
    types = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), pa.binary(),
             *[pa.list_(pa.int32())] * 2, pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)],
                                      [field.split()[0] for field in BLOCK_SCHEMA.split(", ")])


def _aligned_blocks(documents: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(bpe_path, piece_path)
        number = TaskContext.get().partitionId() << 32
        rows, pairs, held = [], [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                aligned = tools.align(batch.column("text").to_pylist())
                for doc_id, (groups, links, n_a, n_b) in zip(batch.column("doc_id").to_pylist(), aligned):
                    rows.append((doc_id, n_a, n_b, groups.count("|"),
                                 sha256(groups.encode()).hexdigest() if groups else ""))
                    pairs.append(links)
                    held += len(links)
                    if held >= PIECES_PER_BLOCK:
                        yield _block(number, rows, pairs, tools)
                        number, rows, pairs, held = number + 1, [], [], 0
        if rows:
            yield _block(number, rows, pairs, tools)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        blocks, BLOCK_SCHEMA)


def _documents_with_same(blocks: DataFrame, n_tokens: int) -> DataFrame:
    """``a`` and ``docs``: the documents that link an id to the one of the same bytes; a vector per task."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(n_tokens, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                same, in_docs = (batch.column(name)[row].values.to_numpy() for name in ("same", "same_docs"))
                docs[same] += in_docs
        a = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(docs[a])], ["a", "docs"])

    return blocks.select("same", "same_docs").mapInArrow(counted, "a long, docs long").groupBy("a").agg(
        F.sum("docs").alias("docs"))


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """A table of ``a`` and ``docs`` with a row for each id of a vocabulary at most, as a vector."""
    found = rows.select("a", "docs").toArrow()
    vector = np.zeros(size, np.int64)
    vector[found.column("a").to_numpy()] = found.column("docs").to_numpy()
    return vector


def align_tokens(documents: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """How the tokens of each document in two vocabularies cover each other.

    The byte-level BPE file (A) and the sentencepiece model (B) both encode a
    space and the whole text.  Where tokens of both end, a group ends
    (``n_groups``; ``groups_sha256`` digests ``a1,a2|b1;a3|b2,b3``).  Tokens that
    overlap are linked (``n_links``).  A pair of ids counts in how many
    documents it is linked; ``count_sum`` adds this up over the links, and
    ``n_best`` counts links whose pair is the most common of its id in A.
    Texts that are null, empty or not given back exactly by the tokens have
    none: zeros and an empty digest.  Every row gives one row, and repeated ids
    count as documents of their own; other columns are not read.
    """
    tools = aligner(bpe_path, piece_path)
    n_tokens, n_pieces = len(tools.same_bytes), tools.n_pieces
    blocks = _aligned_blocks(documents, bpe_path, piece_path).checkpoint()
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"), "pair_docs").select(
        "block", "at", "pair", F.get("pair_docs", F.col("at")).alias("docs"))
    totals = asked.groupBy("pair").agg(F.sum("docs").alias("total")).checkpoint()
    same = _vector(_documents_with_same(blocks, n_tokens), n_tokens)
    best = np.maximum(same, _vector(totals.groupBy(F.expr(f"pair div {n_pieces}").alias("a")).agg(
        F.max("total").alias("docs")), n_tokens))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _summed_block(row, same, best, n_pieces)

    answers = asked.join(totals, "pair").groupBy("block").agg(
        F.collect_list(F.struct("at", "total")).alias("answers"))
    return blocks.join(answers, "block", "left").select(
        "doc_id", *DOCUMENT_COLUMNS, "groups_sha256", "links", "same", "pairs",
        F.col("answers.at").alias("at"), F.col("answers.total").alias("total")).mapInArrow(summed, ALIGNED_SCHEMA)


def _summed_block(row: dict, same: np.ndarray, best: np.ndarray, n_pieces: int) -> pa.RecordBatch:
    """The documents of a block, with their links' counts looked up."""
    own = np.array(row["same"], np.int64)
    pairs = np.array(row["pairs"], np.int64)
    counts = np.concatenate((same[own], np.zeros(len(pairs), np.int64)))
    if row["at"]:
        counts[len(own) + np.array(row["at"])] = row["total"]
    is_best = counts == best[np.concatenate((own, pairs // n_pieces))]
    links = np.frombuffer(row["links"], np.int32)
    ends = np.cumsum(row["n_links"])

    def per_document(values: np.ndarray) -> pa.Array:
        upto = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return pa.array(np.diff(upto[ends], prepend=0))

    return pa.RecordBatch.from_arrays(
        [pa.array(row["doc_id"], pa.int64()), *[pa.array(row[c], pa.int64()) for c in DOCUMENT_COLUMNS],
         per_document(is_best[links]), per_document(counts[links]), pa.array(row["groups_sha256"], pa.string())],
        ["doc_id", *DOCUMENT_COLUMNS, "n_best", "count_sum", "groups_sha256"])
