"""Packs token sequences into training windows, with few cuts and no padding to speak of.

Each partition keeps a fixed number of open windows.  A piece goes to the
window that it fills best.  If it fits none, the fullest window is topped up
with the head of the piece and closed, so memory stays bounded whatever the
number of documents.  At the end the open windows are merged into full ones,
and what remains is stored in windows whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tokens import token_encoder

PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WindowPacker:
    """Places pieces ``(length, piece)`` into windows of ``size`` tokens.

    ``piece`` is any tuple that starts with the position of its first token.
    ``closed`` gets (piece, length, sequence, offset) for every placed piece.
    """

    def __init__(self, size: int, open_windows: int, smallest_cut: int, first_sequence: int = 0):
        self._size, self._most, self._cut = size, open_windows, smallest_cut
        self._windows: list[list] = []  # [free tokens, pieces]
        self._sequence = first_sequence
        self.closed: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for length, piece in pieces:
            self.closed.append((piece, length, self._sequence, offset))
            offset += length
        self._sequence += 1

    def add(self, length: int, piece: tuple) -> None:
        while length >= self._size:
            self._close([(self._size, piece)])
            piece, length = (piece[0] + self._size, *piece[1:]), length - self._size
        while length:
            fits = [w for w in self._windows if w[0] >= length]
            if fits:
                window = min(fits, key=lambda w: w[0])
                window[0] -= length
                window[1].append((length, piece))
                if not window[0]:
                    self._windows.remove(window)
                    self._close(window[1])
                return
            if len(self._windows) < self._most:
                self._windows.append([self._size - length, [(length, piece)]])
                return
            fullest = min(self._windows, key=lambda w: w[0])
            self._windows.remove(fullest)
            head = fullest[0] if fullest[0] >= self._cut else 0
            if head:
                fullest[1].append((head, piece))
                piece, length = (piece[0] + head, *piece[1:]), length - head
            self._close(fullest[1])

    def finish(self) -> None:
        """Merges the open windows; the last tokens go to windows of 2^k tokens."""
        rest = [p for _, pieces in sorted(self._windows, key=lambda w: w[0]) for p in pieces]
        left = sum(length for length, _ in rest)
        self._windows, room, pieces = [], 0, []
        for length, piece in rest:
            while length:
                if not room:
                    room = self._size if left >= self._size else 1 << (left.bit_length() - 1)
                take = min(room, length)
                pieces.append((take, piece))
                piece, length = (piece[0] + take, *piece[1:]), length - take
                room, left = room - take, left - take
                if not room:
                    self._close(pieces)
                    pieces = []


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048,
                   open_windows: int = 64, smallest_cut: int = 16) -> DataFrame:
    """Where each part of each document lies in the packed sequences.

    Every document gets ``end_id`` after its ids, so null and empty texts give
    one token.  Each id lies in exactly one piece, also for repeated rows,
    which are packed once per row.  ``sequence_id`` is unique over all
    partitions; ``offset`` counts from 0 without gaps in each sequence.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer_path)
        packer = WindowPacker(size, open_windows, smallest_cut, TaskContext.get().partitionId() << 40)

        def placed() -> pa.RecordBatch:
            rows = [(doc_id, start, length, zlib.crc32(ids[start:start + length].tobytes()),
                     len(ids), sequence, offset)
                    for (start, doc_id, ids), length, sequence, offset in packer.closed]
            packer.closed.clear()
            columns = list(zip(*rows)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              [f.split()[0] for f in PACKED.split(", ")])

        for batch in batches:
            for doc_id, ids in encoder.ids(batch, end_id):
                packer.add(len(ids), (0, doc_id, ids))
                if len(packer.closed) >= 4096:
                    yield placed()
        packer.finish()
        yield placed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED)
