"""Token sequences in length-delimited binary files, with an index for random reads.

A data file holds one record per document: the payload's length (8 bytes), the
masked checksum of those bytes (4), the payload, and its masked checksum (4),
all little-endian.  The payload is the document's id (8 bytes, signed) and its
token ids, 2 bytes each if the vocabulary allows and 4 otherwise.  The index
file beside it holds one entry per record: document id, offset of the record
and number of ids (8 bytes each).  The checksum is CRC-32, rotated right by 15
bits plus a constant, so that data which itself holds checksums stays safe.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.shared_files import PendingFile, reading
from roadflow.llm.tokens import token_encoder

MASK_DELTA = 0xA282EAD8
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
MANIFEST = "part int, file string, width int, records long, tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A payload with its length and both checksums."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def read_frame(stream) -> bytes:
    """The next payload; raises ValueError if a checksum doesn't match."""
    head = stream.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_checksum(head[:8]):
        raise ValueError("record header is damaged")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_checksum(body[:size]):
        raise ValueError("record payload is damaged")
    return body[:size]


def write_token_records(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Writes every document's ids in ascending ``doc_id`` order; returns the manifest.

    Null texts count as empty and give the end id alone; a null ``doc_id`` is
    an error, as such a record could not be found again.  Repeated rows give
    repeated records.  The manifest has one row per file, and its ``part``
    numbers follow the order of the ids.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_encoder(tokenizer_path), TaskContext.get().partitionId()
        width = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
        data = index = None
        offset = records = tokens = 0
        for batch in batches:
            if batch.num_rows and data is None:
                data = PendingFile(folder, f"part-{part:06d}.tokens")
                index = PendingFile(folder, f"part-{part:06d}.index")
            entries = np.empty(batch.num_rows, INDEX_ENTRY)
            for i, (doc_id, ids) in enumerate(encoder.ids(batch, end_id)):
                record = frame(struct.pack("<q", doc_id) + ids.astype(f"<u{width}").tobytes())
                data.stream.write(record)
                entries[i] = doc_id, offset, len(ids)
                offset, records, tokens = offset + len(record), records + 1, tokens + len(ids)
            if batch.num_rows:
                index.stream.write(entries.tobytes())
        if data is not None:
            data.commit()
            index.commit()
            yield pa.RecordBatch.from_pylist([{
                "part": part, "file": f"part-{part:06d}", "width": width, "records": records,
                "tokens": tokens}], pa.schema([("part", pa.int32()), ("file", pa.string()),
                                               ("width", pa.int32()), ("records", pa.int64()),
                                               ("tokens", pa.int64())]))

    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sorted_rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = sorted_rows.mapInArrow(write, MANIFEST).collect()
    return spark.createDataFrame(sorted(written), MANIFEST)


def read_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Per stored record its document, the ids before it in all files, its length and CRC-32.

    Each task reads whole files in order, one record at a time, and checks
    every checksum and index entry.
    """
    files = manifest.orderBy("part").collect()
    before = np.concatenate([[0], np.cumsum([f.tokens for f in files])]).astype(int).tolist()
    spark = manifest.sparkSession
    if not files:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    placed = spark.createDataFrame(
        [(f.part, f.file, f.width, start) for f, start in zip(files, before)],
        "part int, file string, width int, start long").repartition(len(files), "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            with reading(folder, f"{row['file']}.index") as stream:
                index = np.frombuffer(stream.read(), INDEX_ENTRY)
            start, sums = row["start"], np.empty(len(index), np.int64)
            with reading(folder, f"{row['file']}.tokens") as stream:
                for i, entry in enumerate(index):
                    if stream.tell() != entry["offset"]:
                        raise ValueError("index does not match the records")
                    payload = read_frame(stream)
                    ids = np.frombuffer(payload, f"<u{row['width']}", offset=8)
                    if (struct.unpack("<q", payload[:8])[0], len(ids)) != (
                            entry["doc_id"], entry["n_tokens"]):
                        raise ValueError("index does not match the records")
                    sums[i] = zlib.crc32(ids.astype("<u4").tobytes())
            ends = start + np.cumsum(index["n_tokens"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(index["doc_id"].copy()), pa.array(ends - index["n_tokens"]),
                 pa.array(index["n_tokens"].copy()), pa.array(sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
