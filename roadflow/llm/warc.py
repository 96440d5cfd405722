"""Writes web pages to WARC archives in page order and reads them back.

The pages are range-sorted, each task writes the files of its range, and a
file is closed once its compressed size reaches the limit.  Of pages with
equal content the first is stored as a response and the others as revisits
that refer to it.  Files get their final names when complete; the manifest
lists the files that belong to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.shared_files import PendingFile, reading

MANIFEST = "file string, records long, first_page long, last_page long, bytes long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes | None, digest: str, size: int,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http + (payload or b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", RECORD_ID.format(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", "".join((url or "").split()) or f"urn:page:{page_id}"),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Block-Digest", f"sha1:{payload_digest(block)}")]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", RECORD_ID.format(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages whose content an earlier page has; groups of copies are joined by salted keys."""
    salts = 64
    keys = pages.select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"),
                        F.octet_length("html").alias("size")).where(F.col("size") >= min_bytes)
    first = (keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1")
             .withColumn("salt", F.explode(F.when(F.col("copies") > 1000, F.sequence(
                 F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
             .withColumn("split", F.col("copies") > 1000))
    salted = keys.withColumn("salts", F.array(
        F.lit(0), F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int")))
    sides = salted.select("page_id", "digest", F.posexplode("salts").alias("kind", "salt"))
    return (sides.withColumn("split", F.col("kind") == 1).join(first, ["digest", "salt", "split"])
            .where("page_id > first").select("page_id", "digest", "first").distinct())


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, max_file_bytes: int = 1 << 28,
               date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per row of ``pages`` (page_id, url, html); returns the manifest.

    A null html counts as an empty payload, a null url gets a URI made from the
    page id, and a null page_id is an error.  The same pages always give the
    same records in the same order.  Rows that share page_id and html are all
    stored as responses, or all refer to the same earlier page.  Rows that share
    the page_id alone are records of their own.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    first = _revisits(rows, min_revisit_bytes).select(
        "page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "first")
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = (rows.withColumn("first", F.lit(None).cast("long")).unionByName(first)
              .repartitionByRange(parts, "page_id")
              .sortWithinPartitions("page_id", F.col("first").isNull(), "first", "url", "html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, files, out, revisited, refers = TaskContext.get().partitionId(), [], None, None, {}
        for batch in batches:
            for page_id, url, html, first in zip(*(batch.column(c) for c in
                                                   ("page_id", "url", "html", "first"))):
                page = page_id.as_py()
                if page != revisited:
                    revisited, refers = page, {}
                if first.is_valid:  # comes before the page itself, with the digest of its content
                    refers[base64.b32encode(bytes.fromhex(html.as_py())).decode()] = first.as_py()
                    continue
                if out is None:
                    out = PendingFile(folder, f"pages-{part:06d}-{len(files):04d}.warc.gz")
                    files.append({"file": out.name, "records": 0, "first_page": page})
                payload = html.as_py().encode()
                digest = payload_digest(payload)
                target = refers.get(digest)
                data = record(page, url.as_py(), payload if target is None else None,
                              digest, len(payload), target, date)
                out.stream.write(gzip.compress(data, 4, mtime=0))
                size = out.stream.tell()
                files[-1] |= {"records": files[-1]["records"] + 1, "last_page": page, "bytes": size}
                if size >= max_file_bytes:
                    out.commit()
                    out = None
        if out:
            out.commit()
        yield pa.RecordBatch.from_pylist(files, pa.schema(
            [("file", pa.string())] + [(c, pa.int64()) for c in
                                       ("records", "first_page", "last_page", "bytes")]))

    path = f"{folder}/manifest"
    merged.mapInArrow(write, MANIFEST).write.parquet(path)
    return spark.read.schema(MANIFEST).parquet(path)


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, one record at a time."""
    unpack, data, more = zlib.decompressobj(31), [], stream.read(1 << 20)
    while more:
        data.append(unpack.decompress(more))
        more = unpack.unused_data if unpack.eof else b""
        if unpack.eof:
            head, _, rest = b"".join(data).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[:int(fields["Content-Length"])]
            unpack, data = zlib.decompressobj(31), []
        more = more or stream.read(1 << 20)
    if any(data):
        raise ValueError("archive ends within a record")


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """Page, payload size and digest, type and target of every record in the listed files.

    Digests of blocks and of stored payloads are computed anew and must match.
    """
    def number(uri: str) -> int:
        return int(uri.strip("<>").rpartition(":")[2])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            rows = []
            with reading(folder, name) as stream:
                for fields, block in records_of(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if (f"sha1:{payload_digest(block)}" != fields["WARC-Block-Digest"]
                            or not revisit and payload_digest(payload) != digest):
                        raise ValueError(f"digest mismatch in {name}")
                    rows.append((number(fields["WARC-Record-ID"]),
                                 int(http.rpartition(b"Content-Length: ")[2]), digest,
                                 fields["WARC-Type"],
                                 number(fields["WARC-Refers-To"]) if revisit else None))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                [f.split()[0] for f in RECORDS.split(", ")])

    files = manifest.count()
    return (manifest.select("file").repartition(max(files, 1), "file").mapInArrow(read, RECORDS))
