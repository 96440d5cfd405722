"""Landing monthly source files where the cluster can read them, and reading them typed.

Copying runs on executors: the manifest is spread over tasks and each task
fetches its files with a caller-supplied function and writes them into the
landing folder, reporting one status row per file.  The folder may be a shared
mount or any storage that pyarrow opens by URI (hdfs, s3, gs).  A copy first
goes to a temporary name of its own and is renamed into place, so retried or
repeated tasks never leave a half-written file under the final name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadflow.functions.calendar import batch_of_file
from roadflow.sources.feed import TIMESTAMP_PATTERN

# The eight fields of a monthly file, bound by position.
RAW_SCHEMA = ("DATE_TIME timestamp_ntz, LONGITUDE float, LATITUDE float, GEOHASH string, "
              "MINIMUM_SPEED int, MAXIMUM_SPEED int, AVERAGE_SPEED int, NUMBER_OF_VEHICLES int")
STATUS_SCHEMA = "file_name string, uri string, target string, status string, bytes long, error string"


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _save(store: fs.FileSystem, path: str, data: bytes | Iterable[bytes]) -> int:
    """Write a whole file or nothing; returns its size.  Pieces are written as they come."""
    folder, name = path.rsplit("/", 1)
    part, size = f"{folder}/_{name}.{uuid.uuid4().hex}", 0
    try:
        with store.open_output_stream(part, compression=None) as out:
            for piece in (data,) if isinstance(data, bytes) else data:
                out.write(piece)
                size += len(piece)
        store.move(part, path)
    except BaseException:
        if store.get_file_info(part).type == fs.FileType.File:
            store.delete_file(part)
        raise
    return size


def _copier(landing_dir: str, fetch: Callable[[str], bytes | Iterable[bytes]]):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = open_location(landing_dir)
        store.create_dir(folder, recursive=True)
        for pdf in batches:
            out = []
            for name, uri in zip(pdf["file_name"], pdf["uri"]):
                target = f"{landing_dir.rstrip('/')}/{name}"
                try:
                    size = _save(store, f"{folder}/{name}", fetch(uri))
                except FileNotFoundError:
                    out.append((name, uri, target, "missing", 0, None))
                    continue
                except Exception as exc:
                    out.append((name, uri, target, "error", 0, repr(exc)[:500]))
                    continue
                out.append((name, uri, target, "ok", size, None))
            yield pd.DataFrame(out, columns=["file_name", "uri", "target", "status", "bytes", "error"])
    return copy


def fetch_to_landing(manifest: DataFrame, landing_dir: str, fetch: Callable[[str], bytes | Iterable[bytes]],
                     tasks: int | None = None) -> DataFrame:
    """Copy each manifest row's ``uri`` to ``landing_dir/<file_name>``; one status row per file.

    ``landing_dir`` must be a folder every executor can write.  ``fetch`` is
    called once per file on an executor and must be safe to repeat, since a
    failed task is retried.  For large files it should return pieces rather
    than all bytes, so a task holds one piece at a time.
    """
    spread = manifest.select("file_name", "uri")
    spread = spread.repartition(tasks) if tasks else spread.repartition("file_name")
    return spread.mapInPandas(_copier(landing_dir, fetch), STATUS_SCHEMA)


def read_monthly_csv(spark: SparkSession, paths: list[str] | str, header: bool = True) -> DataFrame:
    """Monthly CSV files typed with the eight-field schema, plus SOURCE_FILE.

    Timestamps may have a ``T`` or a space before the time.  Bad fields become null and short rows are padded (permissive parsing).
    With a header, it is checked against the schema's names, so a file whose
    latitude and longitude are swapped fails instead of loading silently.
    """
    as_text = StructType([StructField(f.name, StringType() if f.name == "DATE_TIME" else f.dataType)
                          for f in StructType.fromDDL(RAW_SCHEMA)])
    reader = (spark.read.schema(as_text).option("header", header)
              .option("mode", "PERMISSIVE").option("enforceSchema", False))
    text = F.col("DATE_TIME")
    df = reader.csv(paths).withColumn("DATE_TIME", F.when(
        text.rlike(TIMESTAMP_PATTERN), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")))
    return df.select("*", F.col("_metadata.file_name").alias("SOURCE_FILE"))


def landed_batches(df: DataFrame) -> DataFrame:
    """Rows of landed files with the batch of their source file."""
    return df.withColumn("batch", batch_of_file("SOURCE_FILE"))
