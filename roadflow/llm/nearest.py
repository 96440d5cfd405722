"""Exact top-k search by inner product, with a pivot-distance index.

One more component gives all indexed vectors the same length, so that the
highest inner product is the smallest distance.  The index keys each vector by
its nearest pivot and its distance from it, and stores them in that order in
blocks.  A block is a ring around its pivot: by the triangle inequality no
vector in it can be nearer to a query than the query's own distance from the
pivot allows.  A search visits rings from the most promising one on and skips
those that cannot hold any of a query's k best.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.shared_files import PendingFile, reading

BLOCK_ROWS = 8192
QUERY_ROWS = 256
RINGS = "file string, at long, pivot int, low double, high double, rows long"
FOUND = "query_id long, rank int, vec_id long, score long"


def scaled_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x); unusable vectors are left out.

    Those are null vectors and vectors with a null, infinite or NaN component.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _distances(vectors: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from the pivots; ``last`` is the extra component of each vector."""
    x = np.column_stack([vectors.astype(float), last])
    squared = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


class VectorIndex:
    """Where an index lies, and the few numbers that a search needs besides it."""

    def __init__(self, folder: str, width: int, longest: float, pivots: np.ndarray, rings: DataFrame):
        self.folder, self.width, self.longest, self.pivots = folder, width, longest, pivots
        self.rings = rings


def build_index(vectors: DataFrame, folder: str, pivots: int = 64) -> VectorIndex:
    """Indexes all rows of ``scaled_vectors``; pivots are rows drawn by a hash of their id."""
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    width, longest = vectors.agg(F.max(F.size("v")), F.max(norm)).first()
    width, longest = max(width or 0, 1), (longest or 0.0) * (1 + 1e-12) + 1e-9

    def last(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest ** 2 - (x.astype(float) ** 2).sum(1), 0))

    drawn = _matrix([r.v for r in vectors.orderBy(F.xxhash64("vec_id")).limit(pivots).collect()], width)
    drawn = np.unique(np.column_stack([drawn.astype(float), last(drawn)]), axis=0)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix([v.as_py() for v in batch.column("v")], width)
            away = _distances(x, last(x), drawn)
            nearest = away.argmin(1) if len(x) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([r.tobytes() for r in x], pa.binary()),
                 pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(x)), nearest])],
                ["vec_id", "data", "pivot", "distance"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, rings = f"rings-{TaskContext.get().partitionId():06d}", None, []
        for batch in batches:
            pivot, distance = (batch.column(c).to_numpy() for c in ("pivot", "distance"))
            ids, data = batch.column("vec_id").to_numpy(), batch.column("data")
            edges = np.flatnonzero(np.diff(pivot)) + 1
            for part in np.split(np.arange(len(pivot)), edges):
                for at in range(0, len(part), BLOCK_ROWS):
                    rows = part[at:at + BLOCK_ROWS]
                    out = out or PendingFile(folder, name)
                    rings.append({"file": name, "at": out.stream.tell(), "pivot": int(pivot[rows[0]]),
                                  "low": float(distance[rows].min()),
                                  "high": float(distance[rows].max()), "rows": len(rows)})
                    out.stream.write(ids[rows].tobytes())
                    out.stream.write(b"".join(data[int(r)].as_py() for r in rows))
        if out:
            out.commit()
        names = [f.split()[0] for f in RINGS.split(", ")]
        types = [pa.string(), pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_pylist(rings, pa.schema(list(zip(names, types))))

    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not len(drawn):
        return VectorIndex(folder, width, longest, drawn, spark.createDataFrame([], RINGS))
    rings = (vectors.mapInArrow(key, "vec_id long, data binary, pivot int, distance double")
             .repartitionByRange(parts, "pivot", "distance", "vec_id")
             .sortWithinPartitions("pivot", "distance", "vec_id")
             .mapInArrow(store, RINGS))
    path = f"{folder}/directory"
    rings.write.parquet(path)
    return VectorIndex(folder, width, longest, drawn, spark.read.schema(RINGS).parquet(path))


class _Best:
    """The k best (score, id) pairs of one query, ties to the smaller id."""

    def __init__(self, k: int):
        self._k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self._k else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.least
        ids = np.concatenate([self.ids, ids[able]])
        scores = np.concatenate([self.scores, scores[able]])
        order = np.lexsort((ids, -scores))[:self._k]
        self.ids, self.scores = ids[order], scores[order]


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` indexed vectors with the highest inner product for each query but itself.

    Queries come in blocks of some hundreds, each of which reads the rings it
    needs from the shared folder one at a time.  Equal vectors tie and go by
    the smaller id; a query finds fewer than ``k`` if there are no more.
    """
    folder, width, pivots = index.folder, index.width, index.pivots
    limit, exact = index.longest ** 2, index.longest ** 2 < 2 ** 52
    rings_path = f"{folder}/directory"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rings = None
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(at, QUERY_ROWS)
                if rings is None:
                    rings = _ring_directory(rings_path)
                yield _found(part, rings)

    def _found(part: pa.RecordBatch, rings: dict[str, np.ndarray]) -> pa.RecordBatch:
        ids = part.column("vec_id").to_numpy()
        q = _matrix([v.as_py() for v in part.column("v")], width)
        away = _distances(q, np.zeros(len(q)), pivots)[:, rings["pivot"]]
        gap = np.maximum(np.maximum(rings["low"] - away, away - rings["high"]), 0)
        lengths = (q.astype(float) ** 2).sum(1)[:, None]
        reach = (lengths + limit - gap ** 2) / 2 + 1e-6 * limit + 1
        best = [_Best(k) for _ in ids]
        for ring in np.argsort(-reach.max(0), kind="stable"):
            needs = np.flatnonzero(reach[:, ring] >= [b.least for b in best])
            if not len(needs):
                continue
            found, x = _ring(folder, rings, ring, width)
            if exact:
                scores = (q[needs].astype(float) @ x.T.astype(float)).astype(np.int64)
            else:
                scores = np.clip((q[needs].astype(object) @ x.T.astype(object)),
                                 -2 ** 63, 2 ** 63 - 1).astype(np.int64)
            for row, score in zip(needs, scores):
                other = found != ids[row]
                best[row].add(found[other], score[other])
        sizes = [len(b.ids) for b in best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, sizes)),
             pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes]).astype(np.int32)),
             pa.array(np.concatenate([b.ids for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))],
            ["query_id", "rank", "vec_id", "score"])

    if not len(pivots):
        return queries.sparkSession.createDataFrame([], FOUND)
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    return queries.repartition(parts, "vec_id").mapInArrow(find, FOUND)


def _ring_directory(path: str) -> dict[str, np.ndarray]:
    import pyarrow.parquet as pq

    from roadflow.llm.shared_files import opened

    system, root = opened(path)
    table = pq.read_table(root, filesystem=system)
    return {c: table[c].to_numpy() for c in table.column_names}


def _ring(folder: str, rings: dict[str, np.ndarray], ring: int, width: int,
          ) -> tuple[np.ndarray, np.ndarray]:
    rows = int(rings["rows"][ring])
    with reading(folder, rings["file"][ring]) as stream:
        stream.seek(int(rings["at"][ring]))
        data = io.BytesIO(stream.read(8 * rows * (1 + width)))
    return (np.frombuffer(data.read(8 * rows), np.int64),
            np.frombuffer(data.read(), np.int64).reshape(rows, width))
