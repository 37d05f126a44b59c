"""Nearest neighbours by randomly rotated one-bit codes.

Every vector, centred and scaled to length 1, is turned by one random rotation and
only the signs are kept. With a correction scalar, how well the signs match the
vector, packed bits estimate its inner product with a query without bias, and the
error has a known bound. The bounds give each vector a nearest and a farthest
distance; only vectors whose nearest possible distance beats the k-th farthest are
measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import cut_lineage

NEIGHBOURS = 10
#: Width of the error bound; at 3 about one estimate in 400 lies outside.
BOUND = 3.0
#: Queries that travel to the tasks together; they bound a task's memory.
BLOCK_QUERIES = 2_000
_ROWS = 4096
_CODE = "vec_id long, vector array<double>, code binary, length double, match double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that can be compared.

    Vectors that are null, zero or hold null or non-finite numbers take no part, nor
    do those of another dimension than most.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return rows.filter(F.size("vector") == (sizes[0]["n"] if sizes else 0))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _rotation(dimension: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode_vectors(rows: DataFrame, centre: np.ndarray, seed: int = 0) -> DataFrame:
    """One-bit code of every row of ``rows`` (vec_id, vector), with its distance from ``centre`` and its match."""
    dimension = len(centre)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = _rotation(dimension, seed)
        for batch in batches:
            moved = _matrix(batch.column("vector"), dimension) - centre
            length = np.linalg.norm(moved, axis=1)
            turned = moved @ turn / np.maximum(length, 1e-300)[:, None]
            match = np.abs(turned).sum(axis=1) / np.sqrt(dimension)
            bits = np.packbits(turned > 0, axis=1)
            code = pa.array([b.tobytes() for b in bits], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), code, pa.array(length), pa.array(match)], ["vec_id", "vector", "code", "length", "match"])

    return rows.mapInArrow(encode, _CODE)


class _Best:
    """The nearest vectors of every query so far: distances and ids, nearest first."""

    def __init__(self, queries: int, k: int):
        self.distance, self.id, self.k = np.full((queries, k), np.inf), np.full((queries, k), np.iinfo("i8").max), k

    def add(self, query: int, distance: np.ndarray, ids: np.ndarray) -> None:
        distance, ids = np.concatenate([self.distance[query], distance]), np.concatenate([self.id[query], ids])
        order = np.lexsort((ids, distance))[: self.k]
        self.distance[query], self.id[query] = distance[order], ids[order]


def _search(coded: DataFrame, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, k: int, seed: int, bound: float) -> DataFrame:
    """The ``k`` nearest of each task's own rows for every query."""
    shared = coded.sparkSession.sparkContext.broadcast((ids, queries))
    dimension = len(centre)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted = shared.value
        moved = wanted - centre
        far = np.linalg.norm(moved, axis=1)
        turned = (moved @ _rotation(dimension, seed) / np.maximum(far, 1e-300)[:, None]).astype("f4")
        best = _Best(len(wanted), k)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                rows, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("vector"), dimension)
                length, match = part.column("length").to_numpy(), np.maximum(part.column("match").to_numpy(), 1e-9)
                bits = np.frombuffer(b"".join(part.column("code").to_pylist()), "u1").reshape(len(rows), -1)
                signs = np.unpackbits(bits, axis=1, count=dimension).astype("f4") * 2 - 1
                inner = turned @ signs.T / np.sqrt(dimension) / match
                error = bound * np.sqrt(np.maximum(1 - match**2, 0) / match**2 / max(dimension - 1, 1))
                for q in range(len(wanted)):
                    middle, scale = length**2 + far[q] ** 2, 2 * length * far[q]
                    nearest = middle - scale * (inner[q] + error)
                    other = rows != query_ids[q]
                    limit = best.distance[q, -1] ** 2
                    if other.sum() > k:
                        farthest = np.where(other, middle - scale * (inner[q] - error), np.inf)
                        limit = min(limit, np.partition(farthest, k - 1)[k - 1])
                    at = np.flatnonzero(other & (nearest <= limit * (1 + 1e-9)))
                    if len(at):
                        best.add(q, np.sqrt(((vectors[at] - wanted[q]) ** 2).sum(axis=1)), rows[at])
        found = np.isfinite(best.distance)
        owner = np.repeat(query_ids, k).reshape(-1, k)[found]
        yield pa.record_batch({"query_id": pa.array(owner), "vec_id": pa.array(best.id[found]), "score": pa.array(best.distance[found])})

    return coded.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, bound: float = BOUND, block: int = BLOCK_QUERIES, seed: int = 0
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` (both vec_id, embedding), by Euclidean distance.

    A query's own row doesn't count; equal distances go to the smaller vec_id. Rows
    that :func:`usable` leaves out take no part on either side. Queries go in blocks of
    about ``block``, each against all vectors, and every task returns ``k`` rows a query.

    Returns query_id, rank (from 1), vec_id and score, the exact distance.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    middle = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col").alias("mean")).orderBy("pos").collect()
    centre = np.array([r["mean"] for r in middle])
    empty = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if not len(centre):
        return empty.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    coded = cut_lineage(encode_vectors(rows, centre, seed))
    asked = cut_lineage(usable(queries).filter(F.size("vector") == len(centre)))
    blocks = max(1, -(-asked.count() // block))
    found = empty
    for number in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow()
        if own.num_rows:
            wanted = _matrix(own.column("vector").combine_chunks(), len(centre))
            found = found.unionByName(_search(coded, own.column("vec_id").to_numpy(), wanted, centre, k, seed, bound))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
