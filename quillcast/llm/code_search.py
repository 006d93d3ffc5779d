"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a sample turns vectors into binary codes that keep angles (iterative
quantisation).  Codes are split into substrings and each substring is indexed.  Two codes within
Hamming radius r agree to within r / m bits in one of m substrings, so probing all buckets that
near finds every code within the radius; the inner products of the float vectors then rank them.

The table is cut into blocks of vectors and of queries; every pair of blocks is one task's work.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.session import ship_package

SAMPLE_ROWS = 4096
BITS = 64
SUBSTRINGS = 4
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024


class Coder(NamedTuple):
    """What turns vectors into codes, and the radius that holds most true neighbours."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def stored(self, x: np.ndarray) -> np.ndarray:
        """Codes of indexed vectors; one more coordinate makes them equally long, so that
        the angle to a query follows the inner product."""
        x = x / self.longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - (x * x).sum(axis=1, keepdims=True)))
        return self.codes(np.hstack([x, rest]))

    def asked(self, q: np.ndarray) -> np.ndarray:
        """Codes of query vectors."""
        q = q / np.linalg.norm(q, axis=1, keepdims=True)
        return self.codes(np.hstack([q, np.zeros((len(q), 1))]))

    def codes(self, x: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(x), BITS), dtype=bool)
        bits[:, :self.rotation.shape[1]] = (x - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def fit_coder(sample: np.ndarray, longest: float, k: int, steps: int = 30) -> Coder:
    """Learn the rotation on ``sample``; the radius covers 98 % of the sample's own neighbours.

    Neighbours in the whole table are nearer than those in a sample, so the radius errs on the safe side.
    """
    coder = Coder(longest, np.zeros(sample.shape[1] + 1), np.eye(sample.shape[1] + 1), 0)
    x = sample / longest
    x = np.hstack([x, np.sqrt(np.maximum(0.0, 1.0 - (x * x).sum(axis=1, keepdims=True)))])
    mean = x.mean(axis=0)
    _, _, axes = np.linalg.svd(x - mean, full_matrices=False)
    axes = axes[:BITS].T
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(steps):
        projected = (x - mean) @ axes
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    coder = coder._replace(mean=mean, rotation=axes @ turn)
    queries = sample[:256]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, :k]
    apart = np.bitwise_count(coder.asked(queries)[:, None, :] ^ coder.stored(sample)[near]).sum(axis=2)
    return coder._replace(radius=int(np.quantile(apart, 0.98)) if apart.size else BITS)


def within_radius(asked: np.ndarray, stored: np.ndarray, radius: int) -> np.ndarray:
    """For codes as rows of 16-bit substrings: which stored ones lie within the radius of each query."""
    found = np.zeros((len(asked), len(stored)), dtype=bool)
    for j in range(SUBSTRINGS):  # the buckets of one substring and who is in them
        buckets, member = np.unique(stored[:, j], return_inverse=True)
        probed = np.bitwise_count(asked[:, j, None] ^ buckets[None, :]) <= radius // SUBSTRINGS
        found |= probed[:, member]
    apart = np.zeros(found.shape, dtype=np.uint8)
    for j in range(SUBSTRINGS):
        apart += np.bitwise_count(asked[:, j, None] ^ stored[None, :, j])
    return found & (apart <= radius)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("v").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def _search(queries: pa.Table, vectors: pa.Table, coder: Coder, k: int) -> pa.Table:
    """The k best of one block of vectors for each query of one block."""
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if queries.num_rows and vectors.num_rows:
        vectors = vectors.sort_by("id")
        ids, own = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
        x, q = _matrix(vectors), _matrix(queries)
        stored, asked = coder.stored(x), coder.asked(q)
        for at in range(0, len(q), 128):
            part = slice(at, at + 128)
            found = within_radius(asked[part], stored, coder.radius)
            scores = q[part] @ x.T
            for i, row in enumerate(found):
                other = ids != own[at + i]
                near = np.flatnonzero(row & other)
                if len(near) < k:  # widen the radius to the whole block
                    near = np.flatnonzero(other)
                if len(near) > k:  # rounding may differ between equal vectors: keep all that could tie
                    s = scores[i, near]
                    near = near[s >= np.partition(s, len(s) - k)[len(s) - k] - 1e-9 * max(1.0, np.abs(s).max())]
                exact = np.zeros(len(near))
                for d in range(x.shape[1]):
                    exact += q[at + i, d] * x[near, d]
                best = np.lexsort((ids[near], -exact))[:k]
                for column, values in zip(out, (np.full(len(best), own[at + i]), ids[near[best]], exact[best]), strict=True):
                    column.append(values)
    return pa.table([np.concatenate(c) for c in out], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``, ties in favour of the smaller id; a query's own id is no
    result.  Rows without an id, and vectors that are null, empty, zero, of another length than most, or
    hold null or non-finite components take no part.  Repeated ids count once, with their smallest
    vector.  A bounded sample (``SAMPLE_ROWS``) fits the codes; every vector is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("v")
    usable = (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           is_query.alias("asks")).where(F.col("id").isNotNull() & usable)
            .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.sum(F.col("asks").cast("long")).alias("asking"),
                                                       F.max(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c)).alias("square"))
    shape = lengths.orderBy(F.desc("rows"), F.desc("n")).first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == shape.n)
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("v").toArrow()
    coder = fit_coder(_matrix(sample), shape.square ** 0.5, k)
    v_blocks, q_blocks = -(-shape.rows // VECTOR_BLOCK), max(1, -(-shape.asking // QUERY_BLOCK))
    spread = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("id", "v", spread(v_blocks).alias("vb"), every(q_blocks).alias("qb"))
    asked = rows.where("asks").select("id", "v", every(v_blocks).alias("vb"), spread(q_blocks).alias("qb"))
    found = asked.groupBy("vb", "qb").cogroup(stored.groupBy("vb", "qb")).applyInArrow(
        lambda a, b: _search(a, b, coder, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(vectors: DataFrame) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
