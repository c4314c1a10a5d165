"""Exact nearest neighbours by inner product, through tiles of an int8 matrix product.

Queries and base vectors are dealt into blocks and every pair of blocks is one tile, worked on by
one task. In a tile all vectors are rounded to int8; their products come from one matrix product,
and the rounding errors' lengths bound how far each is off. Only pairs that may still be among a
query's best by that bound are computed again from the original numbers, in double precision. The
best of all tiles are merged, each task first keeping only the best of what it holds.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.common import load

NEIGHBOURS = 20
BLOCK = 8192    # vectors in a block, about
ROWS = 256      # queries of a tile that are worked on at once


def usable(vector: Column) -> Column:
    """Vectors that have a direction: no null or non-finite component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)  # equal rows count once
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(table.num_rows, -1)[first].astype(np.float64)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values, their scale, the length of the rounded vector and of the rounding error."""
    scale = np.abs(x).max(axis=1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(x - back, axis=1)


def _tile(k: int):
    def run(key, base: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if base.num_rows and queries.num_rows:
            ids, b = _matrix(base)
            wanted, q = _matrix(queries)
            b8, b_scale, b_length, b_off = _rounded(b)
            q8, q_scale, _, q_off = _rounded(q)
            q_length = np.linalg.norm(q, axis=1)
            # Sums of products of int8 are whole numbers that double precision holds exactly.
            b8 = b8.T.astype(np.float32 if b.shape[1] <= 1024 else np.float64)
            for at in range(0, len(q), ROWS):
                rows = slice(at, at + ROWS)
                near = (q8[rows].astype(b8.dtype) @ b8) * q_scale[rows, None] * b_scale
                off = (q_length[rows, None] * b_off + q_off[rows, None] * b_length) * (1 + 1e-6) + 1e-6 * np.abs(near)
                own = wanted[rows, None] == ids
                near[own] = -np.inf
                last = min(k, len(ids)) - 1
                sure = -np.partition(-(near - off), last, axis=1)[:, last]
                for i, left in enumerate((near + off >= sure[:, None]) & ~own):
                    at_ids = np.flatnonzero(left)
                    scores = (b[at_ids] * q[at + i]).sum(axis=1)
                    best = heapq.nsmallest(k, zip((-scores).tolist(), ids[at_ids].tolist()))
                    out += [(int(wanted[at + i]), v, -s) for s, v in best]
        query, vec, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return run


def nearest(base: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """base, queries: vec_id, embedding. Returns query_id, rank (from 1), vec_id, score.

    The k base vectors with the largest inner product per query, its own vec_id left out; ties go
    to the smaller vec_id. Null ids and vectors that are null, zero or hold null or non-finite
    components take no part; vectors meet only those of their own length.
    """
    clean = lambda df: df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    base, queries = clean(base), clean(queries)
    parts = lambda df: max(1, -(-df.count() // block))
    n_base, n_queries = parts(base), parts(queries)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    length = F.size("embedding").alias("length")
    left = base.select("vec_id", "embedding", length, place(n_base).alias("b"), numbers(n_queries).alias("q"))
    right = queries.select("vec_id", "embedding", length, numbers(n_base).alias("b"), place(n_queries).alias("q"))
    tiles = (left.groupBy("length", "b", "q").cogroup(right.groupBy("length", "b", "q"))
             .applyInArrow(_tile(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth vector of the embeddings table."""
    base = load(spark, folder, "embeddings")
    return nearest(base, base.where("vec_id % 20 = 0"))
