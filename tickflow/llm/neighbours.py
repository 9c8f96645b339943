"""Nearest vectors by inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one task. Vectors are rounded to 8-bit
integers; a tile of their products gives every score with a bound on its rounding error, so only pairs that can
still enter a query's nearest are computed again from the original values. Heaps keep the nearest, and the lists
of a query's blocks are merged at the end. The result is that of comparing every pair.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.session import frozen, ship_package

#: Most and fewest vectors in a block (fewer only if there are no more), and queries and candidates in a tile of products.
BLOCK_ROWS = 65536
SMALL_BLOCK = 4096
TILE = (512, 4096)


def usable(vector: Column) -> Column:
    """Whether a vector has a value other than zero, and neither nulls nor non-finite values."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class _Rounded:
    """Vectors as integers from -127 to 127 times a scale, with the lengths of vectors and of rounding errors."""

    def __init__(self, exact: np.ndarray):
        self.scale = np.abs(exact).max(axis=1) / 127
        self.whole = np.rint(exact / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.length, self.error = np.linalg.norm(near, axis=1), np.linalg.norm(exact - near, axis=1)


def _stack(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _without_spare_copies(ids: np.ndarray, exact: np.ndarray, k: int) -> np.ndarray:
    """Rows in order of id, less those with more than ``k`` equal vectors of smaller ids: they can't be among the nearest."""
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(exact[order], axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    sizes = np.bincount(group.ravel())
    copy = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[np.sort(by_group[copy <= k])]


def _nearest_in_block(k: int, size: int):
    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(block):
            ids, exact = block["vec_id"].to_numpy(), _stack(block["embedding"], size)
            rows = _without_spare_copies(ids, exact, k)
            ids, exact = ids[rows], exact[rows]
            small = _Rounded(exact)
            # Sums of whole products below 2**24 are exact in single precision, which multiplies fastest.
            kind = np.float32 if size * 127 * 127 < 1 << 24 else np.float64
            for at in range(0, len(queries), TILE[0]):
                part = queries.iloc[at : at + TILE[0]]
                asked, wanted = part["vec_id"].to_numpy(), _stack(part["embedding"], size)
                q, heaps = _Rounded(wanted), [[] for _ in asked]
                for start in range(0, len(ids), TILE[1]):
                    cut = slice(start, start + TILE[1])
                    score = (q.whole.astype(kind) @ small.whole[cut].astype(kind).T) * q.scale[:, None] * small.scale[cut]
                    slack = q.error[:, None] * (small.length[cut] + small.error[cut]) + q.length[:, None] * small.error[cut] + 1e-9 * (q.length[:, None] * small.length[cut])
                    score[asked[:, None] == ids[cut]] = -np.inf
                    floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
                    if score.shape[1] > k:
                        floor = np.maximum(floor, np.partition(score - slack, -k, axis=1)[:, -k])
                    i, j = np.nonzero((score + slack >= floor[:, None]) & (score > -np.inf))
                    for s in range(0, len(i), 1 << 16):
                        a, b = i[s : s + (1 << 16)], j[s : s + (1 << 16)] + start
                        for n, value, vec_id in zip(a.tolist(), (wanted[a] * exact[b]).sum(axis=1).tolist(), ids[b].tolist()):
                            (heapq.heappush if len(heaps[n]) < k else heapq.heappushpop)(heaps[n], (value, -vec_id))
                out += [(query, -vec_id, value) for query, heap in zip(asked.tolist(), heaps) for value, vec_id in heap]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, among all vectors but its own.

    ``is_query`` picks queries from ``vectors`` (vec_id, embedding). Returns (query_id, rank, vec_id, score), ties
    to the smaller vec_id; with fewer candidates, all of them. Vectors that are null, zero or hold null or
    non-finite values take no part. Shorter vectors count as filled up with zeros. Of rows that share a vec_id the
    one with the smallest vector counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = vectors.where(usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    valid = frozen(valid.withColumn("asks", F.coalesce(is_query, F.lit(False))), "vectors")
    total, asking, size = valid.agg(F.count("vec_id"), F.count_if("asks"), F.max(F.size("embedding"))).first()
    blocks = max(-(-total // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-total // SMALL_BLOCK)), 1)
    query_blocks = max(-(-asking // BLOCK_ROWS), 1)

    def dealt(rows: DataFrame, own: int, other: int, own_first: bool) -> DataFrame:
        """Each row once for every block of the other side."""
        mine, theirs = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        rows = rows.select("vec_id", "embedding", mine.alias("mine"), theirs.alias("theirs"))
        first, second = ("mine", "theirs") if own_first else ("theirs", "mine")
        return rows.select("vec_id", "embedding", (F.col(first) * blocks + F.col(second)).cast("long").alias("tile"))

    queries = dealt(valid.where("asks"), query_blocks, blocks, True).groupBy("tile")
    candidates = dealt(valid, blocks, query_blocks, False).groupBy("tile")
    found = queries.cogroup(candidates).applyInPandas(_nearest_in_block(k, size or 0), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector id."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
