"""Exact top-k by inner product with the no-random-access algorithm.

Every component of the vectors gives a list sorted by how much it adds to a
query's score (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for
Middleware", 2003). The lists are read from the top in step, which keeps a
lower and an upper bound on every vector's score. Reading stops once no vector
outside the best can still qualify; only then are final scores worked out.

Queries and vectors are dealt into blocks, and one task answers one block of
queries over one block of vectors, so memory is bounded and nothing is
broadcast. The best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.scratch import Scratch

_VECTORS, _QUERIES = 16_384, 512  # rows in a block
_DEPTHS = (0.25, 0.5, 0.7, 0.85, 1.0)  # shares of the lists read before the bounds are checked again


def best_of_block(query: np.ndarray, ranked: np.ndarray, lists: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores, ties to smaller ids, without ``own``.

    ``ranked[d]`` are the row numbers by rising component ``d``, ``lists[d]``
    the components in that order.
    """
    dims, count = lists.shape
    steps = np.where(query >= 0, -1, 1)
    ends = np.where(query >= 0, lists[:, 0], lists[:, -1]) * query  # the least that each list can add
    partial, seen = np.zeros(count, np.int64), np.zeros((count, dims), np.float64)
    allowed = ids != own
    read = 0
    for share in _DEPTHS:
        depth = max(1, int(count * share))
        for d in range(dims):
            part = slice(read, depth) if steps[d] > 0 else slice(count - depth, count - read)
            rows = ranked[d, part]
            partial[rows] += lists[d, part] * query[d]
            seen[rows, d] = 1.0
        read = depth
        tops = np.where(steps > 0, lists[:, depth - 1], lists[:, count - depth]) * query
        lower = partial + (ends.sum() - seen @ ends)
        upper = partial + (tops.sum() - seen @ tops)
        if allowed.sum() <= k:
            break
        floor = np.partition(lower[allowed], -k)[-k]
        if np.count_nonzero(allowed & (upper >= floor)) <= 4 * k:
            break
    rest = np.flatnonzero(allowed) if allowed.sum() <= k else np.flatnonzero(allowed & (upper >= floor))
    scores = vectors[rest] @ query
    return rest[np.lexsort((ids[rest], -scores))[:k]]


def _answer(k: int):
    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            return table.column("__v").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            vectors, ids = matrix(right), right.column("__id").to_numpy()
            ranked = np.argsort(vectors.T, axis=1, kind="stable")
            lists = np.take_along_axis(vectors.T, ranked, axis=1)
            for query, own in zip(matrix(left), left.column("__id").to_numpy()):
                best = best_of_block(query, ranked, lists, vectors, ids, own, k)
                found.append((np.full(len(best), own), ids[best], vectors[best] @ query))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return answer


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False)
    )


def top_k(df: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` rows
    with the highest inner product, ranks from 1, ties to smaller ids.

    Components are first turned into ``floor(scale * x)``, so scores are exact
    whole numbers. Rows that share the query's id are its own and never
    answers to it. Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do rows without an id; vectors of different
    lengths are not compared. Repeated rows are candidates of their own, while
    a repeated query is answered once.
    """
    scratch = Scratch(df.sparkSession)
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = scratch.keep(
        df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("__id"), whole.alias("__v"), F.coalesce(is_query, F.lit(False)).alias("__q"), F.monotonically_increasing_id().alias("__row")
        )
    ).withColumn("__dims", F.size("__v"))
    queries = rows.where("__q").dropDuplicates(["__id", "__v"])
    vector_blocks, query_blocks = max(1, -(-rows.count() // _VECTORS)), max(1, -(-queries.count() // _QUERIES))

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("__row"), F.lit(blocks)).alias(own)
        return part.select("__dims", "__id", "__v", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    asked = dealt(queries, "__qb", query_blocks, "__vb", vector_blocks).groupBy("__dims", "__qb", "__vb")
    held = dealt(rows, "__vb", vector_blocks, "__qb", query_blocks).groupBy("__dims", "__qb", "__vb")
    best = asked.cogroup(held).applyInArrow(_answer(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth vector."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
