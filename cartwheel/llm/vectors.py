"""Running a search of many query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null vectors and ones holding null, NaN or infinity."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0))
            .where(~F.coalesce(bad, F.lit(True))))


def first_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """Of equal vectors, the ``keep`` with the smallest vec_id.

    Ties go to the smaller vec_id, so no other copy can be among a query's nearest
    ``keep - 1``.  Spark applies the limit before it moves rows, so a vector that
    fills a third of the table does not meet in one task.
    """
    turn = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return vectors.withColumn("turn", turn).where(F.col("turn") <= keep).drop("turn")


def search_blocks(candidates: DataFrame, queries: DataFrame, k: int, score_type: str,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple]) -> DataFrame:
    """The best ``k`` candidates of each query: query_id, rank, vec_id, score.

    Both sides are dealt into blocks by a hash of their id, and each pair of blocks is
    one group, whose size does not depend on the size of the tables.  ``search`` gets ids
    and vectors of the candidates and of the queries, and returns query ids, candidate
    ids and scores of at least each query's best ``k`` in that block.  Only vectors of
    equal length are compared.  A vec_id that occurs in several queries asks once.
    """
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_blocks = max(1, -(-candidates.count() // BLOCK_VECTORS))
    n_sets = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("vec_id", "embedding", F.size("embedding").alias("length"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    def as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["vec_id"].to_numpy()
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        return ids[order], flat.reshape(len(ids), -1)[order]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(*as_arrays(left), *as_arrays(right), k) if len(left) and len(right) else ([], [], [])
        kind = pa.float64() if score_type == "double" else pa.int64()
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], kind)})

    key = ["length", "block", "ask"]
    found = (dealt(candidates, "block", n_blocks, "ask", n_sets).groupBy(*key)
             .cogroup(dealt(queries, "ask", n_sets, "block", n_blocks).groupBy(*key))
             .applyInArrow(run, f"query_id long, vec_id long, score {score_type}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id; ``ids`` ascend."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= limit)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]
