"""Exact top-k search by inner product over whole-number weights (MaxScore).

A vector is a document whose terms are its dimensions.  Each dimension has two
posting lists, one of the positive and one of the negative weights, so that for a
given query a list either only adds to scores or only takes away.  A query sorts
its adding lists by the most that each can give.  The lists at the low end, which
together cannot lift a document over the k-th best score so far, are non-essential:
they are only probed for documents that the essential lists have found and that can
still get into the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.vectors import best_of, first_copies, search_blocks, whole_vectors

SCALE = 1024


class PostingLists:
    """Documents by term, with the largest weight of each list."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.columns = np.ascontiguousarray(weights.T)
        self.lists = [[np.flatnonzero(side * column > 0) for side in (1, -1)] for column in self.columns]
        self.most = np.stack([self.columns.max(axis=1), -self.columns.min(axis=1)], axis=1).clip(min=0)

    def top(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the best ``k`` documents other than ``own``."""
        others = np.flatnonzero(ids != own)
        sample = others[:4 * k]
        known = self.weights[sample] @ query
        limit = np.partition(known, len(known) - k)[len(known) - k] if len(known) >= k else None

        side = (query < 0).astype(int)
        gain = np.abs(query) * self.most[np.arange(len(query)), side]
        order = np.argsort(-gain, kind="stable")
        rest = np.append(np.cumsum(gain[order][::-1])[::-1], 0)
        essential = len(order) if limit is None else int((rest[:-1] >= max(limit, 0)).sum())
        if limit is None or limit <= 0:
            found = others
        else:
            seen = np.zeros(len(ids), bool)
            for t in order[:essential]:
                seen[self.lists[t][side[t]]] = True
            seen[ids == own] = False
            found = np.flatnonzero(seen)

        score = np.zeros(len(found), np.int64)
        for done, t in enumerate(order, 1):
            score += query[t] * self.columns[t][found]
            if limit is not None and done % 8 == 0:
                # What is missing may only add ``rest``; terms that take away cannot help.
                able = score + rest[done] >= limit
                found, score = found[able], score[able]
        best = best_of(ids[found], score, k)
        return found[best], score[best]


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """Each query's best ``k`` in one block of documents."""
    lists = PostingLists(vectors.astype(np.int64))
    out = [], [], []
    for own, query in zip(query_ids, queries.astype(np.int64)):
        best, scores = lists.top(query, ids, own, k)
        for column, values in zip(out, ([own] * len(best), ids[best], scores)):
            column.extend(values)
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Components x become whole numbers floor(scale * x), so scores are exact.  Returns
    query_id, rank, vec_id and score; ties go to the smaller vec_id, and a query never
    finds its own vec_id.  Vectors that are null or hold null or non-finite components
    take no part; with fewer than ``k`` candidates all are returned.
    """
    def whole(df: DataFrame) -> DataFrame:
        return whole_vectors(df).withColumn("embedding", F.transform(
            "embedding", lambda x: F.floor(x * scale).cast("double")))

    return search_blocks(first_copies(whole(vectors), k + 1), whole(queries), k, "long", _search)


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest inner products of every 100th vector of ``embeddings`` with all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
