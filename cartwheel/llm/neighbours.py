"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

Each tree gives every vector a string of bits: on which side of random planes it
lies.  A tree is nothing but its sorted array of strings, in which all vectors that
share a prefix with a query stand side by side.  A search descends in every tree to
the longest shared prefix, then ascends in all trees at once, one bit at a time,
until the prefixes hold enough candidates.  These are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.vectors import best_of, first_copies, search_blocks, whole_vectors

TREES = 64
BITS = 24
CANDIDATE_SHARE = 0.45
MIN_CANDIDATES = 400
_SEED = 20_011


class PrefixForest:
    """Sorted arrays of bit strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.bits = bits
        self.planes = np.random.default_rng(_SEED).normal(size=(trees, vectors.shape[1], bits))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        places = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ planes > 0) @ places for planes in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the rows that share its longest prefixes, ``wanted`` entries or more if there are."""
        strings = self._strings(queries)
        trees = range(len(strings))
        first = np.zeros((len(trees), len(queries)), np.int64)
        last, open_ = first.copy(), np.ones(len(queries), bool)
        for free in range(self.bits + 1):
            asked = np.flatnonzero(open_)
            for t in trees:
                prefix = strings[t, asked] >> free
                first[t, asked] = np.searchsorted(self.sorted[t], prefix << free)
                last[t, asked] = np.searchsorted(self.sorted[t], (prefix + 1) << free)
            open_[asked] = (last - first)[:, asked].sum(axis=0) < wanted
            if not open_.any():
                break
        for q in range(len(queries)):
            near = np.zeros(self.order.shape[1], bool)
            for t in trees:
                near[self.order[t, first[t, q]:last[t, q]]] = True
            yield np.flatnonzero(near)


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """Each query's nearest ``k`` among the forest's candidates in one block."""
    norms, query_norms = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    forest = PrefixForest(vectors)
    out = [], [], []
    wanted = max(int(CANDIDATE_SHARE * len(ids)), MIN_CANDIDATES * k)
    for q, near in enumerate(forest.candidates(queries, wanted)):
        near = near[ids[near] != query_ids[q]]
        rough = vectors[near] @ queries[q] / norms[near]
        if len(near) > 4 * k:
            limit = np.partition(rough, len(near) - k)[len(near) - k]
            near = near[rough >= limit - 1e-9 * query_norms[q]]
        exact = (vectors[near] * queries[q]).sum(axis=1) / (norms[near] * query_norms[q])
        best = best_of(ids[near], exact, k)
        for column, values in zip(out, ([query_ids[q]] * len(best), ids[near][best], exact[best])):
            column.extend(values)
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest found rows of ``vectors`` for each query: query_id, rank, vec_id, score.

    ``score`` is the cosine in double precision.  A query never finds its own vec_id.
    Ties go to the smaller vec_id.  Vectors that are null, all zero or hold null or
    non-finite components take no part, and with fewer than ``k`` candidates all are
    returned.  Rows that repeat a vec_id with an equal vector count once each.
    """
    def usable(df: DataFrame) -> DataFrame:
        return whole_vectors(df).where(F.exists("embedding", lambda x: x != 0))

    return search_blocks(first_copies(usable(vectors), k + 1), usable(queries), k, "double", _search)


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th vector of ``embeddings`` among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
