"""Groups of documents whose word shingles overlap, joined in the metric space of sets.

One minus the Jaccard similarity is a distance that obeys the triangle inequality.
Documents closer than ``t`` are linked.  A group of candidates is joined like this:

* A few documents are pivots.  Each document belongs to the region of its nearest
  pivot (a Voronoi region).  A partner within ``t`` can only lie in another region if
  its pivot is at most ``2 t`` farther away than the nearest, so documents in that
  window are copied into the other region too.
* Regions that are still too large choose pivots of their own and divide again.
  A region that pivots cannot divide, because all its documents are alike, is dealt
  into blocks, and every pair of blocks is joined.
* In a small region, distances to a pivot again rule out most partners, and the
  others are compared exactly.

Unrelated texts share no shingles at all: they are at distance 1 from each other and
from every pivot, which no Voronoi region can tell apart.  Therefore documents that
can have no partner leave first.  Each set of shingles is reduced to minimum hashes in
bands, so many that documents at the threshold agree in none with a probability below
``MISS``; only groups connected by an equal band go on to the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import ragged_positions, text_slices
from cartwheel.operators.components import components
from cartwheel.sources.staging import staged
from cartwheel.operators.dimensions import broadcast_if_small

MISS = 1e-12
BAND_ROWS = 3
PIVOTS = 16
REGION_SHINGLES = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, ascending.

    A-Z count as lower case and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()),
                         np.uint64, len(coded.dictionary))
    flat = hashes[np.asarray(coded.indices)]
    text_of = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(words)))
    text_of, flat = text_of[flat != 0], flat[flat != 0]
    counts = np.bincount(text_of, minlength=len(texts))
    ends = np.cumsum(counts)
    rolled = np.zeros(len(flat), np.uint64)
    for i in range(words_each):
        rolled[:len(flat) - i] = _mixed(rolled[:len(flat) - i] + flat[i:] + _MIX)
    out = []
    for start, end in zip(ends - counts, ends):
        if end - start >= words_each:
            out.append(np.unique(rolled[start:end - words_each + 1]))
        elif end > start:
            out.append(np.array([xxhash.xxh3_64_intdigest(flat[start:end].tobytes())], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _bands(sets: list[np.ndarray], count: int) -> np.ndarray:
    """One row of ``count`` band hashes for each set (none of them empty)."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), count), np.uint64)
    for i in range(count * BAND_ROWS):
        seed = _mixed(np.array([i + 1], np.uint64) * _MIX)[0]
        least = np.minimum.reduceat((flat ^ seed) * (seed | np.uint64(1)) ^ (flat >> np.uint64(29)), starts)
        out[:, i // BAND_ROWS] = _mixed(out[:, i // BAND_ROWS] + least + np.uint64(i))
    return out.view(np.int64)


def _profiles(docs: DataFrame, words_each: int, n_bands: int) -> DataFrame:
    """Size, identity and bands of every document's set of shingles."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sets = shingle_sets(rows.column("text"), words_each)
                full = [s for s in sets if len(s)]
                bands = iter(_bands(full, n_bands).tolist() if full else [])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                     pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "bands"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(profile, "doc_id long, n_shingles long, set_id binary, bands array<long>"))


def _with_shingles(docs: DataFrame, words_each: int) -> DataFrame:
    """The shingles themselves, for the documents that take part in the join."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sets = shingle_sets(rows.column("text"), words_each)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("region"), rows.column("doc_id"),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["region", "doc_id", "shingles"])

    return docs.mapInArrow(shingle, "region long, doc_id long, shingles array<long>")


class _Region:
    """The sets of one region, with the documents of each shingle listed."""

    def __init__(self, ids: np.ndarray, flat: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        _, self.terms = np.unique(flat, return_inverse=True)
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(self.terms, kind="stable")
        self.docs = np.repeat(np.arange(len(ids)), sizes)[order]
        self.counts = np.bincount(self.terms)
        self.firsts = np.cumsum(self.counts) - self.counts

    def shared(self, i: int) -> np.ndarray:
        """How many shingles document ``i`` shares with each document."""
        terms = self.terms[self.starts[i]:self.starts[i] + self.sizes[i]]
        return np.bincount(self.docs[ragged_positions(self.firsts[terms], self.counts[terms])], minlength=len(self.ids))

    def groups(self, percent: int) -> np.ndarray:
        """For each document the position of the first one it is linked with, directly or not.

        Follows links from document to document.  Those already reached need no further
        comparison, so a dense group costs little more than one pass over it.
        """
        n, t = len(self.ids), 1 - percent / 100
        root, free = np.arange(n), np.ones(n, bool)
        for pivot in range(n):
            if not free[pivot]:
                continue
            free[pivot], reached, distance = False, [pivot], None
            while reached:
                i = reached.pop()
                if distance is not None and not (free & (np.abs(distance - distance[i]) <= t + 1e-9)).any():
                    continue
                both = self.shared(i)
                union = self.sizes + self.sizes[i] - both
                if distance is None:
                    distance = 1 - both / union
                new = np.flatnonzero(free & (100 * both >= percent * union))
                root[new], free[new] = pivot, False
                reached.extend(new.tolist())
        return root


def _join_regions(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every group of linked documents within each region."""
    def join(table: pa.Table) -> pa.Table:
        order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        sets = table["shingles"].combine_chunks()
        ids = table["doc_id"].to_numpy()
        region = _Region(ids, sets.flatten().to_numpy(), np.asarray(pc.list_value_length(sets)).astype(np.int64))
        root = region.groups(percent)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return members.groupBy("region").applyInArrow(join, "a long, b long")


def _divide(members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Divide regions until none holds more than ``limit`` shingles."""
    depth = 0
    while True:
        depth += 1
        loads = members.groupBy("region").agg(F.sum(F.size("shingles")).alias("load"), F.count("*").alias("n"))
        large = staged(loads.where((F.col("load") > limit) & (F.col("n") > 2)))
        if large.isEmpty():
            return members
        inside = members.join(large, "region")
        turn = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("doc_id", F.lit(depth)), "doc_id"))
        pivots = (inside.withColumn("turn", turn).where(F.col("turn") <= PIVOTS)
                  .groupBy("region").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("pivots")))

        def distance(pivot):
            both = F.size(F.array_intersect("shingles", pivot["shingles"]))
            return 1 - both / (F.size("shingles") + F.size(pivot["shingles"]) - both)

        window = 2 * (1 - percent / 100) + 1e-9
        near = (inside.join(pivots, "region").withColumn("away", F.transform("pivots", distance))
                .select("region", "load", "doc_id", "shingles", F.array_min("away").alias("least"), F.posexplode("away"))
                .where(F.col("col") <= F.col("least") + window)
                .select(F.xxhash64("region", "pos", F.lit(depth)).alias("child"), "region", "load", "doc_id", "shingles"))
        near = staged(near)
        # A child that keeps most of its parent was not divided: deal the parent into pairs of blocks.
        stuck = (near.groupBy("region", "child").agg(F.sum(F.size("shingles")).alias("kept"), F.first("load").alias("load"))
                 .groupBy("region").agg(F.max(F.col("kept") / F.col("load")).alias("most")).where("most > 0.7"))
        blocks = F.greatest(F.lit(2), F.ceil(2 * F.col("load") / limit)).cast("long")
        dealt = (inside.join(stuck, "region").withColumn("blocks", blocks)
                 .withColumn("own", F.pmod(F.xxhash64("doc_id", F.lit(-depth)), "blocks"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                 .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"), F.lit(-depth))
                         .alias("region"), "doc_id", "shingles"))
        done = staged(members.join(large, "region", "left_anti").unionAll(dealt))
        open_ = near.join(stuck, "region", "left_anti").select(F.col("child").alias("region"), "doc_id", "shingles")
        if open_.isEmpty():
            return done
        members = done.unionAll(_divide(open_, percent, limit))
        return members


def jaccard_groups(docs: DataFrame, words_each: int = 5, percent: int = 80,
                   region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest doc_id it is linked with.

    Two documents are linked when their sets of ``words_each``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; links connect groups.  A document
    without words (or text) has no shingles and stands alone.  Rows that share a doc_id
    are one document.  Rows without a doc_id have no component.  Columns other than
    ``doc_id`` and ``text`` are not read, and an empty table gives an empty result.
    """
    n_bands = ceil(log(MISS) / log(1 - (percent / 100) ** BAND_ROWS))
    profiles = staged(_profiles(docs, words_each, n_bands))
    first = F.min(F.struct("doc_id", "bands")).alias("first")
    classes = staged(profiles.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(first)
                     .select("set_id", "first.*"))
    bands = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    equal = (bands.groupBy("band", "value").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
             .where("b != last").drop("last"))
    clusters = components(bands.join(equal, ["band", "value"]).select(F.col("doc_id").alias("a"), "b"))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    region_of = broadcast_if_small(clusters.select(F.col("node").alias("doc_id"), F.col("root").alias("region")))
    members = staged(_with_shingles(texts.join(region_of, "doc_id").select("region", "doc_id", "text"), words_each))
    links = components(_join_regions(_divide(members, percent, region_shingles), percent))

    of_class = (classes.join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("set_id", F.coalesce("root", "doc_id").alias("root")))
    return (profiles.select("doc_id", "n_shingles", "set_id").join(of_class, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
                    .alias("component_id")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 90 percent of their three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return jaccard_groups(docs, words_each=3, percent=90)
