"""Short fingerprints of documents that tell how alike two texts are.

One-permutation MinHash: every shingle of five words is hashed once.  The first bits of
the hash choose one of ``BINS`` bins and the bin keeps its smallest hash.  A bin that
stays empty takes the value of another one, tried in an order that depends on the bin
alone, so two texts fill a gap from the same place whenever they can (optimal
densification).  Values are mixed with the number of their bin, so that copies of one value
count as separate draws, and only their lowest ``BITS`` bits are stored.  Unequal values
agree in these bits by chance once in ``2**BITS`` times, which the likeness corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import text_slices
from cartwheel.llm.rolling import run_hashes, scrambled, split_words
from cartwheel.sources.staging import staged

SHINGLE_WORDS = 5
BINS = 256
BITS = 4

_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_NOTHING = np.uint64(2**64 - 1)


def minhash_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of every bin (one row for each text), and which texts have any words.

    A text with fewer words than a shingle is one shingle as a whole.
    """
    words = split_words(texts)
    first = np.diff(words.text_of, prepend=-1) > 0
    begin = np.flatnonzero((words.left >= SHINGLE_WORDS) | first)
    hashes = run_hashes(words.hashes, begin, begin + np.minimum(words.left[begin], SHINGLE_WORDS))

    least = np.full(len(texts) * BINS, _NOTHING)
    np.minimum.at(least, words.text_of[begin] * BINS + (hashes >> _BIN_SHIFT).astype(np.int64), hashes)
    filled = least != _NOTHING
    has_words = filled.reshape(-1, BINS).any(axis=1)
    gaps = np.flatnonzero(~filled & np.repeat(has_words, BINS))
    turn = 0
    while len(gaps):
        turn += 1
        tried = scrambled((gaps % BINS + turn * BINS).astype(np.uint64)) % np.uint64(BINS)
        source = gaps // BINS * BINS + tried.astype(np.int64)
        found = filled[source]
        least[gaps[found]] = least[source[found]]
        gaps = gaps[~found]
    own = scrambled(least.reshape(-1, BINS) + np.arange(BINS, dtype=np.uint64))
    return (own & np.uint64(2**BITS - 1)).astype(np.uint8), has_words


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard similarity of the shingles of text i of ``a`` and text i of ``b``.

    Two texts without words are alike; one without words is unlike any text with words.
    """
    chance = 2.0 ** -BITS
    agree = (a[0] == b[0]).mean(axis=1)
    return np.where(a[1] & b[1], np.clip((agree - chance) / (1 - chance), 0, 1), a[1] == b[1])


def packed(codes: np.ndarray, has_words: np.ndarray) -> pa.Array:
    """Fingerprints as hexadecimal text, two bins a byte; the empty text's is empty."""
    pairs = codes[:, ::2] << BITS | codes[:, 1::2]
    return pa.array([row.tobytes().hex() if real else "" for row, real in zip(pairs, has_words)], pa.string())


def fingerprint(text: Column) -> Column:
    """A text's fingerprint; null counts as empty."""
    @F.arrow_udf(returnType="string")
    def run(texts: pa.Array) -> pa.Array:
        parts = [packed(*minhash_codes(rows.column(0)))
                 for rows in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return run(text.cast("string"))


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of two texts from their fingerprints."""
    def codes(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        prints = prints.to_pylist()
        pairs = np.frombuffer(b"".join(bytes.fromhex(p) if p else bytes(BINS // 2) for p in prints), np.uint8)
        return np.stack([pairs >> BITS, pairs % 2**BITS], axis=1).reshape(-1, BINS), np.array([bool(p) for p in prints], bool)

    @F.arrow_udf(returnType="double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(likeness(codes(left), codes(right)), pa.float64())

    return run(a, b)


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compare(doc_ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Each text against its edited form and against the one that follows it."""
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for text, after in zip(texts, following)]
    in_a_row = texts[1:] == following[:-1]
    codes, has_words = minhash_codes(pa.array(texts + (following[-1:] if in_a_row else following), pa.string()))
    n, shift = len(texts), 1 if in_a_row else len(texts)
    own, after = (codes[:n], has_words[:n]), (codes[shift:shift + n], has_words[shift:shift + n])
    changed = minhash_codes(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
         pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
         packed(*own), packed(*changed), pa.array(likeness(own, changed), pa.float64()),
         pa.array(likeness(own, after), pa.float64())],
        [field.split()[0] for field in _COMPARED.split(", ")])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of edited texts, and how alike they are found to be.

    The edited text keeps the first half of a document's characters and takes the second
    half from the start of the document that follows in order of ``doc_id`` (the first
    follows the last).  A null text counts as empty and stays empty.  Rows without a
    doc_id come first; rows that share one follow each other in the order of a hash of
    their text.  An empty table gives no rows; other columns are not read.

    Texts are sorted over the cluster, and each task compares neighbours as they pass.
    Only the seams between tasks, one text from either side, are compared afterwards.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, opening, waiting = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for rows in text_slices(batch):
                ids, texts = rows.column("doc_id").to_pylist(), [t or "" for t in rows.column("text").to_pylist()]
                if waiting is None:
                    opening = texts[0]
                else:
                    ids, texts = [waiting[0], *ids], [waiting[1], *texts]
                waiting = ids[-1], texts[-1]
                if len(texts) > 1:
                    done = _compare(ids[:-1], texts[:-1], texts[1:])
                    empty = pa.nulls(done.num_rows, pa.string())
                    yield pa.RecordBatch.from_arrays([*done.columns, pa.nulls(done.num_rows, pa.int32()), empty, empty],
                                                     [*done.schema.names, "part", "opening", "closing"])
        if waiting is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([waiting[0]], pa.int64()), *[pa.nulls(1, f.type) for f in _compare([], [], []).schema][1:],
                 pa.array([part], pa.int32()), pa.array([opening]), pa.array([waiting[1]])],
                [*_compare([], [], []).schema.names, "part", "opening", "closing"])

    order = ["doc_id", "mark", "turn"]
    found = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .withColumns({"mark": F.xxhash64("text"), "turn": F.monotonically_increasing_id()})
                   .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
                   .mapInArrow(run, f"{_COMPARED}, part int, opening string, closing string"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "closing"):
                yield _compare(*(rows.column(c).to_pylist() for c in ("doc_id", "closing", "opening")))

    seams = found.where("part is not null")
    parts = seams.select("part", F.lead("part").over(Window.orderBy("part")).alias("next"),
                         F.min("part").over(Window.partitionBy(F.lit(0))).alias("first"))
    openings = seams.select(F.col("part").alias("next"), "opening")
    seamed = (seams.select("part", "doc_id", "closing")
              .join(parts.select("part", F.coalesce("next", "first").alias("next")), "part").join(openings, "next")
              .select("doc_id", "closing", "opening").mapInArrow(close, _COMPARED))
    return found.where("part is null").drop("part", "opening", "closing").unionAll(seamed)


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of ``documents``, and how well they tell edited and unrelated texts apart."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
