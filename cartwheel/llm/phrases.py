"""Collocations: phrases whose words occur together far more often than apart.

Counting every run of words as text would shuffle several times the corpus.  Instead:

1. Each run of words is a 64-bit Rabin-Karp fingerprint, cut from prefix polynomials for a
   whole batch of texts at once.  Tasks count fingerprints and the shuffle adds them up.
   A phrase can only be frequent if all shorter phrases in it are, so words are counted
   first, then pairs of frequent words, then runs of three made of frequent pairs, and so on.
2. A last pass goes back to the texts.  Runs with a frequent fingerprint are grouped, the
   first occurrence of a group is its pointer into the text, and every other occurrence
   is compared with the words found there.  Two phrases that share a fingerprint part
   here, so the counts are those of real phrases.
3. Only these phrases become text, and only they are scored.

Which fingerprints are frequent is passed on as a bit table of bounded size.  When it
fills up, more rare phrases are counted in vain, but no frequent one is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import ragged_positions, text_slices
from cartwheel.llm.rolling import Words, run_hashes, same_bytes, scrambled, split_words
from cartwheel.sources.staging import staged

LONGEST = 4
LEAST = 30
TOP = 2000
INSIDE_PERCENT = 80
SCORE_UNITS = 2_000_000

STOPS = b".,;:!?\n\v\f\r"
GAPS = b" \t"

# The table of frequent fingerprints has 32 bits for each of them, up to 32 MB in all.
_BITS_EACH = 32
_MOST_BITS = 1 << 28
_CHUNK_BITS = 1 << 15


class FrequentTable:
    """A set of fingerprints that may hold some more than were put in, but never fewer."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.mask = np.uint64(len(bits) * 8 - 1)


    def holds(self, prints: np.ndarray) -> np.ndarray:
        at = prints & self.mask
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def frequent_table(prints: DataFrame) -> FrequentTable:
    """The table of the fingerprints in column ``print``, built in pieces over the cluster."""
    wanted = prints.count() * _BITS_EACH
    n_bits = min(_MOST_BITS, max(_CHUNK_BITS, 1 << wanted.bit_length()))

    def chunk(key: tuple, rows: pa.Table) -> pa.Table:
        bits = np.zeros(_CHUNK_BITS, np.uint8)
        bits[rows["at"].to_numpy() % _CHUNK_BITS] = 1
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int64()),
                         "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    at = F.col("print").bitwiseAND(F.lit(n_bits - 1))
    chunks = (prints.select(at.alias("at")).distinct().groupBy(F.floor(F.col("at") / _CHUNK_BITS).alias("chunk"))
              .applyInArrow(chunk, "chunk long, bits binary").collect())
    table = np.zeros(n_bits // 8, np.uint8)
    for row in chunks:
        start = row["chunk"] * _CHUNK_BITS // 8
        table[start:start + _CHUNK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return FrequentTable(table)


def _language_marks(langs: pa.Array) -> np.ndarray:
    """A number for each language, the same in every task."""
    coded = langs.dictionary_encode()
    names = split_words(coded.dictionary, b"", b"")
    marks = np.zeros(len(coded.dictionary), np.uint64)
    marks[names.text_of] = names.hashes
    return marks[np.asarray(coded.indices)]


def _prints(words: Words, marks: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the runs of ``size`` words that begin at ``at``, different for each language."""
    return scrambled(run_hashes(words.hashes, at, at + size) ^ (marks[words.text_of[at]] + np.uint64(size)))


def _runs(words: Words, marks: np.ndarray, size: int, shorter: FrequentTable | None) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` words begin that hold only frequent runs of one word less, and their fingerprints."""
    at = np.flatnonzero(words.left >= size)
    if shorter is not None:
        inner = np.flatnonzero(words.left >= size - 1)
        good = np.zeros(len(words.left), bool)
        good[inner] = shorter.holds(_prints(words, marks, inner, size - 1))
        at = at[good[at] & good[at + 1]]
    return at, _prints(words, marks, at, size)


def _frequent_prints(texts: DataFrame, size: int, shorter: FrequentTable | None) -> DataFrame:
    """The fingerprints (``print``) of runs of ``size`` words that occur at least ``LEAST`` times."""
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch):
                words, marks = split_words(some.column("text"), GAPS, STOPS), _language_marks(some.column("lang"))
                found, times = np.unique(_runs(words, marks, size, shared.value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["print", "n"])

    return (texts.mapInArrow(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST).select("print"))


def _spelled(hashes: np.ndarray, same: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number the items so that equal numbers mean equal items, not just equal hashes.

    Returns each item's number and each number's first item.  ``same(some, others)`` compares items.
    """
    numbers, firsts, rest = np.zeros(len(hashes), np.int64), [np.zeros(0, np.int64)], np.arange(len(hashes))
    known = 0
    while len(rest):
        _, first, which = np.unique(hashes[rest], return_index=True, return_inverse=True)
        agree = same(rest, rest[first][which])
        numbers[rest[agree]] = known + which[agree]
        firsts.append(rest[first])
        known += len(first)
        rest = rest[~agree]
    return numbers, np.concatenate(firsts)


def _phrase_texts(words: Words, firsts: np.ndarray, size: int) -> pa.Array:
    """The runs of ``size`` words that begin at ``firsts`` as text, one blank between words."""
    each = (firsts[:, None] + np.arange(size)).ravel()
    blank = np.tile(np.arange(size) < size - 1, len(firsts))
    sizes = words.ends[each] - words.starts[each] + blank
    ends = np.cumsum(sizes)
    text = words.data[np.minimum(ragged_positions(words.starts[each], sizes), len(words.data) - 1)]
    text[ends[blank] - 1] = ord(" ")
    offsets = np.append(0, ends[size - 1::size]).astype(np.int32)
    return pa.StringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(text))


def _read_phrases(texts: DataFrame, tables: list[FrequentTable]) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of frequent phrases; size 0 counts all words of a language."""
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch):
                langs = some.column("lang")
                words, marks = split_words(some.column("text"), GAPS, STOPS), _language_marks(langs)
                spelling, _ = _spelled(words.hashes, lambda a, b: same_bytes(words, a, b))
                coded = langs.dictionary_encode()
                lang_of = np.asarray(coded.indices)[words.text_of]
                in_lang = np.bincount(lang_of, minlength=len(coded.dictionary))
                out = [(np.arange(len(in_lang)), np.zeros(len(in_lang)), pa.array([""] * len(in_lang)), in_lang)]
                for size, table in enumerate(shared.value, 1):
                    at, prints = _runs(words, marks, size, shared.value[size - 2] if size > 1 else None)
                    frequent = table.holds(prints)
                    at, prints = at[frequent], prints[frequent]

                    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                        agree = lang_of[at[a]] == lang_of[at[b]]
                        for i in range(size):
                            agree &= spelling[at[a] + i] == spelling[at[b] + i]
                        return agree

                    numbers, firsts = _spelled(prints, same)
                    out.append((lang_of[at[firsts]], np.full(len(firsts), size), _phrase_texts(words, at[firsts], size),
                                np.bincount(numbers, minlength=len(firsts))))
                lang, size, phrase, n = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [coded.dictionary.take(pa.array(np.concatenate(lang))), pa.array(np.concatenate(size).astype(np.int32)),
                     pa.concat_arrays(phrase), pa.array(np.concatenate(n).astype(np.int64))], ["lang", "size", "phrase", "n"])

    return (texts.mapInArrow(read, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("size") == 0) | (F.col("n") >= LEAST)))


def _words_between(phrase: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that most belong together.

    A-Z count as lower case; words end at blanks and tabs, and phrases do not reach over
    punctuation or line breaks.  A phrase needs ``LEAST`` occurrences, overlapping ones
    included.  Its ``score`` compares its count ``a`` with those of its two parts, ``l`` and
    ``r``, where it is cut most weakly: ``floor(SCORE_UNITS * a / (l + r))``, at most half of
    ``SCORE_UNITS``.  A phrase that mostly occurs inside one longer phrase (``INSIDE_PERCENT``)
    is left out.  ``n`` is the language's number of words.

    Null texts have no words and a null ``lang`` counts as ``und``.  Repeated rows count each
    time.  Other columns are not read, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tables: list[FrequentTable] = []
    for size in range(1, LONGEST + 1):
        tables.append(frequent_table(staged(_frequent_prints(texts, size, tables[-1] if tables else None))))
    found = staged(_read_phrases(texts, tables))
    phrases = found.where("size > 0").select("lang", "size", "phrase", "n")

    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr(f"cast({SCORE_UNITS} as decimal(10,0)) * cast(a as decimal(20,0))"
                   " div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = (cut.withColumn("first", _words_between(F.col("phrase"), F.lit(1), F.col("k")))
              .withColumn("rest", _words_between(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")))
              .join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")))

    inner = (candidates.where("size > 2").withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
             .select("lang", _words_between(F.col("phrase"), F.col("from"), F.col("inner")).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    mostly_inside = (F.coalesce("longer", F.lit(0)).cast("decimal(20,0)") * 100
                     >= F.col("a").cast("decimal(20,0)") * INSIDE_PERCENT)
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    totals = found.where("size = 0").select("lang", F.col("n"))
    return (scored.join(inner, ["lang", "phrase"], "left").where(~mostly_inside)
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of ``documents``, per language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
