"""Mixing documents so that each domain gets its share of the training tokens.

A document need not belong to one domain.  A classifier, fitted on a labelled table,
gives each document a probability for every domain.  The mixture is a rate for each
document, how often it is to be used, such that the expected tokens of every domain
come as close as possible to a target (least squares).  The rates start at 1 and
follow the projected gradient.  Its direction for a document depends only on the
document's probabilities and on the domains' current excess, so the state of the
whole search is one number per domain, and each step is one sum over the table.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from cartwheel.llm.batches import text_slices
from cartwheel.llm.labelled import labelled_sample
from cartwheel.llm.rolling import spelled_out, split_words
from cartwheel.llm.token_counts import token_counter
from cartwheel.llm.tokens import default_tokenizer, shared_tokenizer
from cartwheel.sources.staging import staged

PER_DOMAIN = 2000
FEATURES = 1024
STEPS = 12
# Text measured at a time while the model is fitted on the driver.
_FIT_BYTES = 1 << 19
# How much the mixture's size counts beside the domains' shares.
SAME_SIZE = 0.01

# Domains of the label table and the share of tokens that each should have.
TARGETS = {"good": 0.9, "poor": 0.1}


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word-shape frequencies and length measures of each text, and its number of words.

    A shape keeps a word's punctuation and writes ``a`` for letters and ``0`` for digits.
    """
    words = split_words(texts)
    distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    shapes = spelled_out(words.data, words.starts[first], words.ends[first])
    for pattern, sign in ((r"\p{L}+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = shapes.dictionary_encode()
    column = np.array([4 + zlib.crc32(s.encode()) % (FEATURES - 4) for s in shapes.dictionary.to_pylist()],
                      np.int64)[np.asarray(shapes.indices)]
    n_words = np.bincount(words.text_of, minlength=len(texts))
    out = np.bincount(words.text_of * FEATURES + column[which], minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    out = np.sqrt(out / np.maximum(n_words, 1)[:, None])
    pairs = np.sort(words.text_of * len(distinct) + which)
    different = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // max(1, len(distinct)), minlength=len(texts))
    out[:, 0] = 1
    out[:, 1] = np.log1p(n_words) / 5
    out[:, 2] = different / np.maximum(n_words, 1)
    out[:, 3] = np.asarray(pc.fill_null(pc.utf8_length(texts), 0)) / np.maximum(n_words, 1) / 10
    return out, n_words


class DomainModel:
    """Multinomial logistic regression over word shapes."""

    def __init__(self, domains: list[str], weights: np.ndarray):
        self.domains, self.weights = domains, weights

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], per_domain: int = PER_DOMAIN) -> DomainModel:
    """Fit on at most ``per_domain`` labelled documents of each domain (``doc_id``, ``domain``).

    A domain without labelled documents gets no probability; without any labels, all
    domains are equally likely everywhere.
    """
    sample, counts = labelled_sample(docs, labels, "domain", domains, per_domain)
    weights = np.zeros((FEATURES, len(domains)))
    if not counts or not len(sample):
        return DomainModel(domains, weights)
    y = np.array([[label == d for d in domains] for label in sample["label"].to_pylist()], float)
    x, done = np.zeros((len(y), FEATURES)), 0
    for rows in text_slices(pa.record_batch([sample["text"].combine_chunks()], ["text"]), max_bytes=_FIT_BYTES):
        x[done:done + rows.num_rows] = _features(rows.column(0))[0]
        done += rows.num_rows
    del sample
    here = y.mean(axis=0)
    there = np.array([counts.get(d, 0) for d in domains]) / sum(counts.values())
    importance = (y @ np.where(here > 0, there / np.maximum(here, 1e-12), 0))[:, None] / len(y)
    weights[0] = np.log(np.maximum(there, 1e-9))
    model, ahead = DomainModel(domains, weights), weights
    curve = sum(x[i:i + 500].T @ (importance[i:i + 500] * x[i:i + 500]) for i in range(0, len(x), 500))
    rate = 2 / np.linalg.norm(curve, 2)
    for i in range(300):
        model.weights = ahead
        slope = x.T @ (importance * (model.posteriors(x) - y)) + 1e-5 * ahead
        new = ahead - rate * slope
        ahead, weights = new + i / (i + 3) * (new - weights), new
    model.weights = weights
    return model


def domain_profile(model: DomainModel, text: Column, tokenizer: str) -> Column:
    """A text's ``n_words``, ``n_tokens`` and ``posteriors`` (one number per domain)."""
    spark = SparkSession.active()
    shared, definition = spark.sparkContext.broadcast(model), shared_tokenizer(spark, tokenizer)

    @F.arrow_udf(returnType=StructType().add("n_words", LongType()).add("n_tokens", LongType())
                 .add("posteriors", ArrayType(DoubleType())))
    def profile(texts: pa.Array) -> pa.Array:
        counter = token_counter(definition.value)
        words, tokens, chances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, len(shared.value.domains)))]
        for rows in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            features, n_words = _features(rows.column(0))
            words.append(n_words)
            tokens.append(counter.count(rows.column(0)))
            chances.append(shared.value.posteriors(features))
        flat = np.concatenate(chances)
        ends = np.arange(0, flat.size + 1, max(1, flat.shape[1]), dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(words), pa.int64()), pa.array(np.concatenate(tokens), pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))], ["n_words", "n_tokens", "posteriors"])

    return profile(text.cast("string"))


def _unbounded_rate(posteriors: Column, pull: np.ndarray) -> Column:
    return reduce(Column.__add__, [F.get(posteriors, F.lit(i)) * float(p) for i, p in enumerate(pull)], F.lit(1.0))


def rate_of(posteriors: Column, pull: np.ndarray, lowest: float, highest: float) -> Column:
    """A document's rate when its domains are pulled up or down by ``pull``."""
    return F.least(F.greatest(_unbounded_rate(posteriors, pull), F.lit(float(lowest))), F.lit(float(highest)))


def fit_rates(profiles: DataFrame, shares: list[float], lowest: float = 0.0, highest: float = 4.0,
              steps: int = STEPS) -> np.ndarray:
    """The domains' pulls for which expected tokens are closest to ``shares`` of the mixture.

    The mixture is to hold as many tokens as the documents do.  Where the bounds keep it from
    that, as when no document may be dropped, it grows until the shares are right.

    ``profiles`` has ``n_tokens`` and ``posteriors``.  Each step sums the expected tokens of
    every domain at the current rates, projected into [lowest, highest], and how strongly
    the rates that are not held at a bound would change them.  The gradient is scaled by
    the latter and followed as long as the distance to the targets shrinks.
    """
    n = len(shares)
    p = [F.get("posteriors", F.lit(i)) for i in range(n)]
    pull, best, step, tried = np.zeros(n), (np.inf, np.zeros(n)), None, 1.0
    for _ in range(steps):
        rate = rate_of(F.col("posteriors"), pull, lowest, highest)
        inside = _unbounded_rate(F.col("posteriors"), pull).between(float(lowest), float(highest))
        free = inside.cast("double") * F.col("n_tokens")
        row = profiles.agg(F.sum("n_tokens"), *[F.sum(rate * F.col("n_tokens") * x) for x in p],
                           *[F.sum(free * p[i] * p[j]) for i in range(n) for j in range(n)]).first()
        if not row[0]:
            return np.zeros(n)
        now, moves = np.array(row[1:n + 1]) / row[0], np.array(row[n + 1:]).reshape(n, n) / row[0]
        total, each = now.sum(), np.array(shares)
        excess = np.append(now - each * max(1.0, total), SAME_SIZE * (total - 1))
        slope = np.vstack([moves - (total > 1) * np.outer(each, moves.sum(axis=0)), SAME_SIZE * moves.sum(axis=0)])
        if excess @ excess < best[0] * 0.9999:
            best, tried = (excess @ excess, pull), 1.0
            step = np.linalg.solve(slope.T @ slope + 1e-9 * np.eye(n), slope.T @ excess)
        else:
            tried /= 3
        if best[0] < 1e-10 or tried < 0.01:
            break
        pull = best[1] - tried * step
    return best[1]


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain``: good or poor, by the 0/1 label ``quality``."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good")
                         .when(F.col("quality") == 0, "poor").alias("domain"))


def times_used(rate: Column, doc_id: Column) -> Column:
    """How often to repeat a document: the rate rounded up or down by a hash, right on average."""
    chance = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    return F.floor(rate + chance).cast("int")


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float], lowest: float = 0.0,
                  highest: float = 4.0, tokenizer: str | None = None) -> DataFrame:
    """The documents, each repeated as its rate says; all columns stay as they are.

    ``labels`` has ``doc_id`` and ``domain``.  With ``lowest`` at 1 or more, no document is
    lost and only wanted domains are repeated.  Empty and null texts hold no tokens and
    are treated like any other document; an empty table stays empty.
    """
    model = fit_domains(docs, labels, list(targets))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    profiles = staged(docs.select(row.alias("row"), domain_profile(model, F.col("text"), tokenizer or default_tokenizer())
                                  .alias("p")).select("row", "p.n_tokens", "p.posteriors"))
    pull = fit_rates(profiles, list(targets.values()), lowest, highest)
    times = times_used(rate_of(F.col("posteriors"), pull, lowest, highest), F.col("row.doc_id"))
    return profiles.select(F.explode(F.array_repeat("row", times)).alias("row")).select("row.*")


def document_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], lowest: float = 0.0,
                   highest: float = 4.0, tokenizer: str | None = None) -> DataFrame:
    """Every document's size, domain ``posteriors``, ``rate`` and how often it is used (``times``).

    The size is given in words (``n_words``) and in tokens (``n_tokens``), which the targets are about.
    Null and empty texts have size 0.  Repeated rows, and rows without a doc_id, are documents
    like any other.  An empty table gives no rows; columns other than ``doc_id`` and ``text``
    are not read.
    """
    model = fit_domains(docs, labels, list(targets))
    profile = domain_profile(model, F.col("text"), tokenizer or default_tokenizer())
    profiles = staged(docs.select(F.col("doc_id").cast("long"), profile.alias("p"))
                      .select("doc_id", "p.n_words", "p.posteriors", "p.n_tokens"))
    pull = fit_rates(profiles, list(targets.values()), lowest, highest)
    return (profiles.withColumn("rate", rate_of(F.col("posteriors"), pull, lowest, highest))
            .withColumn("times", times_used(F.col("rate"), F.col("doc_id"))))


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates for ``documents`` that give good text 90 percent of all tokens and poor text the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return document_rates(docs, labelled_domains(labels), TARGETS)
