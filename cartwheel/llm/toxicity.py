"""Toxicity scores by weak supervision.

Many voters look at a text: one for each insulting word of a lexicon, one for each
word or word beginning that marks toxic documents among the labelled ones, and a few
for patterns such as shouting.  None is reliable alone, and many say the same thing.
A generative model of their votes estimates how often each is right and which move
together, and turns the votes into a probability for each training text.  A linear
classifier on the voters learns these probabilities and scores every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartwheel.llm.batches import ragged_positions, text_slices
from cartwheel.llm.labelled import held_out, labelled_sample

PER_CLASS = 2000
MAX_TERMS = 600
MIN_DOCS = 3
MIN_EVIDENCE = 18.0

# Insults that mark a text in any corpus.
INSULTS = """idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown imbecile cretin
retard bastard bitch asshole fuck fucking shit crap whore slut filthy vermin degenerate subhuman""".split()
_PATTERNS = [
    r"(?:\byou|\bthey|\bthese people)(?:'re| are| is)? (?:an? |all |so )?(?:idiot|moron|stupid|scum|trash|pathetic|worthless|disgusting)",
    r"\b(?:shut up|go to hell|drop dead|get lost|kill yourself)\b",
    r"\b[a-z][*#@$%]{2,}[a-z]{1,4}\b",
    r"!{3,}",
]
_BEGINNINGS = range(4, 8)
# Texts that the label model looks at together; it runs on the driver, whose memory is small.
_BLOCK = 500


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text number of each lower-case word, the distinct words, and which of them each one is."""
    words = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}\p{M}']+")
    texts_of = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(words)))
    coded = words.flatten().dictionary_encode()
    return texts_of, coded.dictionary, np.asarray(coded.indices)


def _terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked apart."""
    return [word, *(word[:n] + "-" for n in _BEGINNINGS if len(word) >= n)]


def _spoken(texts: pa.Array, number: Callable[[str], int | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text, term number) for every term of every text that has a number, each pair once."""
    texts_of, words, which = _words(texts)
    found = [[n for term in _terms(word) if (n := number(term)) is not None] for word in words.to_pylist()]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    numbers = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
    at = np.flatnonzero(sizes[which])
    of_word, each = which[at], sizes[which[at]]
    pairs = np.repeat(texts_of[at], each) << 32 | numbers[ragged_positions((np.cumsum(sizes) - sizes)[of_word], each)]
    pairs = np.unique(pairs)
    return pairs >> 32, pairs & 0xFFFFFFFF


class Voters:
    """Finds which voters speak up in which text."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.number = {term: i for i, term in enumerate(terms)}

    @property
    def count(self) -> int:
        return len(self.terms) + len(_PATTERNS)

    def votes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, voter) of every vote, each pair once."""
        rows, voters = ([x] for x in _spoken(texts, self.number.get))
        for i, pattern in enumerate(_PATTERNS, len(self.terms)):
            hit = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, pattern, ignore_case=True)))
            rows.append(hit)
            voters.append(np.full(len(hit), i))
        return np.concatenate(rows), np.concatenate(voters)

    def matrix(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), self.count))
        out[self.votes(texts)] = 1
        return out


def find_terms(texts: pa.Array, toxic: np.ndarray, max_terms: int = MAX_TERMS) -> list[str]:
    """Words and word beginnings with strong evidence (log-likelihood ratio) for toxic texts."""
    seen = [Counter(), Counter()]
    for side in (1, 0):
        rows = texts.filter(pa.array(toxic == side))
        for i in range(0, len(rows), 500):
            numbers: dict[str, int] = {}
            look_up = ((lambda term: numbers.setdefault(term, len(numbers))) if side else
                       (lambda term: numbers.setdefault(term, len(numbers)) if term in seen[1] else None))
            _, terms = _spoken(rows[i:i + 500], look_up)
            seen[side].update(dict(zip(numbers, np.bincount(terms, minlength=len(numbers)).tolist())))
        if side:
            seen[1] = Counter({t: n for t, n in seen[1].items() if n >= MIN_DOCS and t})
    n1, n0 = max(1, int(toxic.sum())), max(1, int((toxic == 0).sum()))
    scored = []
    for term, a in seen[1].items():
        b = seen[0][term]
        share = (a + b) / (n1 + n0)
        evidence = 2 * sum(n * np.log(n / (size * share)) for n, size in ((a, n1), (b, n0)) if n)
        if a / n1 > 5 * b / n0 and evidence >= MIN_EVIDENCE:
            scored.append((-evidence, term))
    return [term for _, term in sorted(scored)[:max_terms]]


def _rest_products(votes: np.ndarray, chance: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Products of all voters' deviations from their expected votes, summed over the texts in blocks."""
    total = np.zeros((votes.shape[1],) * 2)
    for i in range(0, len(votes), _BLOCK):
        rest = votes[i:i + _BLOCK] - clean - np.outer(chance[i:i + _BLOCK], toxic - clean)
        total += rest.T @ rest
    return total


def label_model(votes: np.ndarray, human: np.ndarray, prior: float, trust: float = 0.98,
                rounds: int = 15) -> np.ndarray:
    """The probability that each text is toxic, from all votes.

    Each voter speaks up with one rate in toxic texts and with another in clean ones;
    both are estimated along with the probabilities (expectation maximisation).  Votes
    that still move together within the toxic and the clean texts are not independent
    evidence: each counts less, by the correlation with all others.  The human label is
    one more voter, right with probability ``trust``.
    """
    base = np.where(human == 1, np.log(trust / (1 - trust)), np.log((1 - trust) / trust)) + np.log(prior / (1 - prior))
    chance = 1 / (1 + np.exp(-base))
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        rates = []
        for weight in (chance, 1 - chance):
            rates.append((weight @ votes + 0.05) / (weight.sum() + 1))
        together = _rest_products(votes, chance, *rates) / len(votes)
        spread = np.sqrt(np.diag(together)) + 1e-6
        together = np.clip(together / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(1, together.sum(axis=0))
        said = np.log(rates[0] / rates[1]) * share
        silent = np.log((1 - rates[0]) / (1 - rates[1])) * share
        evidence = base + votes @ (said - silent) + silent.sum()
        chance = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return chance


def _summed(votes: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """The texts' amounts summed for every voter, and over all texts."""
    return np.append(votes.T @ amounts, amounts.sum())


def fit_linear(votes: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 0.02,
               steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities (Nesterov's accelerated gradient)."""
    weight = weight / weight.sum()
    ridge = np.append(np.full(votes.shape[1], penalty / len(votes)), 0)
    size = np.ones(votes.shape[1] + 1)
    for _ in range(20):
        size = _summed(votes, weight * (votes @ size[:-1] + size[-1]))
        largest = np.linalg.norm(size)
        size = size / max(largest, 1e-12)
    rate = 4 / max(largest, 1e-6)
    w = ahead = np.zeros(votes.shape[1] + 1)
    for i in range(steps):
        wrong = weight * (1 / (1 + np.exp(-np.clip(votes @ ahead[:-1] + ahead[-1], -30, 30))) - target)
        new = ahead - rate * (_summed(votes, wrong) + ridge * ahead)
        ahead, w = new + i / (i + 3) * (new - w), new
    return w[:-1], float(w[-1])


class ToxicityModel:
    """Voters with their weights."""

    def __init__(self, voters: Voters, weights: np.ndarray, bias: float):
        self.voters, self.weights, self.bias = voters, weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a null text counts as empty."""
        rows, which = self.voters.votes(pc.fill_null(texts, ""))
        total = self.bias + np.bincount(rows, self.weights[which], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit the voters, the label model and the classifier.

    Learns from at most ``per_class`` toxic and as many clean labelled documents, none
    of them held out.  Without labels, the lexicon alone decides.
    """
    sample, counts = labelled_sample(docs, labels, "toxic", [0, 1], per_class)
    texts, human = sample["text"].combine_chunks(), np.asarray(sample["label"]).astype(int)
    known = len(texts) > 0 and 0 < human.sum() < len(human)
    found = find_terms(texts, human) if known else []
    voters = Voters(list(dict.fromkeys([*found, *INSULTS])))
    if not known:
        weights = np.zeros(voters.count)
        weights[:len(voters.terms)] = 4.0
        return ToxicityModel(voters, weights, -3.0)
    votes = voters.matrix(texts)
    prior = counts[1] / (counts[0] + counts[1])
    weight = np.where(human == 1, prior / human.mean(), (1 - prior) / (1 - human.mean()))
    target = label_model(votes, human, human.mean())
    return ToxicityModel(voters, *fit_linear(votes, target, weight))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column as a double from 0 to 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(returnType=DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.record_batch([texts], ["text"]))
        return pa.array(np.concatenate([[], *(shared.value.score(part.column(0)) for part in parts)]), pa.float64())

    return score(text.cast("string"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of ``documents``, having learned from ``labels`` without the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = toxicity(fit_toxicity(docs, labels), F.col("text"))
    return (docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
