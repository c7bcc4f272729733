"""Secrets left in texts: known formats, and values that would take long to guess.

Three patterns find assigned secrets, cloud access keys and long hexadecimal runs.
Beyond them, every value that stands where a credential would ("pwd: ...", the
password part of a URL, ...) is rated by how many guesses an attacker needs.  A
dynamic programme finds the cheapest way to put the value together from common
words, dates, repeats, keyboard walks, letters that often follow each other and
arbitrary characters.
"""

from __future__ import annotations

import pkgutil
import re
from collections import Counter
from collections.abc import Iterator
from math import inf, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

KINDS = ("assign", "access", "hex", "guess")
MIN_GUESS_BITS = 36.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")

# A value after a credential's name (links are not passwords), up to its closing quote or white space,
# or the password in "scheme://user:password@host".
_CONTEXT = re.compile(r"""(?<![a-z0-9])(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|api[_-]?key|"""
                      r"""private[_-]?key|auth[_-]?key)["']?\s{0,3}[:=]\s{0,3}(?!["']?[a-z]{2,10}://)"""
                      r"""(?:(["'])((?:\\.|(?!\1)[^\\\n])*)\1|["']?(\S+))"""
                      r"""|\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]+:([^\s/]+)(?=@)""", re.IGNORECASE | re.ASCII)
_CLOSING = ".,;:)]}>\"'"
# Code that looks a value up, such as os.environ["DB_PASSWORD"] or config.get('token').
_LOOKUP = re.compile(r"""[a-z_][\w.]*(?:\[["'][^"'\]]*["']\]|\((?:["'][^"')]*["'])?\)[\w.]*)+[,;)]*""", re.IGNORECASE | re.ASCII)
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "key", "://")

# Words that people build passwords from, the most common first.
COMMON_WORDS = """password admin welcome letmein qwerty monkey dragon master login love hello secret
sunshine princess football baseball shadow superman batman michael jordan summer winter spring autumn
monday friday january july december test guest user root changeme default example sample none null true
false your token here value string enter please my the and for you me new old home office company server
database access account system network google apple house family flower cookie orange purple silver gold
happy lucky magic power angel tiger eagle soccer hockey""".split()
_KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_LEET = str.maketrans("013457@$", "oleastas")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?$"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d$")
_LONGEST_PART = 16
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# English words, the most common first.
_DICTIONARY = pkgutil.get_data("cartwheel.llm", "words.txt").decode().split()


def _pair_bits(words: list[str]) -> dict[str, float]:
    """Bits for guessing the second letter of each pair of letters when the first is known."""
    pairs = Counter(a + b for word in words for a, b in zip(word, word[1:]))
    after = {a: sum(pairs[a + b] + 1 for b in _LETTERS) for a in _LETTERS}
    return {a + b: log2(after[a] / (pairs[a + b] + 1)) for a in _LETTERS for b in _LETTERS}


_PAIR_BITS = _pair_bits(_DICTIONARY)


def _character_bits(c: str) -> float:
    return log2(10 if c.isdigit() else 26 if c.islower() else 52 if c.isupper() else 33 if c.isascii() else 1000)


def guess_bits(value: str, ranks: dict[str, int] | None = None, enough: float = inf) -> float:
    """Base-2 logarithm of the guesses for ``value``, by its cheapest segmentation.

    Stops early, with a lower bound, once the value is certain to need ``enough``.
    """
    ranks = _RANKS if ranks is None else ranks
    lower, plain = value.lower(), value.lower().translate(_LEET)
    least, spelled = [0.0], [0.0, 0.0]
    for end in range(1, len(value) + 1):
        best = least[end - 1] + _character_bits(value[end - 1])
        if end > 1:
            spelled.append(spelled[-1] + _PAIR_BITS.get(lower[end - 2:end], 0.0))
        for start in range(max(0, end - _LONGEST_PART), end - 2):
            part, size = lower[start:end], end - start
            cost = None
            if (rank := ranks.get(part, ranks.get(plain[start:end]))) is not None:
                variants = 1 + (value[start:end] != part) + 2 * (part not in ranks)
                cost = log2(rank + 1) + variants
            elif part == part[0] * size:
                cost = _character_bits(part[0]) + log2(size)
            elif any(part in row or part[::-1] in row for row in _KEYBOARD_ROWS):
                cost = log2(len(_KEYBOARD_ROWS) * 20) + log2(size)
            elif size >= 4 and part[0].isdigit() and _DATE.match(part):
                cost = log2(366 * 120)
            elif size % 2 == 0 and part[:size // 2] == part[size // 2:]:
                cost = least[start + size // 2] - least[start] + 1
            elif part.isascii() and part.isalpha():
                capitals = 0 if value[start:end] == part else 1 if value[start + 1:end] == part[1:] else size
                cost = log2(len(_LETTERS)) + spelled[end] - spelled[start + 1] + capitals
            if cost is not None:
                best = min(best, least[start] + cost + 1)
        least.append(best)
        if min(least[-_LONGEST_PART:]) >= enough:
            break
    return least[-1]


# Of the dictionary's shortest entries many are parts of words, which random values hold by chance.
_RANKS = {word: rank for rank, word in enumerate(
    dict.fromkeys(COMMON_WORDS + [word for word in _DICTIONARY if len(word) > 3]), 1)}


def find_secrets(text: str, min_bits: float = MIN_GUESS_BITS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then in the order of KINDS."""
    lower, found = text.lower(), []
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(word in lower for word in _CONTEXT_WORDS):
        covered = [span[1:] for span in found]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            last = start + len(m[m.lastindex].rstrip(_CLOSING))
            if _LOOKUP.fullmatch(m[m.lastindex]):
                continue
            if guess_bits(m[m.lastindex], enough=min_bits) >= min_bits and not any(
                    a <= start and last <= b for a, b in covered):
                found.append(("guess", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


_SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


@F.udf(returnType=_SPANS, useArrow=True)
def secret_spans(text):
    """The secrets of a text with their places in code points; none in a null text."""
    return find_secrets(text or "")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping ones by a single mark."""
    parts, at = [], 0
    for _, start, end in find_secrets(text or ""):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return text if not parts else "".join(parts) + text[at:]


def scan_documents(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id`` and its ``secrets`` (kind, start, end).

    Whole texts are scanned.  A null or empty text has an empty list; repeated rows
    and rows without a doc_id are scanned like any other.  Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), secret_spans(F.col("text").cast("string")).alias("secrets"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """All documents with their secrets blotted out, and ``n_chars`` counted anew where changed."""
    def blot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            before = columns["text"].to_pylist()
            after = list(map(redact, before))
            columns["text"] = pa.array(after, batch.schema.field("text").type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array(
                    [n if a == b else len(a) for n, a, b in zip(columns["n_chars"].to_pylist(), after, before)],
                    batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(blot, docs.schema)


def _written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of ``documents``: counts by kind, a digest of the pattern finds, all spans."""
    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    return (scan_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", *map(_count, KINDS[:3]), F.sha2(_written(known).cast("binary"), 256).alias("base_sha256"),
                    _written(F.col("secrets")).alias("spans"), _count("guess")))
