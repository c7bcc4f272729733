"""Collocations against counting every run of words one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cartwheel.llm import phrases
from cartwheel.llm.phrases import collocations


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    total, f = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    candidates = [(lang, p, a) for (lang, p), a in f.items() if len(p) > 1 and a >= least]
    for lang, p, a in candidates:
        score, k = min((2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
        inside = any(other == lang and len(q) > len(p) and 100 * b >= 80 * a
                     and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for other, q, b in candidates)
        if not inside:
            found.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], total[lang]))
    out, rank = [], Counter()
    for lang, score, a, p, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], p.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "the", "of", "ab", "a", "b", "x1"]
    fixed = ["new york city hall", "of  the\tnew york", "a a a a a", "é ß é ß"]
    texts = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(40))]
        texts.append((rng.choice(["en", "fr", None]), "".join(p + rng.choice([" ", " ", " ", ". ", "\n", "\t "]) for p in parts)))
    return texts + [("en", None), ("en", ""), ("de", ". , ;"), ("EN", "new york " * 40)] + texts[:20]


@pytest.mark.parametrize("top", [2000, 7])
def test_all_counts_and_ranks(spark, rows, top):
    table = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    found = sorted(tuple(r) for r in collocations(table.repartition(3), top).collect())
    assert found == brute_force(rows, phrases.LEAST, top)
    assert len(found) > 10


def test_equal_fingerprints_are_told_apart_by_their_words():
    items = np.array([3, 1, 3, 2, 1, 3])
    numbers, firsts = phrases._spelled(np.zeros(6, np.uint64), lambda a, b: items[a] == items[b])
    assert [items[firsts[n]] for n in numbers] == items.tolist() and len(firsts) == 3


def test_no_documents(no_docs):
    assert collocations(no_docs).count() == 0
