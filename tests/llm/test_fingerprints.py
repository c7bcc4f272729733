"""Fingerprints against exact shingle sets and a plain walk over the sorted documents."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm.fingerprints import compare_with_edits, fingerprint, fingerprint_likeness, likeness, minhash_codes


def jaccard(a: str, b: str) -> float:
    sets = []
    for text in (a, b):
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def test_likeness_estimates_the_jaccard_similarity():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    base = [rng.choice(words) for _ in range(600)]
    errors = []
    for kept in range(0, 601, 20):
        other = base[:kept] + [rng.choice(words) for _ in range(600 - kept)]
        a, b = " ".join(base), " ".join(other)
        errors.append(likeness(minhash_codes(pa.array([a])), minhash_codes(pa.array([b])))[0] - jaccard(a, b))
    assert np.abs(errors).max() < 0.13 and abs(np.mean(errors)) < 0.02


def test_few_shingles_fill_all_bins_alike():
    a, b, c = (minhash_codes(pa.array([t])) for t in ("one two three", "ONE  two\nthree", "one two four"))
    assert likeness(a, b)[0] == 1 and likeness(a, c)[0] < 0.2


def test_edits_follow_the_order_of_doc_ids(spark, odd_docs):
    rng = random.Random(5)
    texts = [None if i % 9 == 0 else " ".join(rng.choice(["é", "lorem", "ipsum", "dolor", "sit"]) for _ in range(i))
             for i in range(60)]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = {r["doc_id"]: r for r in compare_with_edits(
        spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)).collect()}
    assert len(found) == 60
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % 60] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        row = found[i * 3]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_next"] == pytest.approx(jaccard(text, after), abs=0.2)
        assert row["near_edited"] == pytest.approx(jaccard(text, edited), abs=0.2)
    marks = {row["fingerprint"] for row in compare_with_edits(odd_docs).where("doc_id in (1, 6)").collect()}
    assert len(marks) == 1 and compare_with_edits(odd_docs).count() == 9


def test_one_document_follows_itself(spark, no_docs):
    one = compare_with_edits(spark.createDataFrame([(1, "ab cd")], "doc_id long, text string")).first()
    assert one["edited_sha256"] == hashlib.sha256(b"ab ab").hexdigest() and one["near_next"] == 1
    assert compare_with_edits(no_docs).count() == 0


def test_fingerprints_as_columns(spark):
    text = " ".join(map(str, range(300)))
    pairs = spark.createDataFrame([(text, text), (text, text.replace("150", "x")), (text, "other words"), ("", None), ("", "a")],
                                  "a string, b string")
    rows = pairs.select(fingerprint_likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x")).collect()
    assert [round(r["x"], 1) for r in rows[:1] + rows[2:]] == [1.0, 0.0, 1.0, 0.0] and rows[1]["x"] > 0.85
