"""Token files, packing and sharding against plain computations."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.packing import pack_documents, plan_sequences
from cartwheel.llm.sharding import _curve_steps, _name_limits, shard_documents
from cartwheel.sources.staging import work_folder
from cartwheel.llm.token_files import pack, read_token_files, unpack, write_token_files
from cartwheel.llm.token_counts import TokenCounter
from cartwheel.llm.tokens import Encoder, default_tokenizer
from tests.llm.conftest import TEXTS


def encoded(text: str | None, end_id: int) -> np.ndarray:
    ids = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4")


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 31, 32])
def test_packed_bits_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64)
    data = pack(ids, width)
    assert len(data) == -(-1001 * width // 8)
    assert (unpack(data, width, 1001) == ids).all()


def test_token_files_hold_every_text_in_order(spark, odd_docs, no_docs):
    files = write_token_files(odd_docs, default_tokenizer(), work_folder(spark))
    rows = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    expected = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = encoded(text, 0)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(no_docs, default_tokenizer(), work_folder(spark))).count() == 0


def test_token_counts_are_those_of_the_tokenizer():
    rng = random.Random(6)
    parts = ["word", "Word", "it's", "3.14", "é", "caf\u00e9.", "\u6587\u5b57", "-", "--", "(a)", "\n", "\n\n", " ", " ", " ", "  ", "\t", "\r\n",
             "\u00a0", "\u3000", "<|endoftext|>", "\U0001f600", "x\u0301", "\x1f", "_", "\u2019s"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)] + [None, "", " ", "\n", "a\n"]
    with open(default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    whole, counter = Tokenizer.from_str(definition), TokenCounter(Encoder(definition))
    expected = [len(whole.encode(text or "", add_special_tokens=False).ids) for text in texts]
    for some in (texts, texts[::-1]):
        found = counter.count(pa.array(some)).tolist()
        assert [t for t, n, m in zip(texts, found if some is texts else found[::-1], expected) if n != m] == []


def test_packed_sequences_hold_every_token_once(odd_docs, no_docs):
    rows = pack_documents(odd_docs, default_tokenizer(), end_id=2, capacity=1024).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row["length"] * 4 == len(row["ids"]) and zlib.crc32(row["ids"]) == row["ids_crc32"]
        texts[row["doc_id"]].append((row["piece"], row["start"], bytes(row["ids"])))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in TEXTS:
        copies = sum(i == doc_id for i, _ in TEXTS)
        pieces = sorted(texts[doc_id])[::copies]
        assert b"".join(p[2] for p in pieces) == encoded(text, 2).tobytes()
        assert all(len(p[2]) == 4096 for p in pieces[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack_documents(no_docs, default_tokenizer()).count() == 0


def test_plan_is_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(3).lognormal(5.8, 0.9, 20_000).astype(int).clip(1, 1024)
    plan = plan_sequences(np.bincount(lengths, minlength=1025))
    assert lengths.sum() / 1024 <= plan.sequences <= 1.01 * lengths.sum() / 1024
    assert (plan.placed == np.bincount(lengths, minlength=1025)).all()


def test_curve_visits_neighbours():
    steps, dims, bits = _curve_steps(3), 3, 3
    cells = {}
    for cell in np.ndindex(8, 8, 8):
        state = index = 0
        for level in reversed(range(bits)):
            step = steps[state * 8 + sum((x >> level & 1) << i for i, x in enumerate(cell))]
            index, state = index * 8 + step % 8, step // 8
        cells[index] = np.array(cell)
    assert sorted(cells) == list(range(512))
    assert all(abs(cells[i] - cells[i + 1]).sum() == 1 for i in range(511))


def test_shards_are_even_and_prunable(spark, odd_docs, no_docs):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, "x" * rng.randint(0, 900), rng.choice("abcdefgh"), "hot" if i % 3 else str(i % 40), 0)
                                  for i in range(2000)], "doc_id long, text string, lang string, source string, shard int")
    rows = shard_documents(docs, shards=16).join(docs.select("doc_id", "lang"), "doc_id").collect()
    slots, langs = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        langs[row["shard"]].add(row["lang"])
    assert all(sorted(s) == list(range(125)) for s in slots.values()) and len(slots) == 16
    assert sum(map(len, langs.values())) / 16 < 6
    odd = shard_documents(odd_docs, shards=4).collect()
    assert sorted(r["size"] for r in odd) == sorted(len((t or "").encode()) + 8 for _, t in TEXTS)
    assert shard_documents(no_docs).count() == 0


def test_long_names_are_cut_into_even_ranges(spark):
    """Names that differ only at their end, one with a third of all rows."""
    names = ["https://example.org/crawl/" + (f"{i % 97:02}" if i % 3 else "50") for i in range(3000)] + [None] * 5
    docs = spark.createDataFrame([(n,) for n in names], "source string").repartition(7)
    known, limits, seen = sorted(n.encode() for n in names if n), {}, 0
    for name in sorted(set(known)):
        limits.setdefault(seen * 8 // len(known), name)
        seen += known.count(name)
    assert _name_limits(docs, "source", 8) == sorted(limits.values()) and 5 <= len(limits) <= 8
    assert _name_limits(docs.limit(0), "source", 8) == []
