"""Rabin-Karp hashes of words, and of runs of words, for a whole batch of texts at once.

The hash of a run is a polynomial in its values, modulo 2**64.  With the sums of all
prefixes at hand, the hash of any run is one difference, shifted back to exponent 0,
so runs of every length cost the same and none is read twice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwheel.llm.batches import ragged_positions

WHITE_SPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_HASHED_BYTES = 1 << 21
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _exponents(count: int) -> list[np.ndarray]:
    """The first ``count`` powers of the base and of its inverse, kept for later batches."""
    if len(_powers[0]) < count:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            series = np.full(count, factor, np.uint64)
            series[0] = 1
            _powers[i] = np.cumprod(series)
    return _powers


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[starts[i]:ends[i]] for every i; equal runs have equal hashes."""
    up, down = _exponents(len(values) + 1)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=prefix[1:])
    return scrambled((prefix[ends] - prefix[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes data[starts[i]:ends[i]] for words in order, some megabytes at a time."""
    hashes, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASHED_BYTES)))
        low, high = starts[first], ends[last - 1]
        hashes[first:last] = run_hashes(_BYTE_VALUES[data[low:high]], starts[first:last] - low, ends[first:last] - low)
        first = last
    return hashes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text begins (and the last one ends); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spelled_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes data[starts[i]:ends[i]] as an array of texts."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[ragged_positions(starts, sizes)]))


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``data`` holds the lower-cased bytes of all texts, ``starts`` and ``ends`` each word's
    place in it, ``text_of`` the number of its text and ``hashes`` its hash.  ``left``
    counts the words from this one to the end of its piece.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    hashes: np.ndarray
    left: np.ndarray


def split_words(texts: pa.Array, gaps: bytes = WHITE_SPACE, stops: bytes = b"") -> Words:
    """Lower-case A-Z and cut the texts into words at the ASCII characters ``gaps`` and ``stops``.

    A stop also ends a piece, as does the end of a text.  Null texts have no words.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inner = np.ones(256, bool)
    inner[list(gaps + stops)] = False
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = inner[data]
    begins, finishes = in_word[1:-1] & ~in_word[:-2], in_word[1:-1] & ~in_word[2:]
    filled = np.diff(offsets) > 0
    begins[offsets[:-1][filled]] = in_word[1:-1][offsets[:-1][filled]]
    finishes[offsets[1:][filled] - 1] = in_word[1:-1][offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    text_of = np.searchsorted(offsets, starts, "right") - 1

    piece = text_of
    if stops:
        stop = np.zeros(256, bool)
        stop[list(stops)] = True
        piece = text_of + np.searchsorted(np.flatnonzero(stop[data]), starts)
    closing = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1) if len(piece) else np.zeros(0, np.int64)
    left = np.repeat(closing, np.diff(closing, prepend=-1)) - np.arange(len(piece)) + 1
    return Words(data, starts, ends, text_of, word_hashes(data, starts, ends), left)


def same_bytes(words: Words, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether word some[i] is spelled like word others[i], for every i."""
    sizes = words.ends[some] - words.starts[some]
    same = sizes == words.ends[others] - words.starts[others]
    some, others, sizes = some[same], others[same], sizes[same]
    if len(some):
        unequal = (words.data[ragged_positions(words.starts[some], sizes)]
                   != words.data[ragged_positions(words.starts[others], sizes)])
        same[same] = np.add.reduceat(unequal, np.cumsum(sizes) - sizes, dtype=np.int64) == 0
    return same
