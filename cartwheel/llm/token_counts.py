"""How many tokens texts have, without keeping the tokens.

Texts are cut at places where the tokenizer always cuts, see :mod:`cartwheel.llm.tokens`.
The pieces are known by a 64-bit hash, and only the number of tokens is kept for each,
so a piece is encoded once in a task however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwheel.llm.rolling import WHITE_SPACE, spelled_out, text_bytes, word_hashes
from cartwheel.llm.tokens import Encoder, encoder

_KNOWN_PIECES = 1_000_000
_JOINED = 50_000
# A blank beside other white space, or white space beyond ASCII: such texts are encoded whole.
_IRREGULAR = r"[\s\x{0b}] | [\s\x{0b}]|[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_SPACE, _LETTER, _SIGN = (np.zeros(256, bool) for _ in range(3))
_SPACE[list(WHITE_SPACE)] = True
_LETTER[[i for i in range(128) if chr(i).isalnum()]] = True
_SIGN[[i for i in range(33, 127) if not chr(i).isalnum()]] = True


class TokenCounter:
    """Counts the tokens of texts and remembers the pieces it has seen."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has, special tokens not added; none in a null text."""
        texts = pc.fill_null(texts, "")
        whole = self._irregular(texts)
        data, offsets = text_bytes(pc.if_else(pa.array(whole), "", texts))
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            space = _SPACE[data]
            cut[:-1] = data == 32
            cut[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
            breaks = np.flatnonzero(data == 10)
            breaks = breaks[(breaks > 0) & (breaks < len(data) - 1)]
            breaks = breaks[~space[breaks - 1] & ~space[breaks + 1]]
            cut[breaks] = cut[breaks + 1] = True
            cut[offsets] = True
            cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        sizes = self._sizes(data, starts, ends)
        counts = np.bincount(np.searchsorted(offsets, starts, "right") - 1, sizes, len(texts)).astype(np.int64)
        for i in np.flatnonzero(whole):
            counts[i] = len(self.encoder.encode_whole([texts[int(i)].as_py()])[0])
        return counts

    def _irregular(self, texts: pa.Array) -> np.ndarray:
        if not self.encoder.by_word:
            return np.ones(len(texts), bool)
        odd = pc.match_substring_regex(texts, _IRREGULAR)
        for mark in self.encoder.special:
            odd = pc.or_(odd, pc.match_substring(texts, mark))
        return odd.to_numpy(zero_copy_only=False)

    def _sizes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of every piece."""
        pieces, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, pieces), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == pieces if len(self.hashes) else np.zeros(len(pieces), bool)
        sizes = np.zeros(len(pieces), np.int32)
        sizes[known] = self.sizes[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            sizes[new] = self._encoded_sizes(spelled_out(data, starts[first[new]], ends[first[new]]))
            if len(self.hashes) + len(new) > _KNOWN_PIECES:
                self._forget()
            places = np.searchsorted(self.hashes, pieces[new])
            self.hashes = np.insert(self.hashes, places, pieces[new])
            self.sizes = np.insert(self.sizes, places, sizes[new])
        return sizes[which]

    def _encoded_sizes(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces in long lines, one between two line breaks, and count the ids there."""
        sizes = np.zeros(len(pieces), np.int32)
        plain = ~np.asarray(pc.match_substring_regex(pieces, r"[\n\r\t\f\x{0b}]|^ $"))
        lines, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
        for i in range(0, len(lines), _JOINED):
            some = lines[i:i + _JOINED]
            line = self.encoder.encode_whole(["\n".join([*pieces.take(pa.array(some)).to_pylist(), ""])])[0]
            sizes[some] = np.diff(np.flatnonzero(line == self.encoder.newline), prepend=-1) - 1
        if len(rest):
            sizes[rest] = [len(ids) for ids in self.encoder.encode_whole(pieces.take(pa.array(rest)).to_pylist())]
        return sizes


_counters: dict[int, TokenCounter] = {}


def token_counter(definition: str) -> TokenCounter:
    """The counter for a tokenizer definition, kept for later tasks of the same Python worker."""
    key = hash(definition)
    if key not in _counters:
        _counters[key] = TokenCounter(encoder(definition))
    return _counters[key]
