"""Token ids of many texts with a tokenizer file, encoding each distinct word once.

A byte-level BPE tokenizer cuts a text before it merges bytes, and it always cuts
in front of a single space between two visible characters, between a letter and a
punctuation mark, and around a single line break.  The ids of a text are therefore
the ids of the words between these places in a row.  Words repeat, so looking up
known words is several times faster than encoding whole texts.  Texts where these
rules are not enough (runs of white space with a space in it, special tokens) and
tokenizers of another kind are encoded whole.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

_SPACES = r"\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}"
_MARK = "\ue000"
_CUTS = [(rf"([^{_SPACES}])\n([^{_SPACES}])", f"\\1{_MARK}\n{_MARK}\\2"),
         (r"([\p{L}\p{N}])([!-/:-@\[-`{-~])", rf"\1{_MARK}\2"),
         (" ", f"{_MARK} ")]
_MAX_WORDS = 500_000
_JOINED = 50_000


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def shared_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's content, sent to every executor once (a vocabulary: a few MB)."""
    context: SparkContext = spark.sparkContext
    with open(path, encoding="utf-8") as file:
        return context.broadcast(file.read())


class Encoder:
    """Encodes Arrow arrays of texts without adding special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        form = json.loads(definition)
        cut = form.get("pre_tokenizer") or {}
        self.by_word = (form.get("normalizer") is None and form["model"].get("type") == "BPE"
                        and cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space")
                        and cut.get("use_regex", True))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self.encode_whole(["\n"])[0][0]
        self._forget()

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as int32; a null text has none."""
        texts = pc.fill_null(texts, "")
        whole, slot, per_text = self._known_words(texts)
        sizes = self.sizes[slot]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[slot] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        out = np.split(ids, ends[per_text - 1][:-1]) if len(texts) else []
        for i in np.flatnonzero(whole):
            out[i] = self.encode_whole([texts[int(i)].as_py()])[0]
        return out

    def _known_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which texts must be encoded whole, the places of the others' words, and where each text's words end."""
        whole = self._needs_whole(texts)
        marked = pc.if_else(pa.array(whole), "", texts)
        for place, cut in _CUTS:
            marked = pc.replace_substring_regex(marked, place, cut)
        words = pc.split_pattern(marked, _MARK)
        distinct = words.flatten().dictionary_encode()
        slot = self._slots(distinct.dictionary)[np.asarray(distinct.indices)]
        return whole, slot, np.cumsum(np.asarray(pc.list_value_length(words)))

    def _needs_whole(self, texts: pa.Array) -> np.ndarray:
        if not self.by_word:
            return np.ones(len(texts), bool)
        odd = pc.match_substring_regex(texts, f"[{_SPACES}] | [{_SPACES}]")
        for mark in (_MARK, *self.special):
            odd = pc.or_(odd, pc.match_substring(texts, mark))
        return odd.to_numpy(zero_copy_only=False)

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Where each word stands in the list of known words, learning the new ones."""
        if len(self.words) + len(words) > max(_MAX_WORDS, len(words)):
            self._forget()
        known = pc.index_in(words, value_set=self.words)
        new = np.asarray(known.is_null())
        slots = np.asarray(pc.fill_null(known, 0), dtype=np.int64)
        if new.any():
            slots[new] = len(self.words) + np.arange(new.sum())
            self._learn(words.filter(pa.array(new)))
        return slots

    def _learn(self, words: pa.Array) -> None:
        """Encode words in long lines, one word between two newlines, and cut the ids there."""
        plain = np.asarray(pc.match_substring_regex(words, rf"^ ?[^{_SPACES}]+$"))
        order, sizes, ids = [np.flatnonzero(plain), np.flatnonzero(~plain)], [], []
        for i in range(0, len(order[0]), _JOINED):
            some = words.take(pa.array(order[0][i:i + _JOINED])).to_pylist()
            line = self.encode_whole(["\n".join([*some, ""])])[0]
            is_end = line == self.newline
            sizes.append(np.diff(np.flatnonzero(is_end), prepend=-1) - 1)
            ids.append(line[~is_end])
        rest = self.encode_whole(words.take(pa.array(order[1])).to_pylist())
        sizes.append(np.fromiter(map(len, rest), np.int64, len(rest)))
        new = np.concatenate(sizes)
        starts = len(self.ids) + np.cumsum(new) - new
        back = np.argsort(np.concatenate(order))
        self.starts = np.concatenate([self.starts, starts[back]])
        self.sizes = np.concatenate([self.sizes, new[back]])
        self.ids = np.concatenate([self.ids, *ids, *rest])
        self.words = pa.concat_arrays([self.words, words])


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer definition, kept for later tasks of the same Python worker."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]
