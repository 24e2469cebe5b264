"""Token ids of texts, by a byte-level vocabulary that every task loads once."""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
import tiktoken
from pyspark import SparkFiles
from tokenizers import Tokenizer

#: Words whose ids a task remembers from its latest texts, and as many again from before.
REMEMBERED = 400_000

# A space that joins other white space into one token.
_JOINED_SPACE = re.compile(r" (?:\s|\Z)|\s ")
# How byte-level vocabularies of this family split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Scripts up to here mean the same to both libraries whatever their Unicode version.
_LATIN_END = "\u024f"


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder(dict):
    """Token ids of a text, as little-endian 32-bit numbers.

    The vocabulary never joins a word to what stands before its leading space, so
    each word is encoded once and remembered. Latin words are merged by tiktoken from
    the same vocabulary, several times as fast; all else goes to tokenizers, as do
    texts that spell out a special token, which is one id there.
    """

    def __init__(self, model: str):
        super().__init__()
        self.before: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(model)
        letters, special = _byte_letters(), self.tokenizer.get_added_tokens_decoder()
        self.special = [str(token.content) for token in special.values()]
        strings = {i: bytes(map(letters.__getitem__, s)) for s, i in self.tokenizer.get_vocab().items() if i not in special}
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_sentence[[i for i, s in strings.items() if s.endswith((b".", b"!", b"?", b"\n"))]] = True
        ranks = {s: i for i, s in strings.items()}
        self.latin = tiktoken.Encoding("latin", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def plain(self, text: str) -> bytes:
        if text.isascii() or max(text) <= _LATIN_END:
            return array("I", self.latin(text)).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        ids = self[word] = self.before.get(word) or self.plain(" " + word)
        return ids

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if _JOINED_SPACE.search(text):
            return np.frombuffer(self.plain(text), "<u4")
        first, *words = text.split(" ")
        return np.frombuffer(self.plain(first) + b"".join(map(self.__getitem__, words)), "<u4")


@cache
def encoder(name: str) -> Encoder:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Encoder(file.read())
