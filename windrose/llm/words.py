"""Words of a text as 64-bit hashes, and runs of words (shingles) as sets of hashes.

Letters A-Z are lower-cased and words are separated by ASCII white space; every
other character belongs to a word. All functions work on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, in text order."""
    n = len(hashes) - length + 1
    if n < 1:
        return hashes[:0]
    value = np.full(n, length, np.uint64)
    for i in range(length):
        value = value * _STEP + hashes[i : i + n]
    return mixed(value)


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """The sorted distinct runs of ``length`` words; a shorter text is one run of all its words."""
    hashes = word_hashes(split_words(text))
    return np.unique(runs(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[list[list]]:
    """The columns of each batch as Python lists of at most ``rows`` values."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(start, rows).columns]
