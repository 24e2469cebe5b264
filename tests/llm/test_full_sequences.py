"""Packing into the fewest sequences. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from windrose.llm import full_sequences


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_the_fullest_combination_is_found():
    rng = random.Random(1)
    for _ in range(300):
        pieces = sorted((rng.randrange(1, 30) for _ in range(rng.randrange(9))), reverse=True)
        room = rng.randrange(60)
        best = max(s for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n) if (s := sum(c)) <= room)
        counts = Counter(pieces)
        taken = full_sequences.fullest(counts, room)
        assert sum(size * n for size, n in taken.items()) == best
        assert all(n <= counts[size] for size, n in taken.items())


def test_all_pieces_are_used_and_hardly_any_room_is_left():
    rng = random.Random(2)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    filled = full_sequences.fill_sequences(counts, 2048)
    used = Counter()
    for times, taken in filled:
        assert times > 0 and sum(size * n for size, n in taken.items()) <= 2048
        used.update({size: times * n for size, n in taken.items()})
    assert used == counts
    tokens = sum(size * n for size, n in counts.items())
    assert sum(times for times, _ in filled) <= -(-tokens // 2048) * 1.002
    # A thousand times the corpus takes no more combinations than its lengths allow.
    more = full_sequences.fill_sequences({size: 1000 * n for size, n in counts.items()}, 2048)
    assert len(more) < 5 * len(counts)


def test_pieces_make_up_the_documents_and_fill_sequences(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    rng = random.Random(3)
    parts = ["one", " two", "\n", " ", "é", "привет", "12", ". ", "<|endoftext|>", " x" * 50]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)] + [None, "", " ", "a b " * 4000, "same"] + ["same"] * 300
    rows = [(i if i < 700 else 3, t, 0, "r") for i, t in enumerate(texts)] + [(None, "no id", 0, "r")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int, rank string")
    pieces = full_sequences.pack_fully(df, vocabulary, length=256, with_ids=True).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), tuple(ids[a:b])] += 1
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32, tuple(p.ids)) for p in pieces) == expected
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for found in sequences.values():
        found.sort()
        assert [o for o, _ in found] == np.cumsum([0, *(n for _, n in found)])[:-1].tolist()
        assert sum(n for _, n in found) <= 256
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 256) + 1


def test_an_empty_table_and_plain_columns(spark, vocabulary):
    df = spark.createDataFrame([(1, None)], "doc_id long, text string")
    row = full_sequences.pack_fully(df, vocabulary).first()
    assert row.asDict() == {
        "doc_id": 1, "piece": 0, "start": 0, "length": 1, "ids_crc32": zlib.crc32(bytes(4)), "sequence_id": 0, "offset": 0,
    }
    assert full_sequences.pack_fully(df.limit(0), vocabulary).count() == 0
