"""Packing documents into as few training sequences as possible, cutting only long ones.

Pieces of the same length are alike to a packer, so it needs only how many there are
of each length: a table that stays as small however large the corpus is. Sequences are
filled one after the other, each with its largest piece first and then with the
combination of other lengths that leaves the least slack, and a combination is used
again for as long as the pieces last. The pieces, numbered within their length, then
look up their places.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.tokens import encoder
from windrose.llm.words import in_parts
from windrose.operators.sequence import number_within
from windrose.session import materialize

#: Bits of a place's key below the length of the piece.
_RANK_BITS = 46


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length make up the most tokens that fit into ``room``.

    ``counts`` holds the pieces that are left, by descending length. Bit ``n`` of a
    number says whether ``n`` tokens can be reached. Of equally full combinations, the
    one with longer pieces is taken, as short ones are easier to place later.
    """
    reached, lengths, within = [1], [], (1 << room + 1) - 1
    for length, count in counts.items():
        if length > room or not count:
            continue
        now = reached[-1]
        for _ in range(min(count, room // length)):
            more = now | (now << length & within)
            if more == now:
                break
            now = more
        reached.append(now)
        lengths.append(length)
        if now >> room:
            break
    total, taken = reached[-1].bit_length() - 1, {}
    for length, before in zip(lengths[::-1], reached[-2::-1]):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def fill_sequences(counts: dict[int, int], length: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations that use up all pieces: (number of such sequences, pieces by length)."""
    left = {size: counts[size] for size in sorted(counts, reverse=True) if counts[size]}
    filled = []
    while left:
        largest = next(iter(left))
        left[largest] -= 1
        taken = fullest(left, length - largest)
        left[largest] += 1
        taken = {largest: 1 + taken.pop(largest, 0)} | taken
        times = min(left[size] // n for size, n in taken.items())
        filled.append((times, taken))
        for size, n in taken.items():
            left[size] -= times * n
            if not left[size]:
                del left[size]
    return filled


def _places(filled: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Per length and combination: key of the first piece, pieces a sequence, first sequence, offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, taken in filled:
        offset = 0
        for size, n in taken.items():
            rank = used.get(size, 0)
            rows.append((size << _RANK_BITS | rank, n, sequence, offset))
            used[size] = rank + times * n
            offset += size * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def pack_fully(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of ``length`` ids as it finds.

    ``tokenizer`` is the path of a byte-level vocabulary for the tokenizers library. A
    document is its ids followed by ``end_id``; a null or empty text is that id alone.
    Only documents of more than ``length`` ids are cut, into full pieces after a first
    one that may be shorter. Returns a row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` in the sequence, and with
    ``with_ids`` the ``ids`` themselves. Rows that repeat a document, or have no
    ``doc_id``, are packed like any other; other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = encoder(name), np.array([end_id], "<u4")
        for doc_ids, texts in in_parts(batches):
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                ids = np.concatenate([vocabulary.encode(text or ""), end])
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    row = doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())
                    rows.append((*row, ids[a:b].astype(np.int32)) if with_ids else row)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    # Stored, so that texts are encoded once although the pieces are counted and then numbered.
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema))
    # At most one row for each length.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(_places(fill_sequences(counts, length)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, per_sequence, first_sequence, first_offset = places.value
        for batch in batches:
            size = batch.column("length").to_numpy()
            key = size << _RANK_BITS | batch.column("rank").to_numpy() - 1
            at = np.searchsorted(keys, key, "right") - 1
            sequence, turn = np.divmod(key - keys[at], per_sequence[at])
            found = pa.array(first_sequence[at] + sequence), pa.array(first_offset[at] + turn * size)
            columns = [batch.column(c) for c in names[:5]] + [*found] + [batch.column(c) for c in names[5:]]
            yield pa.RecordBatch.from_arrays(columns, [*names[:5], "sequence_id", "offset", *names[5:]])

    ranked = number_within(pieces, ["length"], ["doc_id", "piece"], "rank")
    placed = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(place, placed + ", ids array<int>" * with_ids)
