"""Packing documents into training sequences in their order, with little padding."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.tokens import encoder
from windrose.llm.words import in_parts

#: What a cut costs, in tokens of padding that one would accept to avoid it.
SENTENCE_CUT, WORD_CUT = 4, 64
#: Sentences of more tokens may also be cut inside, every so many tokens.
LONG_SENTENCE = 256
#: Tokens that a task packs at a time.
CHUNK = 1 << 20


def cut_points(ids: np.ndarray, documents: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end, and what it costs there.

    ``documents`` holds the position after each document. Sentences end at their
    last token; long ones may be cut inside.
    """
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_CUT
    cost[documents] = cost[0] = 0
    at = np.flatnonzero(cost >= 0)
    for i in np.flatnonzero(np.diff(at) > LONG_SENTENCE):
        cost[at[i] + LONG_SENTENCE : at[i + 1] : LONG_SENTENCE] = WORD_CUT
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def best_cuts(at: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """The cuts, first and last position included, with the least padding plus cutting costs.

    The best cost up to position ``i`` is ``cost[i] + length - at[i]`` plus the least
    ``best[j] + at[j]`` over the positions ``j`` that one sequence reaches back to. A
    queue that is kept in ascending order has that least value at its head.
    """
    positions, costs = at.tolist(), cost.tolist()
    previous, queue = [0] * len(positions), deque([(0, 0, 0)])
    for i in range(1, len(positions)):
        here = positions[i]
        while queue[0][1] < here - length:
            queue.popleft()
        value, _, previous[i] = queue[0]
        value += costs[i] + length  # this is best[i] + at[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    cuts, i = [positions[-1]], len(positions) - 1
    while i:
        i = previous[i]
        cuts.append(positions[i])
    return cuts[::-1]


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``length`` ids.

    ``tokenizer`` is the path of a byte-level vocabulary for the tokenizers library.
    A document is its ids followed by ``end_id``; a null or empty text is that id
    alone. Documents stay in the order in which tasks read them, each id lies in
    exactly one piece, and sequences end at documents or sentences where that costs
    less padding than it saves. Returns a row per piece: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    with ``with_ids`` the ``ids`` themselves. Rows that repeat a document are packed
    again; other columns are ignored; an empty table gives an empty result.

    Each task packs what it reads, so ``docs`` should be a stored table: its tasks
    then read the same rows if they run again.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def pieces(doc_ids: list[int], encoded: list[np.ndarray], first_sequence: int) -> tuple[list[list], int]:
        ids = np.concatenate(encoded)
        ends = np.cumsum([len(e) for e in encoded])
        cuts = best_cuts(*cut_points(ids, ends, encoder(name).ends_sentence), length)
        edges = np.union1d(cuts, ends)
        starts = np.concatenate([[0], edges[:-1]]).astype(np.int64) if edges[0] else edges[:-1]
        stops = edges[edges > 0]
        document = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right") - 1
        doc_start = np.concatenate([[0], ends])[document]
        data = ids.tobytes()
        columns = [
            np.array(doc_ids, object)[document].tolist(),
            (starts - doc_start).tolist(),
            (stops - starts).tolist(),
            [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, stops)],
            (ends[document] - doc_start).tolist(),
            (sequence + first_sequence).tolist(),
            (starts - np.array(cuts)[sequence]).tolist(),
        ]
        if with_ids:
            columns.append([ids[a:b].astype(np.int32) for a, b in zip(starts, stops)])
        return columns, first_sequence + len(cuts) - 1

    schema = _PIECES + (", ids array<int>" if with_ids else "")
    names = [part.split()[0] for part in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = encoder(name), np.array([end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 32
        waiting, encoded, tokens = [], [], 0

        def batch() -> pa.RecordBatch:
            nonlocal sequence
            columns, sequence = pieces(waiting, encoded, sequence)
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for ids, texts in in_parts(batches):
            for doc_id, text in zip(ids, texts):
                waiting.append(doc_id)
                encoded.append(np.concatenate([vocabulary.encode(text or ""), end]))
                tokens += len(encoded[-1])
                if tokens >= CHUNK:
                    yield batch()
                    waiting, encoded, tokens = [], [], 0
        if waiting:
            yield batch()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
