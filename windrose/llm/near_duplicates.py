"""Near-duplicate documents by MinHash signatures from one circularly shifted permutation.

A text is the set of its five-word shingles. A first permutation scatters the
shingles over a fixed circle of positions; a second one, shifted by one position
for each coordinate, ranks them, so a whole signature comes from one table.
Signatures are cut into bands; texts that agree in a band are compared on their
full sets, and texts at or above the similarity are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.components import connected_components
from windrose.llm.words import in_parts, mixed, shingles
from windrose.session import materialize

#: Positions on the circle that the permutations act on (a power of two).
CIRCLE_BITS = 22
#: 20 bands of 5 coordinates find a pair of similarity 0.85 with all but 1 in 100,000
#: odds, and one of 0.8 with all but 1 in 2,500.
BANDS, ROWS = 20, 5
#: Texts of one band group compared in one task with as many others.
BLOCK = 256


@cache
def _ranks(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The second permutation, continued around the circle, and its inverse."""
    order = np.random.default_rng(20).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order), dtype=np.uint32)
    return np.concatenate([order, order[:coordinates]]), inverse


def signature(items: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """For each shift of the permutation, the item of a sorted set that it ranks first."""
    ranks, inverse = _ranks(coordinates)
    shifted = np.lib.stride_tricks.sliding_window_view(ranks, coordinates)
    # The items are hashes already scattered one to one; their leading bits are positions.
    at = (items >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    least = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(at), 4096):
        np.minimum(least, shifted[at[start : start + 4096]].min(axis=0), out=least)
    position = (inverse[least].astype(np.int64) - np.arange(coordinates)) % (1 << CIRCLE_BITS)
    return items[np.searchsorted(at, position)]


def band_keys(items: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature(items, bands * rows).reshape(bands, rows).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in in_parts(batches):
        sets = [shingles(t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(mixed(s + np.uint64(len(s))).sum().view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in in_parts(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([shingles(t).tobytes() for t in texts], pa.binary())],
            ["node", "items"],
        )


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up all sets linked across the two sides (or within the only one).

    Two sets are linked if 100 * intersection >= percent * union. Pairs that
    earlier links already join are not listed again.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    root, found = np.arange(len(sets)), []
    own = np.zeros(len(items), np.int64)
    for i in range(len(sets)):
        others = side != side[i] if side.any() else np.arange(len(sets)) > i
        others &= (root != root[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if not others.any() or (side.any() and side[i]):
            continue
        mine = items[starts[i] : starts[i] + sizes[i]]
        own[mine] = 1
        shared = np.add.reduceat(own[items], starts)
        own[mine] = 0
        for j in np.flatnonzero(others & (100 * shared >= percent * (sizes + sizes[i] - shared))):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                found.append((i, int(j)))
    return found


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns a row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether that
    is its own). Null and blank texts have an empty set and stand alone. Equal
    texts, and texts with equal sets, are one member of the search, so exact copies
    cost nothing further. Rows that repeat an id count as one document. Other
    columns are ignored; an empty table gives an empty result.

    A band group of any size is cut into blocks of ``BLOCK`` distinct texts, and
    each task compares two blocks, so that no group meets whole in one place.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = materialize(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key long, bands array<long>")
    )
    distinct = (
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    distinct = materialize(distinct)
    banded = distinct.select("node", F.explode("bands").alias("band"))
    # Groups with the same members in several bands are compared once.
    groups = (
        banded.groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"))
        .where("n > 1")
        .groupBy("members", "n")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    members = materialize(banded.join(groups, "band"))
    own = F.pmod(F.xxhash64("node", "band"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = members.withColumn("own", own).select("band", "node", "own", other.alias("other"))
    cells = cells.select(
        "band", "node", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    needed = members.select(F.col("node").alias("doc_id")).distinct()
    sets = texts.join(needed, "doc_id", "left_semi").mapInArrow(_sets, "node long, items binary")

    def compare(cell: pa.Table) -> pa.Table:
        nodes = cell.column("node").to_numpy()
        side = (cell.column("own").to_numpy() != cell.column("low").to_numpy()).astype(np.int8)
        items = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell.column("items")]
        diagonal = cell.column("low")[0].as_py() == cell.column("high")[0].as_py()
        links = linked(items, side, percent) if diagonal or side.any() else []
        return pa.table(
            {"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())}
        )

    links = cells.join(sets, "node").groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")
    found = connected_components(links)
    sketched = sketches.select("doc_id", "n_shingles", "set_key")
    grouped = sketched.join(distinct.select("set_key", "node"), "set_key", "left").join(found, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
