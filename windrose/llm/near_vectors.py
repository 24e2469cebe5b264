"""Near-duplicate vectors by sorted passes over random projections.

Each pass orders all vectors by the signs of their projections on random
directions, read as one long word, and compares every vector with its neighbours
in that order. Vectors at a small angle agree in most signs, so they come to lie
close together in some pass. Where many vectors point the same way, signs tell
fewer of them apart; the sorted keys show how many signs that takes, and vectors
for which the passes were too few go through more, or are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.llm.components import connected_components
from windrose.llm.vectors import finite, matrix, width
from windrose.session import materialize

#: Each vector is compared with at least so many neighbours on either side.
WINDOW = 256
#: Signs that make up the sort key of a pass.
SIGNS = 62
#: Odds with which a pair may be overlooked.
MISSED = 0.001
#: Vectors on either side when all are compared with each other.
SIDE = 4096


def agreement(cosine: float) -> float:
    """The share of signs in which two vectors at ``cosine`` agree."""
    return 1 - math.acos(cosine) / math.pi


def passes_for(vectors: int, cosine: float, missed: float = MISSED) -> int:
    """Passes after which a pair at exactly ``cosine`` is overlooked with odds of ``missed``.

    A pair meets in a pass if it shares the signs that narrow the table to one
    window. This counts on signs that halve the table, as they do unless many
    vectors point the same way.
    """
    meets = agreement(cosine) ** math.log2(max(2.0, 2 * vectors / WINDOW))
    return math.ceil(math.log(missed) / math.log(1 - meets))


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _roots(unit: np.ndarray, columns: np.ndarray, cosine: float) -> np.ndarray:
    """A common number for vectors that are linked through those at ``columns``."""
    root = np.arange(len(unit))
    for start in range(0, len(columns), WINDOW):
        strip = columns[start : start + WINDOW]
        near = (unit[strip] @ unit.T) >= cosine
        for j in np.flatnonzero(near.sum(axis=1) > 1):
            joined = np.unique(root[near[j]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = root[strip[j]]
    return root


def _shared_signs(keys: np.ndarray, other: int) -> np.ndarray:
    """How many signs each key has in common with another one before they differ."""
    return SIGNS - np.searchsorted(1 << np.arange(SIGNS, dtype=np.int64), keys ^ other, side="right")


def _sorted_passes(vectors: DataFrame, components: int, cosine: float, passes: int, drawn: int) -> DataFrame:
    """Links (``a``, ``b``) that ``passes`` find, and the signs that each vector took.

    Rows without ``b`` say how many signs (``signs``) set vector ``a`` apart, on one
    side in one pass, from all that it was not compared with. ``drawn`` numbers the
    directions, so that each call can have its own.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng([4, drawn]).standard_normal((components, passes * SIGNS))
        weights = 1 << np.arange(SIGNS, dtype=np.int64)[::-1]
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                signs = matrix(part.column("vector"), components) @ directions > 0
                key = signs.reshape(part.num_rows * passes, SIGNS) @ weights
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.tile(np.arange(passes, dtype=np.int32), part.num_rows)),
                        pa.array(key),
                        pa.array(np.repeat(part.column("node").to_numpy(), passes)),
                    ],
                    ["pass", "key", "node"],
                )

    ordered = vectors.mapInArrow(keys, "pass int, key long, node long")
    ordered = ordered.repartitionByRange("pass", "key", "node").sortWithinPartitions("pass", "key", "node")
    # Written down with its order, which a second run of the range partitioning could change.
    ordered = materialize(
        ordered.select("pass", "key", "node", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("at"))
    )
    pieces = ordered.groupBy("pass", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("pass").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("pass", "piece", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    block = F.floor((F.col("at") - F.col("first") + F.col("before")) / WINDOW)
    blocks = ordered.join(pieces, ["pass", "piece"]).select("pass", "key", "node", block.alias("own"))
    # Each block meets itself and the next one.
    blocks = blocks.select("pass", "key", "node", "own", F.explode(F.array("own", F.col("own") + 1)).alias("block"))

    def neighbours(group: pa.Table) -> pa.Table:
        nodes, own, keys = (group.column(c).to_numpy() for c in ("node", "own", "key"))
        here = own == group.column("block").to_numpy()
        root = _roots(_unit(matrix(group.column("vector"), components)), np.flatnonzero(here), cosine)
        linked = root != np.arange(len(nodes))
        # What lies beyond the neighbouring block differs from a key no later than the end of that block does.
        signs = np.zeros(len(nodes), np.int64)
        if here.any() and not here.all():
            signs[here] = _shared_signs(keys[here], keys[~here].min()) + 1
            signs[~here] = _shared_signs(keys[~here], keys[here].max()) + 1
        return pa.table(
            {
                "a": np.concatenate([nodes[linked], nodes]),
                "b": pa.array([*nodes[root][linked].tolist(), *[None] * len(nodes)], pa.int64()),
                "pass": pa.array(np.full(linked.sum() + len(nodes), group.column("pass")[0].as_py()), pa.int32()),
                "signs": pa.array(np.concatenate([signs[linked], signs]), pa.int32()),
            }
        )

    return blocks.join(vectors, "node").groupBy("pass", "block").applyInArrow(neighbours, "a long, b long, pass int, signs int")


def _all_pairs(vectors: DataFrame, count: int, components: int, cosine: float) -> DataFrame:
    """Links (``a``, ``b``) from comparing all of ``count`` vectors with each other, block by block."""
    blocks = -(-count // SIDE)
    own = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    cells = vectors.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = cells.select("node", "vector", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(cell: pa.Table) -> pa.Table:
        nodes = cell.column("node").to_numpy()
        low = cell.column("own").to_numpy() == cell.column("low").to_numpy()
        root = _roots(_unit(matrix(cell.column("vector"), components)), np.flatnonzero(low), cosine)
        return pa.table({"a": nodes, "b": nodes[root]}).filter(pa.array(root != np.arange(len(nodes))))

    return cells.groupBy("low", "high").applyInArrow(compare, "a long, b long")


def _links(distinct: DataFrame, count: int, components: int, cosine: float) -> DataFrame:
    """Links (``a``, ``b``) that join the vectors of each group."""
    share, enough = agreement(cosine), math.log(MISSED)
    waiting, passes, done = distinct.select("node", "vector", F.lit(0.0).alias("odds")), passes_for(count, cosine), 0
    most, links = passes, None
    while True:
        found = materialize(_sorted_passes(waiting.select("node", "vector"), components, cosine, passes, done))
        done += passes
        new = found.where("b is not null").select("a", "b")
        links = new if links is None else links.union(new)
        # Vectors that share all signs with others outside their window may not meet at all.
        overlooked = F.when(F.col("signs") > SIGNS, 0.0).otherwise(F.log1p(-F.pow(F.lit(share), F.col("signs"))))
        taken = found.where("b is null").repartition("a").groupBy("a", "pass").agg(F.max("signs").alias("signs"))
        taken = taken.groupBy(F.col("a").alias("node")).agg(F.sum(overlooked).alias("more"))
        waiting = waiting.join(taken, "node").select("node", "vector", (F.col("odds") + F.col("more")).alias("odds"))
        waiting = materialize(waiting.where(F.col("odds") > enough))
        left, odds = waiting.agg(F.count(F.lit(1)), F.avg("odds")).first()
        if not left:
            return links
        further = 2 * done * (enough / min(odds, -1e-9) - 1)
        # A pass compares each vector with about three windows.
        if left / 2 <= 3 * WINDOW * further or left <= SIDE:
            return links.union(_all_pairs(waiting.select("node", "vector"), left, components, cosine))
        passes = min(most, math.ceil(further))


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether that
    is its own). Vectors that are null, empty or all zero, or hold a null or
    non-finite component, link with nothing; shorter vectors count as ending in
    zeros. Equal vectors are searched once, with their number. Other columns are
    ignored; an empty table gives an empty result.

    The passes find the groups. Links are then counted between blocks of each
    group, so that a dense group larger than the window is counted in full.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    usable = finite("vector") & F.exists("vector", lambda x: x != 0)
    distinct = materialize(
        rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    n, components = distinct.count(), width(distinct, "vector")
    links = _links(distinct, n, components, cosine)
    groups = connected_components(links)
    groups = materialize(groups.union(groups.select(F.col("component").alias("node"), "component").distinct()))

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / (2 * WINDOW)).cast("int").alias("blocks"))
    cells = groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select(
        "component", "node", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def count(cell: pa.Table) -> pa.Table:
        nodes, copies = cell.column("node").to_numpy(), cell.column("copies").to_numpy()
        high = cell.column("own").to_numpy() != cell.column("low").to_numpy()
        near = (unit := _unit(matrix(cell.column("vector"), components))) @ unit.T >= cosine
        if cell.column("low")[0].as_py() != cell.column("high")[0].as_py():
            near &= high[:, None] != high
        np.fill_diagonal(near, False)
        return pa.table({"node": nodes, "links": near @ copies})

    counted = (
        cells.join(distinct, "node")
        .groupBy("component", "low", "high")
        .applyInArrow(count, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    classes = distinct.join(groups, "node", "left").join(counted, "node", "left")
    classes = classes.select(
        "vector",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    found = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(classes, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
