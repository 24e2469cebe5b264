"""A hash tree over a dataset, by which any row can be checked against one root.

Each row's digest is a leaf of its group's tree, and the groups' roots are the leaves
of the tree above them. In a level, nodes stand in runs of ``FAN_OUT``: lags and leads
show each node its siblings, and the first node of a run hashes all of them to the
parent. Every run is a window of its own, so a group may hold most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.operators.sequence import number_within
from windrose.session import materialize

#: Nodes that share a parent.
FAN_OUT = 16
_SIBLINGS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values as text, each with its length in bytes; ``-`` stands for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*parts), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the run of each node (``run``), whether it has no siblings left to meet (``top``), and its siblings' digests."""
    runs = Window.partitionBy("tree", "run")
    slot, size, in_order = F.col("pos") % FAN_OUT, F.count("*").over(runs), runs.orderBy("pos")
    steps = range(1, FAN_OUT)
    before = [F.when(slot >= k, F.lag("hash", k).over(in_order)) for k in reversed(steps)]
    after = [F.when(slot + k < size, F.lead("hash", k).over(in_order)) for k in steps]
    return nodes.withColumn("run", F.floor(F.col("pos") / FAN_OUT)).select(
        "*", ((F.col("run") == 0) & (size == 1)).alias("top"), F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")
    )


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to each node (``tree``, ``pos`` from 0, ``hash``) the siblings on its way up.

    ``finish`` gets the top node of each tree, with ``tree``, ``pos`` and ``hash``. It
    returns them with ``siblings`` further up, and with other columns that all nodes of
    the tree take over.
    """
    levels, last = [nodes], nodes.agg(F.max("pos")).first()[0] or 0
    while last:
        found = _with_siblings(levels[-1]).where(F.col("pos") % FAN_OUT == 0)
        # A tree that is done goes on unchanged until the largest one is.
        parent = F.when(F.col("top"), F.col("hash")).otherwise(F.sha2(F.concat("hash", "after"), 256))
        levels.append(materialize(found.select("tree", F.col("run").alias("pos"), parent.alias("hash"))))
        last //= FAN_OUT
    # Stored level by level, as each is a sort and a join, and all at once would fill the memory of a task.
    above = materialize(finish(levels[-1].select("tree", "pos", "hash")))
    if len(levels) == 1:
        return nodes.join(above.drop("hash"), ["tree", "pos"])
    for level in reversed(levels[:-1]):
        own = F.when(F.col("top"), F.array().cast(_SIBLINGS)).otherwise(F.array(F.struct("before", "after")))
        found = _with_siblings(level).withColumn("own", own).drop("top", "before", "after")
        upper = above.drop("hash").withColumnsRenamed({"pos": "run", "siblings": "upper"})
        joined = found.join(upper, ["tree", "run"])
        above = joined.withColumn("siblings", F.concat("own", "upper")).drop("run", "own", "upper")
        above = above if level is nodes else materialize(above)
    return above


def _join_trees(tops: DataFrame) -> DataFrame:
    """The tree above the groups' trees, in the order of their names."""
    ordered = number_within(tops.select("tree", "hash"), [], ["tree"], "place")
    leaves = ordered.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("pos"), "hash", F.col("tree").alias("group"))
    root = lambda top: top.select("tree", "pos", F.array().cast(_SIBLINGS).alias("siblings"), F.col("hash").alias("root"))
    return _prove(materialize(leaves), root).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), "siblings", F.col("hash").alias("subroot"), "root"
    )


def fold(digest: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and the siblings on its way up."""
    return F.aggregate(siblings, digest, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def manifest(rows: DataFrame, values: Sequence[str], key: str = "doc_id", group: str = "source", received: dict[str, str] | None = None) -> DataFrame:
    """The digest of every row, its way to the root, and whether a received copy still agrees.

    ``values`` are the columns that a row's digest covers. A tree has the rows of one
    ``group`` (null is a group, too, and comes first) in ascending order of ``key``, null
    first, and rows with equal keys in the order of their digests. ``received`` names,
    for some of ``values``, the columns that hold what arrived elsewhere. Returns ``key``,
    ``leaf``, ``siblings`` (digests before and after the row's own in each run on its way
    up), ``subroot`` of the group, ``root`` of all, ``folded_root``, as it follows from
    the received values, and ``verified``: whether that is the root. Rows that are equal
    are all listed; other columns are ignored; an empty table gives an empty result.
    """
    received = received or {}
    # A group's name in the tree: never null, and in the order of the groups.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    digests = rows.select(
        tree.alias("tree"), F.col(key).alias("key"), row_digest(*[F.col(v) for v in values]).alias("hash"),
        row_digest(*[F.col(received.get(v, v)) for v in values]).alias("arrived"),
    )
    placed = number_within(materialize(digests), ["tree"], ["key", "hash", "arrived"], "place")
    leaves = placed.select("tree", (F.col("place") - 1).alias("pos"), "key", "hash", "arrived")
    proved = _prove(materialize(leaves), _join_trees).withColumn("folded_root", fold(F.col("arrived"), F.col("siblings")))
    return proved.select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), "siblings", "subroot", "root", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def siblings_digest(siblings: Column) -> Column:
    """One SHA-256 over all siblings on a row's way up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
