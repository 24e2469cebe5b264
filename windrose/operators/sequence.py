"""Ordered numbering and previous-row lookups that stay balanced under skew.

``row_number()`` over ``Window.partitionBy(g)`` sends a whole group to one
task. When one group can hold a large share of all rows (one hour of a busy
site, one hot shard, the whole table for a global sort), these helpers range
partition the rows on ``(group, order)`` instead, so a hot group is split
across many tasks, and then stitch the pieces together with a small table
holding one row per (partition, group) pair.

The ranges come from a sample, and partitions may be merged at run time, so a
second run of the same partitioning can cut elsewhere. The rows are therefore
stored once with the number of their piece and their place in it, and both the
rows and the table of pieces are read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.session import materialize

_PID = "_pid"
_LOCAL = "_local"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _ranged(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], partitions: int | None):
    keys = _cols(group) + _cols(order)
    if partitions is None:
        ranged = df.repartitionByRange(*keys)
    else:
        ranged = df.repartitionByRange(partitions, *keys)
    ranged = ranged.sortWithinPartitions(*keys)
    # monotonically_increasing_id is (partition << 33) + position within the
    # partition; after the sort the position is the local order.
    mid = F.monotonically_increasing_id()
    return materialize(
        ranged.select(
            "*",
            F.spark_partition_id().alias(_PID),
            (mid - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_LOCAL),
        )
    )


def _join_pieces(rows: DataFrame, pieces: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each row with the other columns of its piece; a null group is a group like any other."""
    keys = [_PID, *group]
    named = pieces.withColumnsRenamed({k: f"_piece_{k}" for k in keys})
    same = F.col(_PID) == F.col(f"_piece_{_PID}")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_piece_{g}"))
    return rows.join(named, same, "left")


def _by_piece(ranged: DataFrame, group: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows with ``_key``, their piece and group (null or not), of which each is in one partition."""
    keyed = ranged.withColumn("_key", F.struct(_PID, *group))
    return keyed.repartition(partitions, "_key") if partitions else keyed


def _join_by_key(rows: DataFrame, pieces: DataFrame, group: Sequence[str], partitions: int | None) -> DataFrame:
    """Like ``_join_pieces`` for rows of ``_by_piece``, which stay where they are."""
    pieces = _by_piece(pieces, group, partitions).drop(_PID, *group).withColumnRenamed("_key", "_piece_key")
    return rows.join(pieces, F.col("_key") == F.col("_piece_key"), "left")


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    out: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group, in ``order``.

    ``order`` must be a total order within the group (end it with a unique
    column) for the numbering to be deterministic.
    """
    ranged = _ranged(df, group, order, partitions)
    pieces = ranged.groupBy(_PID, *group).agg(
        F.min(_LOCAL).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        _PID, *group, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    joined = _join_pieces(ranged, pieces, group)
    return joined.select(
        *df.columns,
        (F.col(_LOCAL) - F.col("_first") + F.col("_before") + 1).alias(out),
    )


def previous_in_order(
    df: DataFrame,
    order: Sequence[str | Column],
    carry: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the values of the row just
    before in the global ``order`` (null for the first row).

    Rows are range partitioned on ``order``; within a partition ``lag`` does the
    work, and the first row of each partition takes the last row of the nearest
    earlier non-empty partition from a table of one row per partition.
    """
    ranged = _ranged(df, [], order, partitions)
    w = Window.partitionBy(_PID).orderBy(_LOCAL)
    local = ranged.select(
        "*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry]
    )
    last = ranged.groupBy(_PID).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(_LOCAL)).alias("_last")
    )
    wp = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a single-partition window over it is tiny.
    carry_in = last.select(
        F.col(_PID), F.last("_last", ignorenulls=True).over(wp).alias("_carry")
    )
    joined = local.join(F.broadcast(carry_in), on=_PID, how="left")
    first = F.col(_LOCAL) == 0
    return joined.select(
        *df.columns,
        *[
            F.when(first, F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
            for c in carry
        ],
    )


def running_max_before(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly earlier in ``order``
    (null for the first row). Used for arrival-order watermarks.

    Rows are range partitioned on ``order``; a running maximum inside each
    partition is combined with the maxima of all earlier partitions, which form
    a table of one row per partition.
    """
    ranged = _ranged(df, [], [order], partitions)
    w = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", F.max(value).over(w).alias("_local_max"))
    per_part = ranged.groupBy(_PID).agg(F.max(value).alias("_pmax"))
    wp = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_part.select(_PID, F.max("_pmax").over(wp).alias("_carry"))
    joined = local.join(F.broadcast(carry_in), on=_PID, how="left")
    return joined.select(*df.columns, F.greatest("_local_max", "_carry").alias(out))


def fill_forward(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row within its group.

    Used to attach each line of a file to the statement header above it. A
    large group (one huge file) is split over range partitions; each partition
    fills locally and takes the value carried out of earlier partitions from a
    table of one row per (partition, group).
    """
    ranged = _ranged(df, group, order, partitions)
    w = (
        Window.partitionBy(_PID, *group)
        .orderBy(_LOCAL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = ranged.select("*", F.last(value, ignorenulls=True).over(w).alias("_local_fill"))
    # max_by passes over rows whose order is null, here those without a value.
    filled = F.when(F.col(value).isNotNull(), F.col(_LOCAL))
    pieces = ranged.groupBy(_PID, *group).agg(F.max_by(F.col(value), filled).alias("_plast"))
    wp = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = pieces.select(_PID, *group, F.last("_plast", ignorenulls=True).over(wp).alias("_carry"))
    joined = _join_pieces(local, carry, group)
    return joined.select(*df.columns, F.coalesce("_local_fill", "_carry").alias(out))


def lag_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str],
    depth: int,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<c>_lag<i>`` for i in 1..depth: the value of ``c`` i rows earlier within
    the group in ``order`` (null when there is no such row).

    Equivalent to ``lag(c, i).over(Window.partitionBy(group).orderBy(order))``,
    but a group holding a large share of the rows is split over range partitions:
    each piece lags locally, and its first rows take the last ``depth`` rows of
    the pieces before it from a table of at most ``depth`` rows per piece.
    """
    ranged = _ranged(df, group, order, partitions)
    w = Window.partitionBy("_key").orderBy(_LOCAL)
    local = _by_piece(ranged, group, partitions).select(
        "*",
        F.row_number().over(w).alias("_r"),
        *[F.lag(c, i).over(w).alias(f"_l_{c}_{i}") for c in cols for i in range(1, depth + 1)],
    )
    tail_w = Window.partitionBy(_PID, *group).orderBy(F.desc(_LOCAL))
    tails = (
        ranged.select(_PID, *group, _LOCAL, *cols, F.row_number().over(tail_w).alias("_t"))
        .where(F.col("_t") <= depth)
        .groupBy(_PID, *group)
        .agg(F.sort_array(F.collect_list(F.struct(_LOCAL, *cols))).alias("_tail"))
    )
    # Each earlier piece holds at least one row, so the last ``depth`` pieces suffice.
    wp = Window.partitionBy(*group).orderBy(_PID).rowsBetween(-depth, -1)
    carry = tails.select(_PID, *group, F.flatten(F.collect_list("_tail").over(wp)).alias("_carry"))
    joined = _join_by_key(local, carry, group, partitions)
    out = []
    for c in cols:
        for i in range(1, depth + 1):
            from_carry = F.try_element_at(F.col("_carry"), (F.col("_r") - F.lit(i) - 1).cast("int"))[c]
            out.append(
                F.when(F.col("_r") > i, F.col(f"_l_{c}_{i}")).otherwise(from_carry).alias(f"{c}_lag{i}")
            )
    return joined.select(*df.columns, *out)


def running_sum_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to and including this
    one in ``order``, split over range partitions like ``number_within``."""
    ranged = _ranged(df, group, order, partitions)
    w = Window.partitionBy("_key").orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    local = _by_piece(ranged, group, partitions).select("*", F.sum(value).over(w).alias("_local_sum"))
    pieces = ranged.groupBy(_PID, *group).agg(F.sum(value).alias("_piece"))
    wp = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(_PID, *group, F.coalesce(F.sum("_piece").over(wp), F.lit(0)).alias("_before"))
    joined = _join_by_key(local, pieces, group, partitions)
    return joined.select(*df.columns, (F.col("_local_sum") + F.col("_before")).alias(out))
