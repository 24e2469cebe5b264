"""Tumbling and sliding event-time window counts.

Windows are half-open ``[start, end)`` and aligned to the epoch; a window
that holds no row produces nothing.

Sliding windows are counted with *panes*: rows are first counted per
slide-sized pane (a partial hash aggregate before the shuffle). Each pane count
then enters a running sum where its first window ends and leaves it after its
last one, and the sums are written out for every window end between two changes.
Native ``window(ts, size, slide)`` would instead copy every raw row once per
window it belongs to (720 copies for 1 h sliding by 5 s).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.timecols import bucket_end, bucket_of, bucket_start, duration_micros


def tumbling_counts(
    df: DataFrame,
    size: str,
    keys: Sequence[str] = (),
    ts: str = "ts",
    count_col: str = "cnt",
    with_start: bool = False,
) -> DataFrame:
    """Rows per epoch-aligned tumbling window and key: keys, [window_start], window_end, cnt."""
    size_us = duration_micros(size)
    b = bucket_of(ts, size_us).alias("_bucket")
    agg = df.groupBy(*keys, b).agg(F.count(F.lit(1)).alias(count_col))
    cols = list(keys)
    if with_start:
        cols.append(bucket_start(F.col("_bucket"), size_us).alias("window_start"))
    cols.append(bucket_end(F.col("_bucket"), size_us).alias("window_end"))
    return agg.select(*cols, count_col)


def sliding_counts(
    df: DataFrame,
    size: str,
    slide: str,
    keys: Sequence[str] = (),
    ts: str = "ts",
    count_col: str = "cnt",
    tasks: int | None = None,
) -> DataFrame:
    """Rows per sliding window and key: keys, window_end, cnt.

    A window of length ``size`` starts at every multiple of ``slide``; each row
    lies in ``size / slide`` windows. ``size`` must be a multiple of ``slide``.
    Where there are many different keys, ``tasks`` says how many tasks share them.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    k = size_us // slide_us
    rows = df.select(*keys, bucket_of(ts, slide_us).alias("_pane"))
    if tasks:
        rows = rows.repartition(tasks, *keys, "_pane")
    panes = rows.groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_c"))
    # Window ends are cut into blocks of k, so that a running sum covers 2k panes at most
    # however long the log is. A pane counts towards k ends in a row: the rest of the block
    # in which the first of them lies, and the beginning of the next block.
    first, c = F.col("_pane") + 1, F.col("_c")
    block = F.floor(first / k).cast("long")
    change = lambda b, at, n: F.struct(b.alias("_block"), at.alias("_at"), n.alias("_n"))
    following = (block + 1) * k
    changes = F.when(first == block * k, F.array(change(block, first, c))).otherwise(
        F.array(change(block, first, c), change(block + 1, following, c), change(block + 1, first + k, -c))
    )
    changed = panes.select(*keys, F.inline(changes))
    if tasks:
        # A task gets all keys of a few windows, not a few keys of all windows: a ranking
        # then keeps few rows per task, however long the log is.
        changed = changed.repartitionByRange(tasks, "_block", *keys)
    steps = changed.groupBy(*keys, "_block", "_at").agg(F.sum("_n").alias("_n"))
    in_order = Window.partitionBy(*keys, "_block").orderBy("_at")
    steps = steps.select(
        *keys, "_at",
        F.sum("_n").over(in_order).alias(count_col),
        F.coalesce(F.lead("_at").over(in_order), (F.col("_block") + 1) * k).alias("_next"),
    )
    counted = steps.where(F.col(count_col) > 0).select(
        *keys, F.explode(F.sequence("_at", F.col("_next") - 1)).alias("_end_pane"), count_col
    )
    return counted.select(
        *keys,
        F.timestamp_micros(F.col("_end_pane") * F.lit(slide_us)).alias("window_end"),
        count_col,
    )


def sliding_window_ends(ts: Column | str, size: str, slide: str) -> Column:
    """Array of the ends of every sliding window holding ``ts`` (for per-row fan-out)."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    k = size_us // slide_us
    p = bucket_of(ts, slide_us)
    return F.transform(
        F.sequence(p + 1, p + F.lit(k)), lambda e: F.timestamp_micros(e * F.lit(slide_us))
    )


def tumbling_end(ts: Column | str, size: str) -> Column:
    size_us = duration_micros(size)
    return bucket_end(bucket_of(ts, size_us), size_us)
