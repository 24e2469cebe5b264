"""Totals per event-time window that streams keep from step to step.

A row counts towards a run of windows: from the first that is still open for it to the
last that holds it. Rows with the same run and keys are added up at once, so a window
that slides by seconds costs no more than one that doesn't slide. A step closes the
windows that the latest event time has passed, and keeps the rest of each run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrose.functions.timecols import duration_micros
from windrose.streaming.steps import ARRIVED, TIME, Step


def _floor(value: Column, unit: int) -> Column:
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


@dataclass(frozen=True)
class WindowTotals:
    """What is added up per window and keys, and what is given out when windows close.

    ``sums`` are the columns to add up; ``cnt``, the number of rows, always is. A window
    is open for a row until an earlier one has a time ``allowed`` after the window's end.
    ``closed`` turns totals (``window_end``, keys, sums, ``cnt``) into the rows of the
    output ``closed``; with ``early``, all open windows are given out after each step as
    well. Rows that are too late for all their windows go to the output ``late``, if they
    are asked for. With ``held``, rows are handed in with that delay.
    """

    size: str
    slide: str
    keys: tuple[str, ...] = ()
    sums: tuple[str, ...] = ()
    allowed: str = "0 ms"
    held: str = "0 ms"
    closed: Callable[[DataFrame], DataFrame] = lambda totals: totals
    early: bool = False
    late: tuple[str, ...] = ()

    def add(self, rows: DataFrame, step: Step) -> None:
        """Add the rows of a step, which have ``TIME`` and ``ARRIVED``."""
        slide = duration_micros(self.slide)
        pane = _floor(F.col(TIME), slide)
        last = pane + duration_micros(self.size) // slide
        # greatest() passes over nulls: nothing has arrived before the first row.
        first = F.greatest(pane + 1, _floor(F.col(ARRIVED) - duration_micros(self.allowed), slide) + 1)
        runs = rows.select("*", first.alias("_first"), last.alias("_last"))
        if self.late:
            step.emit("late", runs.where("_first > _last").select(*self.late))
        runs = self._added(runs.where("_first <= _last").withColumn("cnt", F.lit(1).cast("long")))
        done, limit = self._limit(step.before), self._limit(step.time)
        if step.number:
            kept = step.kept("windows", runs.schema).where(F.col("_last") > done)
            runs = self._added(kept.withColumn("_first", F.greatest("_first", F.lit(done + 1))).unionByName(runs))
        runs = step.keep("windows", runs)
        due = runs.where(F.col("_first") <= limit).withColumn("_last", F.least("_last", F.lit(limit)))
        step.emit("closed", self.closed(self._totals(due)))
        if self.early:
            still = runs.where(F.col("_last") > limit).withColumn("_first", F.greatest("_first", F.lit(limit + 1)))
            step.emit("open", self.closed(self._totals(still)))

    def _limit(self, time: int | None) -> int:
        """The last window that is closed at a time."""
        if time is None:
            return -(1 << 62)
        return (time - duration_micros(self.allowed) - duration_micros(self.held)) // duration_micros(self.slide)

    def _added(self, runs: DataFrame) -> DataFrame:
        # Sums keep the type of their column, which must be wide enough.
        kinds = {c: runs.schema[c].dataType for c in (*self.sums, "cnt")}
        grouped = runs.groupBy(*self.keys, "_first", "_last")
        return grouped.agg(*[F.sum(c).cast(kind).alias(c) for c, kind in kinds.items()])

    def _totals(self, runs: DataFrame) -> DataFrame:
        """Totals of every window that a run covers."""
        k, sums = duration_micros(self.size) // duration_micros(self.slide), [*self.sums, "cnt"]
        if k == 1:
            totals = runs.withColumnRenamed("_first", "_end").groupBy(*self.keys, "_end").agg(*[F.sum(c).alias(c) for c in sums])
        else:
            # Running sums of what begins and ends, over blocks of k windows, as no run is longer.
            block = lambda at: _floor(F.col(at), k)
            change = lambda at, b, sign: F.struct(b.alias("_block"), at.alias("_end"), *[(F.col(c) if sign > 0 else -F.col(c)).alias(c) for c in sums])
            begins, ends = change(F.col("_first"), block("_first"), 1), change(F.col("_last") + 1, block("_last"), -1)
            goes_on = F.when(block("_last") > block("_first"), change(block("_last") * k, block("_last"), 1))
            changes = runs.select(*self.keys, F.inline(F.array_compact(F.array(begins, ends, goes_on))))
            changes = changes.groupBy(*self.keys, "_block", "_end").agg(*[F.sum(c).alias(c) for c in sums])
            in_order = Window.partitionBy(*self.keys, "_block").orderBy("_end")
            running = changes.select(
                *self.keys, F.col("_end").alias("_from"), *[F.sum(c).over(in_order).alias(c) for c in sums],
                F.coalesce(F.lead("_end").over(in_order), (F.col("_block") + 1) * k).alias("_next"),
            )
            running = running.where((F.col("cnt") > 0) & (F.col("_next") > F.col("_from")))
            totals = running.select("*", F.explode(F.sequence("_from", F.col("_next") - 1)).alias("_end"))
        end = F.timestamp_micros(F.col("_end") * duration_micros(self.slide)).alias("window_end")
        kinds = {c: runs.schema[c].dataType for c in sums}
        return totals.select(end, *self.keys, *[F.col(c).cast(kind) for c, kind in kinds.items()])
