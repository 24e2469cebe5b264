"""Visits of shop users, and how far users go from a click to an installed app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.functions.timecols import utc_date
from windrose.operators.sequence import lag_within, running_sum_within


def shop_visits(events: DataFrame, gap: int = 1800, tasks: int | None = None) -> DataFrame:
    """Cut each user's events into visits, which lie more than ``gap`` seconds apart.

    Visits are numbered by a running count of their first rows, over pieces of the
    ordered log, so a crawler with a large share of it is spread over many tasks
    (``tasks``, or as many as the session has for a shuffle).
    Output: user_id, start_ts, end_ts, events, views, carts, purchases, items (different
    ones that were viewed).
    """
    rows = events.select("user_id", "item_id", "behavior", "ts", "seq")
    rows = lag_within(rows, ["user_id"], ["ts", "seq"], ["ts"], 1, tasks)
    first = F.col("ts_lag1").isNull() | (F.col("ts") - F.col("ts_lag1") > gap)
    rows = running_sum_within(rows.withColumn("_first", first.cast("int")), ["user_id"], ["ts", "seq"], "_first", "_visit", tasks)
    dealt = lambda df, *keys: df.repartition(tasks, *keys) if tasks else df
    # Once per item, so that different items are counted without gathering those of a visit.
    was = lambda name: F.count_if(F.col("behavior") == name)
    per_item = dealt(rows, "user_id", "_visit", "item_id").groupBy("user_id", "_visit", "item_id").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("events"),
        was("pv").alias("views"), was("cart").alias("carts"), was("buy").alias("purchases"),
    )
    counts = [F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases")]
    return dealt(per_item, "user_id", "_visit").groupBy("user_id", "_visit").agg(
        F.timestamp_seconds(F.min("start")).alias("start_ts"), F.timestamp_seconds(F.max("end")).alias("end_ts"),
        *counts, F.count_if(F.col("views") > 0).alias("items"),
    ).drop("_visit")


FUNNEL = ("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL")


def install_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL, reached: tuple[str, ...] = ("clicked", "downloaded", "installed", "uninstalled")) -> DataFrame:
    """How many users took each of ``steps`` in turn, per channel and UTC day of their first one.

    A step is the user's earliest event of its kind at or after the step before, whatever
    lies between them. Each one is a minimum per user, so events are never put in order.
    ``ts`` is in epoch milliseconds. Output: channel, day and a number for each of ``reached``.
    """
    at = lambda step: events.where(F.col("behavior") == step).select("channel", "user_id", "ts")
    users = at(steps[0]).groupBy("channel", "user_id").agg(F.min("ts").alias(reached[0]))
    for before, name, step in zip(reached, reached[1:], steps[1:]):
        later = at(step).withColumnsRenamed({"channel": "_channel", "user_id": "_user"})
        same = F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("user_id") == F.col("_user"))
        joined = users.join(later, same & (F.col("ts") >= F.col(before)), "left")
        users = joined.groupBy(*users.columns).agg(F.min("ts").alias(name))
    day = utc_date(F.floor(F.col(reached[0]) / 1000))
    return users.groupBy("channel", day.alias("day")).agg(*[F.count(name).alias(name) for name in reached])
