"""Items that the same users buy at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.operators.ranking import top_n


def bought_together(events: DataFrame, within: int = 3600, n: int = 10) -> DataFrame:
    """For each item, the ``n`` others that most users bought at most ``within`` seconds apart from it.

    A user's purchases are first reduced to the items of each period of that length, with
    the first and last time. Items of one period always belong together, and those of two
    in a row do if the last purchase of one is close enough to the first of the other. So
    the work grows with the items that a user buys, not with how often. Output: item_id,
    rank, other_item, buyers.
    """
    bought = events.where(F.col("behavior") == "buy").groupBy("user_id", F.floor(F.col("ts") / within).alias("period"), "item_id")
    bought = bought.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    # Each item also waits for those of the period before.
    others = bought.select(
        F.col("user_id").alias("_user"), F.col("item_id").alias("other_item"), F.col("first").alias("_first"), F.col("period").alias("_own"),
        F.explode(F.array("period", F.col("period") - 1)).alias("_period"),
    )
    same = (F.col("user_id") == F.col("_user")) & (F.col("period") == F.col("_period")) & (F.col("item_id") != F.col("other_item"))
    close = (F.col("_own") == F.col("period")) | (F.col("_first") - F.col("last") <= within)
    pair = F.least("item_id", "other_item").alias("a"), F.greatest("item_id", "other_item").alias("b")
    pairs = bought.join(others, same & close).select("user_id", *pair).distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("buyers"))
    one_way = lambda item, other: F.struct(F.col(item).alias("item_id"), F.col(other).alias("other_item"))
    both = F.array(one_way("a", "b"), one_way("b", "a"))
    ranked = top_n(pairs.select(F.inline(both), "buyers"), ["item_id"], [F.desc("buyers"), F.asc("other_item")], n)
    return ranked.select("item_id", "rank", "other_item", "buyers")
