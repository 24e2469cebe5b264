"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest(both).withColumn("m", F.least("a", "m"))
    larger = both.where("b > a")
    return larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    joined = links.join(_smallest(links), "a")
    hung = joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(joined.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two long columns, in either order and with repeats. Nodes
    without links to others, and links with a null end, are left out. Large-star
    and small-star steps alternate until every node hangs on its component's
    smallest; their number grows with the logarithm of the longest path, every
    step is a join and a partial aggregation, and no node's neighbours are ever
    gathered in one place.
    """
    one, two = links.columns
    links = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
    links = materialize(links.where("a > b").distinct())

    def state(df: DataFrame) -> tuple:
        total = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        return tuple(df.agg(F.count(F.lit(1)), total).first())

    before = state(links)
    while before[0]:
        links = materialize(_small_star(_large_star(links)))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
