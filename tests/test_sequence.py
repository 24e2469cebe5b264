"""Skew-safe ordered helpers equal plain window functions, with one key holding most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from windrose.operators.sequence import (
    fill_forward,
    lag_within,
    number_within,
    previous_in_order,
    running_max_before,
    running_sum_within,
)


def _skewed(spark):
    rnd = random.Random(3)
    rows = []
    for seq in range(3000):
        key = 0 if rnd.random() < 0.6 else rnd.randrange(1, 40)  # key 0 holds ~60% of rows
        rows.append((seq, key, rnd.randrange(0, 500), rnd.choice([None, rnd.randrange(100)])))
    return spark.createDataFrame(rows, "seq long, k long, t long, v long")


def _same(a, b, cols):
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_lag_and_running_sum_within_groups(spark):
    df = _skewed(spark)
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select("*", *[F.lag("t", i).over(w).alias(f"t_lag{i}") for i in (1, 2, 3)],
                     F.sum("t").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.row_number().over(w).alias("n"),
                     F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("f"))
    got = lag_within(df, ["k"], ["t", "seq"], ["t"], 3, partitions=16)
    _same(got, want, ["seq", "t_lag1", "t_lag2", "t_lag3"])
    _same(running_sum_within(df, ["k"], ["t", "seq"], "t", "s", partitions=16), want, ["seq", "s"])
    _same(number_within(df, ["k"], ["t", "seq"], "n", partitions=16), want, ["seq", "n"])
    _same(fill_forward(df, ["k"], ["t", "seq"], "v", "f", partitions=16), want, ["seq", "f"])


def test_global_order_helpers(spark):
    df = _skewed(spark)
    w = Window.orderBy("seq")
    want = df.select("*", F.lag("t").over(w).alias("prev_t"),
                     F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    _same(previous_in_order(df, ["seq"], ["t"], partitions=16), want, ["seq", "prev_t"])
    _same(running_max_before(df, "seq", "t", "m", partitions=16), want, ["seq", "m"])


@pytest.mark.parametrize("merged", ["true", "false"])
def test_helpers_equal_plain_windows_on_a_million_rows(spark, merged):
    """Large enough that range bounds are sampled, with wide rows and no set number of partitions."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    try:
        rows = spark.range(1_000_000).select(
            F.col("id").alias("seq"),
            # One group has two thirds of the rows, and one is null.
            F.when(F.col("id") % 3 == 0, F.when(F.col("id") % 2 == 0, F.lit("b"))).otherwise("a").alias("g"),
            F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"),
            F.repeat(F.lit("wide"), 20).alias("extra"),
        )
        w = Window.partitionBy("g").orderBy("seq")
        checks = {
            "n": (number_within(rows, ["g"], ["seq"], "n"), F.row_number().over(w)),
            "s": (running_sum_within(rows, ["g"], ["seq"], "v", "s"), F.sum("v").over(w)),
            "v_lag2": (lag_within(rows, ["g"], ["seq"], ["v"], 2), F.lag("v", 2).over(w)),
            "m": (running_max_before(rows, "seq", "v", "m"), F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))),
        }
        for name, (found, plain) in checks.items():
            expected = rows.select("seq", plain.alias("expected"))
            both = found.select("seq", name).join(expected, "seq", "full")
            same = F.col(name).cast("long").eqNullSafe(F.col("expected").cast("long"))
            assert tuple(both.agg(F.count("*"), F.count_if(same)).first()) == (1_000_000, 1_000_000), name
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
