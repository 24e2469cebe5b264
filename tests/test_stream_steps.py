"""Streams that stop and go on, on any streaming DataFrame, give what one run gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from windrose.sources.tables import SCHEMAS, read_table
from windrose.streaming import  windowed
from windrose.streaming.steps import emitted


class Stopped(Exception):
    pass


def parts(spark, df, path, n):
    """Write rows in the order of arrival, one part at a time."""
    edges = [int(x) for x in df.approxQuantile("seq", [i / n for i in range(n + 1)], 0.0)]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        df.where((F.col("seq") > low - (i == 0)) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(path)
        yield i


def test_open_windows_are_given_out_before_they_close(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, rng.randrange(50), 1, 1, "pv", 3600 * 10 + i) for i in range(3000)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, SCHEMAS["user_behavior"])
    job, folder = windowed.visitors(early=True), f"{tmp_path}/job"
    for _ in parts(spark, df, f"{tmp_path}/source", 3):
        job.run(spark.readStream.schema(df.schema).parquet(f"{tmp_path}/source"), folder)
    schema = "window_end timestamp, uv long"
    assert [r.uv for r in emitted(spark, folder, "open", schema).orderBy("step").collect()] == [50] * 3
    assert emitted(spark, folder, "closed", schema).count() == 0
    # A row of the next hour closes the first; one that comes after it is late.
    more = [(5000, 99, 1, 1, "pv", 3600 * 11), (5001, 98, 1, 1, "pv", 3600 * 10 + 5)]
    spark.createDataFrame(more, df.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
    job.run(spark.readStream.schema(df.schema).parquet(f"{tmp_path}/source"), folder)
    assert [r.uv for r in emitted(spark, folder, "closed", schema).collect()] == [50]
