"""Physical plan checks: pushdown reaches the scan; no Python or cartesian steps."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from windrose.operators.behavior import item_view_counts
from windrose.plans import behavior, risk, traffic, trades
from windrose.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_pushes_filter_and_prunes_columns(spark, sf01):
    df = behavior.hot_items(spark, sf01)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    # Only the four columns the ranking needs are read.
    assert "ReadSchema: struct<seq:bigint,item_id:bigint,behavior:string,ts:bigint>" in plan
    # Top-n is planned as a group limit, which trims rows before the shuffle.
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_or_cartesian_steps(spark, sf01):
    for df in (behavior.hot_items(spark, sf01), traffic.hot_pages(spark, sf01),
               risk.reconcile_payments(spark, sf01), trades.trade_stats(spark, sf01)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [
    behavior.hot_items, behavior.render_top_report, behavior.hot_items_sql, behavior.shop_visits, behavior.item_view_counts,
])
def test_larger_logs_are_dealt_into_more_tasks(spark, sf01, monkeypatch, job):
    monkeypatch.setattr(tables, "TASK_ROWS", 1000)
    tasks = tables.task_count(tables.read_table(spark, sf01, "user_behavior"))
    assert tasks > 40
    dealt = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", _plan(job(spark, sf01)))
    # Rankings and the table of pieces hold few rows, the log and its counts many.
    many = [int(n) for keys, n in dealt if re.match("seq|item_id|user_id.*_visit|_key", keys)]
    assert many and set(many) == {tasks}


def test_each_task_counts_few_windows(spark):
    # Made up for the test: 20 items, each viewed every five minutes for three and a half days.
    views = spark.range(20_000).select((F.col("id") % 20).alias("item_id"), F.timestamp_seconds(F.floor(F.col("id") / 20) * 300).alias("ts"))
    counts = item_view_counts(views, tasks=8).select(F.spark_partition_id().alias("task"), "window_end")
    # A ranking keeps its best rows per task and window, so these pairs say how many reach its last step.
    assert counts.select("window_end").distinct().count() == 1011
    assert counts.distinct().count() <= 1011 + 8 * 12


@pytest.mark.parametrize("job", [behavior.hot_items, behavior.render_top_report, behavior.hot_items_sql])
def test_rankings_deal_counts_by_time(spark, sf01, job):
    tasks = tables.task_count(tables.read_table(spark, sf01, "user_behavior"))
    dealt = re.findall(r"Exchange rangepartitioning\((\w+)#\w+ ASC NULLS FIRST, item_id#\w+ ASC NULLS FIRST, (\d+)\)", _plan(job(spark, sf01)))
    assert dealt in ([("_block", str(tasks))], [("hour", str(tasks))])
