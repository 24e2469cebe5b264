"""Rankings of pages that stay open for corrections, and a table that is always current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators import traffic
from windrose.operators.ranking import top_n
from windrose.session import scratch_path
from windrose.sources.tables import read_table
from windrose.streaming.steps import TIME, SteppedStream, emitted, last_step, replay
from windrose.streaming.totals import WindowTotals

RANKING = "window_end timestamp, rank int, url string, cnt long"
LATE = ("seq", "ip", "user_id", "ts", "method", "url")


def hot_pages(n: int = 3) -> SteppedStream:
    """The ``n`` most requested pages per ten minutes sliding by 5 s, from raw log lines.

    A window stays open for 61 s after its end. After each step, the rankings of all open
    windows are given out anew (``open``), and those that closed a last time (``closed``).
    Requests that are later go to the output ``late``.
    """
    best = lambda t: top_n(t, ["window_end"], [F.desc("cnt"), F.asc("url")], n).select("window_end", "rank", "url", "cnt")
    totals = WindowTotals("10 minutes", "5 seconds", keys=("url",), allowed="61 seconds", closed=best, early=True, late=LATE)
    parse = lambda lines, step: traffic.parse_access_log(lines).withColumn(TIME, F.unix_micros("ts"))
    return SteppedStream(parse, lambda rows, step: totals.add(traffic.filter_page_requests(rows), step))


def current_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking table as the last step left it.

    A window's rows are replaced for as long as it is open, so a page that was pushed out
    is gone. Closed windows are not written again.
    """
    steps = emitted(spark, folder, "open", RANKING)
    last = last_step(spark, folder)
    closed = emitted(spark, folder, "closed", RANKING).where(F.col("step") <= last)
    return closed.unionByName(steps.where(F.col("step") == last)).drop("step")


def _replayed_pages(spark: SparkSession, data_dir: str, n: int, slices: int, finish: bool) -> str:
    folder, job = scratch_path(spark, "stream-hot-pages"), hot_pages(n)
    job.run(replay(spark, data_dir, "access_log", f"{folder}/input", slices), folder)
    if finish:
        job.finish(read_table(spark, data_dir, "access_log"), folder)
    return folder


def stream_hot_pages(spark: SparkSession, data_dir: str, n: int = 3, slices: int = 4) -> DataFrame:
    """Top three pages per sliding window, re-ranked as late requests arrive: each window's last correction."""
    return emitted(spark, _replayed_pages(spark, data_dir, n, slices, True), "closed", RANKING).drop("step")


def live_top_n(spark: SparkSession, data_dir: str, n: int = 3, slices: int = 4) -> DataFrame:
    """The maintained ranking table of hot pages after all input."""
    return current_ranking(spark, _replayed_pages(spark, data_dir, n, slices, False))
