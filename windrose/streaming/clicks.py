"""Ad clicks per province, with a daily cap on the clicks of each user that spots fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.functions.timecols import duration_micros, utc_date
from windrose.operators.marketing import BLACKLIST_MESSAGE, click_day
from windrose.operators.ranking import top_n
from windrose.streaming.steps import END_OF_TIME, SteppedStream, Step, emitted
from windrose.streaming.totals import WindowTotals
from windrose.streaming.windowed import replayed, timed

PAIR = ["user_id", "ad_id", "day"]
WARNING = "user_id long, ad_id long, day date, ts timestamp, msg string"


def province_clicks(cap: int = 100, disorder: str = "1 hour") -> SteppedStream:
    """The first ``cap`` clicks per user, ad and day at UTC+8, counted per province and sliding hour.

    Clicks wait until event time is ``disorder`` past them, as their order in time
    decides which ones pass. Those that come even later count after all others. The first
    click over the cap gives a warning (``blacklist``). The clicks of a pair are
    remembered until a day after theirs has ended.
    """
    wait = duration_micros(disorder)
    totals = WindowTotals("1 hour", "5 minutes", keys=("province",), held=disorder)

    def take(clicks: DataFrame, step: Step) -> None:
        waiting = clicks.select("*", click_day("ts").alias("day"))
        released = lambda time: -1 if time is None else (time - wait) // 1_000_000
        if step.number:
            earlier = step.kept("clicks", waiting.schema).where(F.col("ts") >= released(step.before))
            waiting = earlier.unionByName(waiting)
        waiting = step.keep("clicks", waiting)
        ready = waiting.where(F.col("ts") < released(step.time))
        counts = step.kept("counts", "user_id long, ad_id long, day date, clicks long")
        # Ranks beyond the cap are dropped in each task, however often a pair clicks.
        ranked = top_n(ready, PAIR, [F.asc("ts"), F.asc("seq")], cap + 1, rank_col="_rank")
        number = F.col("_rank") + F.coalesce("clicks", F.lit(0))
        numbered = ranked.join(counts, PAIR, "left").withColumn("_number", number).drop("_rank", "clicks")
        warned = numbered.where(F.col("_number") == cap + 1)
        step.emit("blacklist", warned.select(*PAIR, F.timestamp_seconds("ts").alias("ts"), F.lit(BLACKLIST_MESSAGE).alias("msg")))
        totals.add(numbered.where(F.col("_number") <= cap), step)
        counted = counts.unionByName(ready.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("clicks")))
        if step.time is not None and step.time < END_OF_TIME:
            counted = counted.where(F.date_add("day", 1) >= utc_date(F.lit(released(step.time)), 8 * 3600))
        step.keep("counts", counted.groupBy(*PAIR).agg(F.sum("clicks").alias("clicks")))

    return SteppedStream(timed("ts"), take)


def stream_province_clicks(spark: SparkSession, data_dir: str, cap: int = 100, slices: int = 4) -> DataFrame:
    """Capped ad clicks per province in sliding hours, emitted as each window closes."""
    folder = replayed(province_clicks(cap), spark, data_dir, "ad_clicks", "stream-province-clicks", slices)
    return emitted(spark, folder, "closed", "province string, window_end timestamp, cnt long").drop("step")


def stream_blacklist(spark: SparkSession, data_dir: str, cap: int = 100, slices: int = 4) -> DataFrame:
    """One warning per user, ad and day whose clicks go over the cap, as the clicks arrive."""
    folder = replayed(province_clicks(cap), spark, data_dir, "ad_clicks", "stream-blacklist", slices)
    return emitted(spark, folder, "blacklist", WARNING).drop("step")


STREAM_PROVINCE_CLICKS_SQL = """
WITH a AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS am
  FROM (SELECT DISTINCT * FROM ad_clicks)
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE)
                               ORDER BY ts, seq) AS k
  FROM a
),
f AS (
  SELECT province, (floor(ts / 300) + 1 + i) * 300 AS e, am FROM n CROSS JOIN range(0, 12) AS r(i) WHERE k <= 100
)
SELECT province, make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end, count(*) AS cnt
FROM f WHERE am IS NULL OR e > am GROUP BY province, e
"""
