"""App marketing events and ad clicks: channel counts, click caps and province counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.functions.timecols import duration_micros, utc_date
from windrose.operators.behavior import filter_behavior
from windrose.operators.ranking import top_n
from windrose.operators.windows import sliding_counts

BLACKLIST_MESSAGE = "click over 100times."


def channel_counts(events: DataFrame, size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Events other than 'UNINSTALL' per channel and behaviour in every sliding window.

    Output: channel, behavior, window_end, cnt; null channel or behaviour form their own groups.
    """
    kept = filter_behavior(events, drop="UNINSTALL")
    return sliding_counts(kept, size, slide, keys=["channel", "behavior"]).select(
        "channel", "behavior", "window_end", "cnt"
    )


def marketing_totals(events: DataFrame, size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """All events other than 'UNINSTALL' per sliding window, labelled 'total'."""
    kept = filter_behavior(events, drop="UNINSTALL")
    counts = sliding_counts(kept, size, slide)
    return counts.select(
        F.lit("total").alias("channel"), F.lit("total").alias("behavior"), "window_end", "cnt"
    )


def click_day(ts_seconds: str = "ts", offset: str = "8 hours") -> F.Column:
    """Calendar date of an epoch-seconds time in a fixed-offset zone (UTC+8 by default)."""
    return utc_date(F.col(ts_seconds), duration_micros(offset) // 1_000_000)


def _numbered_clicks(clicks: DataFrame, keep: int, offset: str) -> DataFrame:
    day = clicks.withColumn("day", click_day("ts", offset))
    # row_number() <= keep is planned as a WindowGroupLimit: a fraud pair with
    # millions of clicks sends at most ``keep`` rows per task through the shuffle.
    return top_n(day, ["user_id", "ad_id", "day"], [F.asc("ts"), F.asc("seq")], keep, rank_col="_n")


def cap_clicks(clicks: DataFrame, cap: int = 100, offset: str = "8 hours") -> DataFrame:
    """Pass the first ``cap`` clicks per user, ad and local day (by ts, then seq)."""
    return _numbered_clicks(clicks, cap, offset).select(*clicks.columns)


def blacklist_warnings(clicks: DataFrame, cap: int = 100, offset: str = "8 hours") -> DataFrame:
    """One warning per user, ad and local day over the cap, raised on click ``cap + 1``."""
    over = _numbered_clicks(clicks, cap + 1, offset).where(F.col("_n") == cap + 1)
    return over.select(
        "user_id",
        "ad_id",
        "day",
        F.timestamp_seconds("ts").alias("ts"),
        F.lit(BLACKLIST_MESSAGE).alias("msg"),
    )


def province_clicks(
    clicks: DataFrame, cap: int = 100, size: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """Capped clicks per province in every sliding window: province, window_end, cnt."""
    passed = cap_clicks(clicks, cap).withColumn("ts", F.timestamp_seconds("ts"))
    return sliding_counts(passed, size, slide, keys=["province"]).select("province", "window_end", "cnt")
