"""Jobs over app marketing events and ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrose.functions.timecols import epoch_to_ts
from windrose.operators import marketing as ops
from windrose.operators import visits
from windrose.sources.tables import read_events, read_table


def _marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir, "marketing_events")
    return events.withColumn("ts", epoch_to_ts("ts", "ms"))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "ad_clicks")


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events per channel and behaviour, 1 h windows sliding by 5 s."""
    return ops.channel_counts(_marketing(spark, data_dir))


def marketing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All marketing events but uninstalls, 1 h windows sliding by 5 s."""
    return ops.marketing_totals(_marketing(spark, data_dir))


def cap_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that pass the daily per-user, per-ad cap of 100."""
    return ops.cap_clicks(_clicks(spark, data_dir))


def blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings for users clicking one ad more than 100 times in a local day."""
    return ops.blacklist_warnings(_clicks(spark, data_dir))


def province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped ad clicks per province, 1 h windows sliding by 5 min."""
    return ops.province_clicks(_clicks(spark, data_dir))


def install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who clicked, downloaded, installed and uninstalled the app, per channel and day."""
    # Rows that arrived twice change no earliest time.
    return visits.install_funnel(read_table(spark, data_dir, "marketing_events"))


INSTALL_FUNNEL_SQL = """
WITH c AS (SELECT channel, user_id, min(ts) AS c FROM marketing_events WHERE behavior = 'CLICK' GROUP BY ALL),
d AS (
  SELECT c.*, (SELECT min(ts) FROM marketing_events m WHERE m.behavior = 'DOWNLOAD' AND m.user_id = c.user_id
               AND m.channel IS NOT DISTINCT FROM c.channel AND m.ts >= c.c) AS d FROM c
),
i AS (
  SELECT d.*, (SELECT min(ts) FROM marketing_events m WHERE m.behavior = 'INSTALL' AND m.user_id = d.user_id
               AND m.channel IS NOT DISTINCT FROM d.channel AND m.ts >= d.d) AS i FROM d
),
u AS (
  SELECT i.*, (SELECT min(ts) FROM marketing_events m WHERE m.behavior = 'UNINSTALL' AND m.user_id = i.user_id
               AND m.channel IS NOT DISTINCT FROM i.channel AND m.ts >= i.i) AS u FROM i
)
SELECT channel, CAST(make_timestamp(c * 1000) AS DATE) AS day, count(c) AS clicked, count(d) AS downloaded,
       count(i) AS installed, count(u) AS uninstalled
FROM u GROUP BY ALL
"""

_MARKETING_SQL = """
kept AS (
  SELECT DISTINCT seq, user_id, behavior, channel, ts FROM marketing_events
  WHERE behavior IS DISTINCT FROM 'UNINSTALL'
),
fanned AS (
  SELECT channel, behavior, floor(ts / 5000) + 1 + i AS e FROM kept CROSS JOIN range(0, 720) AS r(i)
)"""

CHANNEL_COUNTS_SQL = f"""
WITH {_MARKETING_SQL}
SELECT channel, behavior, make_timestamp(CAST(e * 5 AS BIGINT) * 1000000) AS window_end, count(*) AS cnt
FROM fanned GROUP BY channel, behavior, e
"""

MARKETING_TOTALS_SQL = f"""
WITH {_MARKETING_SQL}
SELECT 'total' AS channel, 'total' AS behavior,
       make_timestamp(CAST(e * 5 AS BIGINT) * 1000000) AS window_end, count(*) AS cnt
FROM fanned GROUP BY e
"""

_CLICKS_SQL = """
clicks AS (SELECT DISTINCT * FROM ad_clicks),
numbered AS (
  SELECT *, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE)
                            ORDER BY ts, seq) AS n
  FROM clicks
)"""

CAP_CLICKS_SQL = f"""
WITH {_CLICKS_SQL}
SELECT seq, user_id, ad_id, province, city, ts FROM numbered WHERE n <= 100
"""

BLACKLIST_WARNINGS_SQL = f"""
WITH {_CLICKS_SQL}
SELECT user_id, ad_id, day, make_timestamp(ts * 1000000) AS ts, 'click over 100times.' AS msg
FROM numbered WHERE n = 101
"""

PROVINCE_CLICKS_SQL = f"""
WITH {_CLICKS_SQL},
fanned AS (
  SELECT province, floor(ts / 300) + 1 + i AS e FROM numbered CROSS JOIN range(0, 12) AS r(i)
  WHERE n <= 100
)
SELECT province, make_timestamp(CAST(e * 300 AS BIGINT) * 1000000) AS window_end, count(*) AS cnt
FROM fanned GROUP BY province, e
"""
