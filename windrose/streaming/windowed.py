"""Streaming window jobs: hot items, marketing counts, page views, visitors, trade statistics.

Each job is defined once, as a ``SteppedStream`` that takes any streaming DataFrame with
the columns of its table. The ``stream_`` functions replay the stored table through it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.functions import markets
from windrose.functions.bitmap import bitmap_offset
from windrose.operators import trades as trade_ops
from windrose.operators.ranking import top_n
from windrose.session import scratch_path
from windrose.sources.tables import read_table
from windrose.streaming.steps import TIME, SteppedStream, emitted, replay
from windrose.streaming.totals import WindowTotals


def timed(seconds: str | None = None, millis: str | None = None) -> Callable:
    """Reads event times from a column of epoch seconds or milliseconds."""
    column, unit = (seconds, 1_000_000) if seconds else (millis, 1_000)
    return lambda rows, step: rows.withColumn(TIME, F.col(column) * unit)


def replayed(job: SteppedStream, spark: SparkSession, data_dir: str, table: str, name: str, slices: int) -> str:
    """Run a job over a stored table to its end; return the folder of its outputs."""
    folder = scratch_path(spark, name)
    job.run(replay(spark, data_dir, table, f"{folder}/input", slices), folder)
    job.finish(read_table(spark, data_dir, table), folder)
    return folder


def hot_items(n: int = 5) -> SteppedStream:
    """The ``n`` most viewed items of each sliding hour, given out when it closes."""
    best = lambda t: top_n(t, ["window_end"], [F.desc("cnt"), F.asc("item_id")], n).select("window_end", "rank", "item_id", "cnt")
    totals = WindowTotals("1 hour", "5 minutes", keys=("item_id",), closed=best)
    return SteppedStream(timed("ts"), lambda rows, step: totals.add(rows.where("behavior = 'pv'"), step))


def stream_hot_items(spark: SparkSession, data_dir: str, n: int = 5, slices: int = 4) -> DataFrame:
    """Top five items per sliding hour, each window emitted once when it closes."""
    folder = replayed(hot_items(n), spark, data_dir, "user_behavior", "stream-hot-items", slices)
    return emitted(spark, folder, "closed", "window_end timestamp, rank int, item_id long, cnt long").drop("step")


def marketing_counts(keys: tuple[str, ...] = ("channel", "behavior")) -> SteppedStream:
    """Marketing events other than uninstalls per hour sliding by 5 s, given out when it closes."""
    totals = WindowTotals("1 hour", "5 seconds", keys=keys)
    kept = lambda rows: rows.where(~F.col("behavior").eqNullSafe("UNINSTALL"))
    return SteppedStream(timed(millis="ts"), lambda rows, step: totals.add(kept(rows), step))


def stream_channel_counts(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Marketing events per channel and behaviour, 1 h windows sliding by 5 s, emitted on close."""
    folder = replayed(marketing_counts(), spark, data_dir, "marketing_events", "stream-channel-counts", slices)
    return emitted(spark, folder, "closed", "channel string, behavior string, window_end timestamp, cnt long").drop("step")


def stream_marketing_totals(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """All marketing events but uninstalls per sliding window, as one total."""
    folder = replayed(marketing_counts(()), spark, data_dir, "marketing_events", "stream-marketing-totals", slices)
    total = F.lit("total")
    return emitted(spark, folder, "closed", "window_end timestamp, cnt long").select(
        total.alias("channel"), total.alias("behavior"), "window_end", "cnt"
    )


def page_views() -> SteppedStream:
    """Page views per hour. They are counted in every task first, so a busy hour has no busy task."""
    totals = WindowTotals("1 hour", "1 hour", closed=lambda t: t.select("window_end", "cnt"))
    return SteppedStream(timed("ts"), lambda rows, step: totals.add(rows.where("behavior = 'pv'"), step))


def stream_page_views(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Hourly page views, emitted as each hour closes."""
    folder = replayed(page_views(), spark, data_dir, "user_behavior", "stream-page-views", slices)
    return emitted(spark, folder, "closed", "window_end timestamp, cnt long").drop("step")


def visitors(early: bool = False, bitmap: bool = False) -> SteppedStream:
    """Different users with a page view per hour, or with ``bitmap`` the bits that they set.

    With ``early``, each step also gives out the counts of the hours that are still open.
    """
    counted = lambda t: t.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))
    totals = WindowTotals("1 hour", "1 hour", keys=("_visitor",), closed=counted, early=early)
    visitor = bitmap_offset("user_id") if bitmap else F.col("user_id")
    views = lambda rows: rows.where("behavior = 'pv'").withColumn("_visitor", visitor)
    return SteppedStream(timed("ts"), lambda rows, step: totals.add(views(rows), step))


def stream_unique_visitors(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Exact distinct viewing users per hour, emitted as each hour closes."""
    folder = replayed(visitors(), spark, data_dir, "user_behavior", "stream-unique-visitors", slices)
    return emitted(spark, folder, "closed", "window_end timestamp, uv long").drop("step")


def early_visitor_counts(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Hourly bitmap visitor counts, emitted on every step while the hour is open.

    The result is the last emission per hour.
    """
    folder = replayed(visitors(early=True, bitmap=True), spark, data_dir, "user_behavior", "early-visitor-counts", slices)
    return emitted(spark, folder, "closed", "window_end timestamp, uv long").drop("step")


def with_amounts(rows: DataFrame) -> DataFrame:
    """Trades with a market code, with what the statistics add up."""
    return rows.where(trade_ops.has_market_code()).select(
        "*", F.coalesce("source", F.lit(0)).alias("_source"),
        markets.notional(markets.market_type("marketcode")).cast(markets.NOTIONAL).alias("volume"),
        markets.quantity_or_zero().cast(markets.QUANTITY_SUM).alias("currency_volume"),
    )


def trade_totals(keys: tuple[str, ...], delay_ms: int, early: bool = False) -> WindowTotals:
    """Hourly volume and quantity per keys. An hour closes ``delay_ms`` after its last millisecond."""
    return WindowTotals("1 hour", "1 hour", keys=keys, sums=("volume", "currency_volume"), allowed=f"{delay_ms - 1} ms", early=early)


def trade_stats(keys: tuple[str, ...] = tuple(trade_ops.STAT_KEYS), delay_ms: int = 3501) -> SteppedStream:
    """Trade statistics per hour, given out when it closes."""
    totals = trade_totals(keys, delay_ms)
    return SteppedStream(timed(millis="ordertimestamp"), lambda rows, step: totals.add(with_amounts(rows), step))


def stat_columns(totals: DataFrame) -> DataFrame:
    """The columns of the statistics tables; those of accounts where totals have them."""
    account = [c for c in ("accountid", "source") if c in totals.columns]
    return totals.select(
        (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("dt"), "window_end", *trade_ops.STAT_KEYS,
        markets.market_type("marketcode").alias("market_type"), markets.cycle_type("marketcode").alias("cycle_type"),
        "volume", "currency_volume", *account,
    )


STAT_TOTALS = "window_end timestamp, " + "".join(f"{k} string, " for k in trade_ops.STAT_KEYS) + (
    "volume decimal(38,19), currency_volume decimal(38,9)"
)


def stream_trade_stats(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Hourly trade statistics over trades in export order, 3.5 s of disorder tolerated."""
    folder = replayed(trade_stats(), spark, data_dir, "trade_history", "stream-trade-stats", slices)
    return stat_columns(emitted(spark, folder, "closed", STAT_TOTALS))


def stream_account_trade_stats(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Hourly account-level trade statistics, 3.5 s of disorder tolerated."""
    job = trade_stats((*trade_ops.STAT_KEYS, "accountid", "_source"))
    folder = replayed(job, spark, data_dir, "trade_history", "stream-account-trade-stats", slices)
    totals = emitted(spark, folder, "closed", f"{STAT_TOTALS}, accountid long, _source int")
    return stat_columns(totals.withColumnRenamed("_source", "source"))


def stream_trade_quantity(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Hourly summed quantity on the statistics keys, 1 s of disorder tolerated."""
    folder = replayed(trade_stats(delay_ms=1000), spark, data_dir, "trade_history", "stream-trade-quantity", slices)
    return emitted(spark, folder, "closed", STAT_TOTALS).select(*trade_ops.STAT_KEYS, "window_end", F.col("currency_volume").alias("qty"))


# Reference SQL (DuckDB) for the streaming jobs: the batch rules with each row's
# arrival watermark, the largest ts among rows of smaller seq.
_ARRIVALS_SQL = """
{name} AS (
  SELECT *, max({ts}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS am
  FROM (SELECT DISTINCT * FROM {table})
)"""

STREAM_HOT_ITEMS_SQL = f"""
WITH {_ARRIVALS_SQL.format(name='b', ts='ts', table='user_behavior')},
f AS (
  SELECT item_id, (floor(ts / 300) + 1 + i) * 300 AS e, am FROM b CROSS JOIN range(0, 12) AS r(i)
  WHERE behavior = 'pv'
),
c AS (SELECT item_id, e, count(*) AS cnt FROM f WHERE am IS NULL OR e > am GROUP BY item_id, e)
SELECT make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rank FROM c) WHERE rank <= 5
"""

_HOURLY_VIEWS_SQL = f"""
WITH {_ARRIVALS_SQL.format(name='b', ts='ts', table='user_behavior')},
v AS (
  SELECT user_id, (floor(ts / 3600) + 1) * 3600 AS e FROM b
  WHERE behavior = 'pv' AND (am IS NULL OR (floor(ts / 3600) + 1) * 3600 > am)
)"""

STREAM_PAGE_VIEWS_SQL = f"""
{_HOURLY_VIEWS_SQL}
SELECT make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end, count(*) AS cnt FROM v GROUP BY e
"""

STREAM_UNIQUE_VISITORS_SQL = f"""
{_HOURLY_VIEWS_SQL}
SELECT make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end, count(DISTINCT user_id) AS uv FROM v GROUP BY e
"""

_MARKETING_ARRIVALS_SQL = f"""
WITH {_ARRIVALS_SQL.format(name='m', ts='ts', table='marketing_events')},
f AS (
  SELECT channel, behavior, (floor(ts / 5000) + 1 + i) * 5 AS e, am FROM m CROSS JOIN range(0, 720) AS r(i)
  WHERE behavior IS DISTINCT FROM 'UNINSTALL'
),
k AS (SELECT * FROM f WHERE am IS NULL OR e * 1000 > am)"""

STREAM_CHANNEL_COUNTS_SQL = f"""
{_MARKETING_ARRIVALS_SQL}
SELECT channel, behavior, make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end, count(*) AS cnt
FROM k GROUP BY channel, behavior, e
"""

STREAM_MARKETING_TOTALS_SQL = f"""
{_MARKETING_ARRIVALS_SQL}
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end,
       count(*) AS cnt
FROM k GROUP BY e
"""


def _stream_trades_sql(delay_ms: int) -> str:
    return f"""
WITH {_ARRIVALS_SQL.format(name='a', ts='ordertimestamp', table='trade_history')},
t AS (
  SELECT *, {_MTYPE_SQL} AS mtype, floor(ordertimestamp / 3600000) AS b FROM a
  WHERE marketcode IS NOT NULL AND marketcode <> ''
    AND (am IS NULL OR am - {delay_ms} < (floor(ordertimestamp / 3600000) + 1) * 3600000 - 1)
),
n AS (SELECT *, {_NOTIONAL_SQL} AS notional FROM t)"""


_MTYPE_SQL = """CASE WHEN contains(marketcode, 'SWAP') THEN 'FUTURE' WHEN contains(marketcode, 'REPO') THEN 'REPO'
  WHEN contains(marketcode, 'SPR') THEN 'SPREAD' WHEN contains(marketcode, 'Rate') THEN 'INDEX'
  WHEN suffix(marketcode, 'USD') THEN 'SPOT' ELSE 'FUTURE' END"""
_NOTIONAL_SQL = """CAST(CASE WHEN mtype IN ('REPO', 'SPREAD')
      THEN CAST(abs(coalesce(leg1_price, 0) + coalesce(leg2_price, 0)) * 0.5 AS DECIMAL(17,10))
      ELSE CAST(abs(coalesce(price, 0)) AS DECIMAL(17,10)) END AS DECIMAL(17,10))
  * CAST(coalesce(quantity, 0) AS DECIMAL(20,9))"""

_STAT_SELECT_SQL = """make_timestamp(CAST(b * 3600 AS BIGINT) * 1000000) AS dt,
       make_timestamp(CAST((b + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       marketcode, orderside, ordertype, timeinforce, matchedtype, any_value(mtype) AS market_type,
       CASE WHEN contains(marketcode, 'SWAP') THEN 'SWAP' END AS cycle_type,
       CAST(sum(notional) AS DECIMAL(38,19)) AS volume,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,9)) AS currency_volume"""

STREAM_TRADE_STATS_SQL = f"""
{_stream_trades_sql(3501)}
SELECT {_STAT_SELECT_SQL}
FROM n GROUP BY b, marketcode, orderside, ordertype, timeinforce, matchedtype
"""

STREAM_ACCOUNT_TRADE_STATS_SQL = f"""
{_stream_trades_sql(3501)}
SELECT {_STAT_SELECT_SQL}, accountid, coalesce(source, 0) AS source
FROM n GROUP BY b, marketcode, orderside, ordertype, timeinforce, matchedtype, accountid, coalesce(source, 0)
"""

STREAM_TRADE_QUANTITY_SQL = f"""
{_stream_trades_sql(1000)}
SELECT marketcode, orderside, ordertype, timeinforce, matchedtype,
       make_timestamp(CAST((b + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,9)) AS qty
FROM n GROUP BY b, marketcode, orderside, ordertype, timeinforce, matchedtype
"""

EARLY_VISITOR_COUNTS_SQL = f"""
WITH {_ARRIVALS_SQL.format(name='b', ts='ts', table='user_behavior')},
v AS (
  SELECT (floor(ts / 3600) + 1) * 3600 AS e,
         list_reduce(list_prepend(0, list_transform(string_split(CAST(user_id AS VARCHAR), ''),
                                                    lambda c: CAST(ascii(c) AS BIGINT))),
                     lambda h, c: (h * 61 + c) % 536870912) AS bit_offset
  FROM b WHERE behavior = 'pv' AND (am IS NULL OR (floor(ts / 3600) + 1) * 3600 > am)
)
SELECT make_timestamp(CAST(e AS BIGINT) * 1000000) AS window_end, count(DISTINCT bit_offset) AS uv FROM v GROUP BY e
"""
