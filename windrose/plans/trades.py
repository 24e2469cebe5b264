"""Jobs over typed trade history and the market code list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.functions import markets
from windrose.operators import candles, fills, migration, trades
from windrose.sources.tables import read_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_history")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_codes")


def classify_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product type, repair type and cycle of each distinct market code."""
    codes = _codes(spark, data_dir).select("market_code").distinct()
    return codes.select(
        "market_code",
        markets.market_type("market_code").alias("market_type"),
        markets.repair_type("market_code").alias("repair_type"),
        markets.cycle_type("market_code").alias("cycle_type"),
    )


def split_by_market_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market code with its class list: SWAP, REPO, SPR, Rate, USD or ELSE."""
    codes = _codes(spark, data_dir)
    return codes.select("market_code", markets.market_bucket("market_code").alias("bucket"))


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows projected to the statistics fields, missing numbers as zero."""
    return trades.normalize_trades(_trades(spark, data_dir))


def trade_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact notional of every trade row."""
    return trades.trade_notional(_trades(spark, data_dir))


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close prices of every market, for 14 candle lengths."""
    return candles.trade_candles(_trades(spark, data_dir))


TRADE_CANDLES_SQL = """
WITH t AS (
  SELECT * FROM trade_history WHERE matchedtype = 'TAKER' AND price IS NOT NULL AND marketcode <> ''
  QUALIFY row_number() OVER (PARTITION BY orderid, matchedid ORDER BY seq DESC) = 1
),
l(candle, minutes) AS (
  VALUES ('1m', 1), ('3m', 3), ('5m', 5), ('10m', 10), ('15m', 15), ('30m', 30), ('1h', 60), ('2h', 120), ('4h', 240),
         ('6h', 360), ('12h', 720), ('24h', 1440), ('1d', 1440), ('1w', 10080)
)
SELECT candle, marketcode, make_timestamp(CAST(floor(ordertimestamp / (minutes * 60000)) AS BIGINT) * minutes * 60000000) AS dt,
       arg_min(price, (ordertimestamp, matchedid, orderid)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ordertimestamp, matchedid, orderid)) AS close, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,9)) AS quantity,
       count(*) AS trades
FROM t CROSS JOIN l GROUP BY candle, marketcode, dt
"""


def audit_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills whose two sides are incomplete or contradict each other."""
    return fills.audit_fills(_trades(spark, data_dir))


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positions of accounts with their value and profit."""
    return fills.account_positions(_trades(spark, data_dir))


_LATEST_FILLS_SQL = """
f AS (SELECT * FROM trade_history QUALIFY row_number() OVER (PARTITION BY orderid, matchedid ORDER BY seq DESC) = 1)"""

AUDIT_FILLS_SQL = f"""
WITH {_LATEST_FILLS_SQL},
g AS (
  SELECT matchedid FROM f GROUP BY matchedid
  HAVING count(*) = 2 AND count(*) FILTER (matchedtype = 'MAKER') = 1 AND count(*) FILTER (matchedtype = 'TAKER') = 1
),
p AS (
  SELECT m.matchedid, m.seq AS maker_seq, t.seq AS taker_seq, unnest([
    CASE WHEN m.marketcode IS DISTINCT FROM t.marketcode THEN 'market' END,
    CASE WHEN coalesce(m.price, 0) <> coalesce(t.price, 0) OR coalesce(m.leg1_price, 0) <> coalesce(t.leg1_price, 0)
           OR coalesce(m.leg2_price, 0) <> coalesce(t.leg2_price, 0) THEN 'price' END,
    CASE WHEN coalesce(m.quantity, 0) <> coalesce(t.quantity, 0) THEN 'quantity' END,
    CASE WHEN NOT coalesce((m.orderside = 'BUY' AND t.orderside = 'SELL') OR (m.orderside = 'SELL' AND t.orderside = 'BUY'), false)
         THEN 'direction' END,
    CASE WHEN m.accountid = t.accountid THEN 'account' END]) AS problem
  FROM f m JOIN f t USING (matchedid) WHERE m.matchedtype = 'MAKER' AND t.matchedtype = 'TAKER' AND m.matchedid IN (FROM g)
)
SELECT matchedid, problem, maker_seq, taker_seq FROM p WHERE problem IS NOT NULL
UNION ALL SELECT DISTINCT matchedid, 'sides', NULL::BIGINT, NULL::BIGINT FROM f WHERE matchedid NOT IN (FROM g)
"""

ACCOUNT_POSITIONS_SQL = f"""
WITH {_LATEST_FILLS_SQL},
r AS (
  SELECT *, CAST(make_timestamp(ordertimestamp * 1000) AS DATE) AS day, CASE orderside WHEN 'BUY' THEN quantity ELSE -quantity END AS q
  FROM f WHERE accountid IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND marketcode <> '' AND orderside IN ('BUY', 'SELL')
),
c AS (SELECT marketcode, day, arg_max(price, (ordertimestamp, seq)) AS close FROM r GROUP BY ALL),
d AS (
  SELECT accountid, marketcode, day, sum(q) AS quantity, sum(CAST(CAST(q AS DECIMAL(20,9)) * price AS DECIMAL(38,18))) AS paid
  FROM r GROUP BY ALL
),
s AS (SELECT *, sum(quantity) OVER w AS position, sum(paid) OVER w AS total FROM d WINDOW w AS (PARTITION BY accountid, marketcode ORDER BY day))
SELECT accountid, marketcode, day, quantity, position, close, CAST(position AS DECIMAL(21,9)) * close - total AS profit
FROM s JOIN c USING (marketcode, day)
"""


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume and quantity per market key."""
    return trades.trade_stats(_trades(spark, data_dir))


def account_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume and quantity per market key, account and source."""
    return trades.account_trade_stats(_trades(spark, data_dir))


def trade_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summed quantity per market key."""
    return trades.trade_quantity(_trades(spark, data_dir))


def trade_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals across all markets."""
    return trades.trade_window_totals(_trades(spark, data_dir))


def render_stat_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-level and account-level statistics as INSERT statements."""
    t = _trades(spark, data_dir)
    market = trades.render_stat_inserts(trades.trade_stats(t), "market")
    account = trades.render_stat_inserts(trades.account_trade_stats(t), "account")
    return market.unionByName(account)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows encoded as JSON messages and decoded back."""
    stats = trades.trade_stats(_trades(spark, data_dir))
    encoded = trades.encode_json(stats)
    return trades.decode_json(encoded.select("json"), trades.json_schema_for(stats))


def assign_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account shard and shard table of every trade row."""
    return migration.assign_shard(_trades(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and fill keys repeated within a shard."""
    return migration.duplicate_keys(_trades(spark, data_dir))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The physically last row per shard, order and fill key."""
    return migration.dedupe_by_key(_trades(spark, data_dir))


def backfill_trade_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPDATEs giving rows typed 'TRADE' the type of their market code."""
    return migration.backfill_trade_type(_trades(spark, data_dir))


def audit_trade_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows typed neither 'TRADE' nor as their market code, with a corrective UPDATE."""
    return migration.audit_trade_type(_trades(spark, data_dir))


def strip_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit lines turned back into runnable SQL."""
    return migration.strip_annotations(audit_trade_type(spark, data_dir))


def sort_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trade rows in ascending order time, numbered."""
    return migration.sort_trades(_trades(spark, data_dir))


def sort_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows sorted within blocks of one million rows in export order."""
    return migration.sort_blocks(_trades(spark, data_dir))


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose order time is earlier than the previous row's in export order."""
    return migration.order_violations(_trades(spark, data_dir))


_MTYPE = """CASE WHEN contains({c}, 'SWAP') THEN 'FUTURE' WHEN contains({c}, 'REPO') THEN 'REPO'
  WHEN contains({c}, 'SPR') THEN 'SPREAD' WHEN contains({c}, 'Rate') THEN 'INDEX'
  WHEN suffix({c}, 'USD') THEN 'SPOT' ELSE 'FUTURE' END"""

CLASSIFY_MARKET_SQL = f"""
SELECT market_code, {_MTYPE.format(c='market_code')} AS market_type,
  CASE WHEN market_code IN ('FLEX-BCH', 'flexUSD-USDT') THEN 'SPOT' ELSE {_MTYPE.format(c='market_code')} END AS repair_type,
  CASE WHEN contains(market_code, 'SWAP') THEN 'SWAP' END AS cycle_type
FROM (SELECT DISTINCT market_code FROM market_codes)
"""

SPLIT_BY_MARKET_CLASS_SQL = """
SELECT market_code, CASE WHEN contains(market_code, 'SWAP') THEN 'SWAP' WHEN contains(market_code, 'REPO') THEN 'REPO'
  WHEN contains(market_code, 'SPR') THEN 'SPR' WHEN contains(market_code, 'Rate') THEN 'Rate'
  WHEN suffix(market_code, 'USD') THEN 'USD' ELSE 'ELSE' END AS bucket
FROM market_codes
"""

_NOTIONAL = """CAST(CASE WHEN {m} IN ('REPO', 'SPREAD')
      THEN CAST(abs(coalesce(leg1_price, 0) + coalesce(leg2_price, 0)) * 0.5 AS DECIMAL(17,10))
      ELSE CAST(abs(coalesce(price, 0)) AS DECIMAL(17,10)) END AS DECIMAL(17,10))
  * CAST(coalesce(quantity, 0) AS DECIMAL(20,9))"""

_TRADES_SQL = f"""
t AS (
  SELECT *, {_MTYPE.format(c='marketcode')} AS mtype, floor(ordertimestamp / 3600000) AS b
  FROM trade_history WHERE marketcode IS NOT NULL AND marketcode <> ''
),
n AS (SELECT *, {_NOTIONAL.format(m='mtype')} AS notional FROM t)"""

TRADE_NOTIONAL_SQL = f"""
WITH {_TRADES_SQL}
SELECT seq, mtype AS market_type, CAST(notional AS DECIMAL(38,19)) AS notional FROM n
"""

TRADE_STATS_SQL = f"""
WITH {_TRADES_SQL}
SELECT make_timestamp(CAST(b * 3600 AS BIGINT) * 1000000) AS dt,
       make_timestamp(CAST((b + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       marketcode, orderside, ordertype, timeinforce, matchedtype,
       any_value(mtype) AS market_type,
       CASE WHEN contains(marketcode, 'SWAP') THEN 'SWAP' END AS cycle_type,
       CAST(sum(notional) AS DECIMAL(38,19)) AS volume,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,9)) AS currency_volume
FROM n GROUP BY b, marketcode, orderside, ordertype, timeinforce, matchedtype
"""

ACCOUNT_TRADE_STATS_SQL = f"""
WITH {_TRADES_SQL}
SELECT make_timestamp(CAST(b * 3600 AS BIGINT) * 1000000) AS dt,
       make_timestamp(CAST((b + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       marketcode, orderside, ordertype, timeinforce, matchedtype,
       any_value(mtype) AS market_type,
       CASE WHEN contains(marketcode, 'SWAP') THEN 'SWAP' END AS cycle_type,
       CAST(sum(notional) AS DECIMAL(38,19)) AS volume,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,9)) AS currency_volume,
       accountid, coalesce(source, 0) AS source
FROM n GROUP BY b, marketcode, orderside, ordertype, timeinforce, matchedtype, accountid, coalesce(source, 0)
"""

TRADE_QUANTITY_SQL = f"""
WITH {_TRADES_SQL}
SELECT marketcode, orderside, ordertype, timeinforce, matchedtype,
       make_timestamp(CAST((b + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,9)) AS qty
FROM n GROUP BY b, marketcode, orderside, ordertype, timeinforce, matchedtype
"""

TRADE_WINDOW_TOTALS_SQL = f"""
WITH {_TRADES_SQL}
SELECT make_timestamp(CAST((b + 1) * 3600 AS BIGINT) * 1000000) AS window_end,
       CAST(sum(notional) AS DECIMAL(38,19)) AS volume,
       CAST(sum(coalesce(quantity, 0)) AS DECIMAL(38,9)) AS currency_volume
FROM n GROUP BY b
"""

NORMALIZE_TRADES_SQL = """
SELECT seq, make_timestamp(ordertimestamp * 1000) AS ts, marketcode, orderside, ordertype, timeinforce,
       matchedtype, tradetype, accountid, coalesce(source, 0) AS source,
       coalesce(price, 0)::DECIMAL(16,9) AS price, coalesce(leg1_price, 0)::DECIMAL(16,9) AS leg1_price,
       coalesce(leg2_price, 0)::DECIMAL(16,9) AS leg2_price, coalesce(quantity, 0)::DECIMAL(20,9) AS quantity,
       coalesce(fees, 0)::DECIMAL(20,9) AS fees
FROM trade_history WHERE marketcode IS NOT NULL AND marketcode <> ''
"""

ASSIGN_SHARD_SQL = """
SELECT seq, accountid, CAST(accountid % 100 AS INTEGER) AS shard,
       'trade_history_' || CAST(accountid % 100 AS VARCHAR) AS table_name
FROM trade_history
"""

DUPLICATE_KEYS_SQL = """
SELECT CAST(accountid % 100 AS INTEGER) AS shard, orderid, matchedid, count(*) AS cnt
FROM trade_history GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DEDUPE_BY_KEY_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY accountid % 100, orderid, matchedid ORDER BY seq DESC) AS n
  FROM trade_history
) WHERE n = 1
"""

_RTYPE = f"CASE WHEN marketcode IN ('FLEX-BCH', 'flexUSD-USDT') THEN 'SPOT' ELSE {_MTYPE.format(c='marketcode')} END"

BACKFILL_TRADE_TYPE_SQL = f"""
SELECT seq, orderid, matchedid, tradetype AS old_type, {_RTYPE} AS new_type,
       'update trade_history set tradetype = ''' || ({_RTYPE}) || ''' where orderid=' || orderid
         || ' and matchedid=' || matchedid || ';' AS statement
FROM trade_history WHERE tradetype = 'TRADE' AND marketcode IS NOT NULL
"""

AUDIT_TRADE_TYPE_SQL = f"""
SELECT seq, tradetype AS old_type, {_RTYPE} AS new_type, marketcode,
       'update trade_history set tradetype = ''' || ({_RTYPE}) || ''' where orderid=' || orderid
         || ' and matchedid=' || matchedid || ';' || 'oldTradeType=' || coalesce(tradetype, 'null')
         || ',newTradeType=' || ({_RTYPE}) || ',marketcode=' || marketcode AS line
FROM trade_history
WHERE marketcode IS NOT NULL AND (tradetype IS NULL OR (tradetype <> 'TRADE' AND tradetype <> {_RTYPE}))
"""

STRIP_ANNOTATIONS_SQL = f"""
SELECT seq, 'update trade_history set tradetype = ''' || ({_RTYPE}) || ''' where orderid=' || orderid
         || ' and matchedid=' || matchedid || ';' AS statement
FROM trade_history
WHERE marketcode IS NOT NULL AND (tradetype IS NULL OR (tradetype <> 'TRADE' AND tradetype <> {_RTYPE}))
"""

ORDER_VIOLATIONS_SQL = """
SELECT seq, ordertimestamp, prev_seq, prev_ordertimestamp FROM (
  SELECT seq, ordertimestamp, lag(seq) OVER (ORDER BY seq) AS prev_seq,
         lag(ordertimestamp) OVER (ORDER BY seq) AS prev_ordertimestamp
  FROM trade_history WHERE ordertimestamp <> 0
) WHERE ordertimestamp < prev_ordertimestamp
"""

SORT_TRADES_SQL = """
SELECT row_number() OVER (ORDER BY ordertimestamp, seq) AS position, seq, ordertimestamp FROM trade_history
"""

SORT_BLOCKS_SQL = """
SELECT block, row_number() OVER (PARTITION BY block ORDER BY ordertimestamp, seq) AS position, seq, ordertimestamp
FROM (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 1000000 AS block FROM trade_history)
"""
