"""Price candles of markets, from one minute to one week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.functions.timecols import duration_micros
from windrose.operators.trades import has_market_code

LENGTHS = {
    "1m": "1 min", "3m": "3 min", "5m": "5 min", "10m": "10 min", "15m": "15 min", "30m": "30 min", "1h": "1 h", "2h": "2 h",
    "4h": "4 h", "6h": "6 h", "12h": "12 h", "24h": "24 h", "1d": "1 day", "1w": "7 days",
}


def trade_candles(trades: DataFrame, lengths: dict[str, str] = LENGTHS) -> DataFrame:
    """Open, high, low and close price, quantity and number of trades per market and window.

    Only taker rows count, so that a fill counts once, and the last one stored of those
    with equal orderid and matchedid. Trades are read and added up once, into candles of
    the shortest length, which all others must be multiples of: a candle keeps its first
    and last trade with their place in time, so longer ones are made up of short ones.
    Output: candle, marketcode, dt (start of the window), open, high, low, close, quantity, trades.
    """
    rows = trades.where((F.col("matchedtype") == "TAKER") & F.col("price").isNotNull() & has_market_code())
    trade = F.struct("ordertimestamp", "matchedid", "orderid", "price")
    last = rows.groupBy("orderid", "matchedid").agg(F.max_by(F.struct("marketcode", "quantity", trade.alias("trade")), "seq").alias("_r"))
    millis = {name: duration_micros(length) // 1000 for name, length in lengths.items()}
    start = lambda at, size: at - F.pmod(at, F.lit(size))
    short = last.select("_r.*").groupBy("marketcode", start(F.col("trade.ordertimestamp"), min(millis.values())).alias("_start")).agg(
        F.min("trade").alias("first"), F.max("trade").alias("last"), F.max("trade.price").alias("high"), F.min("trade.price").alias("low"),
        F.sum(F.coalesce("quantity", F.lit(0).cast("decimal(20,9)")).cast("decimal(38,9)")).alias("quantity"), F.count(F.lit(1)).alias("trades"),
    )
    windows = [F.struct(F.lit(name).alias("candle"), start(F.col("_start"), size).alias("_window")) for name, size in millis.items()]
    long = short.select("*", F.inline(F.array(*windows))).groupBy("candle", "marketcode", "_window").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("quantity").alias("quantity"), F.sum("trades").alias("trades"),
    )
    return long.select(
        "candle", "marketcode", F.timestamp_millis("_window").alias("dt"), F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), "quantity", "trades",
    )
