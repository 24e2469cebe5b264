"""Trade fills: normalisation, notionals and hourly statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from windrose.functions import markets
from windrose.functions.sqltext import (
    bare_or_null,
    plain_decimal,
    quoted_or_bare_null,
    quoted_or_null_text,
    sql_timestamp_text,
)
from windrose.functions.timecols import bucket_end, bucket_of, bucket_start, duration_micros, epoch_to_ts

STAT_KEYS = ["marketcode", "orderside", "ordertype", "timeinforce", "matchedtype"]
ACCOUNT_KEYS = ["accountid", "source"]


def has_market_code() -> Column:
    return F.col("marketcode").isNotNull() & (F.col("marketcode") != "")


def filter_time_range(trades: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Half-open ``[start, end)`` on ``ordertimestamp`` (epoch ms); pushed into the scan."""
    if start is not None:
        trades = trades.where(F.col("ordertimestamp") >= start)
    if end is not None:
        trades = trades.where(F.col("ordertimestamp") < end)
    return trades


def normalize_trades(trades: DataFrame) -> DataFrame:
    """The fields statistics need, with missing numbers as zero at the input's scale.

    Rows without a market code are left out.
    """
    kept = trades.where(has_market_code())

    def zero(c: str, p: int, s: int) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast(DecimalType(p, s))).alias(c)

    return kept.select(
        "seq",
        epoch_to_ts("ordertimestamp", "ms").alias("ts"),
        *STAT_KEYS[:4],
        "matchedtype",
        "tradetype",
        "accountid",
        F.coalesce(F.col("source"), F.lit(0)).alias("source"),
        zero("price", 16, 9),
        zero("leg1_price", 16, 9),
        zero("leg2_price", 16, 9),
        zero("quantity", 20, 9),
        zero("fees", 20, 9),
    )


def trade_notional(trades: DataFrame) -> DataFrame:
    """seq, market_type, notional for every row with a market code."""
    kept = trades.where(has_market_code())
    mtype = markets.market_type("marketcode")
    return kept.select("seq", mtype.alias("market_type"), markets.notional(mtype).alias("notional"))


def _hourly(trades: DataFrame, keys: Sequence[str], size: str, with_volume: bool = True) -> DataFrame:
    size_us = duration_micros(size)
    kept = trades.where(has_market_code())
    ts = epoch_to_ts("ordertimestamp", "ms")
    cols = [bucket_of(ts, size_us).alias("_b"), *[F.col(k) for k in keys if k != "source"]]
    if "source" in keys:
        cols.append(F.coalesce(F.col("source"), F.lit(0)).alias("source"))
    cols.append(markets.quantity_or_zero().alias("_q"))
    if with_volume:
        cols.append(markets.notional(markets.market_type("marketcode")).alias("_v"))
    rows = kept.select(*cols)
    aggs = [F.sum("_q").cast(markets.QUANTITY_SUM).alias("currency_volume")]
    if with_volume:
        aggs.insert(0, F.sum("_v").cast(markets.NOTIONAL).alias("volume"))
    agg = rows.groupBy("_b", *keys).agg(*aggs)
    return agg.select(
        bucket_start(F.col("_b"), size_us).alias("dt"),
        bucket_end(F.col("_b"), size_us).alias("window_end"),
        *keys,
        *[c for c in (["volume"] if with_volume else []) + ["currency_volume"]],
    )


def trade_stats(trades: DataFrame, size: str = "1 hour") -> DataFrame:
    """Hourly volume and quantity per market code, side, order type, time in force and
    maker/taker: dt, window_end, keys, market_type, cycle_type, volume, currency_volume."""
    agg = _hourly(trades, STAT_KEYS, size)
    return agg.select(
        "dt",
        "window_end",
        *STAT_KEYS,
        markets.market_type("marketcode").alias("market_type"),
        markets.cycle_type("marketcode").alias("cycle_type"),
        "volume",
        "currency_volume",
    )


def account_trade_stats(trades: DataFrame, size: str = "1 hour") -> DataFrame:
    """``trade_stats`` with account and source as two more keys (null source becomes 0)."""
    agg = _hourly(trades, STAT_KEYS + ACCOUNT_KEYS, size)
    return agg.select(
        "dt",
        "window_end",
        *STAT_KEYS,
        markets.market_type("marketcode").alias("market_type"),
        markets.cycle_type("marketcode").alias("cycle_type"),
        "volume",
        "currency_volume",
        "accountid",
        "source",
    )


def trade_quantity(trades: DataFrame, size: str = "1 hour") -> DataFrame:
    """Hourly summed quantity on the statistics keys: keys, window_end, qty."""
    agg = _hourly(trades, STAT_KEYS, size, with_volume=False)
    return agg.select(*STAT_KEYS, "window_end", F.col("currency_volume").alias("qty"))


def trade_window_totals(trades: DataFrame, size: str = "1 hour") -> DataFrame:
    """Total volume and quantity per hour across all markets: window_end, volume, currency_volume."""
    agg = _hourly(trades, [], size)
    return agg.select("window_end", "volume", "currency_volume")


def render_stat_inserts(stats: DataFrame, level: str = "market") -> DataFrame:
    """One SQL INSERT per statistics row: level, statement.

    ``market`` rows go to public.trade_stat_1h, ``account`` rows (with accountid
    and source) to public.account_trade_1h. Decimals are plain; a null key is
    the quoted text 'null', a null cycle or account a bare null.
    """
    keys = [quoted_or_null_text(F.col(k)) for k in STAT_KEYS]
    common = [
        F.lit("'"), sql_timestamp_text(F.col("dt")), F.lit("'"),
    ]
    body = [
        *common,
        *[x for k in keys for x in (F.lit(","), k)],
        F.lit(","), plain_decimal(F.col("volume")),
        F.lit(","), plain_decimal(F.col("currency_volume")),
        F.lit(","), quoted_or_null_text(F.col("market_type")),
    ]
    if level == "market":
        stmt = F.concat(
            F.lit(
                "INSERT INTO public.trade_stat_1h (dt,market_code,order_side,order_type,time_inforce,"
                "matched_type,volume,currency_volume,market_type,cycle_type) VALUES ("
            ),
            *body,
            F.lit(","), quoted_or_bare_null(F.col("cycle_type")),
            F.lit(");"),
        )
    elif level == "account":
        stmt = F.concat(
            F.lit(
                "INSERT INTO public.account_trade_1h (account_id,dt,market_code,order_side,order_type,"
                "time_inforce,matched_type,volume,currency_volume,market_type,\"source\",cycle_type) VALUES ("
            ),
            bare_or_null(F.col("accountid")),
            F.lit(","),
            *body,
            F.lit(","), bare_or_null(F.col("source")),
            F.lit(","), quoted_or_bare_null(F.col("cycle_type")),
            F.lit(");"),
        )
    else:
        raise ValueError(f"unknown level {level!r}")
    return stats.select(F.lit(level).alias("level"), stmt.alias("statement"))


def json_schema_for(df: DataFrame, time_cols: Sequence[str] = ("dt", "window_end")) -> StructType:
    """The message schema of ``encode_json(df)``: timestamps carried as epoch milliseconds."""
    return StructType(
        [StructField(f.name, LongType() if f.name in time_cols else f.dataType, True) for f in df.schema.fields]
    )


def encode_json(stats: DataFrame, time_cols: Sequence[str] = ("dt", "window_end")) -> DataFrame:
    """Each row as one JSON object with a member per column; timestamps become epoch milliseconds. Adds ``json``."""
    fields = [F.unix_millis(c).alias(c) if c in time_cols else F.col(c) for c in stats.columns]
    return stats.select("*", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def decode_json(
    messages: DataFrame, schema: StructType, time_cols: Sequence[str] = ("dt", "window_end")
) -> DataFrame:
    """Parse the ``json`` column back into columns; epoch milliseconds become timestamps."""
    parsed = messages.select(F.from_json("json", schema).alias("_m"), "json")
    cols = [
        F.timestamp_millis(F.col(f"_m.{f.name}")).alias(f.name)
        if f.name in time_cols
        else F.col(f"_m.{f.name}").alias(f.name)
        for f in schema.fields
    ]
    return parsed.select(*cols, "json")
