"""Fills of the trade history: checks of their two sides, and the positions that they add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.functions.timecols import utc_date
from windrose.operators.trades import has_market_code


def latest_rows(trades: DataFrame, columns: list[str]) -> DataFrame:
    """The row stored last of those with equal orderid and matchedid: both keys, seq and ``columns``."""
    last = trades.groupBy("orderid", "matchedid").agg(F.max_by(F.struct("seq", *columns), "seq").alias("_row"))
    return last.select("orderid", "matchedid", "_row.*")


def audit_fills(trades: DataFrame) -> DataFrame:
    """Fills that lack a side, whose sides contradict each other, or that an account made with itself.

    Output: matchedid, problem ('sides', 'market', 'price', 'quantity', 'direction' or
    'account'), and the seq of the maker's and the taker's row (null for 'sides').
    """
    numbers = ["price", "leg1_price", "leg2_price", "quantity"]
    rows = latest_rows(trades, ["matchedtype", "marketcode", "orderside", "accountid", *numbers])
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0).cast(rows.schema[c].dataType)) for c in numbers})
    side = F.struct("seq", "marketcode", "orderside", "accountid", *numbers)
    is_a = lambda kind: F.col("matchedtype") == kind
    fills = rows.groupBy("matchedid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_a("MAKER")).alias("makers"), F.count_if(is_a("TAKER")).alias("takers"),
        F.max(F.when(is_a("MAKER"), side)).alias("maker"), F.max(F.when(is_a("TAKER"), side)).alias("taker"),
    )
    complete = (F.col("n") == 2) & (F.col("makers") == 1) & (F.col("takers") == 1)
    differ = lambda c: ~F.col(f"maker.{c}").eqNullSafe(F.col(f"taker.{c}"))
    sides = F.array_sort(F.array("maker.orderside", "taker.orderside"))
    problems = {
        "market": differ("marketcode"), "price": differ("price") | differ("leg1_price") | differ("leg2_price"), "quantity": differ("quantity"),
        "direction": ~sides.eqNullSafe(F.array(F.lit("BUY"), F.lit("SELL"))), "account": F.col("maker.accountid") == F.col("taker.accountid"),
    }
    found = F.array_compact(F.array(*[F.when(holds, name) for name, holds in problems.items()]))
    listed = fills.select("*", F.explode(F.when(complete, found).otherwise(F.array(F.lit("sides")))).alias("problem"))
    seq = lambda who: F.when(F.col("problem") != "sides", F.col(f"{who}.seq")).alias(f"{who}_seq")
    return listed.select("matchedid", "problem", seq("maker"), seq("taker"))


def account_positions(trades: DataFrame) -> DataFrame:
    """What each account holds in each market after each day with trades, and its profit so far.

    Trades are added up per day before the days are put in order. Positions are valued at
    the market's last price of the day, and must be below 10^12. Output: accountid,
    marketcode, day, quantity (of the day), position, close, profit.
    """
    rows = latest_rows(trades, ["accountid", "marketcode", "orderside", "ordertimestamp", "quantity", "price"])
    known = F.col("accountid").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    rows = rows.where(known & has_market_code() & F.col("orderside").isin("BUY", "SELL"))
    signed = F.when(F.col("orderside") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    rows = rows.select("*", signed.alias("signed"), utc_date(F.floor(F.col("ordertimestamp") / 1000)).alias("day"))
    closes = rows.groupBy("marketcode", "day").agg(F.max_by("price", F.struct("ordertimestamp", "seq")).alias("close"))
    exact = lambda column, kind: F.sum(column).cast(kind)
    days = rows.groupBy("accountid", "marketcode", "day").agg(
        exact("signed", "decimal(38,9)").alias("quantity"), exact(F.col("signed") * F.col("price"), "decimal(38,18)").alias("paid")
    )
    so_far = Window.partitionBy("accountid", "marketcode").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(
        "accountid", "marketcode", "day", "quantity", F.sum("quantity").over(so_far).cast("decimal(38,9)").alias("position"),
        F.sum("paid").over(so_far).cast("decimal(38,18)").alias("paid"),
    )
    # Factors of 21 and 16 digits have an exact product.
    value = F.col("position").cast("decimal(21,9)") * F.col("close")
    return days.join(closes, ["marketcode", "day"]).select(
        "accountid", "marketcode", "day", "quantity", "position", "close", (value - F.col("paid")).cast("decimal(38,18)").alias("profit")
    )
