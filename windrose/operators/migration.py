"""Trade history maintenance: shards, key checks, type repairs and ordering checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.functions import markets
from windrose.operators.sequence import number_within, previous_in_order

SHARDS = 100
BASE_TABLE = "trade_history"


def shard_of(account: Column | str = "accountid", n: int = SHARDS) -> Column:
    """``accountid % n`` keeping the dividend's sign (integer remainder); null stays null."""
    c = F.col(account) if isinstance(account, str) else account
    return (c % F.lit(n)).cast("int")


def assign_shard(trades: DataFrame, n: int = SHARDS, base: str = BASE_TABLE) -> DataFrame:
    """seq, accountid, shard and its table name ``<base>_<shard>`` (null for a null account)."""
    shard = shard_of("accountid", n)
    return trades.select(
        "seq", "accountid", shard.alias("shard"), F.concat(F.lit(f"{base}_"), shard.cast("string")).alias("table_name")
    )


def duplicate_keys(trades: DataFrame, keys: tuple[str, ...] = ("orderid", "matchedid"), n: int = SHARDS) -> DataFrame:
    """Keys held by more than one row of a shard: shard, keys, cnt."""
    counted = trades.groupBy(shard_of("accountid", n).alias("shard"), *keys).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counted.where(F.col("cnt") > 1)


def dedupe_by_key(trades: DataFrame, keys: tuple[str, ...] = ("orderid", "matchedid"), seq: str = "seq", n: int = SHARDS) -> DataFrame:
    """Keep the physically last row (largest ``seq``) per shard and key; columns unchanged.

    ``max(struct(seq, ...))`` is a partial aggregate, so each task sends at most
    one row per key through the shuffle.
    """
    cols = trades.columns
    others = [c for c in cols if c != seq]
    best = trades.groupBy(shard_of("accountid", n).alias("_shard"), *keys).agg(
        F.max(F.struct(F.col(seq), *[F.col(c) for c in others])).alias("_row")
    )
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def _update_statement(table: Column, new_type: Column) -> Column:
    return F.concat(
        F.lit("update "),
        table,
        F.lit(" set tradetype = '"),
        new_type,
        F.lit("' where orderid="),
        F.coalesce(F.col("orderid").cast("string"), F.lit("null")),
        F.lit(" and matchedid="),
        F.coalesce(F.col("matchedid").cast("string"), F.lit("null")),
        F.lit(";"),
    )


def backfill_trade_type(trades: DataFrame, shards: int | None = None, base: str = BASE_TABLE) -> DataFrame:
    """UPDATEs replacing the placeholder type 'TRADE' with the type of the market code.

    With ``shards`` the statements target ``<base>_<accountid % shards>``.
    Output: seq, orderid, matchedid, old_type, new_type, statement.
    """
    rows = trades.where((F.col("tradetype") == "TRADE") & F.col("marketcode").isNotNull())
    new_type = markets.repair_type("marketcode")
    table = F.lit(base) if shards is None else F.concat(F.lit(f"{base}_"), shard_of("accountid", shards).cast("string"))
    return rows.select(
        "seq",
        "orderid",
        "matchedid",
        F.col("tradetype").alias("old_type"),
        new_type.alias("new_type"),
        _update_statement(table, new_type).alias("statement"),
    )


def audit_trade_type(trades: DataFrame, base: str = BASE_TABLE) -> DataFrame:
    """Rows whose type is neither 'TRADE' nor the type of their market code (null included),
    each with a corrective UPDATE followed by the old type, new type and code.

    Output: seq, old_type, new_type, marketcode, line.
    """
    rows = trades.where(F.col("marketcode").isNotNull())
    new_type = markets.repair_type("marketcode")
    listed = rows.where(
        F.col("tradetype").isNull() | ((F.col("tradetype") != "TRADE") & (F.col("tradetype") != new_type))
    )
    note = F.concat(
        F.lit("oldTradeType="),
        F.coalesce(F.col("tradetype"), F.lit("null")),
        F.lit(",newTradeType="),
        new_type,
        F.lit(",marketcode="),
        F.col("marketcode"),
    )
    return listed.select(
        "seq",
        F.col("tradetype").alias("old_type"),
        new_type.alias("new_type"),
        "marketcode",
        F.concat(_update_statement(F.lit(base), new_type), note).alias("line"),
    )


def strip_annotations(lines: DataFrame, col: str = "line") -> DataFrame:
    """Keep the text before the first ';' and end it with ';': seq, statement."""
    return lines.select("seq", F.concat(F.substring_index(F.col(col), ";", 1), F.lit(";")).alias("statement"))


def sort_trades(trades: DataFrame, by: str = "ordertimestamp") -> DataFrame:
    """All rows in ascending ``by``, numbered 1..n: position, seq, ordertimestamp.

    A range-partitioned global sort; positions come from per-partition counts,
    so no single task sees every row.
    """
    numbered = number_within(trades.select("seq", by), [], [by, "seq"], out="position")
    return numbered.select("position", "seq", by)


def sort_blocks(trades: DataFrame, by: str = "ordertimestamp", block: int = 1_000_000) -> DataFrame:
    """Sort within consecutive blocks of ``block`` rows in export (seq) order, never merging.

    Output: block, position, seq, ordertimestamp.
    """
    rows = number_within(trades.select("seq", by), [], ["seq"], out="_r")
    blocked = rows.select("seq", by, ((F.col("_r") - 1) / F.lit(block)).cast("long").alias("block"))
    numbered = number_within(blocked, ["block"], [by, "seq"], out="position")
    return numbered.select("block", "position", "seq", by)


def order_violations(trades: DataFrame, by: str = "ordertimestamp", seq: str = "seq") -> DataFrame:
    """Rows earlier than the nearest earlier non-zero row in export order.

    Rows with ``by == 0`` are ignored both as rows and as predecessors.
    Output: seq, ordertimestamp, prev_seq, prev_ordertimestamp.
    """
    kept = trades.select(seq, by).where(F.col(by) != 0)
    prev = previous_in_order(kept, [seq], [seq, by], prefix="prev_")
    return prev.where(F.col(by) < F.col(f"prev_{by}")).select(seq, by, f"prev_{seq}", f"prev_{by}")
