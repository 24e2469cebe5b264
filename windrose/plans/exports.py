"""Jobs that write their results to a new folder: ``(spark, data_dir, path)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.plans import behavior, dumps, risk, trades
from windrose.sources import text
from windrose.sources.outputs import route, show_labelled, write_lines


def export_shard_inserts(spark: SparkSession, data_dir: str, path: str) -> None:
    """SQL files with the INSERT statements of each account shard, in dump order."""
    write_lines(dumps.shard_inserts(spark, data_dir), path, "statement", by=["shard"], order=["seq"])


def export_batch_inserts(spark: SparkSession, data_dir: str, path: str) -> None:
    """SQL files with the multi-row INSERT statements of each account shard."""
    write_lines(dumps.batch_inserts(spark, data_dir), path, "statement", by=["shard"], order=["batch_no"])


def export_shard_inserts_since(spark: SparkSession, data_dir: str, path: str) -> None:
    """SQL files of each account shard's history table, with a readable order time."""
    write_lines(dumps.shard_inserts_since(spark, data_dir), path, "statement", by=["shard"], order=["seq"])


def export_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    """Rejected dump lines and rows without an account, a folder per reason."""
    route(dumps.quarantine_dump_rows(spark, data_dir), path, "reason")


def export_dump_csv(spark: SparkSession, data_dir: str, path: str) -> None:
    """Dump rows as CSV files in dump order, each with a header line."""
    rows = dumps.dump_texts(spark, data_dir).orderBy("seq").drop("seq")
    plain = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "", "escape": '"'}
    rows.write.options(header=True, **plain).csv(path)


def export_stat_inserts(spark: SparkSession, data_dir: str, path: str) -> None:
    """SQL files with the hourly statistics, a folder each for markets and accounts."""
    write_lines(trades.render_stat_inserts(spark, data_dir), path, "statement", by=["level"])


def export_candles(spark: SparkSession, data_dir: str, path: str) -> None:
    """Price candles, a table per length."""
    route(trades.trade_candles(spark, data_dir), path, "candle")


def export_market_codes(spark: SparkSession, data_dir: str, path: str) -> None:
    """Market codes in a folder per class."""
    write_lines(trades.split_by_market_class(spark, data_dir), path, "market_code", by=["bucket"])


def export_top_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """The printable ranking of the most viewed items, by window."""
    write_lines(behavior.render_top_report(spark, data_dir), path, "report", order=["window_end"])


def export_reconciliation(spark: SparkSession, data_dir: str, path: str) -> None:
    """Matched payments, payments without receipt and receipts without payment, a folder each."""
    route(risk.reconcile_payments(spark, data_dir), path, "status")


def export_order_timeouts(spark: SparkSession, data_dir: str, path: str) -> None:
    """Paid and timed-out orders, a folder each."""
    orders: DataFrame = risk.order_timeouts(spark, data_dir)
    route(orders.withColumn("outcome", F.substring_index("status", " ", 1)), path, "outcome")


def export_settlement(spark: SparkSession, data_dir: str, path: str) -> None:
    """Settled orders, all others, and receipts without a payment: three tables, each also shown under its name."""
    orders, payments = risk.settle_orders(spark, data_dir), risk.reconcile_payments(spark, data_dir)
    outputs = {"settled": orders.where("settled"), "unsettled": orders.where("not settled"), "receipts": payments.where("status = 'unmatched-receipts'")}
    for name, rows in outputs.items():
        rows.write.parquet(f"{path}/{name}")
        show_labelled(spark.read.schema(rows.schema).parquet(f"{path}/{name}"), name)


def import_events(spark: SparkSession, files: str, kind: str, path: str) -> None:
    """Read comma-separated event lines of a kind from text files into a table, and rejected lines into another."""
    lines = text.read_lines(spark, files)
    text.parse_events(lines, kind, "value").write.parquet(f"{path}/{kind}")
    text.event_rejects(lines, kind, "value").write.parquet(f"{path}/rejected")
