"""Streaming payment matching: an event-time interval join of two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.operators.payments import filter_payments
from windrose.session import scratch_path
from windrose.streaming.steps import replay


def match_payments(order_events: DataFrame, receipts: DataFrame, lower: int = 3, upper: int = 5, disorder: str = "1 hour") -> DataFrame:
    """Every payment and receipt of one transaction with pay - 3 s <= receipt <= pay + 5 s.

    Both streams carry a watermark of ``disorder``. With the time bounds in the join
    condition, Spark drops rows from its state once no future row can match them.
    """
    pays = filter_payments(order_events).select(
        F.col("seq").alias("_pay"), "order_id", "tx_id", F.timestamp_seconds("ts").alias("pay_ts")
    ).withWatermark("pay_ts", disorder).dropDuplicatesWithinWatermark(["_pay"])
    others = receipts.select(
        F.col("seq").alias("_receipt"), F.col("tx_id").alias("_tx"), "pay_channel", F.timestamp_seconds("ts").alias("receipt_ts")
    ).withWatermark("receipt_ts", disorder).dropDuplicatesWithinWatermark(["_receipt"])
    seconds = lambda n: F.expr(f"INTERVAL {n} SECONDS")
    in_time = F.col("receipt_ts").between(F.col("pay_ts") - seconds(lower), F.col("pay_ts") + seconds(upper))
    return pays.join(others, (F.col("tx_id") == F.col("_tx")) & in_time).select("order_id", "tx_id", "pay_ts", "receipt_ts", "pay_channel")


def run_append(result: DataFrame, folder: str) -> DataFrame:
    """Store the rows of a streaming DataFrame, from where ``folder`` stopped, and read them all."""
    query = result.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    query.start(f"{folder}/out", format="parquet").awaitTermination()
    return result.sparkSession.read.schema(result.schema).parquet(f"{folder}/out")


def stream_match_payments(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Payments joined with receipts from 3 s before to 5 s after, as both arrive."""
    folder = scratch_path(spark, "stream-match-payments")
    streams = [replay(spark, data_dir, table, f"{folder}/input", slices) for table in ("order_events", "receipts")]
    return run_append(match_payments(*streams), folder)
