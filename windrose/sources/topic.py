"""Message broker topics carrying comma-separated events.

The transport needs Spark's Kafka connector on the classpath; the payload
encoding is plain DataFrame code and is usable without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.sources.text import parse_events, render_events


def topic_messages(rows: DataFrame, kind: str) -> DataFrame:
    """One keyless message per row: key null, value the comma-separated event text."""
    rendered = render_events(rows, kind, col="value")
    return rendered.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("string").alias("value"))


def write_topic(rows: DataFrame, servers: str, topic: str, kind: str) -> None:
    """Publish each row as one keyless message."""
    (
        topic_messages(rows, kind)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def read_topic(spark: SparkSession, servers: str, topic: str, kind: str) -> DataFrame:
    """Consume comma-separated events from the latest offset and parse them as a stream."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
        .load()
    )
    lines = raw.select(F.col("offset").alias("seq"), F.col("value").cast("string").alias("line"))
    return parse_events(lines, kind)
