"""Moving trades into account shards, as SQL files that are read back and compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windrose.functions import markets
from windrose.functions.sqltext import plain_decimal
from windrose.functions.timecols import utc_text
from windrose.operators.dump_migration import COLUMN_LIST, round_trip_check
from windrose.operators.migration import BASE_TABLE, SHARDS, dedupe_by_key, shard_of
from windrose.session import materialize
from windrose.sources import dumps
from windrose.sources.outputs import write_lines
from windrose.sources.tables import TRADE_COLUMNS, TRADE_FIELDS


def _literal(name: str, kind: T.DataType) -> Column:
    """A value as SQL text that ``dumps`` reads back to the same value."""
    value = F.col(name)
    if isinstance(kind, T.StringType):
        text = F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(kind, T.TimestampType):
        text = F.concat(F.lit("'"), utc_text(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00:00'"))
    elif isinstance(kind, T.DecimalType):
        text = plain_decimal(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def migrated_trades(trades: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Trades as they go into their shards: seq, shard and the 32 columns.

    Rows without an account are left out. Of rows with equal keys within a shard, the one
    stored last stays. The trade type follows from the market code, where there is one.
    """
    kept = dedupe_by_key(trades.where(F.col("accountid").isNotNull()), n=shards)
    repaired = F.when(F.col("marketcode").isNull(), F.col("tradetype")).otherwise(markets.repair_type("marketcode"))
    return kept.withColumn("tradetype", repaired).select("seq", shard_of("accountid", shards).alias("shard"), *TRADE_COLUMNS)


def write_shards(migrated: DataFrame, path: str, base: str = BASE_TABLE) -> None:
    """Write each row as an INSERT statement into its shard's table, in a folder per shard."""
    values = F.concat_ws(", ", *[_literal(*field) for field in TRADE_FIELDS])
    table = F.concat(F.lit(f"{base}_"), F.col("shard").cast("string"))
    statement = F.concat(F.lit("INSERT INTO "), table, F.lit(f" ({COLUMN_LIST}) VALUES ("), values, F.lit(");"))
    write_lines(migrated.select("seq", "shard", statement.alias("statement")), path, "statement", by=["shard"], order=["seq"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the written statements: shard (of the folder) and the 32 columns."""
    lines = spark.read.schema("value string, shard int").text(path)
    # Any file name of this kind says how its lines are to be read.
    named = lines.select(F.col("shard").cast("long").alias("seq"), F.lit("trade_history_inserts_0.sql").alias("file"), F.col("value").alias("line"))
    return dumps.accepted(dumps.judge_insert_lines(named)).select(F.col("seq").cast("int").alias("shard"), *TRADE_COLUMNS)


def migrate_trades(trades: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write trades as SQL files per shard, read them back, and return the rows that went in.

    Fails if any shard's files don't hold exactly its rows.
    """
    migrated = materialize(migrated_trades(trades, shards))
    write_shards(migrated, path)
    wrong = round_trip_check(migrated, read_shards(migrated.sparkSession, path)).where("missing > 0 or extra > 0")
    if first := wrong.first():
        raise ValueError(f"shard {first.shard} lacks {first.missing} rows and has {first.extra} others")
    return migrated
