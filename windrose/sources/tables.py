"""Fixed schemas of the input tables and their readers.

Every event table carries ``seq``, its arrival position. A replayed delivery
repeats a ``seq`` with an identical row, so jobs count each ``seq`` once.
Tables are read with an explicit schema (no inference) so that column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 32 trade columns of an export (layout A), in export order.
TRADE_FIELDS: list[tuple[str, T.DataType]] = [
    ("orderid", L),
    ("marketid", L),
    ("accountid", L),
    ("marketcode", S),
    ("orderside", S),
    ("ordertype", S),
    ("ordertimestamp", L),
    ("lastupdated", T.TimestampType()),
    ("lasttradetimestamp", T.TimestampType()),
    ("timeinforce", S),
    ("clientorderid", L),
    ("status", S),
    ("lastmatchedorderid", L),
    ("lastmatchedorderid2", L),
    ("matchedid", L),
    ("matchedtype", S),
    ("quantity", T.DecimalType(20, 9)),
    ("remainingqty", T.DecimalType(20, 9)),
    ("price", T.DecimalType(16, 9)),
    ("triggerprice", T.DecimalType(16, 9)),
    ("triggerlimit", T.DecimalType(16, 9)),
    ("fees", T.DecimalType(20, 9)),
    ("feeinstrumentid", S),
    ("leg1_price", T.DecimalType(16, 9)),
    ("leg2_price", T.DecimalType(16, 9)),
    ("tradetype", S),
    ("base", S),
    ("counter", S),
    ("market_type", S),
    ("is_triggered", T.BooleanType()),
    ("is_liquidation", T.BooleanType()),
    ("source", I),
]
TRADE_COLUMNS = [n for n, _ in TRADE_FIELDS]

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(
        ("seq", L), ("user_id", L), ("item_id", L), ("category_id", I), ("behavior", S), ("ts", L)
    ),
    "access_log": _schema(("seq", L), ("line", S)),
    "marketing_events": _schema(
        ("seq", L), ("user_id", L), ("behavior", S), ("channel", S), ("ts", L)
    ),
    "ad_clicks": _schema(
        ("seq", L), ("user_id", L), ("ad_id", L), ("province", S), ("city", S), ("ts", L)
    ),
    "login_events": _schema(("seq", L), ("user_id", L), ("ip", S), ("login_state", S), ("ts", L)),
    "order_events": _schema(("seq", L), ("order_id", L), ("event_type", S), ("tx_id", S), ("ts", L)),
    "receipts": _schema(("seq", L), ("tx_id", S), ("pay_channel", S), ("ts", L)),
    "trade_history": _schema(("seq", L), *TRADE_FIELDS),
    "trade_dump": _schema(("seq", L), ("file", S), ("line", S)),
    "trade_exports": _schema(("seq", L), ("file", S), ("line", S)),
    "market_codes": _schema(("market_code", S)),
}

TRADE_SCHEMA = SCHEMAS["trade_history"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


#: Rows of a log that one task works on.
TASK_ROWS = 250_000


def task_count(table: DataFrame) -> int:
    """Into how many tasks to deal the rows of a table, so that none needs more memory as it grows.

    Parquet files know their number of rows, so no column is read.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))


def once_per_seq(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Count each arrival once: replayed deliveries repeat a seq with an identical row.

    This is a shuffle on ``seq``, which is close to unique, so it has no hot key.
    Apply it after row filters so that fewer rows cross the exchange.
    """
    return (df.repartition(tasks, "seq") if tasks else df).dropDuplicates(["seq"])


def read_events(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an event table with replayed deliveries removed."""
    return once_per_seq(read_table(spark, data_dir, name))
