"""Details that hold in any session: UTC times, plain numbers, full messages, whole reports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from windrose.functions.sqltext import plain_decimal
from windrose.operators import trades, traffic
from windrose.sources import dumps
from pyspark.sql import types as T


@pytest.fixture
def shanghai(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def epoch(text: str) -> int:
    return int(dt.datetime.fromisoformat(text + "+00:00").timestamp())


def test_log_and_dump_times_are_utc_in_any_session_zone(shanghai):
    line = "1.2.3.4 - - 02/03/2026:10:05:00 +0000 GET /a"
    logged = traffic.parse_access_log(shanghai.createDataFrame([(1, line)], "seq long, line string"))
    assert logged.select(F.unix_seconds("ts")).first()[0] == epoch("2026-03-02 10:05:00")
    texts = shanghai.createDataFrame([("2025-11-03 04:00:00",), ("2025-11-03 04:00:00+00:00",), ("x",)], "t string")
    found = texts.select(F.unix_seconds(dumps._typed(T.TimestampType(), F.col("t")))).collect()
    assert [r[0] for r in found] == [epoch("2025-11-03 04:00:00")] * 2 + [None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_are_written_without_exponent(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    values = ["0", "0.0000000001", "-0.0000000001", "-12.5", "12345678901234567.1", "100"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(38,19)").alias("d"))
    found = [r[0] for r in rows.select(plain_decimal(F.col("d"))).collect()]
    spark.conf.set("spark.sql.ansi.enabled", before)
    assert found == values


def test_messages_have_a_member_for_every_column(spark):
    stats = spark.createDataFrame([(None, "a", None)], "dt timestamp, code string, volume decimal(38,19)")
    assert json.loads(trades.encode_json(stats).first().json) == {"dt": None, "code": "a", "volume": None}
