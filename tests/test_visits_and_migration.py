"""Visits, funnels, candles and the migration of trades, on rows with ties and nulls."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import rows_of
from windrose.operators import candles, visits
from windrose.operators.shard_migration import read_shards
from windrose.plans import dumps
from windrose.sources.dumps import NO_ACCOUNT
from windrose.sources.tables import SCHEMAS, TRADE_COLUMNS, read_table


def test_funnel_equals_a_walk_over_each_user(spark):
    rng = random.Random(1)
    kinds = [*visits.FUNNEL, "click", None]
    rows = [(i, rng.randrange(200), rng.choice(kinds), rng.choice(["a", "A", None]), 86_300_000 + 20_000 * rng.randrange(12)) for i in range(4000)]
    df = spark.createDataFrame(rows, SCHEMAS["marketing_events"])
    want = {}
    for channel, user in {(r[3], r[1]) for r in rows}:
        at, steps = None, []
        for kind in visits.FUNNEL:
            later = [r[4] for r in rows if r[3] == channel and r[1] == user and r[2] == kind and (at is None or r[4] >= at)]
            if not later:
                break
            at = min(later)
            steps.append(at)
        if steps:
            counts = want.setdefault((channel, steps[0] // 86_400_000), [0] * 4)
            for i in range(len(steps)):
                counts[i] += 1
    found = visits.install_funnel(df).select("channel", F.unix_date("day"), "clicked", "downloaded", "installed", "uninstalled").collect()
    assert {(r[0], r[1]): list(r[2:]) for r in found} == want


def test_a_pause_of_exactly_the_gap_goes_on(spark):
    rows = [(1, 7, 1, 1, "pv", 0), (2, 7, 1, 1, "pv", 1800), (3, 7, 2, 1, "PV", 1800), (4, 7, 3, 1, "buy", 3601), (5, 8, 1, None, None, 5)]
    found = visits.shop_visits(spark.createDataFrame(rows, SCHEMAS["user_behavior"]))
    times = [F.unix_seconds(c) for c in ("start_ts", "end_ts")]
    counts = found.select("user_id", *times, "events", "views", "carts", "purchases", "items").collect()
    assert sorted(map(tuple, counts)) == [(7, 0, 1800, 3, 2, 0, 0, 1), (7, 3601, 3601, 1, 0, 0, 1, 0), (8, 5, 5, 1, 0, 0, 0, 0)]


def test_days_have_the_same_candles_by_either_name(spark, sf01):
    found = candles.trade_candles(read_table(spark, sf01, "trade_history"))
    one, other = (rows_of(found.where(F.col("candle") == name).drop("candle")) for name in ("24h", "1d"))
    assert one == other and one
    assert found.groupBy("candle").agg(F.sum("trades").alias("n")).select("n").distinct().count() == 1


def test_migrated_trades_are_those_in_the_files(spark, sf01, tmp_path):
    moved = dumps.migrate_trades(spark, sf01, f"{tmp_path}/moved")
    rows = moved.collect()
    assert Counter((r.shard, r.orderid, r.matchedid) for r in rows).most_common(1)[0][1] == 1
    assert rows_of(read_shards(spark, f"{tmp_path}/moved/shards")) == rows_of(moved.drop("seq"))
    source = dumps.parse_sql_dump(spark, sf01).unionByName(dumps.parse_insert_lines(spark, sf01).drop("target_table"))
    source = source.unionByName(dumps.parse_trade_csv(spark, sf01))
    best, without = {}, 0
    for r in source.collect():
        if r.accountid is None:
            without += 1
            continue
        # The remainder of negative accounts is negative.
        shard = abs(r.accountid) % 100 * (1 if r.accountid >= 0 else -1)
        key = shard, r.orderid, r.matchedid
        best[key] = max(best.get(key, r), r, key=lambda x: x.seq)
    same = [c for c in TRADE_COLUMNS if c != "tradetype"]
    assert {r.seq: tuple(r[c] for c in same) for r in rows} == {r.seq: tuple(r[c] for c in same) for r in best.values()}
    left = spark.read.parquet(f"{tmp_path}/moved/quarantine")
    assert left.where(F.col("reason") == NO_ACCOUNT).count() == without > 0


def test_values_survive_as_sql_text(spark, tmp_path):
    from windrose.operators.shard_migration import migrate_trades

    row = {c: None for c in SCHEMAS["trade_history"].names} | {
        "seq": 1, "accountid": -205, "orderid": 1, "marketcode": "O'Neil, (x); 'NULL'", "status": "NULL", "price": Decimal("-0.000000001"),
        "quantity": Decimal("0E-9"), "fees": Decimal("12345678901.5"), "is_triggered": False, "tradetype": "",
    }
    df = spark.createDataFrame([row, row | {"seq": 2}, row | {"seq": 3, "accountid": None}], SCHEMAS["trade_history"])
    found = migrate_trades(df, f"{tmp_path}/one").collect()
    assert [(r.seq, r.shard, r.price, r.status) for r in found] == [(2, -5, Decimal("-0.000000001"), "NULL")]


def test_exports_merge_file_by_file(spark, sf01, tmp_path):
    whole = dumps.merge_trade_exports(spark, sf01, f"{tmp_path}/whole")
    lines = read_table(spark, sf01, "trade_exports")
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    known = None
    # Not in the order in which they were taken.
    for i, group in enumerate((files[1::2], files[::2])):
        lines.where(F.col("file").isin(group)).write.parquet(f"{tmp_path}/part{i}/trade_exports.parquet")
        merged = dumps.merge_trade_exports(spark, f"{tmp_path}/part{i}", f"{tmp_path}/merged{i}", known)
        known = f"{tmp_path}/merged{i}"
    assert rows_of(merged) == rows_of(whole) and whole.count() > 0


def test_the_latest_version_with_a_column_counts(spark, tmp_path):
    # Made-up lines: the later version lacks the status, and names its columns in another order.
    lines = [
        (1, "a", "SET x;"), (2, "a", "INSERT INTO trade_history (orderid, matchedid, lastupdated, status, quantity) VALUES"),
        (3, "a", "\t(1, 2, '2025-11-03 10:00:00', 'it''s, open', 5),\r"), (4, "a", "\t(1, 2, NULL, 'old', 9),"), (5, "a", "\t(1, 2, NULL, 'x');"),
        (6, "b", "INSERT INTO trade_history (quantity, ordertime, lastupdated, matchedid, orderid) VALUES"),
        (7, "b", "\t(NULL, 'x', '2025-11-03 11:00:00', 2, 1),"), (8, "b", "-- progress"), (9, "b", "\t(1, 'x', NULL, NULL, 1);"),
    ]
    spark.createDataFrame(lines, SCHEMAS["trade_exports"]).write.parquet(f"{tmp_path}/in/trade_exports.parquet")
    found = dumps.merge_trade_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy("seq").collect()
    assert [(r.seq, r.matchedid, r.status, r.quantity) for r in found] == [(7, 2, "it's, open", None), (9, None, None, Decimal(1))]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected").orderBy("seq").collect()
    assert [(r.seq, r.reason) for r in rejected] == [(5, "bad value"), (8, "unrecognised line")]
