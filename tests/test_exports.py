"""Results written to folders are read back and compared with the jobs' own rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import rows_of
from windrose.plans import dumps, exports, risk, trades
from windrose.sources.outputs import route, write_lines
from windrose.sources.tables import TRADE_COLUMNS


def _lines(spark, path, by):
    return Counter((str(r[0]), r[1]) for r in spark.read.text(path).select(by, "value").collect())


def test_lines_keep_their_order_and_folder(spark, tmp_path):
    rows = spark.range(3000).select("id", (F.col("id") % 3).alias("shard"), F.format_string("%05d", "id").alias("line"))
    rows = rows.repartition(7)
    write_lines(rows, f"{tmp_path}/all", "line", order=["id"])
    files = sorted((tmp_path / "all").glob("part-*"))
    assert "".join(f.read_text() for f in files).split() == [f"{i:05d}" for i in range(3000)]
    write_lines(rows, f"{tmp_path}/split", "line", by=["shard"], order=["id"])
    for shard in range(3):
        files = [f.read_text().split() for f in (tmp_path / "split" / f"shard={shard}").glob("part-*")]
        assert all(lines == sorted(lines) for lines in files)
        assert sorted(sum(files, [])) == [f"{i:05d}" for i in range(shard, 3000, 3)]


def test_stream_is_routed_and_goes_on_where_it_stopped(spark, tmp_path):
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "out", "checkpoint"))
    for start in (0, 10):
        spark.range(start, start + 10).write.mode("append").parquet(source)
        numbers = spark.readStream.schema("id long").parquet(source)
        route(numbers.withColumn("kind", F.when(F.col("id") % 2 == 0, "even").otherwise("odd")), out, "kind", checkpoint)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("id", "kind").collect())
    assert got == [(i, "odd" if i % 2 else "even") for i in range(20)]


def test_exported_statements_are_those_of_the_jobs(spark, sf01, tmp_path):
    cases = [
        (exports.export_shard_inserts, dumps.shard_inserts, "shard", "statement"),
        (exports.export_stat_inserts, trades.render_stat_inserts, "level", "statement"),
        (exports.export_market_codes, trades.split_by_market_class, "bucket", "market_code"),
    ]
    for export, job, by, text in cases:
        export(spark, sf01, f"{tmp_path}/{by}")
        want = Counter((str(r[0]), r[1]) for r in job(spark, sf01).select(by, text).collect())
        assert want and _lines(spark, f"{tmp_path}/{by}", by) == want


def test_payments_are_stored_by_outcome(spark, sf01, tmp_path):
    exports.export_reconciliation(spark, sf01, f"{tmp_path}/payments")
    want = risk.reconcile_payments(spark, sf01)
    got = spark.read.parquet(f"{tmp_path}/payments")
    assert rows_of(got.select(want.columns)) == rows_of(want)
    exports.export_order_timeouts(spark, sf01, f"{tmp_path}/orders")
    outcomes = {r[0] for r in spark.read.parquet(f"{tmp_path}/orders").select("outcome").distinct().collect()}
    assert outcomes == {"payed", "timeout"}


def test_csv_files_begin_with_their_header(spark, sf01, tmp_path):
    exports.export_dump_csv(spark, sf01, f"{tmp_path}/csv")
    lines = []
    for file in sorted((tmp_path / "csv").glob("part-*")):
        header, *rest = file.read_text().splitlines()
        assert header == ",".join(TRADE_COLUMNS)
        lines += rest
    assert lines == [r.csv_line for r in dumps.dump_to_csv(spark, sf01).orderBy("seq").collect()]


def test_events_are_imported_with_their_rejects(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("7,10.0.0.1,fail,1000\nx,10.0.0.1,fail,1000\n8,,success,\n\n1,2\n")
    exports.import_events(spark, f"{tmp_path}/in", "login", f"{tmp_path}/out")
    rows = spark.read.parquet(f"{tmp_path}/out/login").select("user_id", "ip", F.unix_seconds("ts")).collect()
    assert sorted(map(tuple, rows)) == [(7, "10.0.0.1", 1000), (8, None, None)]
    assert {r.value for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()} == {"x,10.0.0.1,fail,1000", "", "1,2"}


def test_settled_orders_have_a_receipt_of_their_own(spark, sf01, tmp_path, capfd):
    exports.export_settlement(spark, sf01, f"{tmp_path}/orders")
    settled, unsettled = (spark.read.parquet(f"{tmp_path}/orders/{name}") for name in ("settled", "unsettled"))
    orders = settled.union(unsettled)
    outcome = ["order_id", "create_ts", "pay_ts", "status"]
    assert rows_of(orders.select(outcome)) == rows_of(risk.order_status(spark, sf01))
    matched = risk.reconcile_payments(spark, sf01).where("status = 'matched'")
    columns = ["tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"]
    found = orders.where("receipt_ts is not null").select(columns)
    # Only payments that are no outcome of an order are missing here.
    assert found.count() == found.distinct().count() > 0 and found.exceptAll(matched.select(columns)).count() == 0
    assert settled.where("status <> 'payed successfully' or receipt_ts is null").count() == 0
    assert unsettled.where("status = 'payed successfully' and receipt_ts is not null").count() == 0
    shown = capfd.readouterr().out
    assert all(f"{name}>" in shown for name in ("settled", "unsettled", "receipts"))
