"""Rendered and counted results, worked out again from the rows that they are made of."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from windrose.plans import behavior, dumps, trades
from windrose.sources.tables import read_table

UTC = dt.timezone.utc


def test_report_lists_the_ranking_of_each_window(spark, sf01):
    ranking = {}
    for r in behavior.hot_items(spark, sf01).select(F.unix_seconds("window_end"), "rank", "item_id", "cnt").collect():
        ranking.setdefault(r[0], []).append(tuple(r[1:]))
    reports = behavior.render_top_report(spark, sf01).select(F.unix_seconds("window_end"), "report").collect()
    assert {r[0] for r in reports} == set(ranking) and len(reports) == len(ranking)
    for end, report in reports:
        last = dt.datetime.fromtimestamp(end - 1, UTC)
        assert f"{last:%Y-%m-%d %H:%M:%S}.999" in report.splitlines()[1]
        found = [tuple(map(int, re.findall(r"\d+", line))) for line in report.splitlines() if line.startswith("NO ")]
        assert found == sorted(ranking[end])


def test_statements_hold_the_statistics(spark, sf01):
    market = [r.statement for r in trades.render_stat_inserts(spark, sf01).where("level = 'market'").collect()]
    values = [re.fullmatch(r"INSERT INTO public\.trade_stat_1h \(.*?\) VALUES \((.*)\);", s)[1] for s in market]
    found = Counter((v.split(",")[0].strip("'")[:13], Decimal(v.split(",")[-4]), Decimal(v.split(",")[-3])) for v in values)
    stats = trades.trade_stats(spark, sf01).select(F.unix_seconds("dt"), "volume", "currency_volume").collect()
    assert found == Counter((f"{dt.datetime.fromtimestamp(r[0], UTC):%Y-%m-%d %H}", r[1], r[2]) for r in stats)


def test_visitor_estimates_are_close(spark, sf01):
    exact = {r.window_end: r.uv for r in behavior.unique_visitors(spark, sf01).collect()}
    found = {r.window_end: r.uv_estimate for r in behavior.approx_unique_visitors(spark, sf01).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n + 1 for k, n in exact.items())


def test_distinct_tuple_lines(spark, sf01):
    dump = [r for r in read_table(spark, sf01, "trade_dump").collect() if re.fullmatch(r"trade_history_\d+\.sql", r.file.split("/")[-1])]
    texts = {re.sub("\r$", "", r.line) for r in dump}
    found = [r.line for r in dumps.distinct_rows(spark, sf01).collect()]
    assert Counter(found) == Counter(t for t in texts if re.fullmatch(r"[ \t]*\(.*\)[,;]", t))
