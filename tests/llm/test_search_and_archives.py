"""Exact search against all products, and archives against what was put into them."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from windrose.llm import top_products as search
from windrose.llm.archives import read_archives, records, write_archives
from pyspark.sql import functions as F


def test_best_products_match_computing_all(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES", 150)
    monkeypatch.setattr(search, "QUERIES", 7)
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(18)] for _ in range(400)]
    vectors += [vectors[3]] * 20 + [None, [float("nan")] * 18, [None] * 18, [0.0] * 18]
    data = [(i, v, "x") for i, v in enumerate(vectors)]
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in data if v and all(x is not None and x == x for x in v)}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, score string")
    found = search.top_products(df, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == expected


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in search.top_products(df, F.lit(True)).orderBy("query_id").collect()] == [
        (0, 1, 1, 256 * 512), (1, 1, 0, 256 * 512)
    ]
    assert search.top_products(df.limit(0), F.lit(True)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    # Pages made up for the test, with odd urls and contents.
    pages = [(i, f"http://site/{i}", f"<html>page {i % 40} {'text ' * (i % 40)}</html>") for i in range(200)]
    pages += [(900, None, None), (901, "a b\r\nWARC-Type: x", ""), (902, "ü", "é\r\n\r\n" * 70), (903, "u", "é\r\n\r\n" * 70)]
    pages += [(904, "long", "z" * 3_000_000), (905, "line ends", "WARC/1.1\r\n" * 30)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    write_archives(df, f"{tmp_path}/archives")
    found = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/archives").collect()}
    payloads = {i: (html or "").encode() for i, _, html in pages}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        row, repeated = found[i], len(payload) >= 100 and first[payload] != i
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first[payload]) if repeated else ("response", None))
        assert row.payload == (None if repeated else payload)


def test_damaged_archives_are_refused(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "some page " * 30)], "page_id long, url string, html string")
    write_archives(df, f"{tmp_path}/archives")
    archive = next((tmp_path / "archives").glob("part-*")).read_bytes()
    assert [r["page_id"] for r in records(archive)] == [1]
    with pytest.raises(ValueError):
        list(records(archive[:-20]))
    with pytest.raises(ValueError):
        list(records(archive + b"no frame here"))
    write_archives(df.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
