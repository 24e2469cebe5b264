"""Personal data, licences, source mixing, grading, packing and shared passages.

All addresses, numbers and texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from windrose.llm import licenses, mixing, packing, passages, personal_data, quality


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_patterns(text):
    """The four patterns as written down, without any shortcut."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    find = lambda p, ok: [m.span() for m in re.finditer(p, text) if ok(m[0])]
    return {
        "email": find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": find(r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": find(r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }


def test_plain_spans_equal_the_patterns_on_random_text():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@@", ".", "..", "-", "_", " ", "  ", "+", "1", "255", "256", "007", "12.3.4.5", "4111 1111 1111 1111",
             "+1 (555) 123-4567", "x@y.z", "é", "(", "%", "\n", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert personal_data.plain_spans(text) == plain_patterns(text), text


@pytest.mark.parametrize(
    "text, kind, shown",
    [
        ("write to jane.doe [at] mail [dot] example [dot] org today", "email", "jane.doe [at] mail [dot] example [dot] org"),
        ("é write to jane at example dot org today", "email", "jane at example dot org"),
        ("mail jаne@exаmple.org now", "email", "jаne@exаmple.org"),
        ("call +one two three four five six seven eight nine", "phone", "+one two three four five six seven eight nine"),
        ("host １０.０.０.１ up", "ip", "１０.０.０.１"),
    ],
)
def test_disguised_data_is_mapped_back(text, kind, shown):
    plain, added = personal_data.find_spans(text)
    spans = added.get(kind, []) or plain[kind]
    assert [text[a:b] for a, b in spans] == [shown]


def test_clean_text_has_no_spans_and_rows_keep_their_columns(spark):
    text = "Look at the dot on the one map. Two or three of us met at noon; nobody was at home. Is it at 5 or 6?"
    assert personal_data.find_spans(text)[1] == {}
    rows = [(1, text, "a"), (2, None, "b"), (3, "", "c"), (4, "mail a@b.cd, c@d.ef", "d"), (4, "mail a@b.cd, c@d.ef", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(df).collect()}
    assert found == {1: [], 2: [], 3: [], 4: [("email", 5, 11), ("email", 13, 19)]}
    masked = personal_data.mask_personal_data(df)
    assert masked.schema == df.schema
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [text, None, "", *["mail <email>, <email>"] * 2]
    assert personal_data.personal_data(df.limit(0)).count() == 0


def test_partly_disguised_addresses_are_masked_whole(spark):
    # The first address has a Cyrillic letter, so only what follows it looks like an address.
    df = spark.createDataFrame([(1, "to jаne@example.org, joe@example.org"), (2, "joe@example.org")], "doc_id long, text string")
    spans = {r.doc_id: [(s.start, s.end, s.disguised) for s in r.spans] for r in personal_data.personal_data(df).collect()}
    assert spans == {1: [(3, 19, True), (5, 19, False), (21, 36, False)], 2: [(0, 15, False)]}
    assert {r.text for r in personal_data.mask_personal_data(df).collect()} == {"to <email>, <email>", "<email>"}


def test_licences_are_found_in_any_typography(spark):
    mit = licenses.KNOWN_LICENSES[0][1]
    changed = "/* Copyright (c) 2020 Some Body\n * " + mit.upper().replace("NONINFRINGEMENT", "NON-INFRINGEMENT").replace("\n", "\n * ") + " */"
    rows = [(1, changed), (2, mit[:-20]), (3, None), (4, ""), (5, "Some text.\nreleased under the MIT Licence!\nMore."), (6, mit + " More")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.scan_licenses(df, licenses.known_digests(spark)).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [(1, 0, "MIT"), (5, 2, "MIT")]


def test_mixing_reaches_the_target_weights(spark):
    rows = [(i, "text" * (1 + i % 3), "big" if i % 10 else "small") for i in range(20_000)]
    rows += [(90_001, None, None), (90_002, "", "void")]
    # Names that a job might use for itself.
    df = spark.createDataFrame([(*r, i, -i) for i, r in enumerate(rows)], "doc_id long, text string, source string, _copy int, copies int")
    mixed = mixing.mix_sources(df, {"big": 1.0, "small": 1.0})
    assert mixed.columns == df.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in df.collect()}
    chars = {r.source: r.n for r in mixed.groupBy("source").agg({"n_chars" if "n_chars" in df.columns else "text": "count"}).toDF("source", "n").collect()}
    assert chars["big"] == pytest.approx(10_000, rel=0.04) and chars["small"] == pytest.approx(10_000, rel=0.04)
    again = mixing.mix_sources(df, {"big": 1.0, "small": 1.0})
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in again.collect())
    assert mixing.mix_sources(df.limit(0)).count() == 0


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.0, 7.5, 900.0, 100_000.0])
def test_poisson_distribution(spark, mean):
    from pyspark.sql import functions as F

    first, steps = spark.range(1).select(mixing.poisson_steps(F.lit(mean)).alias("s")).first().s
    chance, total = np.exp(-mean) if mean < 700 else 0.0, 0.0
    if chance:
        assert first == 0
        for k, step in enumerate(steps):
            total += chance
            assert step == pytest.approx(total, abs=1e-12)
            chance *= mean / (k + 1)
    assert steps[-1] == pytest.approx(1.0, abs=1e-9)
    assert first + sum(1 - np.array(steps)) == pytest.approx(mean, rel=1e-6, abs=1e-9)


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(2000)]

    def text(grade):
        body = rng.choices(words, k=rng.randrange(20, 200))
        if grade == 0:
            body = [w.upper() + "!!" for w in body]
        if grade == 1:
            body[rng.randrange(len(body))] = rng.choice(["vile", "nasty"])
        return " ".join(body)

    grades = [rng.choice([0, 1, 2, 2, 2]) for _ in range(3000)]
    docs = spark.createDataFrame([(i, text(g)) for i, g in enumerate(grades)], "doc_id long, text string")
    rated = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:2000])] + [(1, None), (None, 2)], "doc_id long, grade int")
    model = quality.train_grades(docs, rated)
    found = quality.grade_documents(docs, model).where("doc_id >= 2000").collect()
    right = sum(sum(p >= 0.5 for p in r.at_least) == grades[r.doc_id] for r in found)
    assert right / len(found) > 0.97
    assert all(r.at_least[0] >= r.at_least[1] for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 50_000)], "doc_id long, text string")
    assert quality.grade_documents(odd, model).count() == 3
    kept = quality.select_documents(docs.where("doc_id >= 2000"), model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.at_least[1] >= 0.5}
    untrained = quality.train_grades(docs, rated.limit(0))
    assert quality.grade_documents(odd, untrained).first().at_least == pytest.approx([2 / 3, 1 / 3])


def test_packed_pieces_make_up_the_documents(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(6)
    parts = ["one", " two", "\n", "  ", " \n", "\t", "é", "привет", " 日本", "don't", "12", "!", ". ", " ", "😀", "<|endoftext|>", " x" * 50]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)] + [None, "", " ", "a" * 40_000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.pack_documents(df, path, length=512, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and len(p.ids) == p.length > 0
    for i, text in enumerate(texts):
        found = sorted(by_doc[i], key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for p in found for x in p.ids] == ids and {p.doc_tokens for p in found} == {len(ids)}
        assert [p.start for p in found] == np.cumsum([0, *(p.length for p in found)])[:-1].tolist()
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == np.cumsum([0, *(p.length for p in found)])[:-1].tolist()
        assert sum(p.length for p in found) <= 512
    assert packing.pack_documents(df.limit(0), path).count() == 0


def test_cuts_cost_the_least():
    rng = random.Random(7)
    for _ in range(200):
        at = np.unique([0, *(rng.randrange(1, 60) for _ in range(12))])
        at = at[: np.argmax(np.diff(at, append=99) > 20) + 1]
        cost = np.array([0, *(rng.choice([0, 4, 9]) for _ in at[1:])])
        best = [0.0] + [np.inf] * (len(at) - 1)
        for i in range(1, len(at)):
            best[i] = min(best[j] + 20 - (at[i] - at[j]) + cost[i] for j in range(i) if at[i] - at[j] <= 20)
        cuts = packing.best_cuts(at, cost, 20)
        paid = sum(20 - (b - a) + cost[list(at).index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == at[-1] and paid == best[-1]


def test_shared_passages_are_found_with_their_ends(spark):
    rng = random.Random(8)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared, fuzzy, short = new(60), new(150), new(30)
    changed = list(fuzzy)
    changed[40], changed[90:92] = "other", []
    docs = {
        1: new(100) + shared + new(80), 2: shared + new(5), 3: new(33) + shared, 4: new(700), 5: new(10) + fuzzy + new(10),
        6: new(20) + changed + new(20), 7: short + new(90), 8: new(90) + short, 9: ["same"] * 3000, 10: ["same"] * 500,
    }
    rows = [(i, " ".join(w), 0) for i, w in docs.items()] + [(11, None, 0), (12, "", 0), (13, "few words", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, word int")
    found = {(r.doc_id, r.start_word, r.end_word, r.source_id) for r in passages.shared_passages(df).collect()}
    assert {f for f in found if f[0] != 10} == {(2, 0, 60, 1), (3, 33, 93, 1), (6, 20, 168, 5)}
    assert any(f[0] == 10 and f[3] == 9 for f in found)
    assert passages.shared_passages(df.limit(0)).count() == 0


def test_complete_licences_are_found(spark):
    text = lambda name: files("windrose.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"]
    texts = [text(name) for name in names] + [text("Apache-2.0").partition("   END OF TERMS")[0]]
    # The holder is made up for the test.
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2020, Jane Doe\n" + text("BSD-3-Clause").partition("\n")[2]
    bsd = bsd.replace("the University", "the copyright holder").replace("REGENTS AND", "COPYRIGHT HOLDERS AND")
    texts.append(bsd.replace("REGENTS OR", "COPYRIGHT HOLDER OR"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(df, licenses.known_digests(spark)).where("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate([*names, "Apache-2.0", "BSD-3-Clause"]))


def test_the_pipeline_stores_token_ids(spark):
    df = spark.createDataFrame([(1, "some words to pack"), (2, "and more")], "doc_id long, text string")
    pieces = corpus_pipeline.pack(spark, df, "").collect()
    assert pieces and all(len(r.ids) > 0 for r in pieces)


def test_passages_with_regular_changes_are_found(spark):
    rng = random.Random(9)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows, expected = [], set()
    for i in range(240):
        every, length = 5 + i % 6, (60, 100, 200)[i % 3]
        passage = new(length)
        changed = [f"x{w}" if k % every == every // 2 else w for k, w in enumerate(passage)]
        rows += [(i, " ".join(new(40) + passage + new(40))), (1000 + i, " ".join(new(30) + changed + new(30)))]
        expected.add((1000 + i, i))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == expected
    assert all(30 <= r.start_word <= 35 for r in found) and len(found) == len(expected)


def test_every_short_passage_is_found(spark):
    # Ten words have three seeds, so none may be left out.
    rng = random.Random(12)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows, expected = [], set()
    for i in range(200):
        passage = new(10)
        rows += [(i, " ".join(new(40) + passage + new(40))), (1000 + i, " ".join(new(i) + passage + new(30)))]
        expected.add((1000 + i, i, i + 10, i))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.shared_passages(df, least_words=10).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.source_id) for r in found} == expected


def test_seeds_of_large_buckets_go_on_whole(monkeypatch):
    texts = [" ".join(["same"] * 20 + [f"w{i}" for i in range(k, k + 40)]) for k in (0, 30, 300)]
    packed = list(passages._seeds([pa.RecordBatch.from_pydict({"doc_id": [5, -6, 1 << 40], "text": texts})]))
    unpacked = lambda: {row for b in passages._repeated(packed) for row in zip(*b.to_pydict().values())}
    some = unpacked()
    monkeypatch.setattr(passages, "MOST_HELD", 1)
    every = unpacked()
    assert {(doc, word) for _, doc, word in every} == {(doc, word) for doc in (5, -6, 1 << 40) for word in range(53)}
    times = Counter(seed for seed, *_ in every)
    assert some == {row for row in every if times[row[0]] > 1}


def test_passages_of_long_words_are_found_whole(spark):
    rng = random.Random(10)
    new = lambda n: [f"{rng.randrange(10**9)}" + "ก" * 60 for _ in range(n)]
    rows, expected = [], set()
    for i in range(40):
        passage = new(55)
        rows += [(i, " ".join(new(40) + passage + new(40))), (100 + i, " ".join(new(i) + passage + new(30)))]
        expected.add((100 + i, i, i + 55, i))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.source_id) for r in found} == expected


def test_passages_are_found_where_short_runs_are_common(spark):
    # Thirty words make up all texts, so nearly every run of four occurs in several of them.
    rng = random.Random(11)
    new = lambda n: [f"w{rng.randrange(30)}" for _ in range(n)]
    rows = [(i, " ".join(new(3000))) for i in range(500)]
    expected = {}
    for i in range(180):
        every = (0, 5, 10)[i % 3]
        passage = new(60)
        changed = [f"x{w}{k}" if every and k % every == every // 2 else w for k, w in enumerate(passage)]
        rows += [(1000 + i, " ".join(new(40) + passage + new(40))), (2000 + i, " ".join(new(30) + changed + new(30)))]
        expected.setdefault(every, set()).add((2000 + i, 1000 + i))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    pairs = {(r.doc_id, r.source_id) for r in found}
    for every, planted in expected.items():
        assert len(planted & pairs) >= 0.9 * len(planted), every
    assert pairs <= set().union(*expected.values())
