"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from windrose.llm.components import connected_components
from windrose.llm.near_duplicates import near_duplicates
from windrose.llm.near_vectors import near_vectors


def brute_components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def word_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_components_follow_long_paths(spark):
    path = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(path, "x long, y long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_near_copies_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 150, 400]))]
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 25)) for _ in range(6)]
    # One group of more distinct near copies than one task compares at a time.
    base = [f"hot{i}" for i in range(120)]
    texts += [edited(rng, base, rng.randrange(4)) for _ in range(600)]
    texts += [texts[0]] * 5 + [texts[0].upper(), None, "", " \n", "short text", "Short  text", "short text here", "x " * 30_000]
    rows = [(i, t) for i, t in enumerate(texts, 10)]
    sets = {i: word_set(t) for i, t in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = brute_components(sets, links)
    df = spark.createDataFrame([(i, t, "taken", 1) for i, t in rows], "doc_id long, text string, node string, band int")
    found = {r.doc_id: r for r in near_duplicates(df, percent=85).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vector_links_match_comparing_all_pairs(spark, kind):
    rng = np.random.default_rng(2)
    rows = list(rng.normal(size=(300, 24)))
    # A dense group larger than the window, and pairs at many angles.
    rows += list(rng.normal(size=24) + rng.normal(scale=0.12, size=(600, 24)))
    rows += [r + rng.normal(scale=s, size=24) for r, s in zip(rows[:200], np.linspace(0.01, 0.6, 200))]
    rows += [rows[5], rows[5], rows[5] * 1e-150 if kind == "double" else rows[5] * 3]
    vectors = [np.float32(r).tolist() if kind == "float" else r.tolist() for r in rows]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    data = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    x = np.array(vectors)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    links = near.sum(axis=1).tolist() + [0] * len(odd)
    expected = brute_components(range(len(data)), np.argwhere(np.triu(near)).tolist())
    df = spark.createDataFrame(data, f"vec_id long, embedding array<{kind}>, label int")
    found = sorted(near_vectors(df).collect())
    assert [r.component_id for r in found] == [expected[i] for i in range(len(data))]
    assert [r.n_links for r in found] == links


def test_pairs_within_a_common_topic_are_found(spark):
    rng = np.random.default_rng(6)
    directions = lambda n: (x := rng.normal(size=(n, 256))) / np.linalg.norm(x, axis=1, keepdims=True)
    # A third of the vectors have a cosine of 0.8 with each other, and 400 pairs of them one of 0.91.
    topic, own = directions(1), directions(6000)
    own[400:800] = 0.55 * own[:400] + (1 - 0.55**2) ** 0.5 * own[400:800]
    vectors = np.concatenate([0.8**0.5 * topic + 0.2**0.5 * own, directions(12000)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = brute_components(range(6000), np.argwhere(np.triu(unit[:6000] @ unit[:6000].T >= 0.9, 1)).tolist())
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors))})
    found = {r.vec_id: r.component_id for r in near_vectors(spark.createDataFrame(table)).where("vec_id < 6000").collect()}
    assert sum(expected[i] != i for i in expected) > 350
    assert found == expected


def test_documents_without_an_id_and_repeated_rows(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (3, text("b")), (None, text("c")), (None, text("c")), (None, text("d"))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, text("c")), (0, text("d")), (1, text("a")), (3, text("b"))]
