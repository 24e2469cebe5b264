"""Hash trees against a plain version that builds them one node at a time."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from windrose.llm import manifests

SCHEMA = "doc_id long, source string, text string, arrived string, hash int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def ways_up(hashes):
    """The siblings before and after each node, level by level, and the top."""
    ways, at, nodes = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            way.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return ways, nodes[0]


def plain(rows):
    groups = {}
    for doc_id, source, text, arrived, *_ in rows:
        key = b"" if source is None else b":" + source.encode()
        groups.setdefault(key, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), leaf(doc_id, source, arrived)))
    trees = [ways_up([h for *_, h, _ in sorted(groups[key])]) for key in sorted(groups)]
    upper, root = ways_up([top for _, top in trees])
    found = Counter()
    for key, (ways, subroot), above in zip(sorted(groups), trees, upper):
        for (known, doc_id, own, arrived), way in zip(sorted(groups[key]), ways):
            folded = arrived
            for before, after in way + above:
                folded = digest(before, folded, after)
            found[doc_id if known else None, own, tuple(way + above), subroot, root, folded, folded == root] += 1
    return found


def test_proofs_equal_the_plain_tree(spark):
    rng = random.Random(1)
    sizes = {None: 3, "": 1, "big": 700, "é": 17, "z": 16, "a": 33, "Z": 1}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Some Text", "x" * 5000, "é日"])
            rows.append((rng.choice([None, *range(-5, 10**4)]), source, text, text and rng.choice([text, text.lower()]), 0, "t"))
    rows += rows[:40]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifests.manifest(df, ["doc_id", "source", "text"], received={"text": "arrived"}).collect()
    assert Counter((r.doc_id, r.leaf, tuple(map(tuple, r.siblings)), r.subroot, r.root, r.folded_root, r.verified) for r in found) == plain(rows)
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(7, "s", "text", "text", 0, "")], SCHEMA)
    row = manifests.manifest(df, ["doc_id", "text"]).withColumn("proof", manifests.siblings_digest(F.col("siblings"))).first()
    assert row.leaf == row.subroot == row.root == leaf(7, "text") and row.verified and row.proof == digest("")
    assert manifests.manifest(df.limit(0), ["doc_id", "text"]).count() == 0
