"""Spelling variants against all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from windrose.llm import spellings


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, least_letters=7, least_count=2, times=10):
    lower = lambda w: re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= least_letters and k >= least_count}
    others = {w: sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x)) for w in n}
    forms = {w: o[0] if o and n[o[0]] >= times * n[w] else None for w, o in others.items()}

    def root(w):
        while forms[w]:
            w = forms[w]
        return w

    return {w: (forms[w], root(w), n[w], len(others[w]), n.get(forms[w])) for w in n}


def edited(rng, word, letters):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i + 1 :]])


def test_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    syllables = ["ab", "ba", "tion", "the", "é", "ß", "a", "aa", "ing", "Öl"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(2, 6))) for _ in range(150)]
    for _ in range(3):
        words += [edited(rng, rng.choice(words), "abté") for _ in range(150)]
    weights = [rng.choice([1, 2, 3, 30, 400, 5000]) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=300)) + rng.choice([".", "\n", "1"]) for _ in range(300)]
    for size in (62, 63, 64, 65, 66, 200, 201):
        code = "".join(rng.choices("abé", k=size))
        texts += [f"{code} {code} {edited(rng, code, 'abé')}."] * 2 + [f"{edited(rng, code, 'ab')} " * 2]
    texts += [None, "", "a" * 20_000, "a" * 20_000, "A" * 19_999 + " " + "a" * 19_999, "one-off", "b" * 9 + " " + "b" * 9 + " " + "b" * 8 + "_" + "b" * 8]
    df = spark.createDataFrame([(t, "w", 0) for t in texts], "text string, word string, n int").repartition(7)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(df).collect()}
    expected = plain(texts)
    assert found == expected
    assert any(form and root != form for form, root, *_ in expected.values())
    assert spellings.spelling_variants(df.limit(0)).count() == 0


def test_an_edit_spares_the_same_grams_in_both_words():
    rng = random.Random(2)
    common = frozenset(["ab", "ba", "aba", "aa"])
    for _ in range(3000):
        a = "".join(rng.choices("abc", k=rng.randrange(3, 12)))
        b = edited(rng, a, "abc")
        if a != b and b:
            left = lambda w: {(w[:x], w[y:]) for x, y in spellings.spared_grams(w, common)}
            assert left(a) & left(b), (a, b)
