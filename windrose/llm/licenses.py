"""Finding known licence texts by a digest of their canonical form."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""



def _stored() -> list[tuple[str, str]]:
    """The complete texts in ``license_texts``, also without the advice that follows their terms."""
    found = []
    for file in sorted(files("windrose.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        found.append((name, text))
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            found += [(name, terms + end), (name, terms)]
    return found


def _bsd(text: str) -> list[tuple[str, str]]:
    """The BSD licence as any holder words it, with three and two clauses, numbered or not, with and without title."""
    for theirs, anyones in [
        ("name of the University", "name of the copyright holder"),
        ("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND"),
        ("THE REGENTS OR", "THE COPYRIGHT HOLDER OR"),
    ]:
        text = text.replace(theirs, anyones)
    third, disclaimer = text.index("3. Neither"), text.index("THIS SOFTWARE IS")
    found = []
    for name, title, body in [
        ("BSD-3-Clause", "BSD 3-Clause License\n", text),
        ("BSD-2-Clause", "BSD 2-Clause License\n", text[:third] + text[disclaimer:]),
    ]:
        for worded in (body, body.replace("HOLDER OR", "OWNER OR")):
            for listed in (worded, re.sub(r"(?m)^[123]\. ", "* ", worded)):
                found += [(name, listed), (name, title + listed)]
    return found


_STORED = _stored()

#: Licence name and text. Notices of one sentence stand beside the full texts.
KNOWN_LICENSES = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC_GRANT + _ISC_NOTICE + _ISC_DISCLAIMER),
    ("ISC", "ISC License\n" + _ISC_GRANT + _ISC_NOTICE + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT + _ISC_DISCLAIMER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    *_STORED,
    *_bsd(dict(_STORED)["BSD-3-Clause"]),
]

# Spellings that licence comparisons treat as equal, most after punctuation is gone.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "organisation": "organization",
    "favour": "favor",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "merchantibility": "merchantability",
    "wilful": "willful",
    "http": "https",
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, with one spelling and single spaces."""
    has = lambda t, words: reduce(lambda a, b: a | b, [t.contains(w) for w in words])
    # A copyright line names a year, a sign or a holder; a clause about copyright just goes on.
    notice = r"(?m)^[\s/*#;-]*(?:copyright\b[ \t]*(?:\(c\)|©|[0-9]{4})|\(c\)[ \t]*[0-9]{4}|©|all rights reserved[ \t.]*$)[^\n]*$"
    signs = ["copyright", "(c)", "©", "all rights reserved"]
    spelled = lambda t, pair: F.regexp_replace(t, rf"\b{pair[0]}\b", pair[1])
    # The patterns are tried only on texts that hold one of their words.
    text = _once(F.lower(text), lambda t: F.when(has(t, signs), F.regexp_replace(t, notice, "")).otherwise(t))
    words = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    return _once(words, lambda t: F.when(has(t, EQUIVALENT), reduce(spelled, EQUIVALENT.items(), t)).otherwise(t))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """A row per distinct canonical text: ``digest``, ``license``, ``canonical_chars``."""
    known = spark.createDataFrame(licenses, "license string, text string")
    known = known.select(digest(F.col("text")).alias("digest"), "license", F.length(canonical(F.col("text"))).alias("canonical_chars"))
    return known.groupBy("digest").agg(F.min("license").alias("license"), F.first("canonical_chars").alias("canonical_chars"))


def find_licenses(texts: DataFrame, known: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose entire text is a known licence, with its ``license`` and ``digest``.

    ``known`` is a short list from ``known_digests``, which is sent to every
    executor. Null, blank and other texts are left out. ``texts`` keeps its columns;
    one that is named ``license`` or ``digest`` gives way to the result's. Repeated
    rows are each returned.
    """
    kept = [c for c in texts.columns if c not in ("license", "digest")]
    # Never null, or the join would first filter on the digest and so compute it twice.
    found = texts.select(*kept, F.coalesce(digest(F.col(text_column)), F.lit("")).alias("digest"))
    return found.join(F.broadcast(known.select("digest", "license")), "digest").select(*kept, "license", "digest")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that documents consist of or state on a line of their own.

    Looks up each whole text, and each of its lines, and returns ``doc_id``,
    ``line`` (from 1; 0 for the whole text), ``license`` and ``digest``, a row per
    match. A text of one line is looked up once, as a whole.
    """
    lines = F.split("text", "\n")
    # The whole text comes first, as line 0.
    parts = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    units = docs.select("doc_id", F.posexplode(parts).alias("line", "text"))
    return find_licenses(units, known).select("doc_id", "line", "license", "digest")
