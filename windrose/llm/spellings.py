"""Words that are rare misspellings of common ones, found by grams of variable length.

A gram has two letters at least. One that many words share says little, so it is
lengthened letter by letter until it is rare or ``LONGEST_GRAM`` letters long. A single
edit touches only the grams around it, whose bounds are worked out for each place of
each word; all others stay. The lists of words that share those others are merged by
joining on all of them at once, so a list never holds more words than there are ways to
write the few letters in between, and each pair in it is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.session import materialize

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: Share of all grams of its length from which a gram is lengthened: at most as many as its inverse.
COMMON_GRAM = 1e-3
#: Longer runs of letters are no words, but codes and the like: they are cut into so many equal grams.
LONGEST_WORD, CODE_GRAMS = 64, 16
#: Different words that a task counts before it hands them on.
COUNTED = 500_000
_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def _flushed(counts: Counter, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names)


def count_words(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """How often each run of ``least_letters`` or more letters occurs in the texts: ``word``, ``n``.

    Letters are A-Z, whose case makes no difference, and U+00C0 to U+00FF.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes know only the case of A-Z.
                text = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "replace")
                counts.update(w for w in _LETTERS.findall(text) if len(w) >= least_letters)
                if len(counts) >= COUNTED:
                    yield _flushed(counts, ["word", "n"])
                    counts.clear()
        yield _flushed(counts, ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_grams(words: DataFrame) -> frozenset[str]:
    """Grams that are lengthened, as they make up ``COMMON_GRAM`` or more of all grams of their length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for word in batch.column(0).to_pylist():
                for size in range(SHORTEST_GRAM, LONGEST_GRAM):
                    counts.update([word[i : i + size] for i in range(len(word) - size + 1)])
            yield _flushed(counts, ["gram", "n"])

    counts = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts.withColumn("size", F.length("gram")))
    totals = F.broadcast(counts.groupBy("size").agg((F.sum("n") * COMMON_GRAM).alias("least")))
    return frozenset(r.gram for r in counts.join(totals, "size").where("n >= least").select("gram").collect())


def gram_ends(word: str, common: frozenset[str]) -> list[int]:
    """For each place in a word, and for its end, where the last gram ends that lies before it."""
    n, ends = len(word), [0] * (len(word) + 1)
    for start in range(n - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < n and end - start < LONGEST_GRAM and word[start:end] in common:
            end += 1
        ends[end] = end
    for i in range(n):
        ends[i + 1] = max(ends[i], ends[i + 1])
    return ends


def spared_grams(word: str, common: frozenset[str]) -> set[tuple[int, int]]:
    """What an edit at any place of a word leaves as it was: (end of the grams before it, start of those after it).

    A letter is inserted between two others, or one is deleted or replaced.
    """
    ends = gram_ends(word, common)
    return {(end, i) for i, end in enumerate(ends)} | {(end, i + 1) for i, end in enumerate(ends[:-1])}


def spared_blocks(size: int) -> Iterator[tuple[int, int, int]]:
    """The same for a long run of letters: (letters of the longer one of a pair, letters before, letters after).

    It may be the longer of two runs, or as long as the other, or the shorter.
    """
    for longer in (size, size + 1):
        step, others = longer // CODE_GRAMS, longer - 1
        for before, after in {(i // step * step, (others - i) // step * step) for i in range(others + 1)}:
            yield longer, before, after


def _differ_once(a: str, b: str) -> Column:
    """Whether two words differ by one edit that ends where the grams after it begin.

    Both words end in the same ``rest`` letters. Of the places where a pair meets, this
    is true at one only: where the letters before the edit are the same and those at it
    are not.
    """
    longer = F.greatest(F.length(a), F.length(b))
    at = longer - F.col("rest") - 1
    same = lambda start, size: F.substring(F.col(a), start, size) == F.substring(F.col(b), start, size)
    after = lambda word: F.substring(F.col(word), F.length(word) - F.col("rest") + 1, F.col("rest"))
    close = F.abs(F.length(a) - F.length(b)) <= 1
    return close & (at >= 0) & same(F.lit(1), at) & ~same(at + 1, F.lit(1)) & (after(a) == after(b))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced letter tells apart.

    ``words`` holds each ``word`` once, with its ``n``. Returns every pair in both
    directions: ``word``, ``n``, ``near``, ``near_n``.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def word_lists(word: str) -> Iterator[tuple[str, int]]:
        return ((f"{word[:a]} {word[b:]}", len(word) - b) for a, b in spared_grams(word, common.value))

    def code_lists(word: str) -> Iterator[tuple[str, int]]:
        return ((f"{word[:a]} {a} {word[len(word) - b :]}", longer) for longer, a, b in spared_blocks(len(word)))

    def pairs(chosen: DataFrame, lists: Callable[[str], Iterator[tuple[str, int]]]) -> DataFrame:
        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 4096):
                    part = batch.slice(start, 4096)
                    keys, rests, rows, letters = [], [], [], 0
                    for row, word in enumerate(part.column("word").to_pylist()):
                        for spared, rest in lists(word):
                            keys.append(xxhash.xxh3_64_intdigest(spared) - (1 << 63))
                            rests.append(rest)
                            rows.append(row)
                        letters += len(word) * CODE_GRAMS
                        if letters > 1 << 22 or row == part.num_rows - 1:
                            columns = pa.array(keys, pa.int64()), pa.array(rests, pa.int32()), *part.take(pa.array(rows, pa.int64())).columns
                            yield pa.RecordBatch.from_arrays([*columns], ["spared", "rest", "word", "n"])
                            keys, rests, rows, letters = [], [], [], 0

        one = chosen.select("word", "n").mapInArrow(spread, "spared long, rest int, word string, n long")
        return one.join(one.withColumnsRenamed({"word": "near", "n": "near_n"}), ["spared", "rest"])

    length = F.length("word")
    near = pairs(words.where(length <= LONGEST_WORD), word_lists).where(_differ_once("word", "near"))
    longer = F.greatest(length, F.length("near"))
    codes = pairs(words.where(length >= LONGEST_WORD), code_lists).where((longer == F.col("rest")) & (longer > LONGEST_WORD))
    codes = codes.where(F.levenshtein("word", "near", 1) == 1)
    found = ["word", "n", "near", "near_n"]
    return near.select(found).union(codes.select(found).distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last: ``word``, ``root``.

    Each pass doubles the steps that are behind. A form is much more frequent than its
    word, so there are few.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """The words of all texts, each with the common word that it is likely to be a slip of.

    Words have ``least_letters`` letters and occur ``least_count`` times or more. Two are
    near if one inserted, deleted or replaced letter tells them apart. A word's ``form``
    is the most frequent near word (of equally frequent ones the first in code-point
    order), if that is at least ``times`` as frequent. Returns ``word``, ``form``,
    ``root`` (the last form of forms, or the word itself), ``n``, ``n_near`` (near words)
    and ``form_n``. Null and empty texts have no words; rows that repeat a document count
    again; other columns are ignored; an empty table gives an empty result.
    """
    words = materialize(count_words(docs, least_letters).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    found = words.join(near, "word", "left")
    frequent = F.col("form_n") >= times * F.col("n")
    found = materialize(found.select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    ))
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
