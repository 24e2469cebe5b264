"""Passages that documents share, word for word or with small changes.

A seed is two runs of three words with two words between them that may differ. It says
as much as six words, so it is rare even where short runs are common, but it survives
changes before, between and after the two runs. Seeds begin at every word. Each one is
matched with the first document that has it. Matches that advance in both documents are chained, with a
cost for gaps. Around each chain, all short runs that both texts share are then chained
in the same way, and what lies between and beyond them is aligned word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.words import in_parts, mixed, runs, split_words, word_hashes

#: Words in a run, and from the beginning of a seed's first run to that of its second.
RUN_WORDS, APART = 3, 5
#: Words from the beginning of a seed to its end.
SEED_WORDS = APART + RUN_WORDS
#: Seeds are dealt out by their first so many bits, and as many of them as given are packed at a time.
BUCKET_BITS, PACKED = 12, 1 << 19
#: Seeds of one bucket that are looked through at once for those that occur again.
MOST_HELD = 1 << 22
#: Seeds with the same distance between both documents make up one block up to this many words apart.
BLOCK_STEP = 16
#: Equal words that a chain of short runs has at least.
LEAST_EQUAL = 8
#: Cost of each word that a chain passes over in either document; equal words earn one each.
GAP_COST = 0.1
#: Words that two documents may differ in at one place within a passage.
LONGEST_GAP = 24
#: Words that may differ at one place beyond the outermost blocks.
LONGEST_STEP = 4
#: Texts are cut at every so many words.
MARKED = 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_starts(data: bytes) -> np.ndarray:
    """Byte positions at which words begin."""
    space = _SPACE[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))


def spaced_runs(hashes: np.ndarray) -> np.ndarray:
    """The seeds that begin at each word of a text, as numbers of ``BUCKET_BITS`` and 32 bits."""
    run = runs(hashes, RUN_WORDS)
    return mixed(run[:-APART] * np.uint64(3) + run[APART:]) >> np.uint64(32 - BUCKET_BITS)


def _packed(ids: list[int], seeds: list[np.ndarray]) -> pa.RecordBatch:
    """A row per bucket with the seeds, documents and words of several texts.

    All first bytes come first, then all second ones, and so on: most of them are
    alike, so they take little room on disk.
    """
    sizes = [len(s) for s in seeds]
    seed = np.concatenate(seeds)
    bucket = (seed >> np.uint64(32)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    columns = seed.astype("<u4"), np.repeat(np.array(ids, "<i8"), sizes), np.concatenate([np.arange(n, dtype="<i4") for n in sizes])
    places = np.concatenate([c[order].view(np.uint8).reshape(len(c), c.itemsize).T for c in columns])
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + 1)) if len(bucket) else []
    rows = [places[:, i:j].tobytes() for i, j in zip(starts, np.append(starts[1:], len(bucket)))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts] if rows else [], pa.int32()), pa.array(rows, pa.binary())], ["bucket", "places"])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, seeds, size = [], [], 0
    for ids, texts in in_parts(batches, 128):
        found = [spaced_runs(word_hashes(split_words(t))) for t in texts]
        held, seeds, size = held + ids, seeds + found, size + sum(map(len, found))
        if size >= PACKED:
            yield _packed(held, seeds)
            held, seeds, size = [], [], 0
    if size:
        yield _packed(held, seeds)


def _unpacked(bucket: int, rows: list[np.ndarray], whole: bool) -> list[np.ndarray]:
    """The seeds of a bucket, their documents and words: all, or those that occur more than once."""
    places = np.concatenate(rows, axis=1)
    seed, doc, word = (np.ascontiguousarray(places[i:j].T).view(kind)[:, 0] for i, j, kind in ((0, 4, "<u4"), (4, 12, "<i8"), (12, 16, "<i4")))
    if not whole:
        order = np.argsort(seed)
        same = np.diff(seed[order]) == 0
        again = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        seed, doc, word = seed[again], doc[again], word[again]
    return [seed.astype(np.int64) | bucket << 32, doc, word]


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds that occur more than once, from packed ones in the order of their buckets.

    A bucket with a very frequent seed is not held in full, but goes on whole.
    """

    def buckets() -> Iterator[list[np.ndarray]]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for bucket, group in groupby(rows, itemgetter(0)):
            held, size, whole = [], 0, False
            for _, places in group:
                held.append(np.frombuffer(places, np.uint8).reshape(16, -1))
                size += held[-1].shape[1]
                if size >= MOST_HELD:
                    yield _unpacked(bucket, held, True)
                    held, size, whole = [], 0, True
            if held:
                yield _unpacked(bucket, held, whole)

    def joined(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["seed", "doc_id", "word"])

    found, size = [], 0
    for columns in buckets():
        found.append(columns)
        size += len(columns[0])
        if size >= 1 << 16:
            yield joined(found)
            found, size = [], 0
    if size:
        yield joined(found)


def _first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted seeds with the first document that has them.

    Where a document repeats a seed, its occurrences are matched in turn with those
    of the first document, so that repetitive texts line up as well.
    """
    source = [np.array([], np.int64), np.array([], np.int64), np.array([], np.int32)]
    last, seen = (None, None, None), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        # Rows that repeat a document have the same seeds at the same words.
        again = np.logical_and.reduce([np.concatenate([[c[0] == x], c[1:] == c[:-1]]) for c, x in zip(columns, last)])
        if again.all():
            continue
        columns = [c[~again] for c in columns]
        if columns[0][0] != last[0]:
            source = [c[:0] for c in source]
        # The first document's occurrences of a seed that goes on from the last batch come along.
        seed, doc, word = (np.concatenate(x) for x in zip(source, columns))
        n, held = len(seed), len(source[0])
        new_seed = np.concatenate([[True], seed[1:] != seed[:-1]])
        new_doc = new_seed | np.concatenate([[True], doc[1:] != doc[:-1]])
        first = np.maximum.accumulate(np.where(new_seed, np.arange(n), 0))
        starts = np.flatnonzero(new_doc)
        times = np.zeros(n, np.int64)
        times[starts] = np.diff(np.append(starts, n))
        turn = np.arange(n) - np.maximum.accumulate(np.where(new_doc, np.arange(n), 0))
        if doc[first[-1]] != last[1]:
            turn[held:][(seed[held:] == last[0]) & (doc[held:] == last[1])] += seen
        later = doc > doc[first]
        at = first + turn % times[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[later]) for x in (doc, doc[first], word, word[at] - word)], ["doc_id", "source_id", "word", "shift"]
        )
        source = [c[first[-1] : first[-1] + times[first[-1]]] for c in (seed, doc, word)]
        last, seen = (seed[-1], doc[-1], word[-1]), turn[-1] + 1


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches with those of a document side by side, where they take less room on disk."""
    held, size = [], 0
    for batch in _first_places(batches):
        held.append(batch)
        size += batch.num_rows
        if size >= PACKED:
            yield from pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("source_id", "ascending")]).to_batches()
            held, size = [], 0
    if size:
        yield from pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("source_id", "ascending")]).to_batches()


def blocks(doc: np.ndarray, source: np.ndarray, word: np.ndarray, source_word: np.ndarray) -> Iterator[tuple[int, int, list]]:
    """Blocks of matching seeds (word here, word there, length) per document and source."""
    order = np.lexsort((word, source, doc))
    doc, source, word, source_word = (x[order] for x in (doc, source, word, source_word))
    steps = [np.diff(x) for x in (doc, source, word, source_word)]
    new_pair = np.concatenate([[True], (steps[0] != 0) | (steps[1] != 0)])
    starts = np.flatnonzero(new_pair | np.concatenate([[True], (steps[2] != steps[3]) | (steps[2] > BLOCK_STEP)]))
    length = word[np.append(starts[1:], len(word)) - 1] - word[starts] + SEED_WORDS
    pairs = np.flatnonzero(new_pair[starts])
    for low, high in zip(pairs.tolist(), np.append(pairs[1:], len(starts)).tolist()):
        at = starts[low:high]
        yield int(doc[at[0]]), int(source[at[0]]), list(zip(word[at].tolist(), source_word[at].tolist(), length[low:high].tolist()))


def least_runs(words: int, similarity: float) -> float:
    """Runs that a passage of so many words shares at least: each edit changes ``RUN_WORDS`` of them at most."""
    return words * (1 - RUN_WORDS * (1 - similarity)) - RUN_WORDS + 1 - 1e-6


def common_runs(a: list[bytes], b: list[bytes], chain: list[tuple[int, int, int]], least: float) -> list[tuple[int, int, int]]:
    """Blocks of equal words in two texts, near the line that a chain draws through both.

    Of several places in ``b`` with the same run, the one nearest to that line counts.
    Texts that share fewer than ``least`` runs have none.
    """
    runs_a, runs_b = (runs(word_hashes(words), RUN_WORDS) for words in (a, b))
    if not len(runs_a) or not len(runs_b):
        return []
    known, which = np.unique(runs_b, return_inverse=True)
    places = np.sort(which.astype(np.int64) << 32 | np.arange(len(runs_b)))
    at = np.minimum(np.searchsorted(known, runs_a), len(known) - 1)
    here = np.flatnonzero(known[at] == runs_a)
    if len(here) < least:
        return []
    at = at[here].astype(np.int64)
    starts, source_starts, lengths = (np.array(x) for x in zip(*chain))
    # Blocks run along the line, which is then known at both of their ends.
    line = np.ravel([starts, starts + lengths], "F"), np.repeat(source_starts - starts, 2)
    wanted = np.clip(here + np.rint(np.interp(here, *line)).astype(np.int64), 0, len(runs_b) - 1)
    after = np.searchsorted(places, at << 32 | wanted)
    there, off = np.zeros(len(here), np.int64), np.full(len(here), 1 << 40)
    for i in (np.maximum(after - 1, 0), np.minimum(after, len(places) - 1)):
        place = places[i] & 0xFFFFFFFF
        distance = np.where(places[i] >> 32 == at, np.abs(place - wanted), 1 << 40)
        there, off = np.where(distance < off, place, there), np.minimum(distance, off)
    near = off <= 2 * LONGEST_GAP
    here, there = here[near], there[near]
    if not len(here):
        return []
    first = np.flatnonzero(np.concatenate([[True], (np.diff(here) != 1) | (np.diff(there) != 1)]))
    size = np.diff(np.append(first, len(here))) + RUN_WORDS - 1
    return list(zip(here[first].tolist(), there[first].tolist(), size.tolist()))


class _PrefixMaximum:
    """A Fenwick tree of the best-scoring block up to each rank."""

    def __init__(self, size: int):
        self.tree = [(0.0, -1)] * (size + 1)

    def put(self, rank: int, entry: tuple[float, int]) -> None:
        while rank < len(self.tree):
            if entry > self.tree[rank]:
                self.tree[rank] = entry
            rank += rank & -rank

    def best(self, rank: int) -> tuple[float, int]:
        found = (0.0, -1)
        while rank:
            found = max(found, self.tree[rank])
            rank -= rank & -rank
        return found


def chains(found: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Chains of blocks that advance in both documents, best first.

    ``found`` is in ascending order. A chain earns the words of its blocks and pays
    for the words between them, so one breaks where a gap costs more than the rest of
    it earns. Each block is in one chain.
    """
    if len(found) == 1:
        return [found]
    ranks = sorted({there for _, there, _ in found})
    tree, scores, previous = _PrefixMaximum(len(ranks)), [], []
    for i, (here, there, length) in enumerate(found):
        best, j = tree.best(bisect_left(ranks, there))
        gained = best - GAP_COST * (here + there) if j >= 0 else 0.0
        scores.append(length + max(0.0, gained))
        previous.append(j if gained > 0 else -1)
        tree.put(bisect_left(ranks, there) + 1, (scores[i] + GAP_COST * (here + there + 2 * length), i))
    chained, used = [], [False] * len(found)
    for i in sorted(range(len(found)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(found[i])
            i = previous[i]
        if chain:
            chained.append(chain[::-1])
    return chained


def _common(a: list[bytes], b: list[bytes]) -> int:
    """How many words two lists begin with in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _differing(a: list[bytes], b: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Two lists without the words that both begin or end with."""
    start = _common(a, b)
    a, b = a[start:][::-1], b[start:][::-1]
    end = _common(a, b)
    return a[end:], b[end:]


def _edits(a: list[bytes], b: list[bytes]) -> int:
    """Words to insert, delete or replace between two lists."""
    if not a or not b:
        return len(a) + len(b)
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


_STEPS = sorted(((x, y) for x in range(LONGEST_STEP + 1) for y in range(LONGEST_STEP + 1) if x or y), key=lambda s: (max(s), s[0] != s[1]))


def _onward(a: list[bytes], b: list[bytes], price: float) -> int:
    """How many words of ``a`` go on agreeing with ``b``, where an edit costs ``price`` equal words."""
    reached = i = j = _common(a, b)
    score = 0.0
    while score > -price * LONGEST_STEP and i < len(a) and j < len(b):
        best = (-price * LONGEST_STEP, 0, 0, 0)
        for x, y in _STEPS:
            if i + x < len(a) and j + y < len(b) and a[i + x] == b[j + y]:
                equal = _common(a[i + x :], b[j + y :])
                best = max(best, (equal - price * max(x, y), equal, x, y))
        if not best[1]:
            break
        score, i, j = score + best[0], i + best[2] + best[1], j + best[3] + best[1]
        if score >= -1e-6:
            reached, score = i, 0.0
    return reached


def align(a: list[bytes], b: list[bytes], chain: list[tuple[int, int, int]], similarity: float, least_words: int) -> list[tuple[int, int]]:
    """Stretches (from, to) of ``a``, of ``least_words`` or more, that agree with ``b`` to the given share.

    Stretches begin and end with equal words, and go on beyond the outermost blocks
    for as long as further words agree to that share. A gap of more than
    ``LONGEST_GAP`` words ends a stretch.
    """
    price = similarity / (1 - similarity) if similarity < 1 else float(len(a) + len(b))
    parts, end, other = [[]], 0, 0
    for i, j, length in chain:
        passed = max(0, end - i, other - j) if parts[-1] else 0
        if passed >= length:
            continue
        i, j, length = i + passed, j + passed, length - passed
        cost = 0.0
        if parts[-1]:
            gap = _differing(a[end:i], b[other:j])
            if max(map(len, gap)) > LONGEST_GAP:
                parts.append([])
            else:
                edits = _edits(*gap)
                cost = price * edits - max(i - end, j - other) + edits
        parts[-1].append((i, j, length, cost))
        end, other = i + length, j + length
    found = []
    while parts:
        part = parts.pop()
        here, there, length, cost = (np.array(x) for x in zip(*part))
        # Equal words less the price of the edits, before and after each block.
        after = np.cumsum(length - cost)
        before = after - length
        # The longest run of blocks that does not lose: from each one to the last that is not below it.
        best_after = np.maximum.accumulate(after[::-1])[::-1]
        last = np.searchsorted(-best_after, 1e-6 - before, side="right") - 1
        first = int(np.argmax(here[last] + length[last] - here))
        last = int(last[first])
        start, other = part[first][:2]
        end, other_end = (x + part[last][2] for x in part[last][:2])
        start -= _onward(a[:start][::-1], b[:other][::-1], price)
        end += _onward(a[end:], b[other_end:], price)
        if end - start >= least_words:
            found.append((start, end))
        parts += [p for p in (part[:first], part[last + 1 :]) if p]
    return found


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the byte positions at which every ``MARKED``-th word begins."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = part.column("text").cast(pa.binary())
            marks = [word_starts(t)[::MARKED].astype(np.int32) if t else [] for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts, pa.array(marks, pa.list_(pa.int32()))], ["text_id", "text", "marks"])


def shared_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document also has.

    The first document (by ``doc_id``) with a passage is its source and keeps it.
    Returns a row per passage of another document: ``doc_id``, ``start_word``,
    ``end_word`` (exclusive; words are separated by white space), ``source_id`` (of the
    longest stretch) and ``source_ids`` (all documents that it is shared with). Within
    a passage, at least the share ``similarity`` of the words is equal. Null, empty and
    short texts share nothing; rows that repeat a ``doc_id`` count as one document;
    other columns are ignored; an empty table gives an empty result.

    A seed is matched with the first document that has it only, so a passage in ``n``
    documents gives ``n - 1`` matches for each seed and never their square.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = texts.mapInArrow(_seeds, "bucket int, places binary").repartition("bucket").sortWithinPartitions("bucket")
    found = packed.mapInArrow(_repeated, "seed long, doc_id long, word int").sortWithinPartitions("seed", "doc_id", "word")
    matches = found.mapInArrow(_matches, "doc_id long, source_id long, word int, shift int")
    # The matches of one document, which are no more than its own seeds. They are moved as plain rows, which are smaller than lists.
    by_doc = matches.repartition("doc_id").groupBy("doc_id").agg(F.collect_list(F.struct("source_id", "word", F.col("word") + F.col("shift"))).alias("matches"))
    # Words fetched around a chain: a passage may lie on either side of it.
    reach = 2 * least_words + LONGEST_GAP
    least = least_runs(least_words, similarity)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sizes = part.column("matches").value_lengths().to_numpy()
                flat = part.column("matches").flatten()
                if not len(flat):
                    continue
                columns = [flat.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
                rows = []
                for doc_id, source_id, found in blocks(np.repeat(part.column("doc_id").to_numpy(), sizes), *columns):
                    for chain in chains(found):
                        words, source_words, lengths = zip(*chain)
                        cut = [
                            (max(0, w[0] - reach) // MARKED, (w[-1] + lengths[-1] + reach) // MARKED + 1) for w in (words, source_words)
                        ]
                        rows.append((doc_id, source_id, words, source_words, lengths, *cut[0], *cut[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k.type) for x, k in zip(zip(*rows) if rows else [()] * len(chain_schema), chain_schema)], schema=chain_schema
                )

    chain_schema = pa.schema(
        [("doc_id", pa.int64()), ("source_id", pa.int64())]
        + [(c, pa.list_(pa.int32())) for c in ("words", "source_words", "lengths")]
        + [(c, pa.int32()) for c in ("low", "high", "source_low", "source_high")]
    )
    chained = by_doc.mapInArrow(
        link,
        "doc_id long, source_id long, words array<int>, source_words array<int>, lengths array<int>, "
        "low int, high int, source_low int, source_high int",
    )
    marked = texts.mapInArrow(_marks, "text_id long, text binary, marks array<int>")

    def with_part(chains: DataFrame, text_id: str, low: str, high: str, name: str) -> DataFrame:
        """Add the stretch of a text that a chain lies in; both sides read the texts as shuffled once."""
        start = F.get("marks", F.col(low))
        part = F.substring("text", start + 1, F.coalesce(F.get("marks", F.col(high)), F.length("text")) - start)
        return chains.join(marked, F.col(text_id) == F.col("text_id")).select(chains.columns + [part.alias(name)])

    both = with_part(with_part(chained, "doc_id", "low", "high", "own"), "source_id", "source_low", "source_high", "other")
    columns = ["doc_id", "source_id", "low", "source_low", "words", "source_words", "lengths", "own", "other"]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in in_parts(batches, 64):
            rows = []
            for doc_id, source_id, low, source_low, words, source_words, lengths, own, other in zip(*columns):
                first, source_first = low * MARKED, source_low * MARKED
                chain = [(i - first, j - source_first, n) for i, j, n in zip(words, source_words, lengths)]
                own, other = own.lower().split(), other.lower().split()
                for part in chains(common_runs(own, other, chain, least)):
                    if sum(length for *_, length in part) >= LEAST_EQUAL:
                        for start, end in align(own, other, part, similarity, least_words):
                            rows.append((doc_id, source_id, start + first, end + first))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * 4, [pa.int64()] * 2 + [pa.int32()] * 2)],
                ["doc_id", "source_id", "start_word", "end_word"],
            )

    aligned = both.select(columns).mapInArrow(stretches, "doc_id long, source_id long, start_word int, end_word int")
    aligned_by_doc = aligned.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start_word", "end_word", "source_id"))).alias("stretches")
    )

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, all_stretches in in_parts(batches):
            rows = []
            for doc_id, found in zip(ids, all_stretches):
                passages: list[list] = []
                for s in found:
                    # Neighbouring stretches may have been matched with different documents.
                    if passages and s["start_word"] <= passages[-1][1]:
                        passages[-1][1] = max(passages[-1][1], s["end_word"])
                        passages[-1][2].append(s)
                    else:
                        passages.append([s["start_word"], s["end_word"], [s]])
                for start, end, parts in passages:
                    if end - start >= least_words:
                        longest = max(parts, key=lambda s: (s["end_word"] - s["start_word"], -s["source_id"]))
                        rows.append((doc_id, start, end, longest["source_id"], sorted({s["source_id"] for s in parts})))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                ["doc_id", "start_word", "end_word", "source_id", "source_ids"],
            )

    return aligned_by_doc.mapInArrow(join_up, "doc_id long, start_word int, end_word int, source_id long, source_ids array<long>")
