"""Grading documents with an ordinal regression on hashed text features.

The cumulative-link model gives every text one score from shared weights and
compares it with ordered thresholds: the chance of a grade of at least ``k`` is
``sigmoid(score - threshold[k])``. Training sees a bounded choice of rated
documents; grading reads every document whole.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.words import in_parts

#: Hash buckets that features share.
BUCKETS = 1 << 18
#: Words whose features a task remembers before it starts afresh, which bounds its memory.
REMEMBERED = 400_000
#: Rated documents that the model is fitted on at most.
TRAINING_ROWS = 20_000
EPOCHS, BATCH, RATE = 20, 64, 1.0
#: Pull that a feature must exert, as a share of the rated documents, to get a weight.
SPARSITY = 1 / 75
#: Standard deviations by which a feature's documents must reach a grade more or less often
#: than others for it to be used; weaker features describe single documents.
LEAST_DEVIATIONS = 4.0

_PLAIN = bytes(c for c in range(256) if chr(c).isalnum() and c < 128 or c >= 128)
_SIGNS = bytes(c for c in range(256) if c not in _PLAIN)


def _bucket(feature: bytes) -> int:
    return zlib.crc32(feature) % BUCKETS


#: A feature of every text, so that each has one at least.
_EVERY = _bucket(b"text")


class _WordFeatures(dict):
    """Two buckets of a word in one number: itself without signs, and the signs and capitals in it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        signs = word.translate(None, _PLAIN) + (b"A" if len(word) > 1 and word.isupper() else b"")
        value = _bucket(b"w" + word.lower().translate(None, _SIGNS)) + BUCKETS * (_bucket(signs) if signs else 0)
        self[word] = value
        return value


_word_features = _WordFeatures()
# A sign counts by the share of words that carry it, in steps.
_SHARES = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])


def features(text: str | None) -> np.ndarray:
    """The sorted buckets of the features that a text has.

    These are the words in it, the signs and capitals that more than a few of its
    words carry, and how far its words repeat.
    """
    words = Counter((text or "").encode("utf-8", "surrogatepass").split())
    if not words:
        return np.unique([_EVERY, _bucket(b"empty")])
    codes = np.fromiter(map(_word_features.__getitem__, words), np.int64, len(words))
    counts = np.fromiter(words.values(), np.int64, len(words))
    total = counts.sum()
    found = [_EVERY, _bucket(b"repeat%d" % np.searchsorted(_SHARES, len(words) / total))]
    signs, back = np.unique(codes // BUCKETS, return_inverse=True)
    for sign, n in zip(signs, np.bincount(back, counts)):
        if sign and n >= _SHARES[0] * total:
            found += [_bucket(b"%d>%d" % (sign, i)) for i in range(np.searchsorted(_SHARES, n / total, "right"))]
    return np.unique(np.concatenate([codes % BUCKETS, found]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, buckets: np.ndarray) -> np.ndarray:
        """The chance of grade 1 or more, 2 or more, and so on."""
        return _sigmoid(self.weights[buckets].sum() - self.thresholds)


def _telling(rows: list[np.ndarray], reached: np.ndarray) -> np.ndarray:
    """Whether each feature goes with reaching any of the grades."""
    at, sizes = np.concatenate(rows), [len(row) for row in rows]
    found, n = np.zeros(BUCKETS, bool), np.bincount(at, minlength=BUCKETS)
    for grade in reached.T.astype(float):
        share = grade.mean()
        surplus = np.bincount(at, np.repeat(grade - share, sizes), BUCKETS)
        found |= np.abs(surplus) > LEAST_DEVIATIONS * np.sqrt(np.maximum(n, 1) * share * (1 - share))
    return found


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Fit the model by follow-the-regularised-leader steps, which leave most weights at zero."""
    reached = grades[:, None] > np.arange(n_grades - 1)
    telling = _telling(rows, reached)
    telling[_EVERY] = True
    rows = [row[telling[row]] for row in rows]
    weights, sums, squares = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    thresholds = np.linspace(-1.0, 1.0, n_grades - 1) if n_grades > 2 else np.zeros(n_grades - 1)
    steps = np.full(n_grades - 1, 1e-2)
    # Rare grades count as much as common ones.
    counts = np.bincount(grades, minlength=n_grades)
    cost = np.sqrt(len(grades) / np.maximum(counts, 1) / max(1, (counts > 0).sum()))
    random = np.random.default_rng(8)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            sizes = np.array([len(rows[i]) for i in chosen])
            at = np.concatenate([rows[i] for i in chosen])
            scores = np.add.reduceat(weights[at], np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            # The cumulative probabilities' log-likelihood, one term for each threshold.
            errors = (_sigmoid(scores[:, None] - thresholds) - reached[chosen]) * cost[grades[chosen], None]
            touched, back = np.unique(at, return_inverse=True)
            slope = np.bincount(back, np.repeat(errors.sum(axis=1), sizes))
            grown = squares[touched] + slope**2
            rate = (np.sqrt(grown) - np.sqrt(squares[touched])) / RATE
            sums[touched] += slope - rate * weights[touched]
            squares[touched] = grown
            total = sums[touched]
            weights[touched] = -np.sign(total) * np.maximum(np.abs(total) - SPARSITY * len(rows), 0) / ((1 + np.sqrt(grown)) / RATE)
            steps += (move := -errors.sum(axis=0)) ** 2
            thresholds = np.sort(thresholds - 0.1 * move / np.sqrt(steps))
    return GradeModel(weights, thresholds)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grades, texts in in_parts(batches):
        rows = [features(t).astype(np.int32).tobytes() for t in texts]
        yield pa.RecordBatch.from_arrays([pa.array(grades, pa.int32()), pa.array(rows, pa.binary())], ["grade", "buckets"])


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int = 3) -> GradeModel:
    """Fit a model on documents with a rating (``doc_id``, ``grade`` from 0).

    At most ``TRAINING_ROWS`` ratings are used, chosen by a hash of their id, so
    the same tables give the same model. Null grades and ids are left out; of
    several ratings of a document the lowest counts. Without any rated document,
    every grade is equally likely for every text.
    """
    rated = ratings.where("grade IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("grade", "text")
    rows = sorted(texts.mapInArrow(_features, "grade int, buckets binary").collect())
    if not rows:
        return GradeModel(np.zeros(BUCKETS), np.log(1 / (1 - np.arange(1, n_grades) / n_grades) - 1))
    return fit_grades([np.frombuffer(r.buckets, np.int32) for r in rows], np.array([r.grade for r in rows]), n_grades)


def _shared(docs: DataFrame, model: GradeModel) -> Broadcast:
    """The model for every executor; its size is fixed by ``BUCKETS``."""
    return docs.sparkSession.sparkContext.broadcast(model)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The expected grade and tail probabilities of every document.

    Returns a row per input row: ``doc_id``, ``expected_grade`` and ``at_least``,
    the chances of grade 1 or more, 2 or more, and so on. Null and blank texts are
    graded by the one feature that they are empty. Other columns are ignored and
    an empty table gives an empty result. Texts are graded where they are read;
    the model has a fixed size and travels with the tasks.
    """
    shared = _shared(docs, model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for ids, texts in in_parts(batches):
            tails = [own.tails(features(t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([float(t.sum()) for t in tails]), pa.array([t.tolist() for t in tails], pa.list_(pa.float64()))],
                ["doc_id", "expected_grade", "at_least"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grade, "doc_id long, expected_grade double, at_least array<double>"
    )


def select_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose chance of the best grade is at least ``least``."""
    shared = _shared(docs, model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                good = [shared.value.tails(features(t))[-1] >= least for t in part.column("text").to_pylist()]
                yield part.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from ``quality`` and ``toxic`` flags: 0 for junk, 1 for readable but toxic, 2 for good text.

    Rows with a null flag have no grade.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", F.when(F.col("quality").isNotNull(), grade).cast("int").alias("grade"))
