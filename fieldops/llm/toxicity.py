"""Grade how toxic documents are, with an ordinal regression on the words they contain.

The model has one weight for each hashed word, shared by all grades, and a rising threshold between
each grade and the next (a cumulative-link model): ``P(grade > k) = sigmoid(score - threshold[k])``.
The sum of these probabilities is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.text_bytes import Texts, slices

FEATURES = 1 << 18
#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 8_000

#: Standard deviations by which a word's share of toxic texts must differ from the usual share.
SURPRISE = 4.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def word_features(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every different word of each text, in the order of the texts.

    With ``wanted``, a flag for each feature, others are left out.
    """
    starts, ends, owner = texts.words()
    features = (texts.hash_spans(starts, ends) % np.uint64(FEATURES)).astype(np.int64)
    if wanted is not None:
        keep = wanted[features]
        owner, features = owner[keep], features[keep]
    pairs = np.unique(owner * FEATURES + features)
    return pairs // FEATURES, pairs % FEATURES


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the words that tell grades apart, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, texts: Texts) -> np.ndarray:
        """For each text, the probabilities that its grade is above 0, above 1, and so on."""
        table = np.zeros(FEATURES)
        table[self.features] = self.weights
        owner, features = word_features(texts, table != 0)
        scores = np.bincount(owner, table[features], minlength=len(texts))
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(
    owner: np.ndarray, features: np.ndarray, grades: np.ndarray, min_documents: int = 6,
    penalty: float = 1e-3, steps: int = 300,
) -> SeverityModel:
    """Fit the model by gradient descent with adaptive steps.

    ``owner`` and ``features`` are the pairs that ``word_features`` gives, and ``grades`` the grade
    of each text.  Words in fewer than ``min_documents`` texts get no weight, nor do words
    that are about as frequent in texts of grade 0 as in others: they would only learn by heart
    which texts were labelled.
    Texts of grade 0 and all others together count the same, however rare the others are.
    """
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    positive = grades > 0
    importance = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    above = grades[:, None] > np.arange(top)
    rate = np.clip((above * importance[:, None]).sum(axis=0), 1e-3, 1 - 1e-3)
    thresholds = -np.log(rate / (1 - rate))
    seen = np.bincount(features, minlength=FEATURES)
    share = positive.mean() if n else 0.5
    surprise = np.abs(np.bincount(features, positive[owner], minlength=FEATURES) - share * seen)
    telling = (seen >= min_documents) & (surprise > SURPRISE * np.sqrt(share * (1 - share) * seen))
    used = np.flatnonzero(telling)
    column = np.cumsum(telling) - 1
    keep = telling[features]
    owner, features = owner[keep], column[features[keep]]
    values = np.concatenate([np.zeros(len(used)), thresholds])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if n else 1):
        scores = np.bincount(owner, values[features], minlength=n)
        # P(grade = k) is the difference of two neighbouring curves; both ends are certain.
        curve = np.concatenate([np.ones((n, 1)), _sigmoid(scores[:, None] - values[len(used) :]), np.zeros((n, 1))], axis=1)
        slope = curve * (1 - curve)
        rows = np.arange(n)
        chance = np.maximum(curve[rows, grades] - curve[rows, grades + 1], 1e-9)
        upper = slope[rows, grades] / chance * importance
        lower = slope[rows, grades + 1] / chance * importance
        pull = lower - upper  # of the loss, by the score
        gradient = np.concatenate([np.bincount(features, pull[owner], minlength=len(used)), np.zeros(top)])
        np.add.at(gradient, len(used) + np.maximum(grades - 1, 0), np.where(grades > 0, upper, 0))
        np.add.at(gradient, len(used) + np.minimum(grades, top - 1), -np.where(grades < top, lower, 0))
        gradient[: len(used)] += penalty * values[: len(used)]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[len(used) :] = np.maximum.accumulate(values[len(used) :])
    return SeverityModel(used, values[: len(used)], values[len(used) :])


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit a model on ``labels`` (``doc_id, grade``: whole numbers from 0) and their documents.

    At most ``sample_rows`` labelled ids are used, chosen by a hash of the id, so reruns agree.
    Rows without an id or a grade are left out.  Only features of the sampled texts reach the
    driver.  Without labelled documents, nothing is toxic.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND grade >= 0").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    # The sample's size is bounded by sample_rows.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, features = word_features(Texts(part.column("text")))
            cuts = np.searchsorted(owner, np.arange(1, part.num_rows))
            found = pa.array([f.astype("<i4").tobytes() for f in np.split(features, cuts)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("grade"), found], names=["grade", "features"])

    found = rows.mapInArrow(extract, "grade int, features binary").collect()
    found.sort(key=lambda r: (r["grade"], bytes(r["features"])))  # the same sums in every run
    each = [np.frombuffer(r["features"], "<i4") for r in found]
    grades = np.array([r["grade"] for r in found], dtype=np.int64)
    if not len(grades) or not grades.any():
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
    owner = np.repeat(np.arange(len(each)), [len(f) for f in each])
    return fit_ordinal(owner, np.concatenate(each).astype(np.int64), grades)


def grade_documents(documents: DataFrame, model: SeverityModel, least: float = 0.5) -> DataFrame:
    """``doc_id, severity, grade, toxic`` for every row.

    ``severity`` is the expected grade, ``grade`` the highest one that is as likely as not
    reached, and ``toxic`` says that the grade is above 0 with probability ``least`` or more.
    A null text counts as empty.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            above = model.exceed(Texts(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(above.sum(axis=1)),
                    pa.array((above >= 0.5).sum(axis=1), pa.int32()), pa.array(above[:, 0] >= least),
                ],
                names=["doc_id", "severity", "grade", "toxic"],
            )

    return documents.select("doc_id", "text").mapInArrow(grade, "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(documents: DataFrame, model: SeverityModel, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, that ``grade_documents`` doesn't call toxic."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(model.exceed(Texts(part.column("text")))[:, 0] < least))

    return documents.mapInArrow(keep, documents.schema)
