"""Quality grades of texts by ordinal cumulative-link regression.

Grades are ordered, so one weight vector over hashed text features is shared
by all of them and only the thresholds differ:
``P(grade > k) = sigmoid(weights . features - threshold[k])``. The fitted
model gives the expected grade and the probability of the upper grades.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.labelled import labelled_sample
from vitrine.llm.words import Slice, arrow_map, byte_sums, span_hashes, texts_of, word_spans

FEATURES = 2048
# Labelled documents the model is fitted on at most.
TRAIN_DOCUMENTS = 6000
# A text is kept if its grade lies in the upper ones with at least this probability.
KEEP_PROBABILITY = 0.5


def text_features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, four to a word, and rows + 1 offsets into the words.

    They are hashes of how a word begins and ends, with case and punctuation,
    and of whether it repeats one of the two words before it.
    """
    starts, ends = word_spans(part)
    sums = byte_sums(part, lower=False)
    bounds = np.searchsorted(starts, part.bounds)
    exact = span_hashes(sums, starts, ends)
    head = span_hashes(sums, starts, np.minimum(starts + 2, ends))
    tail = span_hashes(sums, np.maximum(ends - 2, starts), ends)
    end3 = span_hashes(sums, np.maximum(ends - 3, starts), ends)
    room = np.uint64(FEATURES - 2)
    repeats = np.zeros(len(starts), dtype=np.int64)
    repeats[1:] |= exact[1:] == exact[:-1]
    repeats[2:] |= exact[2:] == exact[:-2]
    columns = [((h ^ np.uint64(k)) % room).astype(np.int64) for k, h in enumerate((head, tail, end3))]
    return np.stack([*columns, FEATURES - 2 + repeats], axis=1), bounds


def _dense(part: Slice) -> dict[str, object]:
    features, bounds = text_features(part)
    rows = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        counts = np.bincount(features[a:b].ravel(), minlength=FEATURES) / max(1, b - a)
        rows.append(counts.astype(np.float32).tobytes())
    return {"features": rows}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Shared weights and one threshold below each grade but the lowest."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, signal: np.ndarray) -> np.ndarray:
        """P(grade >= grades[k]) for k = 1, 2, ..., one column each."""
        return _sigmoid(signal[:, None] - self.thresholds[None, :])


def fit_ordinal(features: np.ndarray, target: np.ndarray, steps: int = 400, rate: float = 0.05,
                shrink: float = 1e-5) -> OrdinalModel:
    """Fit by gradient steps (Adam) on the cumulative log likelihood.

    Thresholds are a first value plus positive gaps, so they stay in order.
    """
    grades = np.unique(target)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(features.shape[1]), np.zeros(0))
    level = np.searchsorted(grades, target)
    rows, k = np.arange(len(target)), len(grades) - 1
    scale = 1 / np.sqrt(features.mean(axis=0) + 1e-4)
    x = features * scale.astype(np.float32)
    params = np.zeros(x.shape[1] + k)
    upper = np.array([(level > j).mean() for j in range(k)])
    start = -np.log(upper / (1 - upper))
    params[-k] = start[0]
    params[len(params) - k + 1:] = np.log(np.maximum(np.diff(start), 1e-3))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.exp(params[len(params) - k + 1:])
        thresholds = params[-k] + np.append(0.0, np.cumsum(gaps))
        signal = x @ params[:-k].astype(np.float32)
        tail = np.concatenate([np.ones((len(x), 1)), _sigmoid(signal[:, None] - thresholds), np.zeros((len(x), 1))], 1)
        slope = tail * (1 - tail)
        chance = np.maximum(tail[rows, level] - tail[rows, level + 1], 1e-9)
        above, below = slope[rows, level] / chance, slope[rows, level + 1] / chance
        on_threshold = np.zeros(k + 2)
        np.add.at(on_threshold, level, above)
        np.add.at(on_threshold, level + 1, -below)
        each = on_threshold[1:-1] / len(x)
        later = np.cumsum(each[::-1])[::-1]
        gradient = np.concatenate([-(x.T @ (above - below).astype(np.float32)) / len(x) + shrink * params[:-k],
                                   [later[0]], later[1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    thresholds = params[-k] + np.append(0.0, np.cumsum(np.exp(params[len(params) - k + 1:])))
    return OrdinalModel(grades, params[:-k] * scale, thresholds)


def train_grades(docs: DataFrame, labels: DataFrame, target: str = "quality",
                 most: int = TRAIN_DOCUMENTS) -> OrdinalModel:
    """A model fitted on at most ``most`` labelled documents; without any, it keeps every text."""
    sample = labelled_sample(texts_of(docs), labels, target, most)
    rows = arrow_map(sample.select("doc_id", "text"), _dense, "features binary").join(
        sample.select("doc_id", "target").distinct(), "doc_id").select("features", "target").toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(1), np.zeros(FEATURES), np.zeros(0))
    target = rows["target"].to_numpy()
    # The rows are let go as soon as they stand in one matrix.
    return fit_ordinal(np.frombuffer(b"".join(rows.pop("features")), dtype=np.float32).reshape(-1, FEATURES), target)


def grade_texts(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id",
                text_column: str = "text", keep: float = KEEP_PROBABILITY) -> DataFrame:
    """One row per input row: doc_id, expected_grade, tail_probability, kept.

    ``tail_probability`` is the probability of the upper half of the grades;
    texts with less than ``keep`` are rejected. Null and empty texts have no
    features and get the grade that the thresholds alone give.
    """
    upper = len(model.thresholds) // 2

    def of(part: Slice) -> dict[str, object]:
        features, bounds = text_features(part)
        sums = np.append(0.0, np.cumsum(model.weights[features].sum(axis=1)))
        signal = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
        tails = model.tails(signal)
        expected = model.grades[0] + tails @ np.diff(model.grades)
        chance = tails[:, upper] if len(model.thresholds) else np.ones(part.rows)
        return {"expected_grade": expected, "tail_probability": chance, "kept": chance >= keep}

    return arrow_map(texts_of(docs, id_column, text_column), of,
                     "expected_grade double, tail_probability double, kept boolean")


def drop_rejected(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents the model keeps, with their columns as they are."""
    rejected = grade_texts(docs, model).where("not kept").select(F.col("doc_id").alias("_rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["_rejected_id"]), "left_anti")
