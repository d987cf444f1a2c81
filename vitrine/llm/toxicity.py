"""Toxicity of texts by subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and itself, so a misspelt word
shares most of its vectors with the word it comes from. Word vectors are
averaged over passages of a fixed number of words and a two-class softmax
reads the average; a text is as toxic as its worst passage. Embeddings and
softmax are trained together on labelled texts, each represented by the
passage that the current model finds worst.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vitrine.llm.labelled import labelled_sample
from vitrine.llm.words import Slice, arrow_map, byte_sums, slices, span_hashes, texts_of, word_spans

BUCKETS = 1 << 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 8
# Labelled documents the model is trained on at most.
TRAIN_DOCUMENTS = 6000
# Words seen less often in the sample say nothing about others and are not trained on.
LEAST_COUNT = 5


def subwords(part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every subword; n-grams at a word's edges differ from those inside."""
    sums = byte_sums(part)
    size = ends - starts
    word = np.repeat(np.arange(len(starts)), size)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + starts[word]
    left = ends[word] - at
    owner, bucket = [np.arange(len(starts))], [span_hashes(sums, starts, ends) % np.uint64(BUCKETS)]
    for n in GRAMS:
        keep = left >= n
        begin, own = at[keep], word[keep]
        edge = (begin == starts[own]).astype(np.uint64) + np.uint64(2) * (begin + n == ends[own])
        owner.append(own)
        bucket.append((span_hashes(sums, begin, begin + n) ^ edge) % np.uint64(BUCKETS))
    return np.concatenate(owner), np.concatenate(bucket).astype(np.int64)


def passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of each row's passages, half of each overlapping the next; one at least."""
    half = PASSAGE_WORDS // 2
    count = np.maximum(1, -(-np.diff(bounds) // half) - 1)
    row = np.repeat(np.arange(len(count)), count)
    start = bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * half
    return row, start, np.minimum(start + PASSAGE_WORDS, bounds[row + 1])


@dataclass
class ToxicityModel:
    """What each subword adds to the logit of the toxic class, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, part: Slice) -> np.ndarray:
        """Probability that each row is toxic."""
        starts, ends = word_spans(part)
        owner, bucket = subwords(part, starts, ends)
        size = np.bincount(owner, minlength=len(starts))
        word = np.bincount(owner, weights=self.weights[bucket], minlength=len(starts)) / np.maximum(size, 1)
        sums = np.append(0.0, np.cumsum(word))
        row, start, end = passages(np.searchsorted(starts, part.bounds))
        worst = np.full(part.rows, -np.inf)
        np.maximum.at(worst, row, (sums[end] - sums[start]) / PASSAGE_WORDS)
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30)))


def fit_toxicity(texts: pa.Array, target: np.ndarray, steps: int = 80, warm_up: int = 30,
                 rate: float = 0.05, shrink: float = 3e-6, seed: int = 7) -> ToxicityModel:
    """Train on texts with labels 0 and 1.

    During ``warm_up`` all passages carry their text's label, after it only the
    worst one. Distinct words are embedded once a step.
    """
    types: dict[int, int] = {}
    word_ids, lengths, owner_of, buckets = [], [], [], []
    for part in slices(texts):
        starts, ends = word_spans(part)
        hashes = span_hashes(byte_sums(part), starts, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        known = len(types)
        number = np.array([types.setdefault(h, len(types)) for h in distinct.tolist()], dtype=np.int64)
        fresh = first[number >= known]
        owner, bucket = subwords(part, starts[fresh], ends[fresh])
        owner_of.append(number[number >= known][owner])
        buckets.append(bucket)
        word_ids.append(number[inverse])
        lengths.append(np.diff(np.searchsorted(starts, part.bounds)))
    if not len(target):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    ids, owner, bucket = (np.concatenate(x) for x in (word_ids, owner_of, buckets))
    trained = np.bincount(ids, minlength=len(types)) >= LEAST_COUNT
    owner, bucket = owner[trained[owner]], bucket[trained[owner]]
    size = np.maximum(np.bincount(owner, minlength=len(types)), 1)
    row, start, end = passages(np.append(0, np.cumsum(np.concatenate(lengths))))
    in_row = np.bincount(row)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    # The softmax has two classes; only the difference of their weights matters.
    output, bias = random.normal(0, 0.5, DIMENSIONS), np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))
    moments = [[np.zeros_like(vectors), np.zeros_like(vectors)], [np.zeros_like(output), np.zeros_like(output)],
               [0.0, 0.0]]
    for step in range(1, steps + 1):
        adds = vectors @ output
        word = np.bincount(owner, weights=adds[bucket], minlength=len(types)) / size
        sums = np.append(0.0, np.cumsum(word[ids]))
        logit = (sums[end] - sums[start]) / PASSAGE_WORDS
        if step <= warm_up:
            used, weight = np.arange(len(row)), 1 / in_row[row]
        else:
            order = np.lexsort((logit, row))
            used = order[np.append(np.flatnonzero(np.diff(row[order])), len(order) - 1)]
            weight = np.ones(len(used))
        chance = 1 / (1 + np.exp(-np.clip(logit[used] + bias, -30, 30)))
        error = weight * (chance - target[row[used]]) / len(target)
        change = np.zeros(len(ids) + 1)
        np.add.at(change, start[used], error / PASSAGE_WORDS)
        np.add.at(change, end[used], -error / PASSAGE_WORDS)
        per_word = np.bincount(ids, weights=np.cumsum(change)[:-1], minlength=len(types)) / size
        per_bucket = np.bincount(bucket, weights=per_word[owner], minlength=BUCKETS)
        gradients = (per_bucket[:, None] * output + shrink * vectors, per_bucket @ vectors + shrink * output, error.sum())
        steps_taken = []
        for gradient, moment in zip(gradients, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.999 * moment[1] + 0.001 * gradient**2
            steps_taken.append(rate * (moment[0] / (1 - 0.9**step))
                               / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8))
        vectors -= steps_taken[0]
        output -= steps_taken[1]
        bias -= steps_taken[2]
    return ToxicityModel(vectors @ output, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, target: str = "toxic", usable: Column | None = None,
                   most: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """A model trained on at most ``most`` labelled documents for which ``usable`` holds."""
    sample = labelled_sample(texts_of(docs), labels, target, most, usable).toArrow()
    column = sample["text"].combine_chunks() if len(sample) else pa.array([], type=pa.string())
    return fit_toxicity(column, sample["target"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, score (0 to 1), predicted (1 from 0.5 on).

    Null and empty texts get the score of a passage without words.
    """
    def of(part: Slice) -> dict[str, object]:
        score = model.score(part)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return arrow_map(texts_of(docs, id_column, text_column), of, "score double, predicted int")
