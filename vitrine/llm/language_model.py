"""Log probabilities of texts under a hashed maximum-entropy language model.

A word's probability is factored: that of its class given the words before
it, times the word's share of its class. The class is a softmax over hashed
features of what stands before: the last word itself, and n-grams and skips of
classes. The shares come from counts over all training texts. Frequent words get classes by their spelling, so a
class gathers words of one language and form; the most frequent ones have a
class each, and all rare and unknown words share one.

The softmax is trained by gradient steps in every partition of the training
texts; the partitions' weights are averaged between rounds. The counts of
rare words never leave Spark: texts meet them in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Slice, arrow_map, byte_sums, mix, slices, span_hashes, texts_of, word_spans
from vitrine.session import shared_dir

# About as many words have their classes and counts sent to the executors, 18 bytes each.
FREQUENT_WORDS = 300_000
OWN_CLASS = 24
CLASSES = 48
HASHED = 2048
HASHED_WORDS = 4096
# Partitions whose weights are added up in one group before the groups are.
MERGED = 256
BATCH_TOKENS = 8192
WORD_BLOCK = 16_384
ROUNDS = 2
END = np.uint64(0x2545F4914F6CDD1D)


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words and its end, and rows + 1 offsets."""
    starts, ends = word_spans(part)
    hashes = span_hashes(byte_sums(part), starts, ends)
    bounds = np.searchsorted(starts, part.bounds)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def count_words(texts: DataFrame) -> DataFrame:
    """(hash, word, n) over all texts; the end of a text is the null word."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 8 << 20):
                starts, ends = word_spans(part)
                hashes = span_hashes(byte_sums(part), starts, ends)
                distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
                raw = part.data.tobytes().lower()
                words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(distinct, END).view(np.int64)), pa.array([*words, None], type=pa.string()),
                     pa.array(np.append(n, part.rows))], names=["hash", "word", "n"])

    found = texts.select("text").mapInArrow(of, "hash long, word string, n long")
    return found.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> Column:
    """Condition on ``counts`` that holds for its ``most`` most frequent words, or about as many.

    Words are ranked by levels of their count, 64 to each doubling, so few
    values reach the driver however large the counts are. Of the level at which
    the number is reached, a share of the words is chosen by hash.
    """
    level = F.floor(F.log2("n") * 64)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    room = most
    for row in sizes:
        if row["words"] > room:
            share = F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) < int(room / row["words"] * (1 << 30))
            return (level > row["level"]) | ((level == row["level"]) & share)
        room -= row["words"]
    return F.lit(True)


def letter_pairs(words: list[str]) -> np.ndarray:
    """Hashed frequencies of each word's letter pairs, as vectors of length 1."""
    part = next(slices(pa.array([f" {w} " for w in words], type=pa.string()), 1 << 40))
    at = np.arange(len(part.data) - 1)
    row = np.searchsorted(part.bounds, at, side="right") - 1
    inside = at + 1 < part.bounds[row + 1]
    at, row = at[inside], row[inside]
    pair = mix(part.data[at].astype(np.uint64) * np.uint64(256) + part.data[at + 1]) % np.uint64(128)
    x = np.zeros((len(words), 128), dtype=np.float32)
    np.add.at(x, (row, pair.astype(np.int64)), 1)
    return x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-6)


def spelling_classes(words: list[str], counts: np.ndarray, classes: int, seed: int = 3) -> np.ndarray:
    """Group words by the letter pairs they hold (k-means, in blocks of words to spare memory)."""
    blocks = [letter_pairs(words[a:a + WORD_BLOCK]).astype(np.float16) for a in range(0, len(words), WORD_BLOCK)]
    random, weight = np.random.default_rng(seed), np.sqrt(counts)
    chosen = random.choice(len(words), classes, p=weight / weight.sum())
    centres = np.stack([blocks[i // WORD_BLOCK][i % WORD_BLOCK] for i in chosen]).astype(np.float32)
    own = np.zeros(len(words), dtype=np.int64)
    for step in range(13):
        sums = np.zeros_like(centres)
        for k, block in enumerate(blocks):
            x, here = block.astype(np.float32), slice(k * WORD_BLOCK, k * WORD_BLOCK + len(block))
            own[here] = np.argmax(x @ centres.T, axis=1)
            member = (own[here, None] == np.arange(classes)) * weight[here, None].astype(np.float32)
            sums += member.T @ x
        if step < 12:
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 0, sums / np.maximum(size, 1e-6), centres)
    return own


@dataclass
class Vocabulary:
    """The frequent words with class and count, and the mass (count + 0.5 per word) of each class."""

    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    mass: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, frequent: pd.DataFrame, total: int, distinct: int) -> Vocabulary:
        frequent = frequent.sort_values(["n", "hash"], ascending=False).reset_index(drop=True)
        own = np.arange(len(frequent))
        others = frequent["word"][OWN_CLASS:].fillna("").tolist()
        if others:
            groups = min(CLASSES - OWN_CLASS - 1, len(others))
            own[OWN_CLASS:] = OWN_CLASS + spelling_classes(others, frequent["n"].to_numpy()[OWN_CLASS:], groups)
        n = frequent["n"].to_numpy()
        mass = np.bincount(own, weights=n + 0.5, minlength=CLASSES)
        # The last class has the rare words, and an unknown one with a count of 0.
        mass[-1] = total - n.sum() + 0.5 * (distinct - len(n) + 1)
        hashes = frequent["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], own[order].astype(np.int16), n[order], mass, total, distinct)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; rare words have the last class and count 0."""
        if not len(self.hashes):
            return np.full(len(hashes), CLASSES - 1, dtype=np.int16), np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.classes[at], CLASSES - 1).astype(np.int16), np.where(known, self.counts[at], 0)


def history(hashes: np.ndarray, classes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Weight rows of each token's features.

    They are the classes one, two and three back, the last two together, and
    the last word. A text's first token has no word before it.
    """
    place = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    back = []
    for k in (1, 2, 3):
        before = np.full(len(classes), CLASSES, dtype=np.int64)
        before[k:] = classes[:-k]
        before[place < k] = CLASSES
        back.append(before)
    skips = [k * (CLASSES + 1) + b for k, b in enumerate(back)]
    pair = mix((back[0] * (CLASSES + 1) + back[1]).astype(np.uint64)) % np.uint64(HASHED)
    word = np.zeros(len(hashes), dtype=np.int64)
    word[1:] = 1 + (hashes[:-1] % np.uint64(HASHED_WORDS - 1)).astype(np.int64)
    word[place == 0] = 0
    return [*skips, 3 * (CLASSES + 1) + pair.astype(np.int64), 3 * (CLASSES + 1) + HASHED + word]


ROWS = 3 * (CLASSES + 1) + HASHED + HASHED_WORDS


def class_log_probabilities(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    logits = sum(weights[f] for f in features[1:]) + weights[features[0]]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def gradient_steps(weights: np.ndarray, squares: np.ndarray, classes: np.ndarray, features: list[np.ndarray],
                   rate: float = 0.3) -> None:
    """One adaptive gradient step per batch of tokens, in place."""
    for a in range(0, len(classes), BATCH_TOKENS):
        own = [f[a:a + BATCH_TOKENS] for f in features]
        error = np.exp(class_log_probabilities(weights, own))
        error[np.arange(len(error)), classes[a:a + BATCH_TOKENS]] -= 1
        for f in own:
            order = np.argsort(f.astype(np.int16), kind="stable")
            rows = f[order]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            gradient = np.add.reduceat(error[order], first, axis=0) / np.float32(len(error))
            at = rows[first]
            squares[at] += gradient**2
            weights[at] -= rate * gradient / (np.sqrt(squares[at]) + np.float32(1e-4))


def train_classes(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Class weights: in each round every partition steps through its texts, then all are averaged.

    A text takes part in one round, so each is used once.
    """
    weights = np.zeros((ROWS, CLASSES), dtype=np.float32)
    for k in range(ROUNDS):
        def steps(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            own, squares, seen = start.copy(), np.zeros_like(start), 0
            for batch in batches:
                for part in slices(batch.column("text")):
                    hashes, bounds = tokens(part)
                    classes = vocabulary.find(hashes)[0]
                    gradient_steps(own, squares, classes, history(hashes, classes, bounds))
                    seen += len(hashes)
            if seen:
                # Rows of the weight table, so that the averages are made in many tasks.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(0, ROWS, 64)), pa.array([seen] * len(range(0, ROWS, 64))),
                     pa.array([own[i:i + 64].tobytes() for i in range(0, ROWS, 64)])], names=["rows", "n", "w"])

        def average(found: pd.DataFrame) -> pd.DataFrame:
            tables = (np.frombuffer(w, dtype=np.float32) * np.float32(n) for n, w in zip(found["n"], found["w"]))
            n = found["n"].sum()
            mean = sum(tables) / np.float32(n)
            return pd.DataFrame({"rows": found["rows"][:1], "n": [n], "w": [mean.astype(np.float32).tobytes()]})

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k).select("text")
        piece = "rows long, n long, w binary"
        merged = (share.mapInArrow(steps, piece).withColumn("part", F.floor(F.spark_partition_id() / MERGED))
                  .groupBy("rows", "part").applyInPandas(average, piece))
        table = merged.groupBy("rows").applyInPandas(average, piece).orderBy("rows").collect()
        if table:
            weights = np.frombuffer(b"".join(r["w"] for r in table), dtype=np.float32).reshape(ROWS, CLASSES)
    return weights


def _score(vocabulary: Vocabulary, weights: np.ndarray):
    log_mass = np.log10(np.maximum(vocabulary.mass, 1e-300))
    log_total = np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))

    def of(part: Slice) -> dict[str, object]:
        hashes, bounds = tokens(part)
        classes, counts = vocabulary.find(hashes)
        features = history(hashes, classes, bounds)
        chance = np.concatenate([
            class_log_probabilities(weights, [f[a:a + BATCH_TOKENS] for f in features])[
                np.arange(len(classes[a:a + BATCH_TOKENS])), classes[a:a + BATCH_TOKENS]]
            for a in range(0, len(classes), BATCH_TOKENS)]).astype(np.float64) / np.log(10)
        rare = classes == CLASSES - 1
        word = np.where(rare, 0.0, np.log10(counts + 0.5))
        first = bounds[:-1]
        rare_bounds = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), first)))
        return {"n_tokens": np.diff(bounds), "frequent": np.add.reduceat((~rare).astype(np.int64), first),
                "base": np.add.reduceat(word - log_total, first),
                "model": np.add.reduceat(chance + word - log_mass[classes], first),
                "rare": pa.ListArray.from_arrays(pa.array(rare_bounds.astype(np.int32)),
                                                 pa.array(hashes[rare].view(np.int64)))}
    return of


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows for which ``held_out`` is not true.
    ``base_score`` is the log10 probability of the text by single-word counts
    with 0.5 added to each, ``score`` that by the model. A text ends with an
    end token, so null and empty texts have one. Without any training text
    every word is unknown.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(docs[id_column].alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.coalesce(docs[text_column], F.lit("")).alias("text"))
    texts = marked.where("not held_out").select("doc_id", "text")
    counts = count_words(texts).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(counts, FREQUENT_WORDS)
    vocabulary = Vocabulary.of(counts.where(frequent).toPandas(), total, distinct)
    weights = train_classes(texts, vocabulary)
    keyed = marked.select(F.struct("doc_id", "held_out").alias("doc_id"), "text")
    scored = arrow_map(keyed, _score(vocabulary, weights),
                       "n_tokens long, frequent long, base double, model double, rare array<long>").checkpoint()
    # Row numbers of a written table stay the same however often it is read.
    rows = scored.withColumn("row", F.monotonically_increasing_id())
    rare = (rows.select("row", F.explode("rare").alias("hash"))
            .join(counts.where(~frequent).select("hash", "n"), "hash", "left")
            .groupBy("row").agg(F.count("n").alias("known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id.doc_id", "doc_id.held_out", "n_tokens",
        (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("model") + logs).alias("score"))
