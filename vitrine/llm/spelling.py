"""Spelling variants: words one letter apart, and the common form each rare one belongs to.

The vocabulary is counted over all texts. To find the words near a word, all
strings that differ from it by one deleted or replaced letter are generated and
looked up in a blocked Bloom filter of the vocabulary, sharded by word length.
The filter is small enough for every task to hold it. Only strings that it
lets pass are shuffled, to an exact join with the vocabulary that drops those
passed by mistake. An inserted letter is a deleted one seen from the longer
word, and of two words with one letter replaced the one with the larger letter
finds the other, so every pair is generated once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Slice, byte_sums, mix, slices, span_hashes
from vitrine.session import shared_dir

SHORTEST, LEAST_COUNT = 6, 5
# A word's form occurs at least this many times as often.
MORE_COMMON = 5
# Vocabulary words in one filter of 16 bits each (16 MB); a larger vocabulary takes a pass for each filter.
FILTER_WORDS = 1 << 23
WORDS_PER_BLOCK = 4
# Bytes of text that are read together, and letters that are edited together, which bounds a task's memory.
READ_BYTES = 1 << 20
EDITED_LETTERS = 1 << 18

# Letters are a-z and U+00C0 to U+00FF: one byte each in Latin-1, and in UTF-8 the byte C3 and another.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def letter_runs(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (bytes) and number of letters of every maximal run of letters."""
    data = part.data
    lead = data == 0xC3
    small = data | 0x20
    letter = ((small >= ord("a")) & (small <= ord("z")) & (data < 0x80)) | lead
    letter[1:] |= lead[:-1]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = letter[1:] != letter[:-1]
    edge[part.bounds] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    inside = letter[starts]
    starts, ends = starts[inside], ends[inside]
    leads = np.append(0, np.cumsum(lead))
    return starts, ends, ends - starts - leads[ends] + leads[starts]


def count_in_slices(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """(word, n) of the runs of letters in each slice of the texts."""
    for batch in batches:
        for part in slices(batch.column(0), READ_BYTES):
            if not len(part.data):
                continue
            starts, ends, letters = letter_runs(part)
            starts, ends = starts[letters >= shortest], ends[letters >= shortest]
            _, first, n = np.unique(span_hashes(byte_sums(part), starts, ends), return_index=True, return_counts=True)
            raw = part.data.tobytes().lower()
            words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT,
                text_column: str = "text") -> DataFrame:
    """(word, n) of every run of ``shortest`` letters that occurs ``least`` times in all texts; A-Z count as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_in_slices(batches, shortest)

    texts = docs.select(F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"))
    return (texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


class Letters:
    """The letters of many words one after another, and hashes of the words with one letter edited."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
        self.size = np.array([len(w) for w in words])
        self.end = np.cumsum(self.size)
        self.start = self.end - self.size
        total = len(self.letters)
        up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(total + 1, f, dtype=np.uint64)), dtype=np.uint64)
                         for f in (_BASE, _INVERSE))
        self.up = up
        self.sums = np.append(np.uint64(0), np.cumsum(_CODES[self.letters] * up[:total], dtype=np.uint64))
        self.whole = (self.sums[self.end] - self.sums[self.start]) * self.down[self.start]

    def deleted(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of letters to delete and the hashes of what remains; of equal neighbours only the first."""
        fresh = np.ones(len(self.letters), dtype=bool)
        fresh[1:] = self.letters[1:] != self.letters[:-1]
        fresh[self.start] = True
        at = np.flatnonzero(fresh)
        word = np.searchsorted(self.end, at, side="right")
        a, b = self.start[word], self.end[word]
        return at, ((self.sums[at] - self.sums[a]) * self.down[a]
                    + (self.sums[b] - self.sums[at + 1]) * self.down[a + 1])

    def replaced(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of letters larger than ``letter`` and the hashes of their words with it instead."""
        at = np.flatnonzero(self.letters > letter)
        word = np.searchsorted(self.end, at, side="right")
        change = _CODES[letter] - _CODES[self.letters[at]]
        return at, self.whole[word] + change * self.up[at - self.start[word]]


@dataclass
class LengthFilter:
    """A Bloom filter whose words of one length share a range of 64-bit blocks; a word sets 4 bits of one block."""

    lengths: np.ndarray  # the lengths there are, in order
    first: np.ndarray    # first block of each length, and the number of all blocks
    blocks: np.ndarray | None = None

    @classmethod
    def sized(cls, counts: dict[int, int]) -> LengthFilter:
        lengths = np.array(sorted(counts), dtype=np.int64)
        blocks = [counts[size] // WORDS_PER_BLOCK + 1 for size in lengths.tolist()]
        return cls(lengths, np.append(0, np.cumsum(blocks)).astype(np.int64))

    def place(self, size: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each length occurs at all, and the block and bits of each hash."""
        shard = np.minimum(np.searchsorted(self.lengths, size), len(self.lengths) - 1)
        spread = mix(hashes)
        width = (self.first[shard + 1] - self.first[shard]).astype(np.uint64)
        block = self.first[shard] + ((spread >> np.uint64(32)) % width).astype(np.int64)
        bits = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(4):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
        return self.lengths[shard] == size, block, bits

    def holds(self, size: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        known, block, bits = self.place(size, hashes)
        return known & (self.blocks[block] & bits == bits)


def build_filter(words: DataFrame) -> LengthFilter:
    """The filter of a vocabulary of at most about ``FILTER_WORDS`` words; its blocks are combined in Spark."""
    counts = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}
    table = LengthFilter.sized(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = Letters(batch.column(0).to_pylist())
                _, block, bits = table.place(own.size, own.whole)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    set_bits = (words.select("word").mapInArrow(place, "block long, bits long")
                .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    table.blocks = np.zeros(table.first[-1], dtype=np.uint64)
    table.blocks[set_bits["block"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return table


def probe_edits(words: list[str], table: LengthFilter) -> Iterator[tuple[int, str]]:
    """(number of the word, edited word) for every edit that the filter lets pass."""
    own = Letters(words)

    def passing(at: np.ndarray, hashes: np.ndarray, shorter: int, letter: str) -> Iterator[tuple[int, str]]:
        word = np.searchsorted(own.end, at, side="right")
        hit = table.holds(own.size[word] - shorter, hashes)
        for i, place in zip(word[hit].tolist(), (at - own.start[word])[hit].tolist()):
            yield i, f"{words[i][:place]}{letter}{words[i][place + 1:]}"

    yield from passing(*own.deleted(), 1, "")
    for letter in LETTERS.tolist():
        yield from passing(*own.replaced(letter), 0, chr(letter))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every pair of words one letter apart, in both directions."""
    size = vocabulary.count()
    passes = max(1, -(-size // FILTER_WORDS))
    exact = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = None
    for number in range(passes if size else 0):
        table = build_filter(vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == number))

        def probe(batches: Iterator[pa.RecordBatch], table: LengthFilter = table) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = batch.column("word").to_pylist()
                group = np.cumsum([len(w) for w in words]) // EDITED_LETTERS
                for rows in np.split(np.arange(len(words)), np.flatnonzero(np.diff(group)) + 1):
                    found = list(probe_edits([words[i] for i in rows], table)) if len(rows) else []
                    own = batch.take(pa.array(rows[[i for i, _ in found]], pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.array([other for _, other in found], pa.string())], ["word", "n", "other"])

        part = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, other string")
        found = part.join(exact.where(F.pmod(F.xxhash64("other"), F.lit(passes)) == number), "other")
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return vocabulary.select("word", "n").join(exact, F.lit(False))
    pairs = pairs.select("word", "n", "other", "other_n").checkpoint()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form): the form that has none itself.

    Every round doubles how far each word has looked along its chain of forms.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        further = roots.join(onward, roots["root"] == F.col("_at"), "left")
        if further.where("_next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("_next", "root").alias("root")).checkpoint()


def group_spellings(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT,
                    more_common: int = MORE_COMMON, text_column: str = "text") -> DataFrame:
    """One row per word of the vocabulary: word, form, root, n, n_near, form_n.

    Words are maximal runs of letters (A-Z, a-z, U+00C0 to U+00FF; A-Z count as
    a-z) with at least ``shortest`` letters that occur ``least`` times (``n``) in
    all texts. ``n_near`` counts the words one inserted, deleted or replaced
    letter away. The most frequent of them (ties: the first in code-point order)
    is the word's ``form`` if it occurs ``more_common`` times as often, with its
    count in ``form_n``; otherwise both are null. ``root`` follows forms to the
    last one and is the word itself if it has none. Null and empty texts have no
    words; repeated rows count each time. Without any such word the result is
    empty.
    """
    shared_dir(docs.sparkSession)
    vocabulary = count_words(docs, shortest, least, text_column).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other"))
    near = (near_words(vocabulary).groupBy(F.col("word").alias("_of"))
            .agg(F.count("*").alias("n_near"), best.alias("best")))
    common = -F.col("best.minus") >= more_common * F.col("n")
    named = vocabulary.join(near, vocabulary["word"] == F.col("_of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.minus")).alias("form_n")).checkpoint()
    roots = last_forms(named.where("form is not null")).withColumnRenamed("word", "_of")
    return named.join(roots, named["word"] == F.col("_of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
