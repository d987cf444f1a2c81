"""Finding benchmark items that leaked into training texts.

The test items form an inverted index: for each word the items that hold it,
each with the word's BM25 weight there as a share of the item's full score,
in blocks of items with the word's largest weight. Every training passage is a query. An
item is retrieved if its words in the passage reach a threshold share of its
score, and reported if enough of its word shingles stand in the passage: of the
whole text, or of the question and of the answer where they are given apart.
Shingles are short enough that a copy with one changed word is found. Case and
punctuation do not count, in whatever script and style they are written.

Passages are two strides long and begin one stride after another; a stride is
as long as the longest item, so each copy of an item lies whole in a passage.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Slice, arrow_map, slices, texts_of, words

K1, B = 1.2, 0.75
# Share of an item's full BM25 score that a passage must reach to retrieve it.
SCORE_SHARE = 0.7
# Share of shingles that confirms a leak.
OVERLAP = 0.8
# Words in a shingle at most, of a whole item and of a question or answer.
SHINGLE_WORDS = 5
PART_SHINGLE_WORDS = 2
# Shorter texts are other texts if one of their words differs.
LEAST_EDITED = 3
BLOCK = 8
# Items in one index, and items that are sent to the executors at once; a
# larger benchmark is searched in several passes over the texts.
INDEX_ITEMS = 512
PASS_ITEMS = 50_000


class Part:
    """The shingles of an item's text, of a size that one changed word leaves enough of them."""

    def __init__(self, words: list[int], longest: int) -> None:
        n = len(words)
        self.size = n if n < LEAST_EDITED else max(
            [k for k in range(1, longest + 1) if k <= (1 - OVERLAP) * (n - k + 1) + 1e-9], default=1)
        self.shingles = self._runs(words)
        # With three or four words, one of them is more than the share that may lack.
        self.most_needed = 1 - 1 / n if n >= LEAST_EDITED else 1.0

    def _runs(self, words: list[int]) -> list[tuple]:
        return list(zip(*(words[k:] for k in range(self.size))))

    def share(self, text: list[int]) -> float:
        """Share of the shingles that stand in ``text``."""
        there = set(self._runs(text))
        return sum(s in there for s in self.shingles) / len(self.shingles)


class ItemIndex:
    """BM25 index of test items, given as hashed words of one text or of question and answer.

    Items stand in order of length, in blocks of ``BLOCK``. ``block_most`` has
    each word's largest weight in each block, which bounds what a passage with
    that word can score there. ``without_one`` is what is left of an item's
    score without its weightiest word.
    """

    def __init__(self, items: list[tuple[int, list[np.ndarray]]]) -> None:
        self.ids = [i for i, _ in items]
        self.parts = [[Part(t.tolist(), SHINGLE_WORDS if len(texts) == 1 else PART_SHINGLE_WORDS)
                       for t in texts if len(t)] for _, texts in items]
        full = [np.concatenate(texts) for _, texts in items]
        length = np.array([len(w) for w in full], dtype=float)
        self.stride = int(length.max())
        counts = [Counter(w.tolist()) for w in full]
        holds = Counter(w for c in counts for w in c)
        self.terms = np.array(sorted(holds), dtype=np.uint64)
        number = {w: k for k, w in enumerate(self.terms.tolist())}
        self.block_most = np.zeros((len(self.terms), -(-len(items) // BLOCK)), dtype=np.float32)
        self.weights: list[dict[int, float]] = []
        for i, c in enumerate(counts):
            norm = K1 * (1 - B + B * length[i] / length.mean())
            weight = {number[w]: n * (K1 + 1) / (n + norm)
                      * math.log(1 + (len(items) - holds[w] + 0.5) / (holds[w] + 0.5)) for w, n in c.items()}
            total = sum(weight.values())
            self.weights.append({t: x / total for t, x in weight.items()})
            at, most = np.fromiter(weight, dtype=np.int64), np.fromiter(weight.values(), dtype=np.float32) / total
            self.block_most[at, i // BLOCK] = np.maximum(self.block_most[at, i // BLOCK], most)
        self.without_one = np.array([1 - max(w.values()) if n >= LEAST_EDITED and len(w) > 1 else 1.0
                                     for n, w in zip(length, self.weights)])

    def search(self, terms: np.ndarray, bounds: np.ndarray, share: float) -> list[tuple[int, int, float]]:
        """(query, item, score) for all items that reach ``share`` or lack one word.

        Query q has terms[bounds[q]:bounds[q + 1]].

        Block-max WAND: a query skips every block whose words' largest weights
        cannot reach the threshold, and scores the items of the others.
        """
        if not len(terms):
            return []
        hits = []
        least = np.minimum(self.without_one, share)
        block_least = np.minimum.reduceat(least, np.arange(0, len(least), BLOCK))
        most = np.add.reduceat(self.block_most[terms], bounds[:-1], axis=0)
        for query, block in zip(*np.nonzero(most >= block_least - 1e-4)):
            own = terms[bounds[query]:bounds[query + 1]].tolist()
            for item in range(block * BLOCK, min((block + 1) * BLOCK, len(self.ids))):
                weight = self.weights[item]
                score = sum(weight.get(t, 0.0) for t in own)
                if score >= least[item] - 1e-9:
                    hits.append((int(query), item, score))
        return hits


def plain_text(text: Column) -> Column:
    """Lower case, with a space for punctuation outside ASCII and nothing for invisible format characters.

    ASCII texts stay as they are; the word hashes take care of their case and punctuation.
    """
    spaced = F.regexp_replace(F.regexp_replace(text, r"\p{Cf}+", ""), r"[\p{P}\p{S}\p{Z}&&[^\x00-\x7F]]+", " ")
    return F.when(F.octet_length(text) > F.char_length(text), F.lower(spaced)).otherwise(text)


def build_indexes(items: list[tuple]) -> list[ItemIndex]:
    """Indexes of at most ``INDEX_ITEMS`` items of like length each; items without words are left out.

    An item is its id and one text, or its id, question and answer.
    """
    columns = [
        [h[a:b] for part in slices(pa.array([x or "" for x in column], type=pa.string()))
         for h, bounds in [words(part, plain=True)] for a, b in zip(bounds[:-1], bounds[1:])]
        for column in list(zip(*items))[1:]]
    full = sorted(((x[0], list(texts)) for x, *texts in zip(items, *columns) if sum(map(len, texts))),
                  key=lambda x: sum(map(len, x[1])))
    return [ItemIndex(full[k:k + INDEX_ITEMS]) for k in range(0, len(full), INDEX_ITEMS)]


def passage_terms(index: ItemIndex, hashes: np.ndarray, bounds: np.ndarray):
    """The distinct index terms of every passage: (row, first word) per passage, terms, bounds."""
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == hashes)
    term, row = at[known], np.searchsorted(bounds, known, side="right") - 1
    stride_no = (known - bounds[row]) // index.stride
    last = np.maximum(-(-np.diff(bounds) // index.stride) - 2, 0)
    first = np.cumsum(last + 1) - last - 1
    # A word lies in the passage that begins with its stride and in the one before.
    here, before = stride_no <= last[row], stride_no > 0
    passage = np.concatenate([(first[row] + stride_no)[here], (first[row] + stride_no - 1)[before]])
    pairs = np.unique(passage * len(index.terms) + np.concatenate([term[here], term[before]]))
    passage, term = np.divmod(pairs, len(index.terms))
    edges = np.flatnonzero(np.diff(passage, prepend=-1))
    passage = passage[edges]
    row = np.searchsorted(first, passage, side="right") - 1
    return row, (passage - first[row]) * index.stride, term, np.append(edges, len(term))


def _find(indexes: list[ItemIndex], share: float, overlap: float):
    def of(part: Slice) -> dict[str, object]:
        hashes, bounds = words(part, plain=True)
        found: dict[tuple[int, int], tuple[float, float, int]] = {}
        for index in indexes:
            row, start, terms, edges = passage_terms(index, hashes, bounds)
            for query, item, score in index.search(terms, edges, share):
                r, at = int(row[query]), int(start[query])
                end = min(at + 2 * index.stride, int(bounds[r + 1] - bounds[r]))
                text = hashes[bounds[r] + at:bounds[r] + end].tolist()
                shares = [p.share(text) for p in index.parts[item]]
                least = min(shares)
                if all(x >= min(overlap, p.most_needed) - 1e-9 for x, p in zip(shares, index.parts[item])):
                    key = (r, index.ids[item])
                    found[key] = max(found.get(key, (0.0, 0.0, 0)), (score, least, -at))
        return {"row": [r for r, _ in found], "item_id": [i for _, i in found],
                "score": [v[0] for v in found.values()], "overlap": [v[1] for v in found.values()],
                "passage_word": [-v[2] for v in found.values()]}
    return of


def find_leaks(docs: DataFrame, items: DataFrame, share: float = SCORE_SHARE, overlap: float = OVERLAP,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and leaked item: doc_id, item_id, score, overlap, passage_word.

    ``items`` holds item_id and either question and answer or one text. Words
    are runs of letters and digits in lower case. ``score`` is the share of the
    item's BM25 score in its best passage, which begins at ``passage_word``;
    ``overlap`` is the share of its shingles there, the smaller one of question
    and answer if they are given apart. A copy with one changed word is a leak,
    but not if the word is in a question or answer of one or two words.
    Null texts and items without words match nothing. Rows that repeat a
    doc_id report their leaks each.
    """
    columns = ["question", "answer"] if {"question", "answer"} <= set(items.columns) else ["text"]
    items = items.where("item_id is not null").select("item_id", *[plain_text(F.col(c)).alias(c) for c in columns])
    passes = -(-items.count() // PASS_ITEMS) or 1
    texts, leaks = texts_of(docs, id_column, text_column).withColumn("text", plain_text(F.col("text"))), None
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id").collect()
        indexes = build_indexes([tuple(r) for r in own])
        found = arrow_map(texts, _find(indexes, share, overlap),
                          "item_id long, score double, overlap double, passage_word long")
        leaks = found if leaks is None else leaks.union(found)
    return leaks


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item of ``items`` leaked, with their columns as they are."""
    leaked = find_leaks(docs, items).select(F.col("doc_id").alias("_leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_leaked_id"]), "left_anti")
