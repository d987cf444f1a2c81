"""Periodic runs of words in texts: a phrase repeated over and over, of any length.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p``
apart are identical) that no neighbouring word extends. They are found as
follows, text by text:

1. Every word group of a run occurs at least twice in its text, so only
   stretches in which each group of a few words does so are searched.
2. The first phase of Baier's suffix sorting groups the positions of a stretch
   by the longest Lyndon word that begins there. It runs for the order of the
   words and for the reverse order: the root of every run is the longest
   Lyndon word at its place in one of the two.
3. A root that stands twice in a row is extended to both sides as far as words
   one period apart are equal, which gives the whole run.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Slice, arrow_map, byte_sums, mix, span_hashes, texts_of, word_spans

# A run has at least this many words and this many periods.
SHORTEST, REPEATS = 24, 3


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word beginning at each position (ranks: 0, 1, ...).

    Positions are grouped by a prefix that all of a group share, at first one
    word. Groups are taken from the largest down. The nearest earlier position
    of a smaller group has its prefix followed directly by that of the group at
    hand, as many times as the group points to it, so it moves to a group of
    that longer prefix, just above its old one.
    """
    groups = max(ranks) + 1
    group, prefix = list(ranks), [1] * groups
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    lengths = [0] * len(ranks)
    # open_at[i + 1] leads to the nearest position up to i whose group was not taken yet; 0 stands for none.
    open_at = list(range(len(ranks) + 1))
    current = groups - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        size = prefix[current]
        for i in own:
            lengths[i] = size
            open_at[i + 1] = i
        times: dict[int, int] = {}
        for at in own:
            while open_at[at] != at:
                open_at[at] = open_at[open_at[at]]
                at = open_at[at]
            if at:
                times[at - 1] = times.get(at - 1, 0) + 1
        fresh: dict[tuple[int, int], int] = {}
        for i, count in sorted(times.items(), key=lambda item: -item[1]):
            old = group[i]
            new = fresh.get((old, count))
            if new is None:
                new = fresh[old, count] = len(members)
                members.append([])
                prefix.append(prefix[old] + count * size)
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            members[new].append(i)
            group[i] = new
        current = below[current]
    return lengths


def common_extension(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal words at the start of both arrays, read in steps of growing size."""
    most, at, step = min(len(left), len(right)), 0, 32
    while at < most:
        other = np.flatnonzero(left[at:min(at + step, most)] != right[at:min(at + step, most)])
        if len(other):
            return at + int(other[0])
        at, step = at + step, 2 * step
    return most


def stretch_runs(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> set[tuple[int, int, int]]:
    """All (start, length, period) of runs with ``shortest`` words and ``repeats`` (3 or more) periods at least."""
    found = set()
    n = len(words)
    if n < max(shortest, repeats):
        return found
    ranks = np.unique(words, return_inverse=True)[1]
    for order in (ranks, ranks.max() - ranks):
        period = np.array(lyndon_lengths(order.tolist()))
        root = np.flatnonzero(np.arange(n) + 2 * period <= n)
        after = root + period[root]
        again = (period[after] == period[root]) & (ranks[after] == ranks[root])
        root = root[again & (ranks[after - 1] == ranks[after + period[root] - 1])]
        # Where the last stretch of each period ends; its other roots give the same one.
        reached: dict[int, int] = {}
        for i, p in zip(root.tolist(), period[root].tolist()):
            if i + p <= reached.get(p, 0):
                continue
            ahead = common_extension(ranks[i:], ranks[i + p:])
            reached[p] = i + p + ahead
            if ahead < p:
                continue
            back = common_extension(ranks[:i][::-1], ranks[:i + p][::-1])
            length = back + p + ahead
            if length >= max(shortest, repeats * p):
                found.add((i - back, length, p))
    return found


def repeated_stretches(words: np.ndarray, bounds: np.ndarray, size: int) -> list[tuple[int, int]]:
    """[start, end) of stretches of a text whose groups of ``size`` words all occur again in that text."""
    count = len(words) - size + 1
    if count < 2:
        return []
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    groups = mix(row[:count].astype(np.uint64))
    for k in range(size):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    whole = row[:count] == row[size - 1:]
    order = np.argsort(groups)
    equal = groups[order[1:]] == groups[order[:-1]]
    twice = np.zeros(count, dtype=bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], twice & whole, [False]]).astype(np.int8)))
    return [(a, b + size - 1) for a, b in edges.reshape(-1, 2).tolist()]


def _runs(shortest: int, repeats: int):
    # A run of period p is longer than 2 * p by this many words at least, so each group in it has a partner.
    size = shortest * (repeats - 2) // repeats + 1

    def of(part: Slice) -> dict[str, object]:
        starts, ends = word_spans(part)
        words = span_hashes(byte_sums(part, lower=False), starts, ends)
        bounds = np.searchsorted(starts, part.bounds)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(part.rows)]
        kept = np.ones(len(words), dtype=bool)
        for a, b in repeated_stretches(words, bounds, size):
            if b - a < shortest:
                continue
            row = int(np.searchsorted(bounds, a, side="right")) - 1
            for start, length, period in stretch_runs(words[a:b], shortest, repeats):
                runs[row].append((int(a - bounds[row]) + start, length, period))
                kept[a + start + period:a + start + length] = False
        return {"runs": [[{"start": s, "length": n, "period": p} for s, n, p in sorted(
                    own, key=lambda run: (run[0], run[2]))] for own in runs],
                "strongest": [_strongest(own) for own in runs],
                "collapsed": joined_words(part, starts[kept], ends[kept])}
    return of


def _strongest(runs: list[tuple[int, int, int]]) -> dict[str, int] | None:
    if not runs:
        return None
    start, length, period = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))
    return {"start": start, "length": length, "period": period}


def joined_words(part: Slice, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each row's words at [start, end), joined by one space."""
    row = np.searchsorted(part.bounds, starts, side="right")
    change = np.zeros(len(part.data) + 2, dtype=np.int8)
    change[starts] += 1
    # Between two words of a row stands white space; its first byte becomes the space.
    followed = np.append(row[1:] == row[:-1], False)[:len(row)]
    text = part.data.copy()
    text[ends[followed]] = 0x20
    np.subtract.at(change, ends + followed, 1)
    keep = np.cumsum(change[:len(text)], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(keep))[part.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(part.rows, pa.py_buffer(offsets), pa.py_buffer(text[keep]))


RUN = "struct<start: long, length: long, period: long>"


def find_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, runs, strongest, collapsed.

    ``runs`` lists start (word number from 0), length and period, in words, of
    every run with at least ``shortest`` words and ``repeats`` periods, by
    start, then period. ``strongest`` is the one with most periods (ties: the
    smallest start, then period), null without any. ``collapsed`` is the text's
    words joined by one space, without those that a run repeats after its first
    period. Words are split at ASCII white space and compared byte by byte.
    Null and empty texts have no runs and an empty ``collapsed``. Rows that
    repeat an id are searched each on its own.
    """
    return arrow_map(texts_of(docs, id_column, text_column), _runs(shortest, repeats),
                     f"runs array<{RUN}>, strongest {RUN}, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Counts, the strongest run and digests of the rows of ``find_runs``, to compare two versions of a corpus.

    ``runs_sha256`` covers a line ``start,length,period`` for every run,
    ``collapsed_sha256`` the collapsed text. ``exponent_milli`` is a thousand
    times the number of periods, rounded down.
    """
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
