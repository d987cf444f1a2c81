"""Periodic runs of words against a search of every period; the texts are made up here."""

import hashlib
import random

import numpy as np
import pytest

from vitrine.llm import word_runs

RNG = random.Random(4)


def plain_runs(words, shortest, repeats):
    found, n = [], len(words)
    for p in range(1, n // repeats + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            smaller = any(words[i:i + length - q] == words[i + q:i + length] for q in range(1, p))
            if length >= max(shortest, repeats * p) and not smaller:
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(n, letters):
    words = [RNG.choice(letters) for _ in range(n)]
    for _ in range(RNG.randint(0, 3)):
        a, p = RNG.randrange(n), RNG.randint(1, 9)
        for i in range(a, min(n, a + RNG.randint(1, 90))):
            words[i] = words[a + (i - a) % p]
    return words


def test_lyndon_lengths():
    for _ in range(400):
        words = [RNG.randrange(3) for _ in range(RNG.randint(1, 12))]
        ranks = np.unique(words, return_inverse=True)[1].tolist()
        longest = [max(j - i for j in range(i + 1, len(words) + 1)
                       if all(words[i:j] < words[k:j] for k in range(i + 1, j))) for i in range(len(words))]
        assert word_runs.lyndon_lengths(ranks) == longest


@pytest.mark.parametrize("shortest,repeats", [(24, 3), (6, 3), (10, 4)])
def test_stretch_runs_equal_a_search_of_every_period(shortest, repeats):
    for _ in range(300):
        words = repeating(RNG.randint(1, 120), range(RNG.randint(1, 4)))
        assert sorted(word_runs.stretch_runs(np.array(words), shortest, repeats)) == sorted(
            plain_runs(words, shortest, repeats))


def test_runs_of_texts(spark):
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "A a " * 40, "é ß " * 12 + "\t\x0b x", "x" * 9000]
    texts += ["  ".join(repeating(RNG.randint(1, 300), ["to", "be", "or", "not", "TO"])) for _ in range(60)]
    texts.append(" ".join(f"w{i % 5000}" for i in range(20000)))
    texts += texts[-5:]
    docs = spark.createDataFrame([(i % 64, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, start string")
    found = word_runs.find_runs(docs.coalesce(1)).collect()
    digests = word_runs.summarise_runs(word_runs.find_runs(docs.coalesce(1))).collect()
    assert len(found) == len(texts)
    for row, digest, text in zip(found, digests, texts):
        words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
        runs = plain_runs(words, 24, 3) if len(words) < 5000 else [(0, 20000, 5000)]
        assert [tuple(run) for run in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert digest.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert (digest.start, digest.length, digest.period) == (best or (None,) * 3)
        assert digest.exponent_milli == (best and 1000 * best[1] // best[2])
        assert digest.n_runs == len(runs)


def test_no_rows(spark):
    assert word_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
