"""Spelling variants against a comparison of all pairs of words; words and misspellings are made up here."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from vitrine.llm import spelling

RNG = random.Random(2)


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts, shortest, least, more):
    found = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in found)
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    others = {w: sorted((-n[u], u) for u in n if near(u, w)) for w in n}
    form = {w: o[0][1] if o and -o[0][0] >= more * n[w] else None for w, o in others.items()}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(others[w]), n.get(form[w]))
    return rows


def misspellings():
    """Texts with words, some of their variants, and chains of ever more common forms."""
    texts = [None, "", " 12 - 34 ", "x" * 3000 + " " + "x" * 2999 + "y ", "x" * 3000 + " " + "x" * 2999 + "y", "日本語"]
    for i in range(40):
        word = "".join(RNG.choice("abcdeéÀ÷") for _ in range(RNG.randint(4, 7)))
        words = [word] * RNG.choice([1, 5, 40, 200, 1100])
        for _ in range(6):
            letters, at = list(word), RNG.randrange(len(word))
            letters[at] = RNG.choice(["", RNG.choice("abcé"), letters[at] + RNG.choice("abcz")])
            words += ["".join(letters)] * RNG.choice([1, 2, 6, 30, 150])
        RNG.shuffle(words)
        texts.append(" 12-日,".join(words).title() if i % 3 else " ".join(words))
    chain = ["lantern", "lanterm", "lantarm", "lintarm", "lintar"]
    return texts + [" ".join([w] * 6 ** (5 - k)) for k, w in enumerate(chain)]


@pytest.mark.parametrize("filter_words", [1 << 23, 70])
def test_groups_equal_all_pairs(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(spelling, "EDITED_LETTERS", 500)
    texts = misspellings()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = spelling.group_spellings(docs, shortest=4, least=2).collect()
    want = plain_groups(texts, 4, 2, 5)
    assert len(rows) == len(want)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want
    assert want["lintar"][:2] == ("lintarm", "lantern")


def test_no_words(spark):
    for rows in ([], [(1, None), (2, "short words only")]):
        assert spelling.group_spellings(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []


def test_counting_words_takes_little_memory_whatever_the_batch():
    texts = pa.array([f"plain words number {i} " * 40 for i in range(10_000)])  # 9 MB
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    list(spelling.count_in_slices(iter([batch.slice(0, 10)]), 5))
    tracemalloc.start()
    counted = sum(sum(part["n"].to_pylist()) for part in spelling.count_in_slices(iter([batch]), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 3 * 40 * len(texts)
    assert peak < 80 << 20
