"""Budgets of sources and the words taken from their documents; all rows are made up here."""

import random

import pytest

from vitrine.llm import source_mix

RNG = random.Random(8)
SCHEMA = "doc_id long, text string, source string, size string, target string"


def divided(sizes, shares=(5, 2, 1), most=3):
    """Targets by dividing what lies above a limit anew, over and over."""
    names = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    share = {name: shares[i % len(shares)] for i, name in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_shares = sum(share[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * share[s] / open_shares for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("count", [1, 2, 5, 13])
def test_targets_equal_repeated_division(spark, count):
    for _ in range(3):
        sizes = {f"s{i}": RNG.choice([0, 3, 40, 1000, 90000]) for i in range(count)} | {None: RNG.randint(0, 50)}
        rows = source_mix.source_targets(
            spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(divided(sizes))


def mix_rows(spark, rows, **options):
    return source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA), **options).collect()


def test_every_source_meets_its_target(spark):
    lengths = [0, 1, 7, 90, 4000]
    rows = [(i, " \t".join(["wörd"] * RNG.choice(lengths)), RNG.choice(["b", "b", "b", "b", "a", "Z", None]), "", "")
            for i in range(300)]
    rows += [(1000, None, "b", "", ""), (1001, "x " * 9, "only", "", ""), (None, "no id", "b", "", "")] + rows[:9]
    got = mix_rows(spark, rows)
    assert len(got) == len(rows)
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, len((t or "").split())) for i, t, *_ in rows)
    sizes = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    want = divided(sizes)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(want[source], abs=1)
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(sizes[source], round(want[source], 6))}
        assert all(r.epochs * r.size <= r.taken <= min(3, r.epochs + 1) * r.size for r in own)
        # At most one document is taken in part.
        assert sum(r.taken % r.size > 0 for r in own if r.size) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mix_rows(spark, rows[::-1])))


def test_heavier_documents_are_drawn_first(spark):
    rows = [(i, "w " * 10, "a" if i < 4000 else "b", "", "") for i in range(4100)]
    weights = spark.createDataFrame([(i, [4.0, 1.0, None, 0.0][i % 4]) for i in range(4000)],
                                    "doc_id long, weight double")
    taken = [0] * 4
    for r in mix_rows(spark, rows, shares=(1, 4), most_epochs=20, weights=weights):
        if r.source == "a":
            taken[r.doc_id % 4] += r.taken // 10
    # 2100 of 4000 documents. Exponential keys up to t are taken, with 1 - exp(-4t) + 2 * (1 - exp(-t)) = 2.1.
    assert sum(taken) == 2100 and taken[3] == 0
    assert taken[:3] == pytest.approx([966, 567, 567], abs=50)


def test_label_weights(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")
    assert {r.doc_id: r.weight for r in source_mix.label_weights(labels).collect()} == {1: 2.0, 2: 0.5, 3: 1.0}


def test_no_rows_and_no_words(spark):
    assert mix_rows(spark, []) == []
    assert [(r.size, r.target, r.taken) for r in mix_rows(spark, [(1, None, None, "", ""), (2, " ", "a", "", "")])] == [
        (0, 0.0, 0)] * 2
