"""The versioned product dimension: daily merges, one-pass history and insert-only loads."""

import datetime as dt

from pyspark.sql import functions as F

from dimension_rows import day, empty_dimension, staged
from vitrine.operators import calendar as cal
from vitrine.operators import dimensions as dims
from vitrine.operators import staging
from vitrine.operators.sequence import number_rows

CAL_DAYS = cal.calendar_days()


def merge(spark, dim, rows):
    latest = dims.latest_per_product(staging.snapshot_for_date(staged(spark, rows)))
    merged, labelled = dims.scd2_merge(dim, latest, cal.date_dimension(spark), CAL_DAYS)
    counts = {r["change"]: r["n"] for r in labelled.groupBy("change").agg(
        F.count("*").alias("n")).collect()}
    return spark.createDataFrame(merged.collect(), merged.schema), counts


def versions(dim):
    return sorted((r["product_name"], r["version_no"], r["price"], r["is_current"],
                   r["effective_start"], r["effective_end"]) for r in dim.collect())


def test_daily_merges_follow_the_version_rules(spark):
    d0 = empty_dimension(spark)
    d1, c1 = merge(spark, d0, [("A", "10", day(1)), ("B", "20", day(1))])
    assert c1 == {"new": 2} and d1.count() == 2
    d2, c2 = merge(spark, d1, [("A", "11", day(2)), ("B", "20", day(2)), ("C", "30", day(2))])
    assert c2 == {"new": 1, "changed": 1, "unchanged": 1} and d2.count() == 4
    d3, c3 = merge(spark, d2, [("A", "10", day(3))])
    assert c3 == {"changed": 1} and d3.count() == 5
    current = {r["product_name"]: (r["version_no"], r["price"])
               for r in d3.filter("is_current = 1").collect()}
    assert current == {"A": (3, "10"), "B": (1, "20"), "C": (1, "30")}
    d4, c4 = merge(spark, d3, [("A", "10", day(3))])
    assert c4 == {"unchanged": 1}
    assert versions(d4) == versions(d3)
    # closed versions end exactly where their successor begins
    a = sorted((r["version_no"], r["effective_start"], r["effective_end"])
               for r in d4.filter("product_name = 'A'").collect())
    assert a[0][2] == a[1][1] and a[1][2] == a[2][1] and a[2][2] is None
    ids = sorted(r["product_id"] for r in d4.collect())
    assert ids == [1, 2, 3, 4, 5]


def test_insert_only_keeps_first_price(spark):
    dim = empty_dimension(spark)
    for rows in ([("A", "10", day(1)), ("B", "20", day(1))],
                 [("A", "11", day(2)), ("B", "20", day(2)), ("C", "30", day(2))],
                 [("A", "10", day(3))]):
        latest = dims.latest_per_product(staging.snapshot_for_date(staged(spark, rows)))
        added = dims.insert_only_rows(latest, dim)
        added = added.select(*[F.col(c) if c in added.columns else F.lit(None).cast(dim.schema[c].dataType)
                               .alias(c) for c in dims.DIM_COLUMNS])
        dim = spark.createDataFrame(dim.unionByName(added).collect(), dim.schema)
    assert dim.count() == 3
    assert {r["product_name"]: r["price"] for r in dim.collect()}["A"] == "10"


def test_history_in_one_pass_equals_daily_merges(spark):
    days = [
        [("A", "10", day(1)), ("B", "20", day(1)), ("B", "21", day(1, 8))],
        [("A", "11", day(2)), ("B", "20", day(2)), ("C", "30", day(2)), ("A", "12", day(2, 7))],
        [("A", "10", day(3)), (" C ", "30", day(3))],
        [("A", "10", day(4)), ("B", "22", day(4)), ("c", "31", day(4))],
    ]
    dim = empty_dimension(spark)
    for rows in days:
        dim, _ = merge(spark, dim, rows)
    everything = staging.snapshot_for_date(staged(spark, [r for d in days for r in d]))
    history, late = dims.scd2_history(empty_dimension(spark), everything,
                                      cal.date_dimension(spark), CAL_DAYS)
    cols = ["product_id", "product_name", "price", "effective_start", "effective_end",
            "is_current", "version_no", "date_key"]
    assert sorted(map(tuple, history.select(cols).collect())) == \
        sorted(map(tuple, dim.select(cols).collect()))
    assert late.count() == 0


def test_late_rows_are_set_aside(spark):
    dim, _ = merge(spark, empty_dimension(spark), [("A", "10", day(5))])
    snapshot = staging.snapshot_for_date(staged(spark, [("A", "9", day(2)), ("A", "11", day(6))]))
    late = dims.late_listing_quarantine(snapshot, dim).collect()
    assert [(r["product_name"], r["crawled_at"]) for r in late] == [("A", day(2))]
    history, set_aside = dims.scd2_history(dim, snapshot, cal.date_dimension(spark), CAL_DAYS)
    assert set_aside.count() == 1
    assert sorted(r["price"] for r in history.collect()) == ["10", "11"]


def test_newest_row_wins_and_ties_go_to_first_landed(spark):
    rows = [("X", "1", day(1)), ("X", "2", day(2)), ("X", "3", day(2)), ("x", "4", day(1)),
            ("  X\t", "5", day(1))]
    latest = dims.latest_per_product(staging.snapshot_for_date(staged(spark, rows)))
    got = {r["product_name"]: r["price"] for r in latest.collect()}
    assert got == {"X": "2", "x": "4"}


def test_number_rows_matches_a_single_sort(spark):
    rows = [(("hot" if i % 3 else f"g{i % 7}") if i % 11 else None, f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, key string")
    numbered = number_rows(df, ["key"], "n", start=1, group_by=["grp"], num_partitions=7).collect()
    expected = {}
    for grp in {g for g, _ in rows}:
        keys = sorted(k for g, k in rows if g == grp)
        expected.update({(grp, k): i + 1 for i, k in enumerate(keys)})
    assert {(r["grp"], r["key"]): r["n"] for r in numbered} == expected
    flat = number_rows(df, ["key"], "n", start=101, num_partitions=5).collect()
    assert sorted(r["n"] for r in flat) == list(range(101, 3101))
    assert {r["key"]: r["n"] for r in flat} == {k: 101 + i for i, k in enumerate(sorted(k for _, k in rows))}


def test_calendar_rows(spark):
    days = {r["full_date"]: r for r in cal.date_dimension(spark).collect()}
    assert len(days) == 7670
    expected = {
        dt.date(2005, 1, 1): (1, 1, dt.date(2004, 12, 26), 1, dt.date(2004, 12, 27)),
        dt.date(2005, 1, 2): (2, 2, dt.date(2004, 12, 26), 1, dt.date(2004, 12, 27)),
        dt.date(2006, 1, 1): (366, 2, dt.date(2005, 12, 25), 1, dt.date(2005, 12, 26)),
        dt.date(2012, 12, 31): (2922, 54, dt.date(2012, 12, 30), 54, dt.date(2012, 12, 31)),
        dt.date(2025, 12, 31): (7670, 53, dt.date(2025, 12, 28), 53, dt.date(2025, 12, 29)),
    }
    for d, (sk, wsun, ssun, wmon, smon) in expected.items():
        r = days[d]
        assert (r["date_sk"], r["week_of_year_sunday"], r["week_sunday_start"],
                r["week_of_year_monday"], r["week_monday_start"]) == (sk, wsun, ssun, wmon, smon)
    r = days[dt.date(2005, 1, 1)]
    assert (r["day_of_week"], r["calendar_month"], r["calendar_year_month"], r["day_type"],
            r["year_week_sunday"]) == ("Saturday", "January", "2005-Jan", "Weekend", "2005-W01")
