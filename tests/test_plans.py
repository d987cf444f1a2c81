"""Whole stage runs: idempotent reruns, replay against one-pass history, incremental mart."""

import datetime as dt

import pytest

from listing_rows import listings_of_days
from vitrine.operators import calendar as cal
from vitrine.operators import dimensions as dims
from vitrine.operators import mart, staging
from vitrine.plans import transform, warehouse
from vitrine.plans.control_log import ControlLog

RUN = dt.datetime(2026, 2, 1)
COLS = ["product_id", "product_name", "price", "record_hash", "effective_start", "effective_end",
        "is_current", "version_no"]


def rows(df, cols=COLS):
    return sorted(map(tuple, df.select(cols).collect()), key=str)


def test_history_run_twice_equals_once(spark, small_dir, scratch):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet")
    log = ControlLog(spark, f"{scratch}/log", "batch_test")
    once = transform.run_history_transform(listings, dim, RUN, f"{scratch}/a", log=log)
    twice = transform.run_history_transform(listings, once.dimension, RUN, f"{scratch}/b", log=log)
    assert twice.counts["inserted"] == 0 and twice.counts["expired"] == 0
    assert rows(once.dimension) == rows(twice.dimension)
    current = once.dimension.filter("is_current = 1").groupBy(
        staging.product_key("product_name")).count()
    latest = dims.latest_per_product(staging.snapshot_for_date(once.staging))
    # every snapshot key has exactly one current row after the merge
    joined = latest.select("product_name").join(
        current.withColumnRenamed(current.columns[0], "product_name"), "product_name")
    assert joined.filter("count <> 1").count() == 0
    assert joined.count() == latest.count()
    logged = {r["status"] for r in log.table().collect()}
    assert logged == {"success"}


def test_replay_equals_one_pass_history(spark, small_dir, scratch):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet")
    log = ControlLog(spark, f"{scratch}/log", "batch_test")
    replayed = transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log,
                                                days_per_run=4)
    snapshot = staging.snapshot_for_date(staging.stage_listings(listings, RUN))
    history, _ = dims.scd2_history(dim, snapshot, cal.date_dimension(spark), cal.calendar_days())
    assert rows(replayed) == rows(history)
    # a restart with everything logged does nothing more
    again = transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log,
                                             days_per_run=4)
    assert rows(again) == rows(replayed)


def test_incremental_mart_refresh(spark, small_dir, scratch):
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet")
    brands = spark.read.parquet(f"{small_dir}/brand_dim.parquet")
    stale_mart = spark.read.parquet(f"{small_dir}/mart_product.parquet")
    log = spark.read.parquet(f"{small_dir}/etl_log.parquet")
    cutoff = warehouse.mart_cutoff(stale_mart)
    refreshed = warehouse.refresh_mart(dim, brands, stale_mart, log, f"{scratch}/m1", force=True)
    cols = list(mart.MART_COLUMNS)
    delta = mart.mart_projection(mart.incremental_extract(dim, cutoff), brands)
    untouched = stale_mart.join(delta.select("product_id"), "product_id", "left_anti")
    assert rows(refreshed, cols) == rows(untouched.select(cols).unionByName(delta.select(cols)), cols)
    # refreshing again with the same cutoff changes nothing
    again = warehouse.refresh_mart(dim, brands, refreshed, log, f"{scratch}/m2", cutoff=cutoff,
                                   force=True)
    assert rows(again, cols) == rows(refreshed, cols)
    # with an empty mart the refresh loads every version
    empty = warehouse.refresh_mart(dim, brands, stale_mart.limit(0), log, f"{scratch}/m3",
                                   force=True)
    assert rows(empty, cols) == rows(mart.mart_projection(dim, brands), cols)


def test_attribute_dimensions_extend_keys(spark, small_dir):
    staged = staging.stage_listings(spark.read.parquet(f"{small_dir}/listings.parquet"), RUN)
    brands = spark.read.parquet(f"{small_dir}/brand_dim.parquet")
    table = warehouse.attribute_dimensions(staged, brands).collect()
    by_dim = {}
    for r in table:
        by_dim.setdefault(r["dimension"], []).append((r["value_key"], r["value_name"]))
    assert len(by_dim["brand"]) == brands.count() + len(
        {b for (b,) in staged.select("brand").distinct().collect()}
        - {r["brand_name"] for r in brands.collect()}
        - {b for (b,) in staged.select("brand").distinct().collect()
           if b.lower() in {r["brand_name"].lower() for r in brands.collect()}})
    cats = sorted(by_dim["category"])
    assert [k for k, _ in cats] == list(range(1, len(cats) + 1))
    assert [v for _, v in cats] == sorted(v for _, v in cats)


def test_replay_resumes_after_a_failed_run(spark, small_dir, scratch, monkeypatch):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet")
    log = ControlLog(spark, f"{scratch}/log", "batch_test")
    real = dims.scd2_history
    calls = {"n": 0}

    def fail_second_run(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost")
        return real(*args, **kwargs)

    monkeypatch.setattr(dims, "scd2_history", fail_second_run)
    with pytest.raises(RuntimeError):
        transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log, days_per_run=5)
    statuses = sorted(r["status"] for r in log.table().collect())
    assert statuses == ["failed", *["success"] * 5]
    monkeypatch.setattr(dims, "scd2_history", real)
    resumed = transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log,
                                               days_per_run=5)
    snapshot = staging.snapshot_for_date(staging.stage_listings(listings, RUN))
    history, _ = dims.scd2_history(dim, snapshot, cal.date_dimension(spark), cal.calendar_days())
    assert rows(resumed) == rows(history)


DAYS = [[("Pear 1", "10đ"), ("Plum X", "5đ")], [("Pear 1", "10đ"), ("Pear 1 ", "11đ")], [("Plum X", "5đ")],
        [("Pear 1", "9đ"), ("Plum X", "6đ"), (" Fig", "7đ")], [("Fig", "7đ")], [("Fig", "8đ"), ("Pear 1", "10đ")],
        [("Fig", "7đ"), ("Ash", None)]]


def test_stopped_replays_give_the_same_versions_and_log_each_day_once(spark, small_dir, scratch):
    listings = listings_of_days(spark, DAYS)
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet").limit(20)
    log = ControlLog(spark, f"{scratch}/plain_log", "batch_test")
    want = rows(transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/plain", log))
    log = ControlLog(spark, f"{scratch}/log", "batch_test")
    for stop_day in (dt.date(2025, 3, 1), dt.date(2025, 3, 4), dt.date(2025, 3, 7)):
        def stop(day):
            if day == stop_day:
                raise RuntimeError("stopped")
        with pytest.raises(RuntimeError):
            transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log, 3, stop)
        assert max(transform.finished_days(log), default=dt.date(2025, 2, 28)) == stop_day - dt.timedelta(days=1)
    for _ in range(2):  # a further run changes nothing
        got = transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log, 3)
        assert rows(got) == want
        done = [r["target_table"][-10:] for r in log.table().filter("status = 'success'").collect()]
        assert sorted(done) == [f"2025-03-{n:02}" for n in range(1, 8)]


def test_long_replays_write_the_dimension_a_few_times(spark, small_dir, scratch):
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet").limit(20)
    log = ControlLog(spark, f"{scratch}/log", "batch_test")
    transform.replay_daily_snapshots(listings_of_days(spark, DAYS), dim, RUN, f"{scratch}/replay", log, days_per_run=1)
    days = {}
    for name, day in (r["target_table"].split("#") for r in log.table().collect()):
        days.setdefault(name, []).append(day)
    assert sorted(map(len, days.values())) == [1, 2, 4]


def test_restarted_replays_go_on_with_long_runs(spark, small_dir, scratch):
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet").limit(20)
    listings, log = listings_of_days(spark, DAYS), ControlLog(spark, f"{scratch}/log", "batch_test")

    def stop(day):
        if day == dt.date(2025, 3, 4):
            raise RuntimeError("stopped")
    with pytest.raises(RuntimeError):
        transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log, 1, stop)
    transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log, 1)
    tables = transform.finished_days(log)
    assert len({tables[dt.date(2025, 3, n)] for n in range(4, 8)}) == 1


def test_daily_load_report_equals_daily_merges(spark, small_dir, scratch):
    listings = listings_of_days(spark, DAYS)
    dim = spark.read.parquet(f"{small_dir}/product_dim.parquet").limit(20)
    log = ControlLog(spark, f"{scratch}/log", "batch_test")
    transform.replay_daily_snapshots(listings, dim, RUN, f"{scratch}/replay", log, days_per_run=4)
    report = {r["day"]: tuple(r)[1:] for r in transform.daily_load_report(dim, f"{scratch}/replay", log).collect()}
    staged = staging.stage_listings(listings, RUN)
    want = {}
    for n in range(len(DAYS)):
        day = dt.date(2025, 3, n + 1)
        latest = dims.latest_per_product(staging.snapshot_for_date(staged, day))
        merged, labelled = dims.scd2_merge(dim, latest, cal.date_dimension(spark), cal.calendar_days())
        merged = merged.checkpoint()
        labels = [r["change"] for r in labelled.select("change").collect()]
        before, after = (d.filter("is_current = 1").count() for d in (dim, merged))
        inserted = labels.count("new") + labels.count("changed")
        want[day] = (labels.count("new"), labels.count("changed"), labels.count("unchanged"),
                     before + inserted - after, after, merged.count())
        dim = merged
    assert report == want


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from vitrine import jobs

    def run_all():
        return {name: rows(getattr(jobs, name)(spark, small_dir),
                           getattr(jobs, name)(spark, small_dir).columns)
                for name in ("latest_per_product", "surrogate_keys", "price_change_events",
                             "link_dedup", "top_listed_products")}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run_all()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run_all()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_nightly_run_reports_every_stage_when_one_fails(spark, small_dir, monkeypatch):
    from vitrine import jobs

    def fail(*args, **kwargs):
        raise RuntimeError("executor lost")

    def statuses():
        return [r["status"] for r in jobs.nightly_run(spark, small_dir).collect()]

    assert statuses() == ["success"] * 5
    with monkeypatch.context() as broken:
        broken.setattr(dims, "scd2_merge", fail)
        assert statuses() == ["success"] * 3 + ["failed", "blocked"]
    with monkeypatch.context() as broken:
        broken.setattr(transform, "run_history_transform", fail)
        assert statuses() == ["success"] * 2 + ["failed", "blocked", "blocked"]
