"""Approximate reports against exact answers, run-log edge cases and plan shapes."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators import reports, runlog, staging

RUN = dt.datetime(2026, 2, 1)


def test_approx_distinct_products_within_bounds(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        staged = staging.stage_listings(spark.read.parquet(f"{base}/listings.parquet"), RUN)
        approx = {(r["source"], r["day"]): r["products"]
                  for r in reports.approx_distinct_products(staged).collect()}
        exact = {(r["source"], r["day"]): r["n"] for r in staged.groupBy(
            "source", F.to_date("crawled_at").alias("day")).agg(
            F.countDistinct(staging.product_key("product_name")).alias("n")).collect()}
        assert approx.keys() == exact.keys()
        for k, n in exact.items():
            if n < 100:
                assert approx[k] == n
            else:
                assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_hit_a_near_rank(spark, odd_dir):
    staged = staging.stage_listings(spark.read.parquet(f"{odd_dir}/listings.parquet"), RUN)
    got = {r["brand"]: r for r in reports.approx_price_quantiles(staged).collect()}
    prices = {}
    for r in reports.priced(staged).select("brand", "price_value").collect():
        prices.setdefault(r["brand"], []).append(float(r["price_value"]))
    for brand, values in prices.items():
        values.sort()
        n = len(values)
        row = got[brand]
        assert row["listings"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


LOG_COLS = ("etl_id bigint, batch_id string, process_id bigint, source_table string, "
            "target_table string, records_inserted bigint, records_updated bigint, "
            "records_skipped bigint, error_message string, status string, "
            "start_time timestamp_ntz, end_time timestamp_ntz")


def log_rows(spark, rows):
    return spark.createDataFrame(rows, LOG_COLS)


def test_run_log_ties_failures_and_empty_log(spark, small_dir):
    t = dt.datetime(2025, 5, 1, 8)
    later = t + dt.timedelta(minutes=5)
    processes = spark.read.parquet(f"{small_dir}/etl_process.parquet")
    log = log_rows(spark, [
        (1, "b1", 4, "stg_product", "dim_product", 3, 1, 0, None, "SUCCESS", t, later),
        (2, "b1", 4, "stg_product", "dim_product", 0, 0, 0, None, "success", t, later),
        (3, "b1", 5, "dim_product", "dim_product", 1, 0, 0, "x" * 150, "failed", later, None),
        (4, "b2", 2, "f.json", "general", 5, 0, 0, None, "running", later, None),
    ])
    latest = {r["process_id"]: r["etl_id"] for r in runlog.latest_successful_batch(log).collect()}
    assert latest == {4: 2}
    assert runlog.changed_tables(log).count() == 0
    stale = runlog.mart_staleness(log).first()
    assert stale["stale"] is True and stale["last_mart_success"] is None
    state = {r["etl_id"]: r for r in runlog.run_log_state(log, processes).collect()}
    assert state[3]["error_short"] == "x" * 97 + "..." and state[3]["open"] is True
    assert state[1]["duration_s"] == 300.0 and state[1]["status"] == "success"
    gate = {r["process_id"]: (r["latest_status"], r["ok"])
            for r in runlog.upstream_status(log, processes).collect()}
    assert gate[2] == ("running", False) and gate[3] == (None, None) and gate[5] == ("failed", False)
    empty = log.limit(0)
    assert runlog.mart_staleness(empty).first()["stale"] is False
    assert all(r["ok"] is None for r in runlog.upstream_status(empty, processes).collect())


def test_plans_push_filters_and_limit_groups(spark, small_dir):
    plan = jobs.incremental_extract(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(GreaterThanOrEqual(crawled_at" in plan
    top = jobs.top_listed_products(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top
    staged = jobs.stage_listings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in staged and "ReadSchema" in staged


def test_catalog_churn_matches_brute_force(spark, odd_dir):
    staged = staging.stage_listings(spark.read.parquet(f"{odd_dir}/listings.parquet"), RUN)
    got = sorted((r["source"] or "", r["day"], r["product_name"], r["change"])
                 for r in reports.catalog_churn(staged).collect())
    present = {}
    for r in staged.select("source", F.to_date("crawled_at").alias("day"), "product_name").collect():
        name = (r["product_name"] or "").strip()
        if name:
            present.setdefault(r["source"] or "", {}).setdefault(r["day"], set()).add(name)
    expected = []
    for source, by_day in present.items():
        days = sorted(by_day)
        for before, after in zip(days, days[1:]):
            expected += [(source, after, p, "delisted") for p in by_day[before] - by_day[after]]
            expected += [(source, after, p, "listed") for p in by_day[after] - by_day[before]]
    assert got == sorted(expected)


def test_price_changes_across_days_equal_one_long_comparison(spark, odd_dir):
    staged = staging.stage_listings(spark.read.parquet(f"{odd_dir}/listings.parquet"), RUN)
    found = Counter((r.product_name, r.source, r.changed_at, r.old_price, r.new_price)
                    for r in reports.price_change_events(staged).collect())
    rows = reports.priced(staged).select(
        staging.product_key("product_name").alias("k"), "source", "crawled_at", "loaded_at", "file_name",
        "record_no", "price_value").distinct().collect()
    rows = sorted((r for r in rows if r.k), key=lambda r: (
        r.k, r.source or "", r.source is not None, *((x is not None, x) for x in r[2:6])))
    want = Counter((b.k, b.source, b.crawled_at, a.price_value, b.price_value) for a, b in zip(rows, rows[1:])
                   if (a.k, a.source) == (b.k, b.source) and a.price_value != b.price_value)
    assert found == want and want


def test_no_python_outside_page_parsing(spark, small_dir):
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
    for job in (jobs.latest_per_product, jobs.change_detection, jobs.cross_source_price_gap,
                jobs.price_trend_by_brand_month, jobs.product_star_view, jobs.run_log_state,
                jobs.product_slug_key, jobs.catalog_churn, jobs.crawl_file_quality,
                jobs.listing_lifetime, jobs.spec_value_conflicts):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in python_nodes), job.__name__


def test_warehouse_names_and_bounded_broadcast(spark, small_dir):
    from vitrine.operators.combine import bounded_broadcast

    staged = staging.stage_listings(spark.read.parquet(f"{small_dir}/listings.parquet"), RUN)
    named = staging.to_warehouse_names(staged)
    assert named.columns[:3] == ["URL", "ten_san_pham", "sale_price_vnd"]
    assert "nguon" in named.columns and "ngay_crawl" in named.columns
    assert "file_name" not in named.columns and named.count() == staged.count()
    small = spark.range(10)
    large = spark.range(50)
    hinted = bounded_broadcast(small, max_rows=20)._jdf.queryExecution().analyzed().toString()
    plain = bounded_broadcast(large, max_rows=20)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_catalog_churn_keeps_rows_without_source(spark):
    rows = [(None, "a", 1), (None, "b", 1), (None, "a", 2), ("s", "a", 1), ("s", "b", 3)]
    staged = spark.createDataFrame([(s, n, dt.datetime(2025, 3, d)) for s, n, d in rows],
                                   "source string, product_name string, crawled_at timestamp_ntz")
    found = {(r.source, r.day.day, r.product_name, r.change) for r in reports.catalog_churn(staged).collect()}
    assert found == {(None, 2, "b", "delisted"), ("s", 3, "a", "delisted"), ("s", 3, "b", "listed")}


def test_spec_conflicts_compare_the_value_sets_of_sources(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [("a", "Điện thoại X1", "8GB"), ("b", "X1 | Chính hãng", "12GB"),
            ("a", "X2", "8GB"), ("a", "X2", "12GB"), ("b", "X2", "12gb "), ("b", "X2", "8GB")]
    staged = spark.createDataFrame([(*r, None, None, day) for r in rows],
                                   "source string, product_name string, ram string, rom string, chip string, "
                                   "crawled_at timestamp_ntz")
    found = [tuple(r) for r in reports.spec_value_conflicts(staged).collect()]
    assert found == [("x1", day.date(), "ram", ["12gb", "8gb"], 2)]


def test_durations_ignore_clock_changes(spark, small_dir):
    processes = spark.read.parquet(f"{small_dir}/etl_process.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        log = log_rows(spark, [(1, "b", 1, None, None, 0, 0, 0, None, "success",
                                dt.datetime(2025, 3, 30, 1, 30), dt.datetime(2025, 3, 30, 3, 30))])
        assert runlog.run_log_state(log, processes).first()["duration_s"] == 7200.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_price_changes_from_and_to_zero(spark):
    rows = [("Pear 1", "shop", p, dt.datetime(2025, 3, d, h), dt.datetime(2025, 4, 1), "f", d * h)
            for d, h, p in ((1, 1, "0đ"), (1, 2, "100000đ"), (2, 3, "0đ"), (3, 1, "0đ"))]
    staged = spark.createDataFrame(rows, "product_name string, source string, price string, "
                                         "crawled_at timestamp_ntz, loaded_at timestamp_ntz, "
                                         "file_name string, record_no int")
    changes = sorted(reports.price_change_events(staged).collect(), key=lambda r: r["changed_at"])
    assert [r["pct_change"] for r in changes] == [None, -100.0]
