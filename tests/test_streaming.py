"""Streams over files landing one by one, with restarts, against the batch answers."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.operators import runlog, staging
from vitrine.streaming import jobs as streams

RUN = dt.datetime(2026, 2, 1)
LISTING_COLS = ("file_name string, record_no int, product_name string, price string, "
                "screen_tech string, camera_back string, camera_front string, chip string, sim string, "
                "network_support string, ram string, rom string, battery string, os string, "
                "ip_rating string, url string, source string, crawl_date string, loaded_at timestamp_ntz")


def listing(file_name, record_no, name, price, crawl_date, loaded_at):
    return (file_name, record_no, name, price, *([None] * 11), "https://shop.example/x", "Shop",
            crawl_date, loaded_at)


def landings():
    """Made-up landings: a replayed file, a retried insert and a file landing weeks late."""
    t = dt.datetime(2025, 3, 1, 10)
    f1 = [listing("shop_20250301_090000.json", i, f"P{i}", f"{i}.000đ", "1/3/2025 9:0:0", t)
          for i in range(1, 4)]
    f1_copy = [f1[0]]
    f2 = [listing("shop_20250302_090000.json", 1, "P1", "9.000đ", "2/3/2025 9:30:0", t + dt.timedelta(days=1)),
          listing("shop_20250302_090000.json", 2, "   ", "1đ", "2/3/2025", t + dt.timedelta(days=1))]
    replay = [r[:-1] + (t + dt.timedelta(days=3),) for r in f1]
    late = [listing("shop_20250301_120000.json", 1, "P1", "5.000đ", "1/3/2025 12:10:0",
                    t + dt.timedelta(days=40))]
    return [f1 + f1_copy, f2, replay, late]


def land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LISTING_COLS).coalesce(1).write.mode("append").parquet(folder)


def test_staging_stream_is_exactly_once_across_restarts(spark, scratch):
    src, out, cp = f"{scratch}/landed", f"{scratch}/staging", f"{scratch}/cp"
    batches = landings()
    schema = spark.createDataFrame([], LISTING_COLS).schema
    land(spark, src, batches[:2])
    streams.stream_listings_to_staging(spark, src, schema, out, cp, RUN, max_files=1).awaitTermination()
    land(spark, src, batches[2:])
    streams.stream_listings_to_staging(spark, src, schema, out, cp, RUN, max_files=1).awaitTermination()
    got = sorted((r["file_name"], r["record_no"], r["loaded_at"], r["price"])
                 for r in spark.read.parquet(out).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], LISTING_COLS)
    staged = staging.stage_listings(everything, RUN)
    first = staged.groupBy("file_name", "record_no").agg(F.min_by(F.struct("loaded_at", "price"),
                                                                   "loaded_at").alias("r"))
    expected = sorted((r["file_name"], r["record_no"], r["r"]["loaded_at"], r["r"]["price"])
                      for r in first.collect())
    assert got == expected
    assert len(got) == 5


def test_hourly_prices_count_late_files(spark, scratch):
    src, out, cp = f"{scratch}/landed", f"{scratch}/staging", f"{scratch}/cp"
    schema = spark.createDataFrame([], LISTING_COLS).schema
    land(spark, src, landings())
    streams.stream_listings_to_staging(spark, src, schema, out, cp, RUN, max_files=1).awaitTermination()
    staged_schema = spark.read.parquet(out).schema
    streams.stream_hourly_prices(spark, out, staged_schema, f"{scratch}/hourly", f"{scratch}/cp2"
                                 ).awaitTermination()
    got = streams.latest_rows(spark, f"{scratch}/hourly", ("product_name", "window_start"))
    batch = streams.hourly_prices(spark.read.parquet(out))
    cols = ["product_name", "window_start", "crawls", "min_price", "max_price", "last_price"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))
    p1 = {r["window_start"]: r for r in got.filter("product_name = 'P1'").collect()}
    assert p1[dt.datetime(2025, 3, 1, 12)]["crawls"] == 1


def test_run_log_stream_equals_batch(spark, scratch, small_dir):
    log = spark.read.parquet(f"{small_dir}/etl_log.parquet")
    src = f"{scratch}/log"
    for part in range(3):
        log.filter(F.col("etl_id") % 3 == part).write.mode("append").parquet(src)
    streams.stream_run_log_totals(spark, src, log.schema, f"{scratch}/totals", f"{scratch}/cp"
                                  ).awaitTermination()
    got = streams.latest_rows(spark, f"{scratch}/totals", ("process_id",))
    cols = ["process_id", "runs", "successes", "records_inserted", "records_updated", "latest_status"]
    expected = runlog.run_log_totals(log)
    assert sorted(map(tuple, got.select(cols).collect())) == \
        sorted(map(tuple, expected.select(cols).collect()))


def test_dimension_stream_merges_each_batch(spark, scratch):
    from dimension_rows import empty_dimension

    from vitrine.operators import calendar as cal
    from vitrine.operators import dimensions as dims

    src, staged_out = f"{scratch}/landed", f"{scratch}/staging"
    schema = spark.createDataFrame([], LISTING_COLS).schema
    land(spark, src, landings())
    streams.stream_listings_to_staging(spark, src, schema, staged_out, f"{scratch}/cp1", RUN
                                       ).awaitTermination()
    initial = f"{scratch}/dim0"
    empty_dimension(spark).write.parquet(initial)
    staged_schema = spark.read.parquet(staged_out).schema
    streams.stream_snapshots_into_dimension(spark, staged_out, staged_schema, f"{scratch}/dims",
                                            initial, f"{scratch}/late", f"{scratch}/cp2"
                                            ).awaitTermination()
    streamed = streams.current_dimension_version(spark, f"{scratch}/dims", initial)
    staged = spark.read.parquet(staged_out).drop("file_day")
    latest = dims.latest_per_product(staging.snapshot_for_date(staged))
    batch, _ = dims.scd2_merge(spark.read.parquet(initial), latest, cal.date_dimension(spark),
                               cal.calendar_days())
    cols = ["product_id", "product_name", "price", "effective_start", "effective_end", "is_current",
            "version_no"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == \
        sorted(map(tuple, batch.select(cols).collect()))
    # one more landing, merged by a restarted query: one new version for P1 only
    later = [listing("shop_20250310_090000.json", 1, "P1", "7.000đ", "10/3/2025",
                     dt.datetime(2025, 3, 10, 10))]
    more = f"{scratch}/landed"
    land(spark, more, [later])
    streams.stream_listings_to_staging(spark, src, schema, staged_out, f"{scratch}/cp1", RUN
                                       ).awaitTermination()
    streams.stream_snapshots_into_dimension(spark, staged_out, staged_schema, f"{scratch}/dims",
                                            initial, f"{scratch}/late", f"{scratch}/cp2"
                                            ).awaitTermination()
    after = streams.current_dimension_version(spark, f"{scratch}/dims", initial)
    current = {r["product_name"]: (r["price"], r["version_no"])
               for r in after.filter("is_current = 1").collect()}
    assert current["P1"] == ("7.000đ", 2)
    assert after.count() == streamed.count() + 1


def test_streams_read_tables_of_part_files(spark, scratch, small_dir):
    from vitrine import jobs

    log = spark.read.parquet(f"{small_dir}/etl_log.parquet")
    log.repartition(3).write.parquet(f"{scratch}/etl_log.parquet")
    assert sorted(map(tuple, jobs.run_log_stream_state(spark, scratch).collect())) == \
        sorted(map(tuple, jobs.run_log_stream_state(spark, small_dir).collect()))


def test_stuck_runs_alert_once_across_restarts(spark, scratch):
    """Made-up runs: in time, exactly on time, late, never finished, and due after the last event."""
    start = dt.datetime(2025, 3, 30, 1, 50)  # clocks change in many places at 2:00 that night

    def event(etl_id, is_start, minutes):
        return etl_id, f"b{etl_id}", 3, is_start, start + dt.timedelta(minutes=minutes)

    events = [event(1, True, 0), event(2, True, 0), event(3, True, 5), event(1, False, 10), event(4, True, 12),
              event(2, False, 30), event(3, False, 36), event(5, True, 40), event(6, True, 50), event(6, False, 50),
              event(7, True, 60), event(5, False, 70), event(7, False, 91), event(8, True, 95)]
    schema = "etl_id bigint, batch_id string, process_id int, is_start boolean, at timestamp_ntz"
    want = {3: 35, 4: 42, 7: 90}
    for size in (1, 5, 14):
        source, out = f"{scratch}/events{size}", f"{scratch}/alerts{size}"
        for i in range(0, len(events), size):
            spark.createDataFrame(events[i:i + size], schema).coalesce(1).write.mode("append").parquet(source)
            if size == 5:  # a stream that stops and starts again for each file
                streams.stream_stuck_runs(spark, source, schema, out, f"{out}_cp").awaitTermination()
        if size != 5:
            streams.stream_stuck_runs(spark, source, schema, out, f"{out}_cp", max_files=1).awaitTermination()
        alerts = spark.read.parquet(out).collect()
        assert sorted((r["etl_id"], r["due_at"]) for r in alerts) == [
            (etl_id, start + dt.timedelta(minutes=m)) for etl_id, m in want.items()], size


def test_runs_with_a_finish_event_before_their_start_are_not_stuck(spark, scratch):
    """Made-up events of clocks that disagree, landing one by one; run 3 finishes after its alert."""
    start = dt.datetime(2025, 3, 1, 10)
    events = [(2, False, -1), (2, True, 0), (3, True, 1), (4, True, 40), (3, False, 41), (4, False, 42), (5, True, 90)]
    source, out = f"{scratch}/early_finish", f"{scratch}/early_finish_alerts"
    schema = "etl_id bigint, batch_id string, process_id int, is_start boolean, at timestamp_ntz"
    for etl_id, is_start, minutes in events:
        row = (etl_id, "b", 3, is_start, start + dt.timedelta(minutes=minutes))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(source)
    streams.stream_stuck_runs(spark, source, schema, out, f"{out}_cp", max_files=1).awaitTermination()
    assert [r["etl_id"] for r in spark.read.parquet(out).collect()] == [3]
    # Neither early nor late finish events are kept for good.
    assert [r["etl_id"] for r in spark.read.parquet(f"{out}_cp_open/epoch={len(events) - 1}").collect()] == [5]


def test_staged_days_have_few_files(spark, scratch):
    """Made-up records of two days, read by a stream whose shuffles have many partitions."""
    t = dt.datetime(2025, 3, 5)
    rows = [listing(f"shop_2025030{day}_090000.json", i, f"P{i}", "1.000đ", f"{day}/3/2025", t)
            for day in (1, 2) for i in range(60)]
    land(spark, f"{scratch}/many", [rows])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        streams.stream_listings_to_staging(spark, f"{scratch}/many", spark.read.parquet(f"{scratch}/many").schema,
                                           f"{scratch}/few", f"{scratch}/few_cp", RUN).awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    staged = spark.read.parquet(f"{scratch}/few")
    assert staged.count() == 120 and len(staged.inputFiles()) == 2
