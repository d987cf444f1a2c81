"""Catalogue reports, late crawls and loads by batch, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from dimension_rows import day, empty_dimension, staged
from vitrine.operators import calendar as cal
from vitrine.operators import catalogue, dimensions as dims, runlog, staging
from vitrine.plans import warehouse
from vitrine.plans.control_log import ControlLog
from vitrine.session import new_work_path

LOG = ("etl_id bigint, batch_id string, process_id bigint, source_table string, target_table string, "
       "records_inserted bigint, records_updated bigint, records_skipped bigint, error_message string, "
       "status string, start_time timestamp_ntz, end_time timestamp_ntz")


def run(i, batch, stage, source, target, inserted, status="success"):
    return (i, batch, stage, source, target, inserted, None, 0, None, status, day(i), day(i, 10))


def dimension(spark, rows):
    """The dimension after merging each row's day in turn."""
    history, _ = dims.scd2_history(empty_dimension(spark), staging.snapshot_for_date(staged(spark, rows)),
                                   cal.date_dimension(spark), cal.calendar_days())
    return history


def versions(dim):
    return sorted((r.product_name, r.version_no, r.price, r.effective_start, r.effective_end, r.is_current, r.product_id)
                  for r in dim.collect())


def test_unified_catalogue_takes_the_newest_known_values(spark):
    rows = staged(spark, [("Điện thoại X1", "990.000đ", day(1)), ("x1 | Chính hãng", "Liên hệ", day(2)),
                          ("X1", None, day(3))])
    rows = rows.withColumn("ram", F.when(F.col("record_no") == 1, " 8 GB").when(F.col("record_no") == 2, "KHÔNG TÌM THẤY")) \
        .withColumn("source", F.when(F.col("record_no") > 1, "Shop"))
    found = catalogue.unified_catalogue(rows.union(rows)).collect()
    assert len(found) == 1
    r = found[0]
    assert (r.match_key, r.ram, int(r.price_vnd), r.sources, r.first_seen, r.last_seen) == (
        "x1", "8 GB", 990000, 1, day(1), day(3))


def test_month_ends_count_the_version_valid_at_midnight(spark):
    end_of_march = dt.datetime(2025, 4, 1)
    dim = dimension(spark, [("A", "100", day(1)), ("B", "50", day(2)), ("A", "300", end_of_march),
                            ("C", "Liên hệ", dt.datetime(2025, 5, 5))])
    found = {(r.month_end.month, r.products, r.priced, r.avg_price)
             for r in catalogue.catalogue_at_month_end(dim).collect()}
    assert found == {(3, 2, 2, 75.0), (4, 2, 2, 175.0), (5, 3, 2, 175.0)}
    assert catalogue.catalogue_at_month_end(dim.limit(0)).count() == 0


def test_preview_names_the_differing_fields(spark):
    dim = dimension(spark, [("A", "100", day(1)), ("B", "50", day(1))])
    latest = dims.latest_per_product(staging.snapshot_for_date(staged(
        spark, [("A", "120", day(3)), ("B", " 50", day(3)), ("C", "1", day(3))])))
    found = {r.product_name: (r.change, r.version_no, r.changed_fields) for r in catalogue.load_preview(latest, dim).collect()}
    assert found == {"A": ("changed", 2, ["price"]), "C": ("new", 1, None)}


def test_late_crawls_take_their_place_in_time_and_only_once(spark):
    dim = dimension(spark, [("A", "100", day(5)), ("A", "200", day(10))])
    late = staging.snapshot_for_date(staged(spark, [
        ("A", "100", day(3)), ("A", "150", day(7)), ("A", "200", day(9)), ("A", "200", day(12)), ("B", "1", day(4))]))
    calendar = cal.date_dimension(spark), cal.calendar_days()
    once = catalogue.backfill_late_crawls(dim, late, *calendar)
    assert versions(once) == [
        ("A", 1, "100", day(3), day(7), 0, 1), ("A", 2, "150", day(7), day(9), 0, 3),
        ("A", 3, "200", day(9), None, 1, 2), ("B", 1, "1", day(4), None, 1, 4)]
    assert versions(catalogue.backfill_late_crawls(once, late, *calendar)) == versions(once)


def test_crawl_files_are_compared_with_the_log(spark):
    log = spark.createDataFrame([
        run(1, "b", 1, "s", "ok", 2), run(2, "b", 2, "ok", "general", 2), run(3, "b", 1, "s", "gone", 2),
        run(4, "b", 1, "s", "short", 3), run(5, "b", 2, "short", "general", 2), run(6, "b", 1, "s", "silent", 1),
        run(7, "b", 2, "silent", "general", 1, "failed")], LOG)
    files = [("ok", 1), ("ok", 2), ("ok", 2), ("short", 1), ("short", 2), ("silent", 1), ("stray", 1), (None, 1)]
    listings = spark.createDataFrame(files, "file_name string, record_no int")
    found = {r.file_name: (r.extracted, r.logged, r.landed, r.status)
             for r in runlog.crawl_load_reconciliation(log, listings).collect()}
    assert found == {"ok": (2, 2, 2, "ok"), "gone": (2, None, 0, "not landed"), "short": (3, 2, 2, "mismatch"),
                     "silent": (1, None, 1, "not logged"), "stray": (None, None, 1, "not extracted")}


def test_mart_batch_refreshes_only_changed_tables(spark, small_dir):
    log = spark.createDataFrame([run(1, "b1", 4, "s", "dim_brand", 1), run(2, "b2", 4, "s", "dim_brand", 1),
                                 run(3, "b2", 4, "s", "dim_product", 0)], LOG)
    tables = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("product_dim", "brand_dim", "mart_product")}
    ws = new_work_path(spark, "mart_batch_test")
    own = ControlLog(spark, f"{ws}/log", "b2")
    found = {r.table_name: (r.status, r.inserted) for r in warehouse.refresh_mart_batch(
        tables["product_dim"], tables["brand_dim"], tables["mart_product"], log, ws, own).collect()}
    brands = tables["brand_dim"].count()
    assert found == {"dim_brand": ("success", brands), "date_dims": ("skipped", 0), "dim_product": ("skipped", 0)}
    assert [(r.target_table, r.records_inserted) for r in own.table().collect()] == [("dim_brand", brands)]


def test_batch_files_need_a_successful_transform(spark):
    log = spark.createDataFrame([run(1, "b", 1, "s", "f1", 1), run(2, "b", 3, "g", "t", 1, "failed"),
                                 run(3, "b", 3, "g", "t", 1, "SUCCESS"), run(4, "c", 1, "s", "f2", 1),
                                 run(5, "d", 3, "g", "t", 1), run(6, "d", 3, "g", "t", 1, "running")], LOG)
    assert [r.file_name for r in warehouse.transformed_batch_files(log, "b").collect()] == ["f1"]
    assert warehouse.transformed_batch_files(log, "c") is None
    assert warehouse.transformed_batch_files(log, "d") is None
