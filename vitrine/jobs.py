"""Named queries: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the landed tables as ``<name>.parquet``
(see :mod:`vitrine.sources.tables`). Every function reads what it needs,
builds its plan from the operators and returns the result DataFrame
without running it, except where a job's own steps (writing a table,
checkpointing a numbering) need an action first.

Defaults used when a query has a parameter:

- ``RUN_TIME``: the crawl time given to listings whose crawl date is missing
  or unreadable; the end of the crawl period, so such rows sort last.
- ``MART_CUTOFF``: the mart's last refresh, for the incremental extract.
- ``TOP_K``, ``SAMPLE_N``, ``LINKS_PER_SITE``: sizes of the top-k report, the
  change preview and the per-site link limit.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import duck
from vitrine.functions.dates import normalize_date_key
from vitrine.functions.price import mart_price, price_value
from vitrine.functions.text import brand_from_name, category_from_name
from vitrine.operators import calendar as cal
from vitrine.operators import catalogue
from vitrine.operators import dimensions as dims
from vitrine.operators import mart
from vitrine.operators import pages
from vitrine.operators import reports
from vitrine.operators import runlog
from vitrine.operators import staging
from vitrine.plans import crawl, transform, warehouse
from vitrine.plans.control_log import ControlLog, batch_id_for
from vitrine.session import new_work_path, shared_dir
from vitrine.sources import crawl_files, exports
from vitrine.sources.bucketed import BucketedDimension
from vitrine.sources.tables import read_table, stream_source
from vitrine.sources.tables import table_path as read_table_path
from vitrine.streaming import jobs as streams

RUN_TIME = dt.datetime(2026, 2, 1, 0, 0, 0)
MART_CUTOFF = dt.datetime(2025, 1, 20, 0, 0, 0)
TOP_K = 10
SAMPLE_N = 5
LINKS_PER_SITE = 10


# Tables that grow with the crawl; read spread over all cores. Fetched pages are dealt out where they are parsed.
GROWING_TABLES = ("listings", "archive_listings", "product_dim", "mart_product", "etl_log")


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name, spread=name in GROWING_TABLES)


def _staged(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_listings(_t(spark, base, "listings"), RUN_TIME)


def _staged_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Staging written once to a new table, for jobs that read it several times.

    Cleaning is the CPU-heavy part of a job; reading written staging again is
    a plain columnar scan.
    """
    path = f"{_workspace(spark, name)}/staging"
    return transform.write_staging(_staged(spark, base), path)


def _calendar(spark: SparkSession) -> tuple[DataFrame, int]:
    return cal.date_dimension(spark), cal.calendar_days()


def _latest(spark: SparkSession, base: str) -> DataFrame:
    return dims.latest_per_product(staging.snapshot_for_date(_staged(spark, base)))


# ---------------------------------------------------------------- staging


def stage_listings(spark: SparkSession, base: str) -> DataFrame:
    """Staging written in one write, with the junk count logged as a Transform run."""
    ws = _workspace(spark, "staging")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    return transform.run_staging(_t(spark, base, "listings"), RUN_TIME, f"{ws}/staging", log)


def junk_filter(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row with its junk flag; the junk count goes to the run log."""
    flags = staging.junk_flags(_t(spark, base, "listings"))
    ws = _workspace(spark, "junk_filter")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    counts = flags.agg(F.count("*").alias("rows"), F.count_if("is_junk").alias("junk")).first()
    etl_id = log.start(runlog.TRANSFORM, "general", "stg_products")
    log.finish(etl_id, inserted=counts["rows"] - counts["junk"], updated=0, skipped=counts["junk"])
    return flags


def null_tokens(spark: SparkSession, base: str) -> DataFrame:
    cleared = staging.clear_null_words(_t(spark, base, "listings"))
    return cleared.select("file_name", "record_no", "loaded_at", "product_name", "price",
                          "os", "ram", "source")


def brand_from_name_job(spark: SparkSession, base: str) -> DataFrame:
    names = _t(spark, base, "listings").select("product_name").distinct() \
        .filter(F.col("product_name").isNotNull())
    return names.select("product_name", brand_from_name("product_name").alias("brand"))


def category_from_name_job(spark: SparkSession, base: str) -> DataFrame:
    names = _t(spark, base, "listings").select("product_name").distinct() \
        .filter(F.col("product_name").isNotNull())
    return names.select("product_name", category_from_name("product_name").alias("category"))


def price_normalize(spark: SparkSession, base: str) -> DataFrame:
    prices = _t(spark, base, "listings").select("price").distinct() \
        .filter(F.col("price").isNotNull())
    return prices.select("price", price_value("price").alias("price_value"))


def mart_price_job(spark: SparkSession, base: str) -> DataFrame:
    prices = _t(spark, base, "listings").select("price").distinct()
    return prices.select("price", mart_price("price").alias("mart_price"))


def crawl_stamp(spark: SparkSession, base: str) -> DataFrame:
    return staging.crawl_stamps(_t(spark, base, "listings"), RUN_TIME)


def date_key_normalize(spark: SparkSession, base: str) -> DataFrame:
    keys = _t(spark, base, "product_dim").select(F.col("date_key").cast("string").alias("k")) \
        .unionByName(_t(spark, base, "mart_product").select(
            F.col("date_key").cast("string").alias("k")))
    distinct = keys.distinct()
    return distinct.select(F.col("k").alias("date_key_text"),
                           normalize_date_key("k").alias("date_key"))


def record_hash_job(spark: SparkSession, base: str) -> DataFrame:
    hashed = staging.with_record_hash(_staged(spark, base))
    return hashed.select("file_name", "record_no", "loaded_at", "record_hash")


def snapshot_for_date(spark: SparkSession, base: str) -> DataFrame:
    snap = staging.snapshot_for_date(_staged(spark, base))
    return snap.select("file_name", "record_no", "loaded_at", "product_name", "crawled_at",
                       "record_hash")


def staging_type_check(spark: SparkSession, base: str) -> DataFrame:
    return staging.staging_type_violations(_staged(spark, base))


def field_completeness(spark: SparkSession, base: str) -> DataFrame:
    return staging.field_completeness(_staged(spark, base))


def duplicate_listing_report(spark: SparkSession, base: str) -> DataFrame:
    return staging.duplicate_listing_report(_t(spark, base, "listings"))


def crawl_file_quality(spark: SparkSession, base: str) -> DataFrame:
    return staging.crawl_file_quality(_t(spark, base, "listings"))


# ---------------------------------------------------------------- calendar


def date_dimension(spark: SparkSession, base: str) -> DataFrame:
    return cal.date_dimension(spark)


def date_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    calendar, days = _calendar(spark)
    return cal.date_key_lookup(_staged(spark, base), calendar, days)


def date_key_misses(spark: SparkSession, base: str) -> DataFrame:
    calendar, days = _calendar(spark)
    return cal.date_key_misses(_staged(spark, base), calendar, days)


# ---------------------------------------------------------------- dimension


def latest_per_product(spark: SparkSession, base: str) -> DataFrame:
    return _latest(spark, base).select(
        "product_name", "url", "price", "source", "brand", "category", "crawled_at",
        "file_name", "record_no", "loaded_at", "record_hash")


def current_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dims.current_dimension(_t(spark, base, "product_dim"))


def change_detection(spark: SparkSession, base: str) -> DataFrame:
    return dims.change_detection(_latest(spark, base), _t(spark, base, "product_dim"))


def scd2_merge(spark: SparkSession, base: str) -> DataFrame:
    calendar, days = _calendar(spark)
    merged, labelled = dims.scd2_merge(_t(spark, base, "product_dim"), _latest(spark, base),
                                       calendar, days)
    ws = _workspace(spark, "scd2_merge")
    written = transform.replace_dimension(merged, labelled, f"{ws}/dim_product",
                                          ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME)))
    return written.select("product_id", "product_name", "price", "record_hash", "effective_start",
                         "effective_end", "is_current", "version_no", "date_key")


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    dim = _t(spark, base, "product_dim")
    labelled = dims.label_changes(_latest(spark, base), dims.dimension_keys(dim))
    inserted = labelled.filter(F.col("change") != dims.UNCHANGED).select("product_name")
    return dims.assign_product_ids(inserted, dims.max_product_id(dim)).select(
        "product_name", "product_id")


def _history(spark: SparkSession, base: str) -> DataFrame:
    """The versioned dimension after all crawl days, written once."""
    calendar, days = _calendar(spark)
    snapshot = staging.snapshot_for_date(_staged_table(spark, base, "scd2_history_staging"))
    history, late = dims.scd2_history(_t(spark, base, "product_dim"), snapshot, calendar, days)
    ws = _workspace(spark, "scd2_history")
    late.write.mode("errorifexists").parquet(f"{ws}/late_rows")
    history.write.mode("errorifexists").parquet(f"{ws}/dim_product")
    return spark.read.parquet(f"{ws}/dim_product")


# Columns that identify a version, for results that leave out its specifications.
VERSION_SUMMARY = ("product_id", "product_name", "price", "record_hash", "effective_start", "effective_end",
                   "is_current", "version_no")


def scd2_history(spark: SparkSession, base: str) -> DataFrame:
    return _history(spark, base).select(*VERSION_SUMMARY)


def catalogue_at_month_end(spark: SparkSession, base: str) -> DataFrame:
    return catalogue.catalogue_at_month_end(_history(spark, base))


def late_crawl_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The dimension with the archive's late crawls folded in at the time they were crawled."""
    return transform.backfill_late_crawls(
        _t(spark, base, "archive_listings"), _t(spark, base, "product_dim"), RUN_TIME,
        _workspace(spark, "late_crawls")).select(*VERSION_SUMMARY)


def preview_day_load(spark: SparkSession, base: str) -> DataFrame:
    """Products that loading all crawl days would add or change, and the fields that differ."""
    preview, _ = transform.preview_load(_t(spark, base, "listings"), _t(spark, base, "product_dim"), RUN_TIME,
                                        _workspace(spark, "preview"))
    return preview


def insert_only_merge(spark: SparkSession, base: str) -> DataFrame:
    """The appended rows; the dimension plus them is written and the count logged."""
    dim = _t(spark, base, "product_dim")
    rows = dims.insert_only_rows(_latest(spark, base), dim)
    ws = _workspace(spark, "insert_only")
    appended = transform.append_dimension(dim, rows, f"{ws}/dim_product",
                                          ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME)))
    return appended.select("product_name", "product_id", "price_value", "crawled_at", "version_no",
                           "is_current", "effective_start", "effective_end")


def change_summary(spark: SparkSession, base: str) -> DataFrame:
    return dims.change_summary(_latest(spark, base), _t(spark, base, "product_dim"))


def change_sample(spark: SparkSession, base: str) -> DataFrame:
    return dims.change_sample(_latest(spark, base), _t(spark, base, "product_dim"), SAMPLE_N)


def late_listing_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Late staged rows, written to a quarantine table; the rest is what a merge may use."""
    ws = _workspace(spark, "quarantine")
    late, _ = transform.quarantine_late_rows(_staged(spark, base), _t(spark, base, "product_dim"),
                                             f"{ws}/late_rows", f"{ws}/on_time")
    return late


# ---------------------------------------------------------------- mart


def brand_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    return mart.brand_key_lookup(_t(spark, base, "product_dim"), _t(spark, base, "brand_dim"))


def mart_projection(spark: SparkSession, base: str) -> DataFrame:
    return mart.mart_projection(_t(spark, base, "product_dim"), _t(spark, base, "brand_dim"))


def incremental_extract(spark: SparkSession, base: str) -> DataFrame:
    rows = mart.incremental_extract(_t(spark, base, "product_dim"), MART_CUTOFF)
    return rows.select("product_id", "product_name", "crawled_at", "effective_end", "is_current")


def mart_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The upserted mart, written to a new table; inserted and updated counts are logged."""
    source = mart.mart_projection(_t(spark, base, "product_dim"), _t(spark, base, "brand_dim"))
    table, counts = mart.mart_upsert(_t(spark, base, "mart_product"), source)
    ws = _workspace(spark, "mart_upsert")
    table.write.mode("errorifexists").parquet(f"{ws}/mart_product")
    c = counts.first()
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    log.finish(log.start(runlog.LOAD_MARTS, "dim_product", "dim_product"),
               inserted=c["inserted"], updated=c["updated"], skipped=0)
    return spark.read.parquet(f"{ws}/mart_product").select(
        "product_id", "product_name", "brand_key", "price", "expired_dt")


def product_star_view(spark: SparkSession, base: str) -> DataFrame:
    calendar, days = _calendar(spark)
    return mart.product_star_view(_t(spark, base, "mart_product"), _t(spark, base, "brand_dim"),
                                  calendar, days)


def products_by_brand(spark: SparkSession, base: str) -> DataFrame:
    return mart.products_by_brand(product_star_view(spark, base))


def os_distribution(spark: SparkSession, base: str) -> DataFrame:
    return mart.os_distribution(product_star_view(spark, base))


# ---------------------------------------------------------------- reports


def url_brand_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.url_brand_counts(_t(spark, base, "listings"))


def price_change_events(spark: SparkSession, base: str) -> DataFrame:
    return reports.price_change_events(_staged(spark, base))


def archive_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price changes in the archive, where one product holds much of the rows."""
    return reports.price_change_events(staging.stage_listings(_t(spark, base, "archive_listings"), RUN_TIME))


def unified_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return catalogue.unified_catalogue(_staged(spark, base))


def cross_source_price_gap(spark: SparkSession, base: str) -> DataFrame:
    return reports.cross_source_price_gap(_staged(spark, base))


def price_trend_by_brand_month(spark: SparkSession, base: str) -> DataFrame:
    calendar, days = _calendar(spark)
    return reports.price_trend_by_brand_month(_staged(spark, base), calendar, days)


def top_listed_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_listed_products(_staged(spark, base), TOP_K)


def price_history(spark: SparkSession, base: str) -> DataFrame:
    """Price per product, source and day, appended to a history table partitioned by day."""
    path = f"{_workspace(spark, 'price_history')}/dim_price_history"
    reports.append_price_history(reports.price_history(_staged(spark, base)), path)
    return spark.read.parquet(path).select("product_name", "source", "day", "price",
                                           "price_value", "listings")


def attribute_key_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.attribute_key_report(_staged(spark, base), _t(spark, base, "brand_dim"))


def approx_distinct_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_products(_staged(spark, base))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_price_quantiles(_staged(spark, base))


def listing_lifetime(spark: SparkSession, base: str) -> DataFrame:
    return reports.listing_lifetime(_staged(spark, base))


def spec_value_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return reports.spec_value_conflicts(_staged(spark, base))


def catalog_churn(spark: SparkSession, base: str) -> DataFrame:
    return reports.catalog_churn(_staged(spark, base))


def product_slug_key(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_slug_key(_t(spark, base, "listings"))


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return transform.stage_row_counts(_t(spark, base, "listings"), _t(spark, base, "product_dim"), RUN_TIME)


# ---------------------------------------------------------------- run log


def run_log_state(spark: SparkSession, base: str) -> DataFrame:
    return runlog.run_log_state(_t(spark, base, "etl_log"), _t(spark, base, "etl_process"))


def stage_run_durations(spark: SparkSession, base: str) -> DataFrame:
    rows = runlog.run_rows(_t(spark, base, "etl_log"), _t(spark, base, "etl_process"))
    return runlog.stage_run_durations(rows)


def latest_successful_batch(spark: SparkSession, base: str) -> DataFrame:
    return runlog.latest_successful_batch(_t(spark, base, "etl_log"))


def batch_files(spark: SparkSession, base: str) -> DataFrame:
    return runlog.batch_files(_t(spark, base, "etl_log"))


def upstream_status(spark: SparkSession, base: str) -> DataFrame:
    return runlog.upstream_status(_t(spark, base, "etl_log"), _t(spark, base, "etl_process"))


def mart_staleness(spark: SparkSession, base: str) -> DataFrame:
    return runlog.mart_staleness(_t(spark, base, "etl_log"))


def changed_tables(spark: SparkSession, base: str) -> DataFrame:
    return runlog.changed_tables(_t(spark, base, "etl_log"))


def crawl_load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return runlog.crawl_load_reconciliation(_t(spark, base, "etl_log"), _t(spark, base, "listings"))


# ---------------------------------------------------------------- pages


def _profiles(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    sites = _t(spark, base, "site_config")
    rules = pages.site_rules(sites, _t(spark, base, "selector_config"),
                             _t(spark, base, "field_mapping"))
    return sites, pages.site_profiles(rules)


def _extracted(spark: SparkSession, base: str, lists: bool | None = None,
               inactive: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed pages (checkpointed, so the HTML is parsed once), sites and site profiles.

    ``lists`` parses only list pages, or only product pages.
    """
    sites, profiles = _profiles(spark, base)
    classified = pages.classify_pages(_t(spark, base, "fetched_pages"), sites, profiles, inactive)
    if lists is not None:
        classified = classified.filter(F.col("is_list") == lists)
    shared_dir(spark)
    extracted = pages.extract_pages(classified).checkpoint(eager=True)
    return extracted, sites, profiles


def site_rules(spark: SparkSession, base: str) -> DataFrame:
    return pages.site_rules(_t(spark, base, "site_config"), _t(spark, base, "selector_config"),
                            _t(spark, base, "field_mapping"))


LINK_COLUMNS = ("page_id", "site_id", "pos", "url")


def page_links(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, _ = _extracted(spark, base, lists=True)
    return pages.page_links(extracted).select(*LINK_COLUMNS)


def product_link_filter(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, _ = _extracted(spark, base, lists=True)
    return pages.product_link_filter(pages.page_links(extracted)).select(*LINK_COLUMNS)


def link_dedup(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, _ = _extracted(spark, base, lists=True)
    return pages.link_dedup(pages.product_link_filter(pages.page_links(extracted)))


def links_per_source_limit(spark: SparkSession, base: str) -> DataFrame:
    return pages.links_per_source_limit(link_dedup(spark, base), LINKS_PER_SITE)


def page_fields(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, _ = _extracted(spark, base, lists=False, inactive=True)
    return pages.page_fields(extracted)


def spec_pairs(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, _ = _extracted(spark, base, lists=False)
    return pages.spec_pairs(extracted)


def spec_label_mapping(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, profiles = _extracted(spark, base, lists=False)
    return pages.spec_label_mapping(pages.spec_pairs(extracted, with_site=True), profiles)


def spec_pivot(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, profiles = _extracted(spark, base, lists=False, inactive=True)
    mapped = pages.spec_label_mapping(pages.spec_pairs(extracted, with_site=True), profiles)
    return pages.spec_pivot(mapped, pages.page_fields(extracted))


def spec_open_map(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, _ = _extracted(spark, base, lists=False)
    return pages.spec_open_map(pages.spec_pairs(extracted))


def unmapped_spec_labels(spark: SparkSession, base: str) -> DataFrame:
    extracted, _, profiles = _extracted(spark, base, lists=False)
    return pages.unmapped_spec_labels(pages.spec_pairs(extracted, with_site=True), profiles)


def extraction_yield(spark: SparkSession, base: str) -> DataFrame:
    extracted, sites, _ = _extracted(spark, base)
    return pages.extraction_yield(extracted, sites)


def resume_crawl_after_stop(spark: SparkSession, base: str) -> DataFrame:
    deduped = link_dedup(spark, base)
    done = _t(spark, base, "listings").select(
        pages.cut_at(F.col("url"), "?").alias("url")).filter(F.col("url").isNotNull()).distinct()
    return deduped.join(done, "url", "left_anti").select("site_id", "url", "pos")


def crawl_source_report(spark: SparkSession, base: str) -> DataFrame:
    """Per active site, how many of its product links were extracted, failed or never fetched."""
    ws = _workspace(spark, "crawl_report")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    report = crawl.finish_crawl(_t(spark, base, "fetched_pages"), _t(spark, base, "site_config"),
                                _t(spark, base, "selector_config"), _t(spark, base, "field_mapping"), ws, log)
    return report.select("site_id", "source", "links", "extracted", "failed", "pending", "fetches")


# ---------------------------------------------------------------- files and plans


def _workspace(spark: SparkSession, name: str) -> str:
    return new_work_path(spark, name)


def raw_text_landing(spark: SparkSession, base: str) -> DataFrame:
    return exports.land_raw_text(_t(spark, base, "listings"), _workspace(spark, "general"))


def json_sink_by_source(spark: SparkSession, base: str) -> DataFrame:
    return crawl_files.write_json_by_source(_t(spark, base, "listings"),
                                            _workspace(spark, "crawl_outputs"))


def hub_csv_export(spark: SparkSession, base: str) -> DataFrame:
    staged = _staged_table(spark, base, "hub_staging")
    outputs = {
        "staging": staged,
        "dim_product": _t(spark, base, "product_dim"),
        "dim_source": staged.select(staging.product_key("source").alias("source"))
        .filter(F.col("source").isNotNull()).distinct(),
        "dim_date": cal.date_dimension(spark),
        "dim_price_history": reports.price_history(staged),
    }
    return exports.export_csv_hub(outputs, _workspace(spark, "hub"))


def date_key_resync(spark: SparkSession, base: str) -> DataFrame:
    calendar, days = _calendar(spark)
    keyed = transform.resync_date_keys(_staged(spark, base), calendar, days)
    written = transform.write_staging(keyed, _workspace(spark, "staging"))
    return cal.date_key_resync_counts(written)


def transform_history_run(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "transform")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    result = transform.run_history_transform(_t(spark, base, "listings"),
                                             _t(spark, base, "product_dim"), RUN_TIME, ws, log=log)
    return result.dimension


def transform_insert_only_run(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "transform_insert_only")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    result = transform.run_insert_only_transform(
        _t(spark, base, "listings"), _t(spark, base, "product_dim"), _t(spark, base, "etl_log"),
        _t(spark, base, "etl_process"), RUN_TIME, ws, log=log)
    return result.dimension.select(
        "product_id", "product_name", "price", "source", "brand", "category", "crawled_at",
        "effective_start", "effective_end", "is_current", "version_no")


VERSION_COLUMNS = ("product_id", "product_name", "price", "record_hash", "effective_start", "effective_end",
                   "is_current", "version_no")


def replay_daily_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The dimension after loading every crawl day in order."""
    ws = _workspace(spark, "replay")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    return transform.replay_daily_snapshots(_t(spark, base, "listings"), _t(spark, base, "product_dim"),
                                            RUN_TIME, ws, log).select(*VERSION_COLUMNS)


class LoadStopped(RuntimeError):
    """A load was stopped before it was logged."""


def replay_daily_snapshots_restart(spark: SparkSession, base: str, stop_day: dt.date | None = None) -> DataFrame:
    """The same dimension from a replay that stops on ``stop_day``, by default the middle one, and starts again."""
    ws = _workspace(spark, "replay_restart")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    listings, dim = _t(spark, base, "listings"), _t(spark, base, "product_dim")
    if stop_day is None:
        days = transform.crawl_days(_staged(spark, base))
        stop_day = days[(len(days) - 1) // 2] if days else None

    def stop(day: dt.date) -> None:
        if day == stop_day:
            raise LoadStopped(f"stopped on {day}")

    try:
        transform.replay_daily_snapshots(listings, dim, RUN_TIME, ws, log, before_logging=stop)
    except LoadStopped:
        pass
    return transform.replay_daily_snapshots(listings, dim, RUN_TIME, ws, log).select(*VERSION_COLUMNS)


def daily_load_report(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl day, what its load changed in the product dimension and how large it was afterwards."""
    ws = _workspace(spark, "daily_loads")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    dim = _t(spark, base, "product_dim")
    transform.replay_daily_snapshots(_t(spark, base, "listings"), dim, RUN_TIME, ws, log)
    return transform.daily_load_report(dim, ws, log)


# Site loads that run side by side.
LOADS_AT_ONCE = 4


def concurrent_site_loads(spark: SparkSession, base: str) -> DataFrame:
    """The product dimension after loading the newest listings of every site at the same time."""
    dimension = BucketedDimension(spark, _workspace(spark, "site_loads"))
    dimension.create(_t(spark, base, "product_dim"))
    staged = _staged_table(spark, base, "site_loads_staging")
    sites = [r["source"] for r in staged.select("source").distinct().collect()]

    def load(site: str) -> dict[str, int]:
        own = staged.filter(F.col("source") == site)
        return dimension.merge(dims.latest_per_product(staging.snapshot_for_date(own)))

    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        list(pool.map(load, sites))
    return dimension.read().select(*VERSION_COLUMNS)


def attribute_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Brand, category and source dimensions, each written as its own folder."""
    table = warehouse.attribute_dimensions(_staged(spark, base), _t(spark, base, "brand_dim"))
    path = _workspace(spark, "attribute_dims")
    table.write.mode("errorifexists").partitionBy("dimension").parquet(path)
    return spark.read.parquet(path).select("dimension", "value_key", "value_name")


def warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "warehouse")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    return warehouse.load_warehouse(_staged_table(spark, base, "warehouse_staging"),
                                    _t(spark, base, "product_dim"),
                                    _t(spark, base, "brand_dim"), ws, log)


def warehouse_load_by_batch(spark: SparkSession, base: str, batch_id: str | None = None) -> DataFrame:
    """Load one batch's crawl files into the warehouse, by default the latest transformed one.

    Nothing is loaded, and no row returned, unless the batch's latest Transform run succeeded.
    """
    runs = _t(spark, base, "etl_log")
    if batch_id is None:
        latest = runlog.latest_successful_batch(runs).filter(F.col("process_id") == runlog.TRANSFORM).first()
        batch_id = latest["batch_id"] if latest else None
    files = warehouse.transformed_batch_files(runs, batch_id)
    if files is None:
        return spark.createDataFrame([], "dimension string, inserted bigint, updated bigint, status string")
    ws = _workspace(spark, "warehouse_batch")
    rows = staging.stage_listings(_t(spark, base, "listings").join(files, "file_name", "left_semi"), RUN_TIME)
    return warehouse.load_warehouse(transform.write_staging(rows, f"{ws}/staging"), _t(spark, base, "product_dim"),
                                    _t(spark, base, "brand_dim"), ws, ControlLog(spark, f"{ws}/etl_log", batch_id))


def mart_refresh_by_batch(spark: SparkSession, base: str, batch_id: str | None = None) -> DataFrame:
    """Counts per mart table after refreshing those that one warehouse batch changed."""
    ws = _workspace(spark, "mart_batch")
    return warehouse.refresh_mart_batch(
        _t(spark, base, "product_dim"), _t(spark, base, "brand_dim"), _t(spark, base, "mart_product"),
        _t(spark, base, "etl_log"), ws, ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME)), batch_id)


def mart_refresh(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "mart")
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    return warehouse.refresh_mart(_t(spark, base, "product_dim"), _t(spark, base, "brand_dim"),
                                  _t(spark, base, "mart_product"), _t(spark, base, "etl_log"),
                                  ws, log=log)


def product_report(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.build_product_report(_t(spark, base, "mart_product"),
                                          _t(spark, base, "brand_dim"), _workspace(spark, "report"))


def crawl_pages_to_listings(spark: SparkSession, base: str) -> DataFrame:
    listings, _ = crawl.crawl_pages_to_listings(
        _t(spark, base, "fetched_pages"), _t(spark, base, "site_config"),
        _t(spark, base, "selector_config"), _t(spark, base, "field_mapping"),
        _workspace(spark, "crawl_outputs"))
    return listings


def cross_source_product_match(spark: SparkSession, base: str) -> DataFrame:
    extracted = crawl.extract_listings(
        _t(spark, base, "fetched_pages"), _t(spark, base, "site_config"),
        _t(spark, base, "selector_config"), _t(spark, base, "field_mapping"))
    return reports.cross_source_product_match(_t(spark, base, "listings"), extracted)


def nightly_run(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "nightly")
    names = ("listings", "product_dim", "brand_dim", "mart_product", "etl_process",
             "fetched_pages", "site_config", "selector_config", "field_mapping")
    tables = {n: _t(spark, base, n) for n in names}
    log = ControlLog(spark, f"{ws}/etl_log", batch_id_for(RUN_TIME))
    return crawl.nightly_run(tables, RUN_TIME, ws, log)


# ---------------------------------------------------------------- streaming


def listing_stream_to_staging(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "stream_staging")
    schema = _t(spark, base, "listings").schema
    folder, glob = stream_source(spark, base, "listings")
    query = streams.stream_listings_to_staging(spark, folder, schema, f"{ws}/staging",
                                               f"{ws}/checkpoint", RUN_TIME,
                                               glob=glob)
    query.awaitTermination()
    staged = spark.read.parquet(f"{ws}/staging")
    return staged.select("file_name", "record_no", "loaded_at", "product_name", "price",
                         "source", "brand", "category", "crawled_at", "date_key")


def run_log_stream_state(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "stream_runlog")
    schema = _t(spark, base, "etl_log").schema
    folder, glob = stream_source(spark, base, "etl_log")
    query = streams.stream_run_log_totals(spark, folder, schema, f"{ws}/totals",
                                          f"{ws}/checkpoint", glob=glob)
    query.awaitTermination()
    return streams.latest_rows(spark, f"{ws}/totals", ("process_id",)).select(
        "process_id", "runs", "successes", "records_inserted", "records_updated", "latest_status")


def hourly_price_watch(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "stream_prices")
    schema = _t(spark, base, "listings").schema
    folder, glob = stream_source(spark, base, "listings")
    streams.stream_listings_to_staging(spark, folder, schema, f"{ws}/staging",
                                       f"{ws}/checkpoint_staging", RUN_TIME,
                                       glob=glob).awaitTermination()
    staged_schema = spark.read.parquet(f"{ws}/staging").schema
    streams.stream_hourly_prices(spark, f"{ws}/staging", staged_schema, f"{ws}/hourly",
                                 f"{ws}/checkpoint_hourly").awaitTermination()
    return streams.latest_rows(spark, f"{ws}/hourly", ("product_name", "window_start")).select(
        "product_name", "window_start", "crawls", "min_price", "max_price", "last_price")


def snapshot_stream_scd2(spark: SparkSession, base: str) -> DataFrame:
    ws = _workspace(spark, "stream_dimension")
    schema = _t(spark, base, "listings").schema
    folder, glob = stream_source(spark, base, "listings")
    streams.stream_listings_to_staging(spark, folder, schema, f"{ws}/staging",
                                       f"{ws}/checkpoint_staging", RUN_TIME,
                                       glob=glob).awaitTermination()
    staged_schema = spark.read.parquet(f"{ws}/staging").schema
    streams.stream_snapshots_into_dimension(
        spark, f"{ws}/staging", staged_schema, f"{ws}/dims",
        read_table_path(base, "product_dim"), f"{ws}/quarantine",
        f"{ws}/checkpoint_dims").awaitTermination()
    return streams.current_dimension_version(spark, f"{ws}/dims",
                                             read_table_path(base, "product_dim"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the landed tables (registered as views under their
# names) that state what each query returns a second time, with the same
# parameters as the jobs above. Tests compare each job with its statement.

_S = duck.staged_listings()
_LATEST = duck.latest_per_product()
_CHANGES = duck.change_detection()
_CAL = duck.calendar()
_WS = duck.strip

STAGE_LISTINGS_SQL = f"SELECT * FROM {_S} s"

JUNK_FILTER_SQL = f"""
SELECT file_name, record_no, loaded_at, product_name, {duck.junk('product_name')} AS is_junk
FROM listings"""

NULL_TOKENS_SQL = f"""
SELECT file_name, record_no, loaded_at, {duck.null_word('product_name')} AS product_name,
  {duck.null_word('price')} AS price, {duck.null_word('os')} AS os,
  {duck.null_word('ram')} AS ram, {duck.source('source')} AS source
FROM listings"""

BRAND_FROM_NAME_SQL = f"""
SELECT product_name, {duck.brand('product_name')} AS brand
FROM (SELECT DISTINCT product_name FROM listings WHERE product_name IS NOT NULL)"""

CATEGORY_FROM_NAME_SQL = f"""
SELECT product_name, {duck.category('product_name')} AS category
FROM (SELECT DISTINCT product_name FROM listings WHERE product_name IS NOT NULL)"""

PRICE_NORMALIZE_SQL = f"""
SELECT price, {duck.price('price')} AS price_value
FROM (SELECT DISTINCT price FROM listings WHERE price IS NOT NULL)"""

MART_PRICE_SQL = f"""
SELECT price, {duck.mart_price('price')} AS mart_price FROM (SELECT DISTINCT price FROM listings)"""

CRAWL_STAMP_SQL = f"""
SELECT crawl_date, coalesce(ts, {duck.RUN_TIME_SQL}) AS crawled_at,
  CAST(strftime(coalesce(ts, {duck.RUN_TIME_SQL}), '%Y%m%d') AS INTEGER) AS date_key,
  ts IS NOT NULL AS parsed
FROM (SELECT crawl_date, {duck.crawl_ts('crawl_date')} AS ts
      FROM (SELECT DISTINCT crawl_date FROM listings))"""

DATE_KEY_NORMALIZE_SQL = f"""
SELECT k AS date_key_text,
  CASE WHEN lower({_WS("regexp_replace(k, '[.]0$', '')")}) IN ('', 'nan', 'none', 'nat', 'null')
       THEN NULL ELSE {_WS("regexp_replace(k, '[.]0$', '')")} END AS date_key
FROM (SELECT DISTINCT CAST(date_key AS VARCHAR) AS k FROM product_dim
      UNION SELECT DISTINCT CAST(date_key AS VARCHAR) FROM mart_product)"""

RECORD_HASH_SQL = f"""
SELECT file_name, record_no, loaded_at, {duck.record_hash()} AS record_hash FROM {_S} s"""

SNAPSHOT_FOR_DATE_SQL = f"""
SELECT file_name, record_no, loaded_at, product_name, crawled_at, {duck.record_hash()} AS record_hash
FROM {_S} s WHERE product_name IS NOT NULL"""

STAGING_TYPE_CHECK_SQL = f"""
SELECT "column", rule, violations FROM (
  SELECT 'product_name' AS "column", 'too_long' AS rule, count_if(length(product_name) > 255) AS violations FROM {_S} s
  UNION ALL SELECT 'price', 'too_long', count_if(length(price) > 50) FROM {_S} s
  UNION ALL SELECT 'source', 'too_long', count_if(length(source) > 100) FROM {_S} s
  UNION ALL SELECT 'brand', 'too_long', count_if(length(brand) > 50) FROM {_S} s
  UNION ALL SELECT 'category', 'too_long', count_if(length(category) > 50) FROM {_S} s
  UNION ALL SELECT 'network_support', 'too_long', count_if(length(network_support) > 10) FROM {_S} s
  UNION ALL SELECT 'os', 'too_long', count_if(length(os) > 50) FROM {_S} s
  UNION ALL SELECT 'date_key', 'too_long', count_if(length(CAST(date_key AS VARCHAR)) > 8) FROM {_S} s
  UNION ALL SELECT 'price', 'not_decimal', count_if(price IS NOT NULL AND {duck.price('price')} IS NULL) FROM {_S} s
) WHERE violations > 0"""

_FIELDS = ["url", "product_name", "price", "screen_tech", "camera_back", "camera_front", "chip",
           "sim", "network_support", "ram", "rom", "battery", "os", "ip_rating"]
FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT source, '{f}' AS field, count(*) AS rows, count({f}) AS filled, "
    f"100.0 * count({f}) / count(*) AS filled_pct FROM {_S} s GROUP BY source" for f in _FIELDS)

DUPLICATE_LISTING_REPORT_SQL = """
SELECT file_name, count(DISTINCT loaded_at) AS loads, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings d WHERE d.file_name = l.file_name)) AS exact_repeats,
  count(DISTINCT record_no) AS distinct_records
FROM listings l GROUP BY file_name
HAVING count(DISTINCT loaded_at) > 1
   OR count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM listings d WHERE d.file_name = l.file_name))"""

CRAWL_FILE_QUALITY_SQL = f"""
SELECT file_name, count(DISTINCT loaded_at) AS loads, count(*) AS rows,
  count_if({duck.junk('product_name')}) AS junk_rows,
  count_if({duck.null_word('price')} IS NOT NULL AND {duck.price(duck.null_word('price'))} IS NULL)
    AS unreadable_prices,
  count_if({duck.crawl_ts('crawl_date')} IS NULL) AS undated_rows,
  count_if({duck.null_word('url')} IS NULL) AS missing_urls,
  100.0 * count_if({duck.junk('product_name')}) / count(*) AS junk_pct
FROM listings GROUP BY file_name"""

_PATH = ("regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', ''), "
         "'[?#].*$', '')")
_SEGMENTS = f"list_filter(string_split({_PATH}, '/'), lambda x: x <> '')"
_SLUG_BASE = (f"coalesce(CASE WHEN len({_SEGMENTS}) > 0 THEN regexp_replace({_SEGMENTS}[-1], "
              f"'[.]html$', '') END, {_WS('product_name')})")
_SLUG = (f"trim(regexp_replace(lower(strip_accents(replace(replace({_SLUG_BASE}, 'đ', 'd'), "
         f"'Đ', 'D'))), '[^a-z0-9]+', '-', 'g'), '-')")

PRODUCT_SLUG_KEY_SQL = f"""
SELECT url, product_name, CASE WHEN slug = '' THEN NULL ELSE slug END AS slug FROM (
  SELECT url, product_name, {_SLUG} AS slug
  FROM (SELECT DISTINCT url, product_name FROM listings
        WHERE url IS NOT NULL OR product_name IS NOT NULL))"""

ATTRIBUTE_DIMENSIONS_SQL = f"""
WITH s AS (SELECT * FROM {_S} st),
vals AS (
  SELECT DISTINCT 'brand' AS dimension, brand AS value_name FROM s
  UNION SELECT DISTINCT 'category', category FROM s
  UNION SELECT DISTINCT 'source', source FROM s WHERE source IS NOT NULL),
existing AS (SELECT 'brand' AS dimension, brand_key AS value_key, brand_name AS value_name FROM brand_dim),
new AS (SELECT v.* FROM vals v WHERE NOT EXISTS (
  SELECT 1 FROM existing e WHERE e.dimension = v.dimension AND lower(e.value_name) = lower(v.value_name)))
SELECT dimension, value_key, value_name FROM existing
UNION ALL
SELECT n.dimension,
  coalesce((SELECT max(value_key) FROM existing e WHERE e.dimension = n.dimension), 0)
    + row_number() OVER (PARTITION BY n.dimension ORDER BY n.value_name COLLATE C),
  n.value_name
FROM new n"""

DATE_KEY_LOOKUP_SQL = f"""
SELECT s.file_name, s.record_no, s.loaded_at, s.crawled_at, c.date_sk AS date_key
FROM {_S} s LEFT JOIN {_CAL} c ON CAST(s.crawled_at AS DATE) = c.full_date"""

DATE_KEY_MISSES_SQL = f"""
SELECT CAST(s.crawled_at AS DATE) AS day, count(*) AS rows
FROM {_S} s LEFT JOIN {_CAL} c ON CAST(s.crawled_at AS DATE) = c.full_date
WHERE c.full_date IS NULL GROUP BY 1"""

DATE_KEY_RESYNC_SQL = f"""
SELECT count(*) AS rows, count(c.date_sk) AS keyed, count(*) - count(c.date_sk) AS missing
FROM {_S} s LEFT JOIN {_CAL} c ON CAST(s.crawled_at AS DATE) = c.full_date"""

LATEST_PER_PRODUCT_SQL = f"""
SELECT product_name, url, price, source, brand, category, crawled_at, file_name, record_no,
  loaded_at, record_hash FROM {_LATEST} lp"""

CURRENT_DIMENSION_SQL = f"SELECT * FROM {duck.current_dimension()} c"

CHANGE_DETECTION_SQL = f"""
SELECT product_name, change, current_product_id, current_version_no, record_hash, crawled_at
FROM {_CHANGES} ch"""

CHANGE_SUMMARY_SQL = f"""
SELECT
  (SELECT count(*) FROM {_CHANGES} a) AS total_stg,
  (SELECT count(*) FROM product_dim WHERE is_current = 1) AS dim_current,
  (SELECT count(*) FROM {_CHANGES} a WHERE change = 'new') AS new_records,
  (SELECT count(*) FROM {_CHANGES} a WHERE change = 'changed') AS changed_records,
  (SELECT count(*) FROM product_dim d WHERE d.is_current = 1 AND {_WS('d.product_name')} IN
     (SELECT product_name FROM {_CHANGES} a WHERE change = 'changed')) AS expire_candidates,
  (SELECT count(*) FROM {_CHANGES} a WHERE change = 'unchanged') AS unchanged"""

CHANGE_SAMPLE_SQL = f"""
SELECT product_name, change, price FROM {_CHANGES} ch WHERE change <> 'unchanged'
ORDER BY product_name COLLATE C LIMIT {SAMPLE_N}"""

_INSERTED = f"""(
  SELECT ch.*, (SELECT max(product_id) FROM product_dim)
      + row_number() OVER (ORDER BY product_name COLLATE C) AS product_id_new,
    coalesce((SELECT max(version_no) FROM product_dim d
              WHERE {_WS('d.product_name')} = ch.product_name), 0) + 1 AS version_no_new
  FROM {_CHANGES} ch WHERE change <> 'unchanged'
)"""

SURROGATE_KEYS_SQL = f"SELECT product_name, product_id_new AS product_id FROM {_INSERTED} i"

SCD2_MERGE_SQL = f"""
SELECT d.product_id, d.product_name, d.price, d.record_hash, d.effective_start,
  CASE WHEN d.is_current = 1 AND ch.change = 'changed' THEN ch.crawled_at ELSE d.effective_end END AS effective_end,
  CASE WHEN d.is_current = 1 AND ch.change = 'changed' THEN 0 ELSE d.is_current END AS is_current,
  d.version_no, d.date_key
FROM product_dim d LEFT JOIN {_CHANGES} ch ON {_WS('d.product_name')} = ch.product_name
UNION ALL
SELECT i.product_id_new, i.product_name, i.price, i.record_hash, i.crawled_at, NULL, 1,
  CAST(i.version_no_new AS INTEGER), c.date_sk
FROM {_INSERTED} i LEFT JOIN {_CAL} c ON CAST(i.crawled_at AS DATE) = c.full_date"""

INSERT_ONLY_MERGE_SQL = f"""
SELECT product_name, (SELECT max(product_id) FROM product_dim)
    + row_number() OVER (ORDER BY product_name COLLATE C) AS product_id,
  {duck.price('price')} AS price_value, crawled_at, 1 AS version_no, 1 AS is_current,
  crawled_at AS effective_start, CAST(NULL AS TIMESTAMP) AS effective_end
FROM {_LATEST} lp
WHERE product_name NOT IN (SELECT {_WS('product_name')} FROM product_dim WHERE product_name IS NOT NULL)"""

LATE_LISTING_QUARANTINE_SQL = f"""
SELECT s.file_name, s.record_no, s.loaded_at, {_WS('s.product_name')} AS product_name, s.crawled_at,
  c.effective_start AS current_start
FROM {_S} s JOIN {duck.current_dimension()} c ON {_WS('s.product_name')} = c.product_name
WHERE s.crawled_at < c.effective_start"""

BRAND_KEY_LOOKUP_SQL = f"""
SELECT b.brand, coalesce(k.brand_key, 0) AS brand_key
FROM (SELECT DISTINCT brand FROM product_dim) b LEFT JOIN {duck.brand_keys()} k
  ON lower(b.brand) = k.brand_lc"""

MART_PROJECTION_SQL = f"""
SELECT d.product_id, d.product_name, coalesce(k.brand_key, 0) AS brand_key, d.category,
  {duck.mart_price('d.price')} AS price, d.chip AS cpu, d.ram, d.rom AS storage, d.os,
  d.screen_tech AS screen_size, d.battery, d.crawled_at AS date_collected, d.date_key,
  d.effective_end AS expired_dt
FROM product_dim d LEFT JOIN {duck.brand_keys()} k ON lower(d.brand) = k.brand_lc"""

INCREMENTAL_EXTRACT_SQL = f"""
SELECT product_id, product_name, crawled_at, effective_end, is_current FROM product_dim
WHERE crawled_at >= TIMESTAMP '{MART_CUTOFF.isoformat(sep=" ")}'
   OR effective_end >= TIMESTAMP '{MART_CUTOFF.isoformat(sep=" ")}'"""

MART_UPSERT_SQL = f"""
SELECT product_id, product_name, brand_key, price, expired_dt FROM ({MART_PROJECTION_SQL}) src
UNION ALL
SELECT product_id, product_name, brand_key, price, expired_dt FROM mart_product
WHERE product_id NOT IN (SELECT product_id FROM product_dim)"""

PRODUCT_STAR_VIEW_SQL = f"""
SELECT m.product_id, m.product_name, m.price, m.cpu, m.ram, m.storage, m.os, b.brand_name, c.full_date
FROM mart_product m LEFT JOIN brand_dim b ON m.brand_key = b.brand_key
LEFT JOIN {_CAL} c ON m.date_key = c.date_sk"""

PRODUCTS_BY_BRAND_SQL = f"""
SELECT brand_name, count(*) AS products FROM ({PRODUCT_STAR_VIEW_SQL}) v
WHERE brand_name IS NOT NULL GROUP BY brand_name"""

OS_DISTRIBUTION_SQL = f"""
SELECT os, products, ((products * 2000 + total) // (total * 2)) / 10.0 AS share_pct FROM (
  SELECT os, count(*) AS products, sum(count(*)) OVER () AS total
  FROM ({PRODUCT_STAR_VIEW_SQL}) v WHERE os IS NOT NULL GROUP BY os)"""

URL_BRAND_COUNTS_SQL = f"""
SELECT {duck.url_brand('url')} AS brand, count(*) AS listings FROM listings GROUP BY 1"""

_PRICED = f"(SELECT *, {duck.price('price')} AS price_value FROM {_S} s WHERE {duck.price('price')} IS NOT NULL)"

PRICE_CHANGE_EVENTS_SQL = f"""
SELECT product_name, source, changed_at, old_price, new_price,
  CAST(100.0 * (new_price - old_price) / old_price AS DOUBLE) AS pct_change FROM (
  SELECT k AS product_name, source, crawled_at AS changed_at, price_value AS new_price,
    lag(price_value) OVER (PARTITION BY k, source ORDER BY crawled_at, loaded_at, file_name, record_no) AS old_price
  FROM (SELECT DISTINCT {_WS('product_name')} AS k, source, crawled_at, loaded_at, file_name,
          record_no, price_value FROM {_PRICED} p WHERE {_WS('product_name')} <> '')
) WHERE old_price IS NOT NULL AND old_price <> new_price"""

ARCHIVE_PRICE_CHANGES_SQL = PRICE_CHANGE_EVENTS_SQL.replace("FROM listings", "FROM archive_listings")

_MATCH = ("regexp_replace(regexp_replace(regexp_replace(lower(nfc_normalize(product_name)), "
          "'^điện thoại ', ''), '(?s)[|].*$', ''), '" + duck.WS + "+', ' ', 'g')")

CROSS_SOURCE_PRICE_GAP_SQL = f"""
SELECT match_key, count(*) AS sources, min(price) AS min_price, max(price) AS max_price,
  CAST(max(price) - min(price) AS DECIMAL(15,2)) AS gap,
  arg_min(source, (price, source)) AS cheapest_source
FROM (
  SELECT match_key, source, arg_max(price_value, (crawled_at, loaded_at, file_name, record_no)) AS price
  FROM (SELECT *, {_WS(_MATCH)} AS match_key FROM {_PRICED} p WHERE source IS NOT NULL)
  GROUP BY match_key, source)
GROUP BY match_key HAVING count(*) >= 2"""

PRICE_TREND_BY_BRAND_MONTH_SQL = f"""
SELECT brand, category, c.calendar_year_month, count(*) AS listings,
  count(DISTINCT {_WS('product_name')}) AS products, min(price_value) AS min_price,
  max(price_value) AS max_price, avg(CAST(price_value AS DOUBLE)) AS avg_price
FROM {_PRICED} p LEFT JOIN {_CAL} c ON CAST(p.crawled_at AS DATE) = c.full_date
GROUP BY 1, 2, 3"""

TOP_LISTED_PRODUCTS_SQL = f"""
SELECT source, CAST(rank AS INTEGER) AS rank, product_name, listings FROM (
  SELECT source, product_name, listings,
    row_number() OVER (PARTITION BY source ORDER BY listings DESC, product_name COLLATE C) AS rank
  FROM (SELECT source, {_WS('product_name')} AS product_name, count(*) AS listings
        FROM {_S} s GROUP BY 1, 2)
) WHERE rank <= {TOP_K}"""

PRICE_HISTORY_SQL = f"""
SELECT product_name, source, day, price, {duck.price('price')} AS price_value, listings FROM (
  SELECT {_WS('product_name')} AS product_name, source, CAST(crawled_at AS DATE) AS day,
    arg_max_null(price, (crawled_at, loaded_at, file_name, record_no)) AS price, count(*) AS listings
  FROM {_S} s WHERE {_WS('product_name')} <> '' GROUP BY 1, 2, 3)"""

ATTRIBUTE_KEY_REPORT_SQL = f"""
SELECT a.brand, a.category, a.listings, a.products, coalesce(k.brand_key, 0) AS brand_key
FROM (SELECT brand, category, count(*) AS listings, count(DISTINCT {_WS('product_name')}) AS products
      FROM {_S} s GROUP BY 1, 2) a
LEFT JOIN {duck.brand_keys()} k ON lower(a.brand) = k.brand_lc"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM listings) AS rows_read,
  (SELECT count_if({duck.junk('product_name')}) FROM listings) AS rows_dropped,
  (SELECT count(*) FROM {_S} s) AS rows_staged,
  (SELECT count(*) FROM {_CHANGES} a) AS snapshot_rows,
  (SELECT count(*) FROM {_CHANGES} a WHERE change <> 'unchanged') AS inserted,
  (SELECT count(*) FROM {_CHANGES} a WHERE change = 'changed') AS expired"""

RUN_LOG_STATE_SQL = f"""
SELECT etl_id, batch_id, process_name, status, records_inserted, records_updated, records_skipped,
  start_time, end_time, duration_s, open, error_short FROM {duck.run_rows()} r"""

STAGE_RUN_DURATIONS_SQL = f"""
SELECT process_id, any_value(process_name) AS process_name, count(*) AS runs,
  count_if(status = 'success') AS successes, count_if(status = 'failed') AS failures,
  count_if(open) AS open, avg(duration_s) AS avg_duration_s, max(duration_s) AS max_duration_s
FROM {duck.run_rows()} r GROUP BY process_id"""

LATEST_SUCCESSFUL_BATCH_SQL = """
SELECT process_id, batch_id, etl_id, start_time, end_time, records_inserted, records_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY
    CASE WHEN process_id <= 3 THEN start_time ELSE end_time END DESC NULLS LAST, etl_id DESC) AS rn
  FROM etl_log WHERE lower(status) = 'success') WHERE rn = 1"""

BATCH_FILES_SQL = """
SELECT batch_id, process_id, CAST(file_rank AS INTEGER) AS file_rank, file_name FROM (
  SELECT batch_id, process_id,
    CASE WHEN process_id = 1 THEN target_table ELSE source_table END AS file_name,
    row_number() OVER (PARTITION BY batch_id, process_id ORDER BY start_time DESC, etl_id DESC) AS file_rank
  FROM etl_log WHERE lower(status) = 'success' AND process_id IN (1, 2)) WHERE file_rank <= 2"""

UPSTREAM_STATUS_SQL = """
SELECT p.process_id, l.latest_status,
  CASE WHEN l.latest_status IS NULL THEN NULL ELSE l.latest_status = 'success' END AS ok
FROM etl_process p LEFT JOIN (
  SELECT process_id, arg_max(lower(status), (start_time, etl_id)) AS latest_status
  FROM etl_log GROUP BY process_id) l ON p.process_id = l.process_id"""

MART_STALENESS_SQL = """
SELECT dwh AS last_dwh_success, mart AS last_mart_success,
  coalesce(dwh IS NOT NULL AND (mart IS NULL OR mart < dwh), false) AS stale
FROM (SELECT max(end_time) FILTER (WHERE lower(status) = 'success' AND process_id = 4) AS dwh,
             max(end_time) FILTER (WHERE lower(status) = 'success' AND process_id = 5) AS mart
      FROM etl_log)"""

CHANGED_TABLES_SQL = """
SELECT batch_id, target_table, changed FROM (
  SELECT batch_id, target_table,
    arg_max(coalesce(records_inserted, 0) + coalesce(records_updated, 0), (start_time, etl_id)) AS changed
  FROM etl_log WHERE lower(status) = 'success' AND process_id = 4 GROUP BY 1, 2)
WHERE changed > 0"""

RUN_LOG_STREAM_STATE_SQL = """
SELECT process_id, count(*) AS runs, count_if(lower(status) = 'success') AS successes,
  sum(CASE WHEN lower(status) = 'success' THEN coalesce(records_inserted, 0) ELSE 0 END) AS records_inserted,
  sum(CASE WHEN lower(status) = 'success' THEN coalesce(records_updated, 0) ELSE 0 END) AS records_updated,
  arg_max(lower(status), (start_time, etl_id)) AS latest_status
FROM etl_log GROUP BY process_id"""

LISTING_STREAM_TO_STAGING_SQL = f"""
SELECT file_name, record_no, loaded_at, product_name, price, source, brand, category, crawled_at, date_key
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, record_no ORDER BY loaded_at) AS rn
      FROM {_S} s)
WHERE rn = 1 AND (file_name, record_no, loaded_at) IN (
  SELECT (file_name, record_no, min(loaded_at)) FROM listings GROUP BY file_name, record_no)"""

HOURLY_PRICE_WATCH_SQL = f"""
SELECT {_WS('product_name')} AS product_name, date_trunc('hour', crawled_at) AS window_start,
  count(*) AS crawls, min(price_value) AS min_price, max(price_value) AS max_price,
  arg_max(price_value, (crawled_at, loaded_at, file_name, record_no)) AS last_price
FROM (SELECT * FROM ({LISTING_STREAM_TO_STAGING_SQL}) st) t
  JOIN LATERAL (SELECT {duck.price('t.price')} AS price_value) pv ON true
WHERE price_value IS NOT NULL AND {_WS('product_name')} <> ''
GROUP BY 1, 2"""

TRANSFORM_HISTORY_RUN_SQL = f"""
SELECT d.product_id, d.url, d.product_name, d.price, d.screen_tech, d.camera_back, d.camera_front,
  d.chip, d.sim, d.network_support, d.ram, d.rom, d.battery, d.os, d.ip_rating, d.source, d.brand,
  d.category, d.crawled_at, d.date_key, d.record_hash, d.effective_start,
  CASE WHEN d.is_current = 1 AND ch.change = 'changed' THEN ch.crawled_at ELSE d.effective_end END AS effective_end,
  CASE WHEN d.is_current = 1 AND ch.change = 'changed' THEN 0 ELSE d.is_current END AS is_current,
  d.version_no
FROM product_dim d LEFT JOIN {_CHANGES} ch ON {_WS('d.product_name')} = ch.product_name
UNION ALL
SELECT i.product_id_new, i.url, i.product_name, i.price, i.screen_tech, i.camera_back, i.camera_front,
  i.chip, i.sim, i.network_support, i.ram, i.rom, i.battery, i.os, i.ip_rating, i.source, i.brand,
  i.category, i.crawled_at, c.date_sk, i.record_hash, i.crawled_at, NULL, 1,
  CAST(i.version_no_new AS INTEGER)
FROM {_INSERTED} i LEFT JOIN {_CAL} c ON CAST(i.crawled_at AS DATE) = c.full_date"""

_SPEC = ", ".join(["screen_tech", "camera_back", "camera_front", "chip", "sim", "network_support",
                   "ram", "rom", "battery", "os", "ip_rating"])

RAW_TEXT_LANDING_SQL = f"""
SELECT file_name, record_no, product_name, price, {_SPEC}, url, source FROM listings"""

_OUTPUT_NAME = (f"CASE WHEN coalesce(regexp_replace(lower(source), '{duck.WS}+', '', 'g'), '') = '' "
                f"THEN 'unknown' ELSE regexp_replace(lower(source), '{duck.WS}+', '', 'g') END")

JSON_SINK_BY_SOURCE_SQL = f"""
SELECT {_OUTPUT_NAME} AS output_name, count(*) AS records FROM listings GROUP BY 1"""

HUB_CSV_EXPORT_SQL = f"""
SELECT 'staging' AS output_name, count(*) AS rows FROM {_S} s
UNION ALL SELECT 'dim_product', count(*) FROM product_dim
UNION ALL SELECT 'dim_source', count(DISTINCT {_WS('source')}) FROM {_S} s WHERE source IS NOT NULL
UNION ALL SELECT 'dim_date', count(*) FROM {_CAL} c
UNION ALL SELECT 'dim_price_history', count(*) FROM ({PRICE_HISTORY_SQL}) ph"""

TRANSFORM_INSERT_ONLY_RUN_SQL = f"""
SELECT product_id, product_name, {duck.price('price')} AS price, source, brand, category,
  crawled_at, effective_start, effective_end, is_current, version_no FROM product_dim
UNION ALL
SELECT (SELECT max(product_id) FROM product_dim) + row_number() OVER (ORDER BY product_name COLLATE C),
  product_name, {duck.price('price')}, source, brand, category, crawled_at, crawled_at,
  CAST(NULL AS TIMESTAMP), 1, 1
FROM {_LATEST} lp
WHERE product_name NOT IN (SELECT {_WS('product_name')} FROM product_dim WHERE product_name IS NOT NULL)"""

_HIST_COLS = ["url", "price", "screen_tech", "camera_back", "camera_front", "chip", "sim",
              "network_support", "ram", "rom", "battery", "os", "ip_rating", "source", "brand",
              "category", "crawled_at", "loaded_at", "file_name", "record_no"]

SCD2_HISTORY_SQL = f"""
WITH cur AS (SELECT * FROM {duck.current_dimension()} c),
keys AS (SELECT {_WS('product_name')} AS product_name, max(version_no) AS max_version
         FROM product_dim WHERE {_WS('product_name')} <> '' GROUP BY 1),
rows AS (
  SELECT {_WS('s.product_name')} AS product_name, {", ".join("s." + c for c in _HIST_COLS)},
    CAST(s.crawled_at AS DATE) AS day
  FROM {_S} s LEFT JOIN cur ON {_WS('s.product_name')} = cur.product_name
  WHERE s.product_name IS NOT NULL AND {_WS('s.product_name')} <> ''
    AND (cur.effective_start IS NULL OR NOT (s.crawled_at < cur.effective_start))),
daily AS (
  SELECT *, {duck.record_hash()} AS record_hash FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, day
      ORDER BY crawled_at DESC NULLS LAST, loaded_at, file_name, record_no) AS rn FROM rows) r
  WHERE rn = 1),
marked AS (
  SELECT d.*, cur.product_id AS current_product_id, k.max_version,
    coalesce(lag(d.record_hash) OVER (PARTITION BY d.product_name ORDER BY d.day), cur.record_hash)
      AS prev_hash
  FROM daily d LEFT JOIN cur ON d.product_name = cur.product_name
  LEFT JOIN keys k ON d.product_name = k.product_name),
changes AS (
  SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY day) AS n,
    lead(crawled_at) OVER (PARTITION BY product_name ORDER BY day) AS next_start
  FROM marked WHERE prev_hash IS NULL OR prev_hash <> record_hash),
first_change AS (SELECT product_name, crawled_at FROM changes
                 WHERE n = 1 AND current_product_id IS NOT NULL)
SELECT d.product_id, d.product_name, d.price, d.record_hash, d.effective_start,
  CASE WHEN d.is_current = 1 AND f.product_name IS NOT NULL THEN f.crawled_at ELSE d.effective_end END
    AS effective_end,
  CASE WHEN d.is_current = 1 AND f.product_name IS NOT NULL THEN 0 ELSE d.is_current END AS is_current,
  d.version_no
FROM product_dim d LEFT JOIN first_change f ON {_WS('d.product_name')} = f.product_name
UNION ALL
SELECT (SELECT max(product_id) FROM product_dim)
    + row_number() OVER (ORDER BY day, product_name COLLATE C),
  product_name, price, record_hash, crawled_at, next_start,
  CASE WHEN next_start IS NULL THEN 1 ELSE 0 END, CAST(coalesce(max_version, 0) + n AS INTEGER)
FROM changes"""

WAREHOUSE_LOAD_SQL = f"""
SELECT 'dim_product' AS dimension,
  (SELECT count(*) FROM {_CHANGES} a WHERE change <> 'unchanged') AS inserted,
  (SELECT count(*) FROM product_dim d WHERE d.is_current = 1 AND {_WS('d.product_name')} IN
     (SELECT product_name FROM {_CHANGES} a WHERE change = 'changed')) AS updated,
  'success' AS status
UNION ALL SELECT 'dim_brand', count(*), 0, 'success' FROM (
  SELECT DISTINCT brand FROM {_S} s WHERE lower(brand) NOT IN (SELECT lower(brand_name) FROM brand_dim))
UNION ALL SELECT 'dim_category', count(DISTINCT category), 0, 'success' FROM {_S} s
UNION ALL SELECT 'dim_source', count(DISTINCT source), 0, 'success' FROM {_S} s
UNION ALL SELECT 'date_dims', count(*), 0, 'success' FROM {_CAL} c"""

_JSON_LIST = ("CASE WHEN json_valid({v}) AND json_type(({v})::JSON) = 'ARRAY' "
              "THEN CAST(({v})::JSON AS VARCHAR[]) END")

SITE_RULES_SQL = f"""
WITH active AS (SELECT site_id, site_name FROM site_config WHERE is_active = 1),
sel AS (
  SELECT site_id, selector_key AS rule_key, {_JSON_LIST.format(v='selector_values')} AS rule_values,
    priority FROM selector_config),
best AS (
  SELECT site_id, rule_key, rule_values, priority FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, rule_key ORDER BY priority DESC) AS rn
    FROM sel WHERE rule_values IS NOT NULL) WHERE rn = 1),
fld AS (
  SELECT site_id, field_name AS rule_key,
    coalesce({_JSON_LIST.format(v='mapping_keywords')}, CAST([] AS VARCHAR[])) AS rule_values,
    regex_pattern, priority FROM field_mapping)
SELECT a.site_id, a.site_name, 'selector' AS rule_kind, b.rule_key, b.rule_values,
  CAST(NULL AS VARCHAR) AS regex_pattern, CAST(b.priority AS INTEGER) AS priority
FROM active a JOIN best b ON a.site_id = b.site_id
UNION ALL
SELECT a.site_id, a.site_name, 'field', f.rule_key, f.rule_values, f.regex_pattern,
  CAST(f.priority AS INTEGER)
FROM active a JOIN fld f ON a.site_id = f.site_id"""

_DUE = """(
  SELECT coalesce(s.dwh IS NOT NULL AND (s.mart IS NULL OR s.mart < s.dwh), false)
     AND EXISTS (
       SELECT 1 FROM (
         SELECT batch_id, target_table,
           arg_max(coalesce(records_inserted, 0) + coalesce(records_updated, 0), (start_time, etl_id)) AS changed
         FROM etl_log WHERE lower(status) = 'success' AND process_id = 4 GROUP BY 1, 2) c
       WHERE c.changed > 0 AND c.target_table = 'dim_product' AND c.batch_id = (
         SELECT batch_id FROM etl_log WHERE lower(status) = 'success' AND process_id = 4
         ORDER BY end_time DESC NULLS LAST, etl_id DESC LIMIT 1))
  FROM (SELECT max(end_time) FILTER (WHERE lower(status) = 'success' AND process_id = 4) AS dwh,
               max(end_time) FILTER (WHERE lower(status) = 'success' AND process_id = 5) AS mart
        FROM etl_log) s
)"""

_MART_COLS = ("product_id, product_name, brand_key, category, price, cpu, ram, storage, os, "
              "screen_size, battery, date_collected, date_key, expired_dt")

MART_REFRESH_SQL = f"""
WITH cutoff AS (SELECT max(date_collected) AS t FROM mart_product),
src AS (
  SELECT p.* FROM ({MART_PROJECTION_SQL}) p
  WHERE (SELECT t FROM cutoff) IS NULL OR p.date_collected >= (SELECT t FROM cutoff)
     OR p.expired_dt >= (SELECT t FROM cutoff))
SELECT {_MART_COLS} FROM mart_product WHERE NOT {_DUE}
UNION ALL
SELECT {_MART_COLS} FROM src WHERE {_DUE}
UNION ALL
SELECT {_MART_COLS} FROM mart_product
WHERE {_DUE} AND product_id NOT IN (SELECT product_id FROM src)"""

LISTING_LIFETIME_SQL = f"""
SELECT {_WS('product_name')} AS product_name, source, min(CAST(crawled_at AS DATE)) AS first_day,
  max(CAST(crawled_at AS DATE)) AS last_day, count(DISTINCT CAST(crawled_at AS DATE)) AS days_listed,
  count(*) AS listings
FROM {_S} s WHERE {_WS('product_name')} <> '' GROUP BY 1, 2"""

SPEC_VALUE_CONFLICTS_SQL = f"""
SELECT match_key, day, field, list_sort(list_distinct(flatten(list(own)))) AS "values", count(*) AS sources
FROM (
  SELECT match_key, day, field, source, list_sort(list(DISTINCT value)) AS own
  FROM (
    SELECT {_WS(_MATCH)} AS match_key, CAST(crawled_at AS DATE) AS day, source,
      u.field, lower({_WS('u.value')}) AS value
    FROM {_S} s, LATERAL (VALUES ('ram', s.ram), ('rom', s.rom), ('chip', s.chip)) u(field, value)
    WHERE source IS NOT NULL AND u.value IS NOT NULL)
  WHERE match_key <> ''
  GROUP BY 1, 2, 3, 4)
GROUP BY 1, 2, 3 HAVING count(DISTINCT own) > 1"""
