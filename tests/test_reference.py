"""Each job against its DuckDB reference statement, on the small tables and the odd ones.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

import pytest

from reference import compare, data_dir
from vitrine import jobs

PAIRS = {
    "stage_listings": (jobs.stage_listings, jobs.STAGE_LISTINGS_SQL),
    "junk_filter": (jobs.junk_filter, jobs.JUNK_FILTER_SQL),
    "null_tokens": (jobs.null_tokens, jobs.NULL_TOKENS_SQL),
    "brand_from_name": (jobs.brand_from_name_job, jobs.BRAND_FROM_NAME_SQL),
    "category_from_name": (jobs.category_from_name_job, jobs.CATEGORY_FROM_NAME_SQL),
    "price_normalize": (jobs.price_normalize, jobs.PRICE_NORMALIZE_SQL),
    "mart_price": (jobs.mart_price_job, jobs.MART_PRICE_SQL),
    "crawl_stamp": (jobs.crawl_stamp, jobs.CRAWL_STAMP_SQL),
    "date_key_normalize": (jobs.date_key_normalize, jobs.DATE_KEY_NORMALIZE_SQL),
    "record_hash": (jobs.record_hash_job, jobs.RECORD_HASH_SQL),
    "snapshot_for_date": (jobs.snapshot_for_date, jobs.SNAPSHOT_FOR_DATE_SQL),
    "staging_type_check": (jobs.staging_type_check, jobs.STAGING_TYPE_CHECK_SQL),
    "field_completeness": (jobs.field_completeness, jobs.FIELD_COMPLETENESS_SQL),
    "duplicate_listing_report": (jobs.duplicate_listing_report, jobs.DUPLICATE_LISTING_REPORT_SQL),
    "product_slug_key": (jobs.product_slug_key, jobs.PRODUCT_SLUG_KEY_SQL),
    "attribute_dimensions": (jobs.attribute_dimensions, jobs.ATTRIBUTE_DIMENSIONS_SQL),
    "raw_text_landing": (jobs.raw_text_landing, jobs.RAW_TEXT_LANDING_SQL),
    "json_sink_by_source": (jobs.json_sink_by_source, jobs.JSON_SINK_BY_SOURCE_SQL),
    "hub_csv_export": (jobs.hub_csv_export, jobs.HUB_CSV_EXPORT_SQL),
    "transform_insert_only_run": (jobs.transform_insert_only_run, jobs.TRANSFORM_INSERT_ONLY_RUN_SQL),
    "scd2_history": (jobs.scd2_history, jobs.SCD2_HISTORY_SQL),
    "replay_daily_snapshots": (jobs.replay_daily_snapshots, jobs.SCD2_HISTORY_SQL),
    "warehouse_load": (jobs.warehouse_load, jobs.WAREHOUSE_LOAD_SQL),
    "site_rules": (jobs.site_rules, jobs.SITE_RULES_SQL),
    "mart_refresh": (jobs.mart_refresh, jobs.MART_REFRESH_SQL),
    "snapshot_stream_scd2": (jobs.snapshot_stream_scd2, jobs.TRANSFORM_HISTORY_RUN_SQL),
    "spec_value_conflicts": (jobs.spec_value_conflicts, jobs.SPEC_VALUE_CONFLICTS_SQL),
    "listing_lifetime": (jobs.listing_lifetime, jobs.LISTING_LIFETIME_SQL),
    "crawl_file_quality": (jobs.crawl_file_quality, jobs.CRAWL_FILE_QUALITY_SQL),
    "date_key_lookup": (jobs.date_key_lookup, jobs.DATE_KEY_LOOKUP_SQL),
    "date_key_misses": (jobs.date_key_misses, jobs.DATE_KEY_MISSES_SQL),
    "date_key_resync": (jobs.date_key_resync, jobs.DATE_KEY_RESYNC_SQL),
    "latest_per_product": (jobs.latest_per_product, jobs.LATEST_PER_PRODUCT_SQL),
    "current_dimension": (jobs.current_dimension, jobs.CURRENT_DIMENSION_SQL),
    "change_detection": (jobs.change_detection, jobs.CHANGE_DETECTION_SQL),
    "change_summary": (jobs.change_summary, jobs.CHANGE_SUMMARY_SQL),
    "change_sample": (jobs.change_sample, jobs.CHANGE_SAMPLE_SQL),
    "surrogate_keys": (jobs.surrogate_keys, jobs.SURROGATE_KEYS_SQL),
    "scd2_merge": (jobs.scd2_merge, jobs.SCD2_MERGE_SQL),
    "transform_history_run": (jobs.transform_history_run, jobs.TRANSFORM_HISTORY_RUN_SQL),
    "insert_only_merge": (jobs.insert_only_merge, jobs.INSERT_ONLY_MERGE_SQL),
    "late_listing_quarantine": (jobs.late_listing_quarantine, jobs.LATE_LISTING_QUARANTINE_SQL),
    "brand_key_lookup": (jobs.brand_key_lookup, jobs.BRAND_KEY_LOOKUP_SQL),
    "mart_projection": (jobs.mart_projection, jobs.MART_PROJECTION_SQL),
    "incremental_extract": (jobs.incremental_extract, jobs.INCREMENTAL_EXTRACT_SQL),
    "mart_upsert": (jobs.mart_upsert, jobs.MART_UPSERT_SQL),
    "product_star_view": (jobs.product_star_view, jobs.PRODUCT_STAR_VIEW_SQL),
    "product_report": (jobs.product_report, jobs.PRODUCT_STAR_VIEW_SQL),
    "products_by_brand": (jobs.products_by_brand, jobs.PRODUCTS_BY_BRAND_SQL),
    "os_distribution": (jobs.os_distribution, jobs.OS_DISTRIBUTION_SQL),
    "url_brand_counts": (jobs.url_brand_counts, jobs.URL_BRAND_COUNTS_SQL),
    "price_change_events": (jobs.price_change_events, jobs.PRICE_CHANGE_EVENTS_SQL),
    "archive_price_changes": (jobs.archive_price_changes, jobs.ARCHIVE_PRICE_CHANGES_SQL),
    "cross_source_price_gap": (jobs.cross_source_price_gap, jobs.CROSS_SOURCE_PRICE_GAP_SQL),
    "price_trend_by_brand_month": (jobs.price_trend_by_brand_month, jobs.PRICE_TREND_BY_BRAND_MONTH_SQL),
    "top_listed_products": (jobs.top_listed_products, jobs.TOP_LISTED_PRODUCTS_SQL),
    "price_history": (jobs.price_history, jobs.PRICE_HISTORY_SQL),
    "attribute_key_report": (jobs.attribute_key_report, jobs.ATTRIBUTE_KEY_REPORT_SQL),
    "stage_row_counts": (jobs.stage_row_counts, jobs.STAGE_ROW_COUNTS_SQL),
    "run_log_state": (jobs.run_log_state, jobs.RUN_LOG_STATE_SQL),
    "stage_run_durations": (jobs.stage_run_durations, jobs.STAGE_RUN_DURATIONS_SQL),
    "latest_successful_batch": (jobs.latest_successful_batch, jobs.LATEST_SUCCESSFUL_BATCH_SQL),
    "batch_files": (jobs.batch_files, jobs.BATCH_FILES_SQL),
    "upstream_status": (jobs.upstream_status, jobs.UPSTREAM_STATUS_SQL),
    "mart_staleness": (jobs.mart_staleness, jobs.MART_STALENESS_SQL),
    "changed_tables": (jobs.changed_tables, jobs.CHANGED_TABLES_SQL),
    "run_log_stream_state": (jobs.run_log_stream_state, jobs.RUN_LOG_STREAM_STATE_SQL),
    "listing_stream_to_staging": (jobs.listing_stream_to_staging, jobs.LISTING_STREAM_TO_STAGING_SQL),
    "hourly_price_watch": (jobs.hourly_price_watch, jobs.HOURLY_PRICE_WATCH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference(spark, folder, name):
    job, sql = PAIRS[name]
    base = data_dir(folder)
    ok, message = compare(job(spark, base), base, sql)
    assert ok, message
