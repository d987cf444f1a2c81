"""Warehouse and mart stages: attribute dimensions, the five-dimension load, mart refresh, report.

All merges compute the next table as a DataFrame and write it to a new
path; counts are computed from the labelled inputs, not by re-reading the
target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.fingerprint import record_hash
from vitrine.operators import calendar as cal
from vitrine.operators import dimensions as dims
from vitrine.operators import mart
from vitrine.operators import runlog
from vitrine.operators import staging
from vitrine.operators.sequence import number_rows
from vitrine.plans.control_log import FAILED, SUCCESS, ControlLog

ATTRIBUTE_DIMENSIONS: tuple[str, ...] = ("brand", "category", "source")
# Types of staging columns that hold no text.
ADDED_TYPES = {"crawled_at": "timestamp_ntz", "date_key": "bigint", "record_no": "int", "loaded_at": "timestamp_ntz"}
VERSION_COLUMNS: tuple[str, ...] = ("record_hash", "effective_start", "effective_end",
                                    "is_current", "version_no")


def attribute_dimensions(staged: DataFrame, brand_dim: DataFrame,
                         existing: DataFrame | None = None) -> DataFrame:
    """Brand, category and source dimensions extended with values first seen in staging.

    ``existing`` rows (dimension, value_key, value_name) default to the brand
    dimension for brands and nothing for the others. Values are compared
    ignoring case; new values get keys after the dimension's largest key in
    code point order of the value.
    """
    if existing is None:
        existing = brand_dim.select(F.lit("brand").alias("dimension"),
                                    F.col("brand_key").alias("value_key"),
                                    F.col("brand_name").alias("value_name"))
    values = None
    for name in ATTRIBUTE_DIMENSIONS:
        part = staged.select(F.lit(name).alias("dimension"), F.col(name).alias("value_name")) \
            .filter(F.col("value_name").isNotNull())
        values = part if values is None else values.unionByName(part)
    values = values.distinct()
    known = existing.select("dimension", F.lower("value_name").alias("_lc")).distinct()
    new = values.join(known, (values["dimension"] == known["dimension"])
                      & (F.lower(values["value_name"]) == known["_lc"]), "left_anti")
    bases = existing.groupBy("dimension").agg(F.max("value_key").alias("_base"))
    new = new.join(bases, "dimension", "left").withColumn("_base", F.coalesce("_base", F.lit(0)))
    numbered = number_rows(new, ["value_name"], "value_key", start=F.col("_base") + 1,
                           group_by=["dimension"])
    return existing.select("dimension", F.col("value_key").cast("bigint"), "value_name") \
        .unionByName(numbered.select("dimension", "value_key", "value_name"))


def evolve_dimension(dim: DataFrame, staging_columns: Sequence[str]) -> DataFrame:
    """Widen a dimension to staging's columns plus the version columns, keeping every row.

    Staging columns it lacks are added as NULL; a missing ``is_current`` is 1
    for open versions; a missing ``version_no`` is the rank of the version's
    start within its product; a missing ``record_hash`` is computed from the
    row with the added columns counted as empty.
    """
    have = set(dim.columns)
    added = [c for c in staging_columns if c not in have]
    out = dim
    for c in added:
        out = out.withColumn(c, F.lit(None).cast(ADDED_TYPES.get(c, "string")))
    if "is_current" not in have:
        out = out.withColumn("is_current", F.when(F.col("effective_end").isNull(), 1).otherwise(0))
    if "version_no" not in have:
        w = Window.partitionBy("product_name").orderBy("effective_start", "product_id")
        out = out.withColumn("version_no", F.row_number().over(w))
    if "record_hash" not in have:
        out = out.withColumn("record_hash", record_hash())
    leading = [c for c in dim.columns if c not in staging_columns and c not in VERSION_COLUMNS]
    ordered = leading + [c for c in staging_columns] + [c for c in VERSION_COLUMNS
                                                        if c not in staging_columns]
    rest = [c for c in out.columns if c not in ordered]
    return out.select(*ordered, *rest)


def load_warehouse(staged: DataFrame, dim: DataFrame, brand_dim: DataFrame, workspace: str,
                   log: ControlLog | None = None, date_dim: DataFrame | None = None,
                   calendar_range: tuple[dt.date, dt.date] = (cal.CALENDAR_START,
                                                               cal.CALENDAR_END)) -> DataFrame:
    """Merge the product, brand, category, source and date dimensions; one row per dimension.

    A failing dimension is reported as 'failed' with zero counts and does
    not stop the others. Products expose ``effective_end`` as ``expiry_date``.
    """
    spark = staged.sparkSession
    calendar = cal.date_dimension(spark, *calendar_range)
    days = cal.calendar_days(*calendar_range)
    results = []

    def run(name: str, source: str, work) -> None:
        etl_id = log.start(runlog.LOAD_WAREHOUSE, source, name) if log else None
        try:
            inserted, updated = work()
            results.append((name, inserted, updated, SUCCESS))
            if log:
                log.finish(etl_id, SUCCESS, inserted, updated, 0)
        except Exception as exc:
            results.append((name, 0, 0, FAILED))
            if log:
                log.finish(etl_id, FAILED, 0, 0, 0, str(exc))

    def products():
        latest = dims.latest_per_product(staging.snapshot_for_date(staged))
        merged, labelled = dims.scd2_merge(dim, latest, calendar, days)
        inserted = int(dims.merge_counts(labelled).first()["inserted"])
        closed = dims.closed_versions(dim, labelled)
        merged.withColumn("expiry_date", F.col("effective_end")) \
            .write.mode("errorifexists").parquet(f"{workspace}/dim_product")
        labelled.unpersist()
        return inserted, closed

    attrs = {}

    def attribute(name: str):
        def work():
            if "all" not in attrs:
                table = attribute_dimensions(staged, brand_dim)
                table.write.mode("errorifexists").parquet(f"{workspace}/attribute_dims")
                attrs["all"] = spark.read.parquet(f"{workspace}/attribute_dims")
            table = attrs["all"].filter(F.col("dimension") == name)
            before = brand_dim.count() if name == "brand" else 0
            return table.count() - before, 0
        return work

    def dates():
        target = date_dim if date_dim is not None else calendar.limit(0)
        new = calendar.join(target.select("date_sk"), "date_sk", "left_anti")
        table = target.unionByName(new)
        table.write.mode("errorifexists").parquet(f"{workspace}/date_dims")
        return new.count(), 0

    run("dim_product", "stg_product", products)
    run("dim_brand", "stg_brand", attribute("brand"))
    run("dim_category", "stg_category", attribute("category"))
    run("dim_source", "stg_source", attribute("source"))
    run("date_dims", "date_dims", dates)
    return spark.createDataFrame(results, "dimension string, inserted bigint, updated bigint, "
                                          "status string")


def mart_cutoff(mart_table: DataFrame) -> dt.datetime | None:
    """Newest collection time already in the mart (one scalar), None when empty."""
    return mart_table.agg(F.max("date_collected")).first()[0]


def refresh_due(etl_log: DataFrame) -> bool:
    """True when the mart is stale and the latest warehouse batch changed dim_product."""
    stale = runlog.mart_staleness(etl_log).first()["stale"]
    if not stale:
        return False
    latest = runlog.latest_successful_batch(etl_log).filter(
        F.col("process_id") == runlog.LOAD_WAREHOUSE).select("batch_id").first()
    if latest is None:
        return False
    changed = runlog.changed_tables(etl_log).filter(
        (F.col("batch_id") == latest["batch_id"]) & (F.col("target_table") == "dim_product"))
    return not changed.isEmpty()


def refresh_mart(dim: DataFrame, brand_dim: DataFrame, mart_table: DataFrame,
                 etl_log: DataFrame, workspace: str, cutoff: dt.datetime | None = None,
                 log: ControlLog | None = None, force: bool = False,
                 mart_brands: DataFrame | None = None, mart_dates: DataFrame | None = None) -> DataFrame:
    """The product mart after an incremental refresh, or unchanged when none is due.

    Order: brand, then date, then product. Brands and calendar days are
    upserted into the mart's own tables (none yet: new ones), written as
    mart_brand and mart_date beside mart_product. Each table gets a
    LoadDatamarts log row with its counts, and the start row is dropped when
    nothing ran.
    """
    spark = dim.sparkSession
    etl_id = log.start(runlog.LOAD_MARTS, "dim_product", "dim_product") if log else None
    if not force and not refresh_due(etl_log):
        if log:
            log.delete_open(etl_id)
        return mart_table
    if log:
        log.delete_open(etl_id)

    def upsert(name: str, target: DataFrame, source: DataFrame, key: str, newest: str, table: str) -> None:
        t = log.start(runlog.LOAD_MARTS, name, name) if log else None
        merged, counts = mart.mart_upsert(target, source, key, newest)
        merged.write.mode("errorifexists").parquet(f"{workspace}/{table}")
        if log:
            c = counts.first()
            log.finish(t, SUCCESS, int(c["inserted"]), int(c["updated"]), 0)

    dates = cal.date_dimension(spark)
    upsert("dim_brand", brand_dim.limit(0) if mart_brands is None else mart_brands, brand_dim,
           "brand_key", "brand_name", "mart_brand")
    upsert("date_dims", dates.limit(0) if mart_dates is None else mart_dates, dates,
           "date_sk", "full_date", "mart_date")
    since = cutoff if cutoff is not None else mart_cutoff(mart_table)
    delta = dim if since is None else mart.incremental_extract(dim, since)
    source = mart.mart_projection(delta, brand_dim)
    upsert("dim_product", mart_table, source, "product_id", "date_collected", "mart_product")
    return spark.read.parquet(f"{workspace}/mart_product")


MART_TABLES: tuple[str, ...] = ("dim_brand", "date_dims", "dim_product")


def refresh_mart_batch(dim: DataFrame, brand_dim: DataFrame, mart_table: DataFrame, etl_log: DataFrame,
                       workspace: str, log: ControlLog, batch_id: str | None = None) -> DataFrame:
    """Refresh the mart tables that one warehouse batch changed, whether or not the mart is stale.

    Without ``batch_id`` it is the batch that changed most of them, the latest
    of equals. One row per table with its counts: tables the batch left alone
    are 'skipped', and a failing one does not stop the others. Only tables
    with loaded rows are logged.
    """
    changed = runlog.changed_tables(etl_log).filter(F.col("target_table").isin(*MART_TABLES))
    if batch_id is None:
        most = changed.groupBy("batch_id").count().orderBy(F.desc("count"), F.desc("batch_id")).first()
        batch_id = most["batch_id"] if most else None
    due = {r["target_table"] for r in changed.filter(F.col("batch_id") == batch_id).collect()}
    dates = cal.date_dimension(dim.sparkSession)

    def products() -> DataFrame:
        since = mart_cutoff(mart_table)
        return mart.mart_projection(dim if since is None else mart.incremental_extract(dim, since), brand_dim)

    loads = {"dim_brand": (brand_dim.limit(0), lambda: brand_dim, "brand_key", "brand_name", "mart_brand"),
             "date_dims": (dates.limit(0), lambda: dates, "date_sk", "full_date", "mart_date"),
             "dim_product": (mart_table, products, "product_id", "date_collected", "mart_product")}
    results = []
    for name in MART_TABLES:
        status, inserted, updated = "skipped", 0, 0
        if name in due:
            target, source, key, newest, table = loads[name]
            etl_id = log.start(runlog.LOAD_MARTS, name, name)
            try:
                merged, counts = mart.mart_upsert(target, source(), key, newest)
                merged.write.mode("errorifexists").parquet(f"{workspace}/{table}")
                inserted, updated = (int(n) for n in counts.select("inserted", "updated").first())
                status = SUCCESS
                if inserted or updated:
                    log.finish(etl_id, SUCCESS, inserted, updated, 0)
                else:
                    log.delete_open(etl_id)
            except Exception as exc:
                status = FAILED
                log.fail_open(str(exc))
        results.append((name, status, inserted, updated))
    return dim.sparkSession.createDataFrame(results, "table_name string, status string, inserted bigint, updated bigint")


def transformed_batch_files(etl_log: DataFrame, batch_id: str) -> DataFrame | None:
    """The crawl files of a batch (file_name), or None unless its latest Transform run succeeded."""
    batch = etl_log.filter(F.col("batch_id") == batch_id)
    latest = batch.filter(F.col("process_id") == runlog.TRANSFORM).agg(
        F.max_by(runlog.is_success(), F.struct("start_time", "etl_id")).alias("ok")).first()
    if not latest["ok"]:
        return None
    return batch.filter((F.col("process_id") == runlog.EXTRACT) & runlog.is_success()).select(
        F.col("target_table").alias("file_name")).distinct()


def build_product_report(mart_table: DataFrame, brand_dim: DataFrame, workspace: str,
                         current_only: bool = False) -> DataFrame:
    """The report rows (star view), with brand counts and OS shares written beside them."""
    spark = mart_table.sparkSession
    star = mart.product_star_view(mart_table, brand_dim, cal.date_dimension(spark),
                                  cal.calendar_days(), current_only)
    path = f"{workspace}/product_star_view"
    star.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path)
    mart.products_by_brand(rows).write.mode("errorifexists").parquet(f"{workspace}/products_by_brand")
    mart.os_distribution(rows).write.mode("errorifexists").parquet(f"{workspace}/os_distribution")
    return rows
