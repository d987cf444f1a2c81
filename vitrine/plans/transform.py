"""The transform stage: raw listings to staging to the versioned product dimension.

Two load modes exist:

- history (:func:`run_history_transform`): the snapshot's newest row per
  product is merged as a slowly changing dimension of type 2, closing
  changed versions and inserting successors;
- insert-only (:func:`run_insert_only_transform`): only product names the
  dimension has never held are appended, and prices are stored parsed.

Each run writes staging and the next dimension to new paths below a
workspace folder and never overwrites a table it reads, so a failed or
repeated run leaves earlier tables intact. Counts are logged per stage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_crawl_date
from vitrine.functions.price import price_value
from vitrine.operators import calendar as cal
from vitrine.operators import catalogue
from vitrine.operators import dimensions as dims
from vitrine.operators import runlog
from vitrine.operators import staging
from vitrine.operators.combine import one_row
from vitrine.plans.control_log import FAILED, SUCCESS, ControlLog
from vitrine.sources.tables import attempt_path


@dataclass
class TransformResult:
    staging: DataFrame
    dimension: DataFrame | None
    counts: dict[str, int]


def stage_row_counts(listings: DataFrame, dim: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Row counts through one full history transform run (no day filter)."""
    read = listings.agg(
        F.count("*").alias("rows_read"),
        F.count_if(staging.is_junk_name("product_name")).alias("rows_dropped"),
    )
    staged = staging.stage_listings(listings, run_time)
    latest = dims.latest_per_product(staging.snapshot_for_date(staged))
    labelled = dims.label_changes(latest, dims.dimension_keys(dim))
    snap = labelled.agg(
        F.count("*").alias("snapshot_rows"),
        F.count_if(F.col("change") != dims.UNCHANGED).alias("inserted"),
        F.count_if(F.col("change") == dims.CHANGED).alias("expired"),
    )
    counts = one_row([read, snap], ("rows_read", "rows_dropped", "snapshot_rows",
                                    "inserted", "expired"))
    return counts.select(
        "rows_read", "rows_dropped",
        (F.col("rows_read") - F.col("rows_dropped")).alias("rows_staged"),
        "snapshot_rows", "inserted", "expired")


def resync_date_keys(staged: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """Staged rows with ``date_key`` replaced by the calendar key of the crawl day (NULL if none)."""
    cal_side = cal.calendar_side(calendar.select(F.col("full_date").alias("_day"),
                                                 F.col("date_sk").alias("_sk")), days)
    joined = staged.join(cal_side, F.to_date(staged["crawled_at"]) == cal_side["_day"], "left")
    return joined.withColumn("date_key", F.col("_sk")).drop("_day", "_sk")


def write_staging(staged: DataFrame, path: str) -> DataFrame:
    """Replace staging in one write at ``path`` and return the written table."""
    staged.write.mode("errorifexists").parquet(path)
    return staged.sparkSession.read.parquet(path)


def run_staging(listings: DataFrame, run_time: dt.datetime, path: str,
                log: ControlLog | None = None) -> DataFrame:
    """Stage raw listings into ``path`` in one write; log staged rows and junk rows dropped."""
    etl_id = log.start(runlog.TRANSFORM, "general", "stg_products") if log else None
    try:
        written = write_staging(staging.stage_listings(listings, run_time), path)
        staged_rows = written.count()
        # Row counts of Parquet files come from their footers; no column is read.
        junk = listings.count() - staged_rows
        if log:
            log.finish(etl_id, SUCCESS, staged_rows, 0, junk)
        return written
    except Exception as exc:
        if log:
            log.fail_open(str(exc))
        raise


def replace_dimension(merged: DataFrame, labelled: DataFrame, path: str,
                      log: ControlLog | None = None) -> DataFrame:
    """Write the merged dimension as a new table (closings and inserts land together).

    Returns the written table; inserted (new + changed) and expired (changed)
    counts go to the log.
    """
    etl_id = log.start(runlog.LOAD_WAREHOUSE, "stg_products", "dim_product") if log else None
    counts = _first_row(dims.merge_counts(labelled))
    merged.write.mode("errorifexists").parquet(path)
    labelled.unpersist()
    if log:
        log.finish(etl_id, SUCCESS, counts["inserted"], counts["expired"], 0)
    return merged.sparkSession.read.parquet(path)


def append_dimension(dim: DataFrame, rows: DataFrame, path: str,
                     log: ControlLog | None = None) -> DataFrame:
    """Write the dimension with ``rows`` appended as a new table; returns the appended rows."""
    etl_id = log.start(runlog.TRANSFORM, "stg_products", "dim_product") if log else None
    rows_path = f"{path}_appended"
    rows.write.mode("errorifexists").parquet(rows_path)
    appended = rows.sparkSession.read.parquet(rows_path)
    aligned = appended.select(*[
        F.col(c) if c in appended.columns else F.lit(None).cast(dim.schema[c].dataType).alias(c)
        for c in dims.DIM_COLUMNS])
    dim.select(*dims.DIM_COLUMNS).unionByName(aligned).write.mode("errorifexists").parquet(path)
    if log:
        log.finish(etl_id, SUCCESS, appended.count(), 0, 0)
    return appended


def quarantine_late_rows(staged: DataFrame, dim: DataFrame, late_path: str, on_time_path: str
                         ) -> tuple[DataFrame, DataFrame]:
    """Write late staged rows to a quarantine table and the others to ``on_time_path``."""
    late = dims.late_listing_quarantine(staged, dim)
    late.write.mode("errorifexists").parquet(late_path)
    dims.without_late_rows(staged, dim).write.mode("errorifexists").parquet(on_time_path)
    spark = staged.sparkSession
    return spark.read.parquet(late_path), spark.read.parquet(on_time_path)


def _first_row(df: DataFrame) -> dict[str, int]:
    row = df.first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


def run_history_transform(listings: DataFrame, dim: DataFrame, run_time: dt.datetime,
                          workspace: str, day: dt.date | None = None, stage_only: bool = False,
                          log: ControlLog | None = None,
                          calendar_range: tuple[dt.date, dt.date] = (cal.CALENDAR_START,
                                                                      cal.CALENDAR_END)
                          ) -> TransformResult:
    """One daily history run: stage, key to the calendar, snapshot and merge.

    Writes ``<workspace>/staging`` and ``<workspace>/dim_product``. With
    ``stage_only`` it stops after staging. On error, runs still open in
    ``log`` are marked failed and the error is raised again.
    """
    spark = listings.sparkSession
    calendar = cal.date_dimension(spark, *calendar_range)
    days = cal.calendar_days(*calendar_range)
    etl_id = log.start(runlog.TRANSFORM, "general", "stg_products") if log else None
    try:
        counts: dict[str, int] = {}
        staged = staging.stage_listings(listings, run_time)
        keyed = resync_date_keys(staged, calendar, days)
        written = write_staging(keyed, f"{workspace}/staging")
        counts.update(_first_row(written.agg(
            F.count("*").alias("rows_staged"),
            F.count_if(F.col("date_key").isNull()).alias("date_key_misses"))))
        if log:
            log.finish(etl_id, SUCCESS, counts["rows_staged"], 0, 0)
        if stage_only:
            return TransformResult(written, None, counts)

        etl_id = log.start(runlog.LOAD_WAREHOUSE, "stg_products", "dim_product") if log else None
        latest = dims.latest_per_product(staging.snapshot_for_date(written, day))
        merged, labelled = dims.scd2_merge(dim, latest, calendar, days)
        counts.update(_first_row(dims.merge_counts(labelled)))
        path = f"{workspace}/dim_product"
        merged.write.mode("errorifexists").parquet(path)
        labelled.unpersist()
        if log:
            log.finish(etl_id, SUCCESS, counts["inserted"], counts["expired"], 0)
        return TransformResult(written, spark.read.parquet(path), counts)
    except Exception as exc:
        if log:
            log.fail_open(str(exc))
        raise


def preview_load(listings: DataFrame, dim: DataFrame, run_time: dt.datetime, workspace: str,
                 day: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """What loading one crawl day, or all of them, would add or change: (products, counts).

    Staging and the counts are written to ``workspace``; the dimension is left alone.
    """
    staged = write_staging(staging.stage_listings(listings, run_time), f"{workspace}/staging")
    latest = dims.latest_per_product(staging.snapshot_for_date(staged, day))
    path = f"{workspace}/change_summary"
    dims.change_summary(latest, dim).write.mode("errorifexists").parquet(path)
    return catalogue.load_preview(latest, dim), listings.sparkSession.read.parquet(path)


def backfill_late_crawls(listings: DataFrame, dim: DataFrame, run_time: dt.datetime, workspace: str) -> DataFrame:
    """Fold late crawls into the history of ``dim``; returns the new dimension, written to ``workspace``.

    Rows without a readable crawl date have no place in it and are set aside in ``undated_rows``.
    """
    spark = listings.sparkSession
    dated = parse_crawl_date("crawl_date").isNotNull()
    listings.filter(~dated).write.mode("errorifexists").parquet(f"{workspace}/undated_rows")
    staged = staging.stage_listings(listings.filter(dated), run_time)
    merged = catalogue.backfill_late_crawls(dim, staging.snapshot_for_date(staged), cal.date_dimension(spark),
                                            cal.calendar_days())
    merged.write.mode("errorifexists").parquet(f"{workspace}/dim_product")
    return spark.read.parquet(f"{workspace}/dim_product")


def run_insert_only_transform(listings: DataFrame, dim: DataFrame, etl_log: DataFrame,
                              processes: DataFrame, run_time: dt.datetime, workspace: str,
                              log: ControlLog | None = None) -> TransformResult:
    """The insert-only variant: parsed prices in staging, only unseen names appended.

    The run starts only when the latest Load_Staging run succeeded (an empty
    log passes). The result is every dimension row plus the appended ones,
    with ``price`` parsed on every row.
    """
    gate = runlog.upstream_status(etl_log, processes).filter(
        F.col("process_id") == runlog.LOAD_STAGING).select("ok").first()
    if gate is not None and gate["ok"] is False:
        raise RuntimeError("the latest Load_Staging run did not succeed")
    spark = listings.sparkSession
    etl_id = log.start(runlog.TRANSFORM, "general", "dim_product") if log else None
    try:
        staged = staging.stage_listings(listings, run_time)
        typed = write_staging(staged.withColumn("price", price_value("price")),
                              f"{workspace}/staging")
        latest = dims.latest_per_product(staging.snapshot_for_date(staged))
        added = dims.insert_only_rows(latest, dim)
        rows = added.select(
            *[F.col(c) if c in added.columns else F.lit(None).cast(dim.schema[c].dataType).alias(c)
              for c in dims.DIM_COLUMNS])
        result = dim.select(*dims.DIM_COLUMNS).unionByName(rows) \
            .withColumn("price", price_value("price"))
        path = f"{workspace}/dim_product"
        result.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        inserted = written.count() - dim.count()
        if log:
            log.finish(etl_id, SUCCESS, inserted, 0, 0)
        return TransformResult(typed, written, {"inserted": inserted})
    except Exception as exc:
        if log:
            log.fail_open(str(exc))
        raise


def crawl_days(staged: DataFrame) -> list[dt.date]:
    """Distinct crawl days, ascending; one value per day reaches the driver."""
    rows = staged.select(F.to_date("crawled_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def finished_days(log: ControlLog) -> dict[dt.date, str]:
    """Days whose load is logged as successful, with the dimension that holds each."""
    runs = log.table().filter((F.col("process_id") == runlog.TRANSFORM) & (F.col("status") == SUCCESS)
                              & F.col("target_table").contains("#")).select("target_table").collect()
    loads = (r["target_table"].split("#") for r in runs)
    return {dt.date.fromisoformat(day): table for table, day in loads}


def replay_daily_snapshots(listings: DataFrame, dim: DataFrame, run_time: dt.datetime,
                           workspace: str, log: ControlLog, days_per_run: int = 31,
                           before_logging: Callable[[dt.date], None] | None = None,
                           calendar_range: tuple[dt.date, dt.date] = (cal.CALENDAR_START,
                                                                       cal.CALENDAR_END)
                           ) -> DataFrame:
    """The dimension after applying every crawl day's snapshot in day order.

    Each day is a load of its own: its log entry, written once, publishes it.
    Days are computed in runs of consecutive crawl days; the one-pass history
    merge gives the same versions and ids as merging each day separately (ids
    ranked by day, then name), and says which day changed what. Every run writes
    the dimension anew, so the first has ``days_per_run`` days and each later one
    twice as many as the one before: few copies are written, however long the
    history, and a failed run costs little more than what was done before it.
    A restart goes on with runs as long as if it had not been stopped.
    So a restart goes on from the last logged day even if that day's run was
    stopped later on: what later days left in the written dimension is undone
    by :func:`dimensions.as_of_load`, and folders without a success marker are
    passed over.

    ``before_logging`` is called with each day once its data is written. If it
    raises, the days before are logged, the day itself is not, and the replay
    stops.
    """
    spark = listings.sparkSession
    calendar = cal.date_dimension(spark, *calendar_range)
    days_total = cal.calendar_days(*calendar_range)
    staged_path, complete = attempt_path(spark, f"{workspace}/staging")
    if complete:
        # A restart: staging was written by the interrupted run.
        written = spark.read.parquet(staged_path)
    else:
        written = write_staging(staging.stage_listings(listings, run_time), staged_path)

    finished = finished_days(log)
    current = dim
    if finished:
        last = max(finished)
        current = dims.as_of_load(spark.read.parquet(f"{workspace}/{finished[last]}"), last)
    pending = [d for d in crawl_days(written) if not finished or d > last]
    length = len(finished) + days_per_run
    while pending:
        days, pending = pending[:length], pending[length:]
        length *= 2
        started = dt.datetime.now().replace(tzinfo=None)
        ready: list[dt.date] = []
        counts: dict[dt.date, tuple[int, int, int]] = {}
        table = f"dim_product@{days[-1].isoformat()}-{uuid.uuid4().hex[:8]}"
        try:
            rows = staging.snapshot_for_date(written).filter(
                F.to_date("crawled_at").between(F.lit(days[0]), F.lit(days[-1])))
            merged, _ = dims.scd2_history(current, rows, calendar, days_total, track_days=True)
            merged.write.mode("errorifexists").parquet(f"{workspace}/{table}")
            tracked = spark.read.parquet(f"{workspace}/{table}")
            loads = dims.load_counts(tracked, rows).withColumn("target_table", F.lit(table))
            loads.coalesce(1).write.mode("append").parquet(f"{workspace}/loads")
            # One row per day of the run.
            for r in spark.read.parquet(f"{workspace}/loads").filter(F.col("target_table") == table).collect():
                counts[r["day"]] = (r["new_products"] + r["changed_products"], r["closed_versions"],
                                    r["unchanged_products"])
            for day in days:
                if before_logging:
                    before_logging(day)
                ready.append(day)
        except Exception as exc:
            failed = days[len(ready)]
            log.finish(log.start(runlog.TRANSFORM, "stg_products", f"{table}#{failed.isoformat()}"),
                       FAILED, 0, 0, 0, str(exc))
            raise
        finally:
            log.record_loads(runlog.TRANSFORM, "stg_products",
                             [(f"{table}#{d.isoformat()}", *counts[d]) for d in ready], started)
        current = tracked.select(*dims.DIM_COLUMNS)
    return current


def daily_load_report(dim: DataFrame, workspace: str, log: ControlLog) -> DataFrame:
    """What every logged load of a replay did, and the size of the dimension after it; one row per day.

    ``dim`` is the dimension before the first load. Loads that were written but
    never logged do not count.
    """
    spark = dim.sparkSession
    logged = log.table().filter(F.col("status") == SUCCESS).select(F.col("target_table").alias("_logged"))
    loads = spark.read.parquet(f"{workspace}/loads")
    name = F.concat("target_table", F.lit("#"), F.col("day").cast("string"))
    before = dim.agg(F.count("*").alias("_all"), F.count_if(F.col("is_current") == 1).alias("_current"))
    # One row per day.
    so_far = Window.orderBy("day")
    inserted = F.sum(F.col("new_products") + F.col("changed_products")).over(so_far)
    return loads.join(logged, name == F.col("_logged"), "left_semi").join(F.broadcast(before)).select(
        "day", "new_products", "changed_products", "unchanged_products", "closed_versions",
        (F.col("_current") + inserted - F.sum("closed_versions").over(so_far)).alias("current_versions"),
        (F.col("_all") + inserted).alias("total_versions"))
