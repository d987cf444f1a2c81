"""Questions about the ETL control log, answered over the whole log table.

The log has one row per run of a stage (``process_id`` 1 Extract, 2
Load_Staging, 3 Transform, 4 LoadDataWarehouse, 5 LoadDatamarts) on one
source and target. Stage gating, batch selection and freshness checks are
all "latest row per group" questions; they are written as ``max_by`` over an
ordering struct, an aggregation Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.combine import bounded_broadcast

EXTRACT, LOAD_STAGING, TRANSFORM, LOAD_WAREHOUSE, LOAD_MARTS = 1, 2, 3, 4, 5

# Error texts longer than this are shortened to this many characters, the
# last three being '...'.
ERROR_TEXT_LIMIT = 100


def is_success(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.lower(s) == "success"


def short_error(msg: Column, limit: int = ERROR_TEXT_LIMIT) -> Column:
    return F.when(F.length(msg) <= limit, msg).otherwise(
        F.concat(F.substring(msg, 1, limit - 3), F.lit("...")))


def run_log_state(log: DataFrame, processes: DataFrame) -> DataFrame:
    """One readable row per logged run: stage name, status, counts, duration, short error."""
    return run_rows(log, processes).drop("process_id")


def run_rows(log: DataFrame, processes: DataFrame) -> DataFrame:
    """:func:`run_log_state` rows that also keep ``process_id``."""
    names = bounded_broadcast(processes.select(F.col("process_id").alias("_pid"), "process_name"))
    joined = log.join(names, log["process_id"] == names["_pid"], "left")
    # Naive times are subtracted as they stand, so the session's zone has no part in it.
    duration = (F.col("end_time") - F.col("start_time")).cast("interval second").cast("decimal(18,6)").cast("double")
    return joined.select(
        "etl_id", "batch_id", "process_id", "process_name", F.lower("status").alias("status"),
        "records_inserted", "records_updated", "records_skipped", "start_time", "end_time",
        F.when(F.col("end_time").isNotNull(), duration).alias("duration_s"),
        F.col("end_time").isNull().alias("open"),
        short_error(F.col("error_message")).alias("error_short"),
    )


def _latest_order(time_col: str) -> Column:
    return F.struct(F.col(time_col).alias("time"), F.col("etl_id"))


def latest_successful_batch(log: DataFrame) -> DataFrame:
    """Latest success per stage: by start time for stages 1-3, by end time for 4 and 5."""
    ok = log.filter(is_success())
    order = F.when(F.col("process_id") <= TRANSFORM, _latest_order("start_time")) \
        .otherwise(_latest_order("end_time"))
    row = F.struct("batch_id", "etl_id", "start_time", "end_time",
                   "records_inserted", "records_updated")
    latest = ok.groupBy("process_id").agg(F.max_by(row, order).alias("_r"))
    return latest.select("process_id", "_r.*")


def batch_files(log: DataFrame, keep: int = 2) -> DataFrame:
    """Per batch, the newest ``keep`` successful crawl files and landed files.

    A ranking window with a ``<= keep`` filter is planned as a group limit,
    which keeps only ``keep`` rows per batch and stage before the shuffle.
    """
    ok = log.filter(is_success() & F.col("process_id").isin(EXTRACT, LOAD_STAGING))
    files = ok.select(
        "batch_id", "process_id", "start_time", "etl_id",
        F.when(F.col("process_id") == EXTRACT, F.col("target_table"))
        .otherwise(F.col("source_table")).alias("file_name"),
    )
    w = Window.partitionBy("batch_id", "process_id").orderBy(
        F.desc("start_time"), F.desc("etl_id"))
    ranked = files.withColumn("file_rank", F.row_number().over(w))
    return ranked.filter(F.col("file_rank") <= keep).select(
        "batch_id", "process_id", "file_rank", "file_name")


def upstream_status(log: DataFrame, processes: DataFrame, batch_id: str | None = None
                    ) -> DataFrame:
    """Per stage: status of its latest run (any status) and whether it succeeded."""
    runs = log if batch_id is None else log.filter(F.col("batch_id") == batch_id)
    latest = runs.groupBy("process_id").agg(
        F.max_by(F.lower("status"), _latest_order("start_time")).alias("latest_status"))
    stages = processes.select("process_id")
    joined = stages.join(latest, "process_id", "left")
    return joined.select(
        "process_id", "latest_status",
        F.when(F.col("latest_status").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("latest_status") == "success").alias("ok"),
    )


def mart_staleness(log: DataFrame) -> DataFrame:
    """Whether the warehouse has a successful load newer than the mart's last refresh."""
    ok = is_success()
    summary = log.agg(
        F.max(F.when(ok & (F.col("process_id") == LOAD_WAREHOUSE), F.col("end_time")))
        .alias("last_dwh_success"),
        F.max(F.when(ok & (F.col("process_id") == LOAD_MARTS), F.col("end_time")))
        .alias("last_mart_success"),
    )
    dwh, mart = F.col("last_dwh_success"), F.col("last_mart_success")
    stale = dwh.isNotNull() & (mart.isNull() | (mart < dwh))
    return summary.select("last_dwh_success", "last_mart_success",
                          F.coalesce(stale, F.lit(False)).alias("stale"))


def changed_tables(log: DataFrame) -> DataFrame:
    """Warehouse tables whose latest successful load in a batch changed rows."""
    ok = log.filter(is_success() & (F.col("process_id") == LOAD_WAREHOUSE))
    changed = F.coalesce(F.col("records_inserted"), F.lit(0)) + \
        F.coalesce(F.col("records_updated"), F.lit(0))
    latest = ok.groupBy("batch_id", "target_table").agg(
        F.max_by(changed, _latest_order("start_time")).alias("changed"))
    return latest.filter(F.col("changed") > 0).select(
        "batch_id", "target_table", F.col("changed").cast("bigint"))


def stage_run_durations(rows: DataFrame) -> DataFrame:
    """Per stage: runs, successes, failures, open runs and durations of finished runs.

    ``rows`` are :func:`run_rows` of the log.
    """
    agg = rows.groupBy("process_id").agg(
        F.first("process_name", ignorenulls=True).alias("process_name"),
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_if(F.col("open")).alias("open"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )
    return agg.select(
        F.col("process_id").cast("bigint"), "process_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("runs", "successes", "failures", "open")],
        F.col("avg_duration_s").cast("double"), F.col("max_duration_s").cast("double"),
    )


def run_log_totals(log: DataFrame) -> DataFrame:
    """Per stage: runs, successes, inserted and updated sums over successes, latest status."""
    ok = is_success()
    return log.groupBy("process_id").agg(
        F.count("*").cast("bigint").alias("runs"),
        F.count_if(ok).cast("bigint").alias("successes"),
        F.sum(F.when(ok, F.coalesce("records_inserted", F.lit(0))).otherwise(0))
        .cast("bigint").alias("records_inserted"),
        F.sum(F.when(ok, F.coalesce("records_updated", F.lit(0))).otherwise(0))
        .cast("bigint").alias("records_updated"),
        F.max_by(F.lower("status"), _latest_order("start_time")).alias("latest_status"),
    )


def crawl_load_reconciliation(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Per crawl file, the records logged as extracted and landed against those in the raw table.

    Counts come from the file's latest successful run of each stage. A file
    that only one of the three places knows is reported too.
    """
    def latest(stage: int, count: Column) -> Column:
        return F.max_by(count, F.when(is_success() & (F.col("process_id") == stage), _latest_order("start_time")))

    inserted, skipped = (F.coalesce(c, F.lit(0)) for c in ("records_inserted", "records_skipped"))
    logged = (log.filter(F.col("process_id").isin(EXTRACT, LOAD_STAGING))
              .withColumn("file_name", F.when(F.col("process_id") == EXTRACT, F.col("target_table"))
                          .otherwise(F.col("source_table")))
              .filter("file_name is not null").groupBy("file_name")
              .agg(latest(EXTRACT, inserted).cast("bigint").alias("extracted"),
                   latest(LOAD_STAGING, inserted + skipped).cast("bigint").alias("logged")))
    landed = listings.filter("file_name is not null").groupBy("file_name").agg(
        F.countDistinct("record_no").alias("landed"))
    files = logged.join(landed, "file_name", "full").withColumn("landed", F.coalesce("landed", F.lit(0)).cast("bigint"))
    status = (F.when(F.col("extracted").isNull(), "not extracted").when(F.col("landed") == 0, "not landed")
              .when(F.col("logged").isNull(), "not logged")
              .when((F.col("extracted") != F.col("logged")) | (F.col("logged") != F.col("landed")), "mismatch")
              .otherwise("ok"))
    return files.select("file_name", "extracted", "logged", "landed", status.alias("status"))
