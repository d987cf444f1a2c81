"""Structured Streaming versions of the incremental jobs.

Sources are Parquet folders read as file streams (new files are new data,
in arrival order). Every query keeps its progress in a checkpoint folder,
so a stopped query restarts after the last committed micro-batch. Sinks
are ``foreachBatch`` functions written to be idempotent: re-running a
micro-batch after a failure leaves the same table.

- :func:`stream_listings_to_staging`: exactly one staged row per crawl
  record, the first landing winning; later landings and copies add nothing.
- :func:`stream_run_log_totals`: per-stage running totals and latest status.
- :func:`stream_stuck_runs`: one alert per stage run that exceeds its time limit.
- :func:`stream_hourly_prices`: hourly price range per product, counting
  files that land late.
- :func:`stream_snapshots_into_dimension`: merge each batch of staged
  listings into the versioned dimension, quarantining late rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.price import price_value
from vitrine.operators import calendar as cal
from vitrine.operators import dimensions as dims
from vitrine.operators import runlog
from vitrine.operators import staging
from vitrine.sources.crawl_files import CRAWL_FILE_PATTERN
from vitrine.sources.tables import path_exists

RECORD_KEY = ("file_name", "record_no")


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def file_day(file_name) -> F.Column:
    """The crawl day written in a crawl file's name (yyyyMMdd), or 'unknown'."""
    day = F.regexp_extract(file_name, CRAWL_FILE_PATTERN, 2)
    return F.when(day != "", day).otherwise(F.lit("unknown"))


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query_df: DataFrame, sink, checkpoint: str, mode: str = "append",
         available_now: bool = True) -> StreamingQuery:
    writer = query_df.writeStream.outputMode(mode).foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------ listings -> staging


def staging_batch_writer(out_path: str, junk_path: str, counts_path: str, run_time: dt.datetime):
    """The ``foreachBatch`` sink that appends each crawl record to staging once.

    Within a micro-batch the first landing (smallest ``loaded_at``) of a
    record wins, also if it is junk: such records are kept by key in
    ``junk_path``. Records already in either table are dropped by an anti join that
    reads only the staging partitions (crawl days of the file names) the
    batch touches. The anti join also covers rows a failed earlier attempt
    of the same batch managed to write, so a retried batch appends only
    what is missing. Junk rows per batch are written to ``counts_path``.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        junk = batch.agg(F.count_if(staging.is_junk_name("product_name")).alias("junk_rows"),
                         F.count("*").alias("rows_read"))
        junk.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite") \
            .parquet(f"{counts_path}/epoch={epoch_id}")
        # Stated, since a table that has had no rows yet shows no schema.
        keys = T.StructType([*(batch.schema[c] for c in RECORD_KEY), T.StructField("file_day", T.StringType())])
        written = [path for path in (out_path, junk_path) if _exists(spark, path)]
        days = [r[0] for r in batch.select(file_day(F.col("file_name"))).distinct().collect()] if written else []

        def first_landings(rows: DataFrame) -> DataFrame:
            first = rows.groupBy(*RECORD_KEY).agg(
                F.min_by(F.struct(*[c for c in rows.columns if c not in RECORD_KEY]), F.struct("loaded_at")).alias("_r")
            ).select(*RECORD_KEY, "_r.*")
            for path in written:
                done = spark.read.schema(keys).parquet(path).filter(F.col("file_day").isin(days)).select(*RECORD_KEY)
                first = first.join(done, list(RECORD_KEY), "left_anti")
            return first

        # Only what tells junk is shuffled for it. Rows are dealt by day, so that a day has few files.
        staged = staging.stage_listings(first_landings(batch), run_time)
        first_landings(batch.select(*RECORD_KEY, "loaded_at", staging.is_junk_name("product_name").alias("_junk"))) \
            .filter("_junk").select(*RECORD_KEY, file_day(F.col("file_name")).alias("file_day")) \
            .hint("rebalance", "file_day").write.mode("append").partitionBy("file_day").parquet(junk_path)
        staged.withColumn("file_day", file_day(F.col("file_name"))).hint("rebalance", "file_day") \
            .write.mode("append").partitionBy("file_day").parquet(out_path)

    return write


def stream_listings_to_staging(spark: SparkSession, source: str, schema, out_path: str,
                               checkpoint: str, run_time: dt.datetime,
                               glob: str | None = None, max_files: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, source, schema, glob, max_files)
    sink = staging_batch_writer(out_path, f"{checkpoint}_junk", f"{checkpoint}_counts", run_time)
    return _run(stream, sink, checkpoint, available_now=available_now)


# ------------------------------------------------------------ run log totals


def upsert_batch_writer(out_path: str, key: tuple[str, ...]):
    """A sink for update-mode aggregates: each batch's changed rows under ``epoch=N``.

    Overwriting the epoch's folder makes a retried batch idempotent; the
    current table is the row of the latest epoch per key (:func:`latest_rows`).
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite") \
            .parquet(f"{out_path}/epoch={epoch_id}")

    return write


def latest_rows(spark: SparkSession, out_path: str, key: tuple[str, ...]) -> DataFrame:
    rows = spark.read.parquet(out_path)
    value_cols = [c for c in rows.columns if c not in key and c != "epoch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), "epoch").alias("_r"))
    return latest.select(*key, "_r.*")


def stream_run_log_totals(spark: SparkSession, source: str, schema, out_path: str,
                          checkpoint: str, glob: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Per stage: runs, successes, inserted and updated sums over successes, latest status."""
    stream = read_stream(spark, source, schema, glob)
    totals = runlog.run_log_totals(stream)
    return _run(totals, upsert_batch_writer(out_path, ("process_id",)), checkpoint, "update",
                available_now)


# ------------------------------------------------------------ runs that do not finish

RUN_STATE = ("etl_id bigint, batch_id string, process_id bigint, start_time timestamp_ntz, due_at timestamp_ntz, "
             "finished_at timestamp_ntz")


def stuck_run_writer(out_path: str, open_path: str, time_limit: dt.timedelta = dt.timedelta(minutes=30)):
    """The sink that alerts once for each stage run without a finish event ``time_limit`` after its start.

    Batches hold etl_id, batch_id, process_id, is_start and at (timestamp_ntz),
    in time order. A run alerts once an event later than its due time was read.
    Runs still undecided after batch N are written to ``<open_path>/epoch=N``,
    and the next batch goes on from there, so a retried batch gives the same
    tables. What is kept are the runs of the last ``time_limit`` and finish
    events that came before their start, not the whole log.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        process = F.col("process_id").cast("bigint").alias("process_id")
        started = F.when(F.col("is_start"), F.struct("at", "batch_id", process))
        events = batch.select("etl_id", started.alias("run"), F.when(~F.col("is_start"), F.col("at")).alias("finish"))
        epochs = _epochs(spark, open_path, epoch_id)
        if epochs:
            kept = spark.read.schema(RUN_STATE).parquet(f"{open_path}/epoch={max(epochs)}")
            run = F.when(F.col("start_time").isNotNull(), F.struct("start_time", "batch_id", "process_id"))
            events = events.union(kept.select("etl_id", run, "finished_at"))
        runs = events.groupBy("etl_id").agg(F.max("run").alias("run"), F.min("finish").alias("finished_at")).select(
            "etl_id", "run.batch_id", "run.process_id", F.col("run.at").alias("start_time"),
            (F.col("run.at") + F.lit(time_limit)).alias("due_at"), "finished_at")
        in_time = F.coalesce(F.col("finished_at") <= F.col("due_at"), F.lit(False))
        undecided = runs.filter(~in_time).persist()
        newest = batch.agg(F.max("at")).first()[0]
        late = F.coalesce(F.col("due_at") < F.lit(newest), F.lit(False))
        upsert_batch_writer(out_path, ("etl_id",))(undecided.filter(late).drop("finished_at"), epoch_id)
        # A finish event without a start belongs to a run that has alerted, or whose start is still to come.
        alerted = spark.read.parquet(out_path).filter(F.col("epoch") < epoch_id).select("etl_id")
        waiting = undecided.filter(~late)
        waiting.filter("start_time IS NOT NULL").union(
            waiting.filter("start_time IS NULL").join(alerted, "etl_id", "left_anti")
        ).write.mode("overwrite").parquet(f"{open_path}/epoch={epoch_id}")
        undecided.unpersist()

    return write


def stream_stuck_runs(spark: SparkSession, source: str, schema, out_path: str, checkpoint: str,
                      time_limit: dt.timedelta = dt.timedelta(minutes=30), max_files: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Write alerts to ``out_path`` while run events land in ``source``, in time order."""
    events = read_stream(spark, source, schema, max_files=max_files)
    return _run(events, stuck_run_writer(out_path, f"{checkpoint}_open", time_limit), checkpoint,
                available_now=available_now)


# ------------------------------------------------------------ hourly prices


def hourly_prices(staged: DataFrame, watermark: str | None = None) -> DataFrame:
    """Hourly price range, count and last price per product (batch or stream).

    With ``watermark`` (a delay on crawl time) a stream drops state and rows
    older than the delay; without it every late row still counts and the
    state holds one row per product and hour, the size of the result.
    """
    rows = staged.withColumn("price_value", price_value("price")) \
        .filter(F.col("price_value").isNotNull()) \
        .withColumn("_key", staging.product_key("product_name")).filter(F.col("_key") != "")
    if watermark:
        rows = rows.withWatermark("crawled_at", watermark)
    order = F.struct("crawled_at", "loaded_at", "file_name", "record_no")
    agg = rows.groupBy("_key", F.window("crawled_at", "1 hour").alias("_w")).agg(
        F.count("*").cast("bigint").alias("crawls"),
        F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"),
        F.max_by("price_value", order).alias("last_price"),
    )
    return agg.select(F.col("_key").alias("product_name"),
                      F.col("_w.start").cast("timestamp_ntz").alias("window_start"),
                      "crawls", "min_price", "max_price", "last_price")


def stream_hourly_prices(spark: SparkSession, staged_source: str, schema, out_path: str,
                         checkpoint: str, watermark: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, staged_source, schema)
    agg = hourly_prices(stream, watermark)
    return _run(agg, upsert_batch_writer(out_path, ("product_name", "window_start")),
                checkpoint, "update", available_now)


# ------------------------------------------------------------ snapshots -> dimension


def dimension_batch_writer(dims_path: str, initial_dim: str, quarantine_path: str,
                           calendar_range: tuple[dt.date, dt.date] = (cal.CALENDAR_START,
                                                                       cal.CALENDAR_END)):
    """The sink merging each batch of staged rows into the dimension.

    The dimension after batch N is written to ``<dims_path>/epoch=N``; the
    batch starts from the newest earlier epoch (or ``initial_dim``), so a
    retried batch recomputes the same table. Rows older than their key's
    current version go to ``quarantine_path`` instead of the merge.
    """

    def previous(spark: SparkSession, epoch_id: int) -> DataFrame:
        epochs = _epochs(spark, dims_path, epoch_id)
        return spark.read.parquet(f"{dims_path}/epoch={max(epochs)}" if epochs else initial_dim)

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        dim = previous(spark, epoch_id)
        snapshot = staging.snapshot_for_date(batch.drop("file_day") if "file_day" in batch.columns
                                             else batch)
        dims.late_rows(snapshot, dim).drop("_key").write.mode("overwrite") \
            .parquet(f"{quarantine_path}/epoch={epoch_id}")
        on_time = dims.without_late_rows(snapshot, dim)
        latest = dims.latest_per_product(on_time)
        calendar = cal.date_dimension(spark, *calendar_range)
        merged, _ = dims.scd2_merge(dim, latest, calendar, cal.calendar_days(*calendar_range))
        merged.write.mode("overwrite").parquet(f"{dims_path}/epoch={epoch_id}")

    return write


def _list(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p)]


def _epochs(spark: SparkSession, path: str, before: int) -> list[int]:
    """The batches earlier than ``before`` that have their folder below ``path``."""
    names = _list(spark, path) if _exists(spark, path) else []
    return [n for n in (int(name.split("=", 1)[1]) for name in names if name.startswith("epoch=")) if n < before]


def current_dimension_version(spark: SparkSession, dims_path: str, initial_dim: str) -> DataFrame:
    epochs = [int(n.split("=", 1)[1]) for n in _list(spark, dims_path) if n.startswith("epoch=")] \
        if _exists(spark, dims_path) else []
    return spark.read.parquet(f"{dims_path}/epoch={max(epochs)}" if epochs else initial_dim)


def stream_snapshots_into_dimension(spark: SparkSession, staged_source: str, schema,
                                    dims_path: str, initial_dim: str, quarantine_path: str,
                                    checkpoint: str, max_files: int | None = None,
                                    available_now: bool = True) -> StreamingQuery:
    stream = read_stream(spark, staged_source, schema, max_files=max_files)
    sink = dimension_batch_writer(dims_path, initial_dim, quarantine_path)
    return _run(stream, sink, checkpoint, available_now=available_now)
