"""Writing the ETL control log from Spark jobs.

Parquet tables are append-only, so a run is logged as events: a
``started`` row when a stage begins and a final row (``success`` or
``failed``, with counts) when it ends, both under the same ``etl_id``.
:func:`ControlLog.table` folds the events into one row per run, the shape
of the ``etl_log`` table, so the run-log queries work on either.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("etl_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("process_id", T.LongType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("records_updated", T.LongType()),
    T.StructField("records_skipped", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("event_no", T.LongType()),
])

STARTED, SUCCESS, FAILED = "started", "success", "failed"


def batch_id_for(at: dt.datetime) -> str:
    return at.strftime("batch_%Y%m%d%H%M%S")


@dataclass
class ControlLog:
    """Appends run events to a Parquet folder; one instance per batch."""

    spark: SparkSession
    path: str
    batch_id: str
    _open: dict[int, tuple] = field(default_factory=dict)
    _seq: itertools.count = field(default_factory=lambda: itertools.count(1))

    def _append(self, row: tuple) -> None:
        self.spark.createDataFrame([row], LOG_SCHEMA).write.mode("append").parquet(self.path)

    def start(self, process_id: int, source_table: str | None, target_table: str | None) -> int:
        etl_id = time.time_ns() // 1000 * 100 + next(self._seq) % 100
        now = dt.datetime.now().replace(tzinfo=None)
        base = (etl_id, self.batch_id, process_id, source_table, target_table)
        self._open[etl_id] = (base, now)
        self._append((*base, None, None, None, None, STARTED, now, None, 0))
        return etl_id

    def finish(self, etl_id: int, status: str = SUCCESS, inserted: int | None = 0,
               updated: int | None = 0, skipped: int | None = 0, error: str | None = None) -> None:
        base, started = self._open.pop(etl_id)
        now = dt.datetime.now().replace(tzinfo=None)
        self._append((*base, inserted, updated, skipped, error, status, started, now, 1))

    def record_loads(self, process_id: int, source_table: str, targets: list[tuple[str, int, int, int]],
                     started: dt.datetime) -> None:
        """Log finished runs as successful in one write: (target, inserted, updated, skipped) of each.

        The write is what publishes them: either all of these runs are logged or none.
        """
        now = dt.datetime.now().replace(tzinfo=None)
        first = time.time_ns() // 1000 * 100
        rows = [(first + n, self.batch_id, process_id, source_table, target, *counts, None, SUCCESS, started, now, 1)
                for n, (target, *counts) in enumerate(targets)]
        if rows:
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def fail_open(self, error: str) -> None:
        """Mark every run still open in this batch as failed with ``error``."""
        for etl_id in list(self._open):
            self.finish(etl_id, FAILED, 0, 0, 0, error)

    def delete_open(self, etl_id: int) -> None:
        """Drop a started run that did nothing: a final event with status 'deleted'."""
        self.finish(etl_id, "deleted", 0, 0, 0, None)

    def table(self) -> DataFrame:
        """One row per run: the latest event of each ``etl_id``, deleted runs left out."""
        try:
            events = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        except AnalysisException:
            events = self.spark.createDataFrame([], LOG_SCHEMA)
        return fold_events(events)


def fold_events(events: DataFrame) -> DataFrame:
    latest = events.groupBy("etl_id").agg(
        F.max_by(F.struct(*[c for c in events.columns if c != "etl_id"]), "event_no").alias("_e"))
    rows = latest.select("etl_id", "_e.*").drop("event_no")
    return rows.filter(F.col("status") != "deleted")
