"""Gap-free, repeatable row numbers without a single-partition window.

``row_number()`` over an unpartitioned window (or over a window whose
partition is one huge group) moves every row into one task. Instead, rows
are range-partitioned on the ordering and sorted inside each partition;
each partition then needs only the number of rows in the partitions
before it, a table with one small row per partition.

Range bounds come from sampling and differ between two evaluations of
the same plan, so the partition assignment is checkpointed to the shared
folder once; the counts and the numbering then read the same rows, and a
lost executor cannot change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir

_PID = "_seq_pid"
_MID = "_seq_mid"
_FIRST = "_seq_first"
_COUNT = "_seq_count"
_BEFORE = "_seq_before"

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str | Column], column: str,
                start: int | Column = 1, group_by: Sequence[str] = (),
                num_partitions: int | None = None) -> DataFrame:
    """Add ``column`` = ``start`` + 0-based rank of each row by ``order_by``.

    With ``group_by`` the numbering restarts in every group (null group
    values form their own group). ``order_by`` should be unique within a
    group; tied rows get distinct numbers in no particular order.
    """
    keys = [*group_by, *order_by]
    shared_dir(df.sparkSession)
    # Sampling the range bounds and writing the checkpoint both read the input;
    # keep it for the second read (a lost block is recomputed, not wrong).
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    # Without a fixed count, adaptive execution may merge neighbouring range
    # partitions of a small input; merged partitions keep the key order.
    ranged = (source.repartitionByRange(num_partitions, *keys) if num_partitions
              else source.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    source.unpersist()
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), _ROW_BITS)

    if not group_by:
        counts = tagged.groupBy(_PID).agg(F.count("*").alias(_COUNT))
        counts = counts.withColumn(
            _BEFORE, F.sum(_COUNT).over(Window.orderBy(_PID)) - F.col(_COUNT)).drop(_COUNT)
        # One row per partition: a size known from the plan, safe to broadcast.
        joined = tagged.join(F.broadcast(counts), _PID)
        value = start_col + F.col(_BEFORE) + local
        return joined.withColumn(column, value.cast("bigint")).drop(_PID, _MID, _BEFORE)

    stats = tagged.groupBy(_PID, *group_by).agg(
        F.min(_MID).alias(_FIRST), F.count("*").alias(_COUNT))
    w = Window.partitionBy(*group_by).orderBy(_PID)
    stats = stats.withColumn(_BEFORE, F.sum(_COUNT).over(w) - F.col(_COUNT)).drop(_COUNT)
    cond = [tagged[_PID] == stats[_PID]] + [tagged[g].eqNullSafe(stats[g]) for g in group_by]
    joined = tagged.join(stats, cond, "inner").select(tagged["*"], stats[_FIRST], stats[_BEFORE])
    value = start_col + F.col(_BEFORE) + (F.col(_MID) - F.col(_FIRST))
    return joined.withColumn(column, value.cast("bigint")).drop(_PID, _MID, _FIRST, _BEFORE)
