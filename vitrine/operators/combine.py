"""Small-table helpers: size-checked broadcasts and single-row results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(parts: Sequence[DataFrame], columns: Sequence[str], cast: str = "bigint") -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    The parts are unioned (each fills its own columns, NULL elsewhere) and
    folded with ``max``, which skips the NULLs.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).cast(cast).alias(c) for c in columns])


# Largest dimension broadcast after a size check, in rows.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; larger inputs are joined
    by shuffle as usual.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
