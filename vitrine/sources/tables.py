"""Reading the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a base
folder. Reads are lazy, so filters and projections applied later reach the
Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# A table read in fewer splits than this is small (a split holds at most
# spark.sql.files.maxPartitionBytes), so spreading it costs a small shuffle.
SPREAD_BELOW_SPLITS = 4


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """A landed table; with ``spread``, a table held in very few splits is spread over all cores.

    A Parquet row group cannot be split, so a small table written as one row
    group would be scanned (and cleaned) by one task. Spreading it with a
    round-robin repartition costs one small shuffle. A table with more splits
    is returned as it is: its scan is already parallel, and shuffling a large
    raw table only for parallelism would cost more than it saves.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < min(cores, SPREAD_BELOW_SPLITS):
            return df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``; the caller picks a path no reader uses."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system Spark itself uses."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """The folder that streams a table, and the file name filter it needs.

    A table of part files is streamed from its own folder; one held in a
    single file needs the folder around it and a filter on its name.
    """
    path = table_path(base_dir, name)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(conf).getFileStatus(p).isDirectory():
        return path, None
    return base_dir, f"{name}.parquet"


def attempt_path(spark: SparkSession, base: str) -> tuple[str, bool]:
    """Where the first complete write of ``base`` is, or a new path for the next one; whether it is complete.

    A write that was killed leaves a folder without its success marker. It is
    passed over, and the next attempt gets a path of its own.
    """
    attempt = 0
    while True:
        path = f"{base}-{attempt}" if attempt else base
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path, True
        if not path_exists(spark, path):
            return path, False
        attempt += 1
