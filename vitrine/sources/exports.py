"""Table landings and CSV exports.

Every write goes to a path chosen by the caller; jobs pick a fresh path
for each new table version, so no job overwrites a table it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.crawl_files import raw_columns


def land_raw_text(records: DataFrame, path: str, previous: DataFrame | None = None) -> DataFrame:
    """Replace the raw table with ``records`` (fifteen text fields, NULLs kept).

    An empty input leaves the previous table in place and returns it.
    """
    if records.isEmpty():
        if previous is None:
            return raw_columns(records)
        return previous
    raw_columns(records).write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


# Rows of one CSV file. Values may hold newlines, so a file cannot be split and is read by one task.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """CSV with a header; values with newlines or quotes are quoted and escaped.

    CSV spells NULL and the empty string alike, so an empty string reads back
    as NULL (staged text has none: blank values are cleared to NULL).
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with its schema (multi-line values allowed)."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').csv(path))


def export_csv_hub(outputs: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each named DataFrame as CSV below ``folder``; one row per output with its count."""
    spark = next(iter(outputs.values())).sparkSession
    counts = []
    for name, df in outputs.items():
        path = f"{folder}/{name}"
        write_csv(df, path)
        counts.append(read_csv(spark, path, df.schema).agg(
            F.lit(name).alias("output_name"), F.count("*").cast("bigint").alias("rows")))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
