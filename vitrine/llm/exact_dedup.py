"""Exact deduplication by content sort, in Spark's own operators only.

Texts that differ only in the case of A-Z are copies. The rows are range
partitioned on their normalised text and sorted inside each partition, so
copies become neighbours and the window that numbers them compares each text
in full with the one before it. A text held by a large share of all rows is
spread over several partitions by a salt; each piece leaves one row, and the
pieces meet by digest afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import texts_of
from vitrine.session import shared_dir

# Pieces that the copies of one text are dealt into.
SALTS = 64
# The range splitters are sampled and sent to Spark's driver, so they hold the
# start of a text and its digest; the sort compares whole texts.
SPLITTER_CHARS = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sort_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the largest doc_id among the rows with the same normalised
    text. A null text counts as empty, and empty texts are copies of each
    other. A null doc_id counts as the smallest; a group of such rows only has
    a null keep_id. Rows that repeat a doc_id and its text all count and are
    all ``kept`` if their id is.
    """
    shared_dir(docs.sparkSession)
    norm = F.translate("text", _UPPER, _LOWER)
    texts = (texts_of(docs, id_column, text_column)
             .select("doc_id", norm.alias("norm"))
             .withColumns({"text_sha256": F.sha2("norm", 256),
                           "head": F.substring("norm", 1, SPLITTER_CHARS),
                           "salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))}))
    place = ["head", "text_sha256", "salt"]
    same = Window.partitionBy(*place, "norm").orderBy("doc_id")
    ranged = (texts.repartitionByRange(*place)
              .withColumns({"rank": F.row_number().over(same),
                            "last": F.lead(F.lit(1)).over(same).isNull()})
              .select("doc_id", "text_sha256", "rank", "last"))
    # Sorted once and written without the texts; both reads below use these rows.
    rows = ranged.checkpoint()
    groups = (rows.where("last").groupBy("text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.sum("rank").alias("group_size")))
    return (rows.select("doc_id", "text_sha256").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts the row with the largest doc_id stays.

    Columns stay as they are. Rows that repeat both doc_id and text leave one.
    """
    digest = "_text_sha256"
    while digest in docs.columns:
        digest = f"_{digest}"
    kept = (sort_copies(docs).where("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).distinct())
    norm = F.translate(F.coalesce(docs["text"], F.lit("")), _UPPER, _LOWER)
    tagged = docs.withColumn(digest, F.sha2(norm, 256))
    same = tagged["doc_id"].eqNullSafe(kept["_kept_id"]) & (tagged[digest] == kept["_kept_text"])
    return tagged.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
