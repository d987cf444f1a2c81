"""A bounded sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(texts: DataFrame, labels: DataFrame, target: str, most: int,
                    usable: Column | None = None) -> DataFrame:
    """(doc_id, text, target) of at most ``most`` labelled ids, chosen by a hash of the id.

    ``labels`` has doc_id and ``target``; rows with a null in either are left
    out, and so are ids for which ``usable`` is false.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull())
    if usable is not None:
        known = known.where(usable)
    chosen = (known.groupBy("doc_id").agg(F.max(target).cast("int").alias("target"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # The limit bounds the broadcast side.
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "target")
