"""Mixing sources to target weights: how many words of each document a training mix takes.

Each source gets a word budget. A budget above the source's size first takes
whole epochs, all documents each time. What is left goes to a weighted sample
without replacement: every document draws an exponential key divided by its
quality weight, the source's documents are sorted by key, and the smallest
keys are taken until their words fill the budget. The draw is a hash of the
document's id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.combine import bounded_broadcast
from vitrine.session import shared_dir

SHARES = (5, 2, 1)
# A source is taken at most this many times over.
MOST_EPOCHS = 3
# Weight of a document by its quality label; others weigh 1.
LABEL_WEIGHTS = {1: 2.0, 0: 0.5}


def word_count(text: Column) -> Column:
    """Number of words in a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, shares: Sequence[int] = SHARES, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The rows of ``sizes`` (source, source_size; one per source) with a word budget ``target``.

    Sources by name (code points, null last) have the ``shares`` in turn and
    divide the words of all sources in proportion. No target exceeds
    ``most_epochs`` times the source's size; what lies above is divided anew
    among the others in proportion, until none is above.
    """
    # One small row per source: these windows hold no documents.
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    share = F.element_at(F.array(*map(F.lit, shares)), (number % len(shares) + 1).cast("int"))
    limited = sizes.withColumns({"share": share.cast("double"),
                                 "limit": (most_epochs * F.col("source_size")).cast("double")})
    # The result gives each source its limit or ``level`` * share, whichever is smaller. Sources reach
    # their limits in this order. Supposing that those before a row do gives a level for each row: never
    # too high, and right for the row where the supposition holds.
    order = Window.orderBy(F.col("limit") / F.col("share"), "share", "source")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("share").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = limited.withColumn("level", (F.sum("source_size").over(everything) - full) / others)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", level * F.col("share")).alias("target"))


def mix_sources(docs: DataFrame, shares: Sequence[int] = SHARES, most_epochs: int = MOST_EPOCHS,
                weights: DataFrame | None = None, seed: int = 7, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per input row: doc_id, source, size, source_size, target, epochs, taken.

    ``size`` is the document's number of words (null and empty texts: 0),
    ``target`` the word budget of its source (see ``source_targets``),
    ``epochs`` how often the whole document is taken, and ``taken`` all words
    taken. The last document sampled gives only its first words, so a source's
    taken words miss its target by less than one word.

    ``weights`` (doc_id, weight; one row per id) holds quality weights: a
    document of twice the weight is twice as likely to be drawn next. Documents
    without a weight have 1, and those whose weight is not above 0 come last.
    Null sources form one source. Rows that repeat an id draw the same key and
    stand next to each other.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(docs[id_column].alias("doc_id"), docs[source_column].cast("string").alias("source"),
                        word_count(docs[text_column].cast("string")).alias("size"))
    weight = F.lit(1.0)
    if weights is not None:
        sized = sized.join(weights.select(F.col("doc_id").alias("_id"), "weight"), F.col("doc_id") == F.col("_id"),
                           "left").drop("_id")
        weight = F.coalesce(F.col("weight").cast("double"), weight)
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    key = F.when(weight > 0, -F.log(draw) / weight).otherwise(float("inf"))
    # Written once, so that sampling the range bounds does not read the texts again.
    keyed = sized.select("doc_id", "source", "size", key.alias("key")).checkpoint()
    # The bounds may differ between two runs of the plan, so the pieces are written too.
    order = ["key", "doc_id", "size"]
    pieces = (keyed.repartitionByRange("source", *order)
              .withColumn("piece", F.spark_partition_id()).checkpoint())
    totals = pieces.groupBy("source", "piece").agg(F.sum("size").alias("words"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), shares, most_epochs)
    # One row per source and piece, with the words in the source's earlier pieces.
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .select(F.col("source").alias("of"), F.col("piece").alias("at"), "earlier"))
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumn("until", F.sum("size").over(within)).join(
        bounded_broadcast(starts), (F.col("piece") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    before = F.col("earlier") + F.col("until") - F.col("size")
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), left - before))
    return placed.withColumn("epochs", epochs).select(
        "doc_id", "source", "size", "source_size", "target", "epochs",
        (F.col("epochs") * F.col("size") + sampled).alias("taken"))


def label_weights(labels: DataFrame, target: str = "quality") -> DataFrame:
    """(doc_id, weight) of labelled documents: see ``LABEL_WEIGHTS``; an id's largest label counts."""
    weight = F.lit(1.0)
    for label, value in LABEL_WEIGHTS.items():
        weight = F.when(F.col("label") == label, value).otherwise(weight)
    return (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(target).alias("label"))
            .select("doc_id", weight.alias("weight")))
