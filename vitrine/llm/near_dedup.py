"""Near-duplicate documents by MinHash sketches, bands and exact verification.

1. Every document becomes its set of hashed word shingles, and the set a
   sketch whose coordinates are filled in rounds: round ``i`` throws every
   shingle into a random bin with a random value, and a bin keeps its first
   and smallest one; in later rounds bin ``i - t`` takes all shingles, so no
   coordinate stays empty. A coordinate of two sketches agrees with the
   probability of the sets' Jaccard similarity.
2. Documents with equal sets count as one from here on. Sets that agree on a
   whole band meet in a bucket and are tied to the bucket's smallest set;
   sets so tied together, over any number of buckets, form a family.
3. Each tie is verified on the full shingle sets. Members that this leaves
   apart from their family's largest group are then compared with all its
   members, in blocks of a bounded number of shingles, so a family of many
   thousand true copies costs one comparison each.
4. The verified links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.words import Slice, arrow_map, mix, shingle_sets, texts_of
from vitrine.operators.combine import bounded_broadcast
from vitrine.session import shared_dir

# Two sets of similarity 0.8 share no band with probability (1 - 0.8**4)**32 < 5e-8.
BAND_ROWS, BANDS = 4, 32
# Shingles (8 bytes each) in a block of sets that are compared in one task.
BLOCK_SHINGLES = 250_000
# Ids of documents whose sets are verified, up to which they are broadcast (16 bytes each).
BROADCAST_IDS = 2_000_000


def sketch(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A sketch of ``size`` coordinates (columns) for each non-empty set; empty sets keep zeros."""
    rows = len(bounds) - 1
    full = np.full(rows * size, np.uint64(2**64 - 1))
    row = np.repeat(np.arange(rows), np.diff(bounds))
    for i in range(2 * size):
        spread = mix(shingles ^ mix(np.array([i + 1], dtype=np.uint64))[0])
        bins = (spread % np.uint64(size)).astype(np.int64) if i < size else np.int64(i - size)
        # The round stands in the top bits, so an earlier one always wins.
        value = (np.uint64(i) << np.uint64(52)) | (spread >> np.uint64(12))
        np.minimum.at(full, row * size + bins, value)
        open_rows = (full.reshape(rows, size) == np.uint64(2**64 - 1)).any(axis=1)
        keep = open_rows[row]
        if not keep.any():
            break
        shingles, row = shingles[keep], row[keep]
    out = full.reshape(rows, size)
    out[np.diff(bounds) == 0] = 0
    return out


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id per set that does not depend on its order; 0 for the empty set."""
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    size = np.diff(bounds).astype(np.uint64)
    return np.where(size > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + size), np.uint64(0))


def _sketches(words: int):
    def of(part: Slice) -> dict[str, object]:
        shingles, bounds = shingle_sets(part, words)
        coordinates = sketch(shingles, bounds, BAND_ROWS * BANDS)
        number = np.arange(BANDS, dtype=np.uint64)
        bands = np.repeat(mix(number)[None, :], part.rows, axis=0)
        for k in range(BAND_ROWS):
            bands = mix(bands ^ coordinates[:, k::BAND_ROWS])
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(part.rows + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel()))
        return {"n_shingles": np.diff(bounds), "node": set_ids(shingles, bounds).view(np.int64), "bands": lists}
    return of


def _sets(words: int):
    def of(part: Slice) -> dict[str, object]:
        shingles, bounds = shingle_sets(part, words)
        return {"node": set_ids(shingles, bounds).view(np.int64),
                "shingles": [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]}
    return of


def similar(common, size_a, size_b, percent: int):
    """Whether 100 * intersection >= percent * union, in whole numbers."""
    return 100 * common >= percent * (size_a + size_b - common)


def verify_ties(ties: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of ``ties`` whose full sets are similar enough."""
    left = sets.toDF("a", "set_a")
    right = sets.toDF("b", "set_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(similar(common, len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return ties.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        check, "a long, b long")


def compare_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the groups that a block's first and second sets lie in.

    ``first`` marks the sets compared with all others. Two groups once linked
    count as one, so a block returns fewer links than it has groups.
    """
    sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    group = pd.factorize(block["component"])[0]
    names = block["component"].to_numpy()
    links = []
    for i in np.flatnonzero(block["first"].to_numpy()):
        if (group == group[i]).all():
            break
        low = np.searchsorted(shingles, sets[i], side="left")
        count = np.searchsorted(shingles, sets[i], side="right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        near = similar(common, sizes[i], sizes, percent) & (group != group[i])
        for j in np.flatnonzero(near):
            if group[j] != group[i]:
                links.append((names[i], names[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def compare_families(family: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between a family's groups that its ties did not show.

    Each family's largest group is never compared within itself. The other
    members are compared with each other and with it, block by block.
    """
    members = (family.join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node"))
               .join(sets.withColumn("size", F.octet_length("shingles") / 8).select("node", "size"), "node"))
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    shape = (sizes.groupBy("family")
             .agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                  F.max_by("size", F.struct("n", "component")).alias("main_size"),
                  F.sum("size").alias("size"), F.count("*").alias("groups"))
             .where("groups > 1")
             .select("family", "main",
                     F.ceil((F.col("size") - F.col("main_size")) / BLOCK_SHINGLES).cast("int").alias("own"),
                     F.ceil(F.col("main_size") / BLOCK_SHINGLES).cast("int").alias("others")))
    # Blocks below ``own`` hold the members outside the largest group.
    dealt = F.xxhash64("node")
    placed = members.join(shape, "family").withColumn(
        "block", F.when(F.col("component") == F.col("main"), F.col("own") + F.pmod(dealt, F.col("others")))
        .otherwise(F.pmod(dealt, F.col("own"))).cast("int"))
    partners = F.when(F.col("block") >= F.col("own"), F.sequence(F.lit(0), F.col("own") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("own") + F.col("others") - 1))
    blocks = (placed.withColumn("partner", F.explode(partners))
              .select("family", "node", "component",
                      F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"),
                      (F.col("block") <= F.col("partner")).alias("first"))
              .join(sets, "node"))
    return blocks.groupBy("family", "i", "j").applyInPandas(
        lambda block: compare_block(block, percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Documents are linked if the Jaccard similarity of their sets of ``words``-
    word shingles is at least ``percent`` / 100; ``component_id`` is the
    smallest doc_id reachable over links, and ``kept`` marks the document that
    has it. A text with fewer words is one shingle. Null and empty texts have
    no shingle and no link. A null doc_id never names a component that has
    another id; a row without any stays alone, with a null component_id.
    """
    shared_dir(docs.sparkSession)
    texts = texts_of(docs, id_column, text_column)
    rows = arrow_map(texts, _sketches(words), "n_shingles long, node long, bands array<long>").checkpoint()
    nodes = (rows.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")).checkpoint())
    keys = nodes.where("first_id is not null").select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    ties = (keys.join(shared, "band").where("node <> b")
            .select(F.col("node").alias("a"), "b").distinct().checkpoint())
    family = components(ties).toDF("node", "family").checkpoint()
    wanted = nodes.join(family, "node").select(F.col("first_id").alias("doc_id")).distinct().checkpoint()
    sets = (arrow_map(texts.join(bounded_broadcast(wanted, BROADCAST_IDS), "doc_id", "left_semi"),
                      _sets(words), "node long, shingles binary")
            .drop("doc_id").dropDuplicates(["node"]).checkpoint())
    groups = components(verify_ties(ties, sets, percent)).checkpoint()
    # Further links join whole groups, so the last search runs over groups only.
    joined = components(compare_families(family, groups, sets, percent)).select(
        F.col("node").alias("_group"), F.col("component").alias("_joined"))
    grouped = (nodes.select("node", "first_id").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    named = grouped.join(joined, grouped["component"] == F.col("_group"), "left").select(
        "node", "first_id", F.coalesce("_joined", "component").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = named.join(names, "component").select("node", "component_id")
    return (rows.join(of_node, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each component, the smallest doc_id; columns stay as they are."""
    dropped = (near_duplicates(docs, words, percent).where("not kept")
               .select(F.col("doc_id").alias("_dropped_id")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
