"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_dir

# Nodes that a task joins into trees before it starts anew, about 150 bytes each.
HELD_NODES = 1_000_000


def local_trees(links: DataFrame) -> DataFrame:
    """(node, root): the links that a task holds, joined into trees around their smallest node."""
    def rows(parent: dict[int, int]) -> pa.RecordBatch:
        nodes = sorted(parent)
        for node in nodes:  # a parent is smaller, so its own root is known by now
            parent[node] = parent[parent[node]]
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([parent[n] for n in nodes], pa.int64())], ["node", "root"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        for batch in batches:
            for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ends = []
                for node in pair:
                    while parent.setdefault(node, node) != node:
                        parent[node] = parent[parent[node]]
                        node = parent[node]
                    ends.append(node)
                parent[max(ends)] = min(ends)
            if len(parent) > HELD_NODES:
                yield rows(parent)
                parent = {}
        yield rows(parent)

    return links.select("a", "b").mapInArrow(grow, "node long, root long")


def star_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long), in logarithmically many steps.

    Alternates two steps until nothing changes: every node passes the smallest
    node it knows to its larger neighbours, then to its smaller ones. Links
    turn into stars around each component's smallest node, in a number of
    steps that grows with the logarithm of the longest chain.
    """
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        stars = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).where("a <> b").distinct().checkpoint())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    centres = stars.select(F.col("b").alias("node")).distinct()
    return stars.toDF("node", "root").union(centres.select("node", F.col("node").alias("root")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Every task joins its own links into trees. A node that stands in trees of
    several tasks links their roots, and these links, far fewer, go through the
    same step again until none are left. Links that do not get fewer this way
    (long chains) are joined in steps that double their reach.
    """
    shared_dir(links.sparkSession)
    levels: list[DataFrame] = []
    left = None
    while left is None or left > 0:
        # A node has at most one root for each task.
        level = (local_trees(links).groupBy("node")
                 .agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")).checkpoint())
        levels.append(level.select("node", "root"))
        links = level.where(F.size("roots") > 1).select(F.explode("roots").alias("a"), F.col("root").alias("b")).where(
            "a <> b")
        before, left = left, links.count()
        if before is not None and 2 * left > before > 0:
            levels.append(star_components(links))
            break
    found = levels.pop()
    while levels:
        onward = found.select(F.col("node").alias("_at"), F.col("root").alias("_next"))
        level = levels.pop()
        found = level.join(onward, level["root"] == F.col("_at"), "left").select(
            "node", F.coalesce("_next", "root").alias("root"))
    return found.withColumnRenamed("root", "component")
