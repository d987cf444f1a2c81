"""The product data mart: projection, brand keys, incremental extract and upsert.

Brand and calendar dimensions are small, but their size is only trusted
where it is known: the calendar's from its range, the brand dimension's
from a bounded count (:func:`bounded_broadcast`). Anything else is left to
Catalyst's statistics and adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.price import mart_price
from vitrine.operators.calendar import calendar_side
from vitrine.operators.combine import bounded_broadcast

MART_COLUMNS: tuple[str, ...] = (
    "product_id", "product_name", "brand_key", "category", "price", "cpu", "ram",
    "storage", "os", "screen_size", "battery", "date_collected", "date_key", "expired_dt",
)

# Warehouse column -> mart column for product versions.
MART_MAPPING: tuple[tuple[str, str], ...] = (
    ("product_id", "product_id"),
    ("product_name", "product_name"),
    ("category", "category"),
    ("chip", "cpu"),
    ("ram", "ram"),
    ("rom", "storage"),
    ("os", "os"),
    ("screen_tech", "screen_size"),
    ("battery", "battery"),
    ("crawled_at", "date_collected"),
    ("date_key", "date_key"),
    ("effective_end", "expired_dt"),
)


def brand_keys(brand_dim: DataFrame) -> DataFrame:
    """Lower-cased brand name -> smallest brand key with that name."""
    return brand_dim.groupBy(F.lower("brand_name").alias("_brand_lc")).agg(
        F.min("brand_key").alias("_brand_key"))


def attach_brand_key(df: DataFrame, brand_dim: DataFrame, brand_col: str = "brand") -> DataFrame:
    """Add ``brand_key``: the brand dimension key of the brand ignoring case, else 0."""
    keys = bounded_broadcast(brand_keys(brand_dim))
    joined = df.join(keys, F.lower(df[brand_col]) == keys["_brand_lc"], "left")
    return joined.withColumn("brand_key", F.coalesce(F.col("_brand_key"), F.lit(0)).cast("bigint")) \
        .drop("_brand_lc", "_brand_key")


def brand_key_lookup(dim: DataFrame, brand_dim: DataFrame) -> DataFrame:
    """Each distinct warehouse brand with its brand key (0 when unknown)."""
    brands = dim.select("brand").distinct()
    return attach_brand_key(brands, brand_dim).select("brand", "brand_key")


def mart_projection(dim: DataFrame, brand_dim: DataFrame) -> DataFrame:
    """Warehouse product versions in the mart's product shape."""
    with_key = attach_brand_key(dim, brand_dim)
    cols = {dst: F.col(src) for src, dst in MART_MAPPING}
    cols["brand_key"] = F.col("brand_key")
    cols["price"] = mart_price("price")
    return with_key.select(*[cols[c].alias(c) for c in MART_COLUMNS])


def incremental_extract(dim: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Versions collected or expired at or after ``since``; none when ``since`` is None."""
    if since is None:
        return dim.filter(F.lit(False))
    t = F.lit(since).cast("timestamp_ntz")
    return dim.filter((F.col("crawled_at") >= t) | (F.col("effective_end") >= t))


def mart_upsert(target: DataFrame, source: DataFrame, key: str = "product_id",
                newest: str = "date_collected") -> tuple[DataFrame, DataFrame]:
    """Upsert ``source`` into ``target`` by ``key``; returns (new table, counts).

    A repeated source key keeps the row with the largest ``newest``. Source rows
    replace whole target rows; other target rows stay; nothing is deleted.
    Counts: updated = source keys already in the target, inserted = the rest.
    """
    order = F.struct(F.col(newest), *[F.col(c) for c in source.columns if c != key])
    deduped = source.groupBy(key).agg(F.max_by(F.struct(*source.columns), order).alias("_r")) \
        .select("_r.*")
    kept = target.join(deduped.select(key), key, "left_anti")
    table = kept.unionByName(deduped.select(*target.columns))
    in_target = target.select(key).distinct().withColumn("_in_target", F.lit(True))
    counts = deduped.select(key).join(in_target, key, "left").agg(
        F.count_if(F.col("_in_target").isNull()).cast("bigint").alias("inserted"),
        F.count_if(F.col("_in_target")).cast("bigint").alias("updated"),
    )
    return table, counts


def product_star_view(mart: DataFrame, brand_dim: DataFrame, calendar: DataFrame,
                      days: int, current_only: bool = False) -> DataFrame:
    """Mart products with brand names and calendar dates, every version kept."""
    if current_only:
        mart = mart.filter(F.col("expired_dt").isNull())
    brands = bounded_broadcast(brand_dim.select(F.col("brand_key").alias("_bk"), "brand_name"))
    cal = calendar_side(calendar.select(F.col("date_sk").alias("_sk"), "full_date"), days)
    joined = (
        mart.join(brands, mart["brand_key"] == brands["_bk"], "left")
        .join(cal, mart["date_key"] == cal["_sk"], "left")
    )
    return joined.select("product_id", "product_name", "price", "cpu", "ram", "storage", "os",
                         "brand_name", "full_date")


def products_by_brand(star: DataFrame) -> DataFrame:
    """Rows per brand name, largest first; rows without a brand name are left out."""
    return (
        star.filter(F.col("brand_name").isNotNull())
        .groupBy("brand_name").agg(F.count("*").cast("bigint").alias("products"))
        .orderBy(F.desc("products"), "brand_name")
    )


def os_distribution(star: DataFrame) -> DataFrame:
    """Rows and percentage share (half up, one decimal) per raw OS value.

    The share is rounded with integer arithmetic, so ties round up exactly.
    The grand total is a window over the small per-OS result.
    """
    per_os = star.filter(F.col("os").isNotNull()).groupBy("os").agg(
        F.count("*").cast("bigint").alias("products"))
    with_total = per_os.withColumn("_total", F.sum("products").over(Window.partitionBy()))
    tenths = F.expr("(products * 2000 + _total) div (_total * 2)")
    return with_total.select("os", "products", (tenths / 10.0).alias("share_pct"))
