"""Reports over staged listings: prices, coverage, concentration and keys.

Most of these are aggregations keyed by product or source, combined
map-side. Ranking within a source uses a ``row_number() <= k`` filter,
which Spark plans as a per-partition group limit before the shuffle, so a
source holding most listings still ships only ``k`` candidates per
partition. Prices are compared within a day first and then from day to day,
so a product listed very often is split by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.price import price_value
from vitrine.functions.text import brand_from_url, slugify, strip
from vitrine.functions.unicode_forms import nfc
from vitrine.operators.calendar import calendar_side
from vitrine.operators.mart import attach_brand_key
from vitrine.operators.staging import product_key

# Site decorations around a product name: a leading "phone" word and
# everything after a '|' (such as "| Chính hãng VN/A").
NAME_PREFIX = "điện thoại "


def url_brand_counts(listings: DataFrame) -> DataFrame:
    """Listings per brand guessed from the URL (six ordered keywords, else 'Khác')."""
    return listings.groupBy(brand_from_url("url").alias("brand")).agg(
        F.count("*").cast("bigint").alias("listings"))


def priced(staged: DataFrame) -> DataFrame:
    """Staged rows with a readable price, with ``price_value``."""
    return staged.withColumn("price_value", price_value("price")) \
        .filter(F.col("price_value").isNotNull())


def _newest_order() -> Column:
    """Ordering struct whose maximum is the newest row, ties to the last landed."""
    return F.struct("crawled_at", "loaded_at", "file_name", "record_no")


_ORDER = ["crawled_at", "loaded_at", "file_name", "record_no"]


def price_change_events(staged: DataFrame) -> DataFrame:
    """Every change of a product's parsed price at a source between consecutive crawls.

    Rows are compared with their predecessor within a day, and each day's
    first price with the last one of the day before, so a product listed very
    often is split by day. Repeated rows are neighbours with equal prices and
    need no removal. A change from a price of 0 has no ``pct_change``.
    """
    rows = (priced(staged).withColumn("_key", product_key("product_name")).filter(F.col("_key") != "")
            .withColumn("_day", F.to_date("crawled_at")))
    in_day = rows.withColumn("old_price", F.lag("price_value").over(
        Window.partitionBy("_key", "source", "_day").orderBy(*_ORDER)))
    place = F.struct(*_ORDER)
    days = rows.groupBy("_key", "source", "_day").agg(
        F.min("crawled_at").alias("crawled_at"), F.min_by("price_value", place).alias("price_value"),
        F.max_by("price_value", place).alias("_last"))
    between = days.withColumn("old_price", F.lag("_last").over(
        Window.partitionBy("_key", "source").orderBy("_day")))
    columns = ["_key", "source", "crawled_at", "price_value", "old_price"]
    events = in_day.select(*columns).unionByName(between.select(*columns)).filter(
        F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price_value")))
    return events.select(
        F.col("_key").alias("product_name"), "source",
        F.col("crawled_at").alias("changed_at"),
        "old_price", F.col("price_value").alias("new_price"),
        F.try_divide(F.lit(100.0) * (F.col("price_value") - F.col("old_price")), F.col("old_price"))
        .cast("double").alias("pct_change"),
    )


def match_key(name: Column | str) -> Column:
    """Product name without site decorations, in NFC, lower-cased, with single spaces."""
    s = F.lower(nfc(F.col(name) if isinstance(name, str) else name))
    s = F.regexp_replace(s, r"^" + NAME_PREFIX, "")
    s = F.regexp_replace(s, r"(?s)\|.*$", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return strip(s)


def cross_source_price_gap(staged: DataFrame) -> DataFrame:
    """Latest price of the same product at each source, for products priced by two or more."""
    rows = priced(staged).filter(F.col("source").isNotNull()) \
        .withColumn("match_key", match_key("product_name"))
    latest = rows.groupBy("match_key", "source").agg(
        F.max_by("price_value", _newest_order()).alias("price"))
    per_product = latest.groupBy("match_key").agg(
        F.count("*").cast("bigint").alias("sources"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by("source", F.struct("price", "source")).alias("cheapest_source"),
    )
    return per_product.filter(F.col("sources") >= 2).select(
        "match_key", "sources", "min_price", "max_price",
        (F.col("max_price") - F.col("min_price")).cast("decimal(15,2)").alias("gap"),
        "cheapest_source",
    )


def price_trend_by_brand_month(staged: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """Monthly price statistics per brand and category on the calendar's months."""
    rows = priced(staged)
    cal = calendar_side(calendar.select("full_date", "calendar_year_month"), days)
    joined = rows.join(cal, F.to_date(rows["crawled_at"]) == cal["full_date"], "left")
    return joined.groupBy("brand", "category", "calendar_year_month").agg(
        F.count("*").cast("bigint").alias("listings"),
        F.countDistinct(product_key("product_name")).cast("bigint").alias("products"),
        F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"),
        F.avg(F.col("price_value").cast("double")).alias("avg_price"),
    )


def top_listed_products(staged: DataFrame, k: int = 10) -> DataFrame:
    """Per source, the ``k`` products with the most listings (ties by name)."""
    counts = staged.groupBy("source", product_key("product_name").alias("product_name")) \
        .agg(F.count("*").cast("bigint").alias("listings"))
    w = Window.partitionBy("source").orderBy(F.desc("listings"), "product_name")
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("source", "rank", "product_name", "listings")


def price_history(staged: DataFrame) -> DataFrame:
    """Price per product, source and crawl day: the day's newest row, with the row count."""
    rows = staged.withColumn("_key", product_key("product_name")).filter(F.col("_key") != "")
    per_day = rows.groupBy("_key", "source", F.to_date("crawled_at").alias("day")).agg(
        F.max_by("price", _newest_order()).alias("price"),
        F.count("*").cast("bigint").alias("listings"),
    )
    return per_day.select(
        F.col("_key").alias("product_name"), "source", "day", "price",
        price_value("price").alias("price_value"), "listings")


def append_price_history(history: DataFrame, path: str) -> None:
    """Append price history rows to the table at ``path``, one folder per crawl day."""
    # Few files per day, and more than one for a day too large for one task.
    history.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def attribute_key_report(staged: DataFrame, brand_dim: DataFrame) -> DataFrame:
    """Listings and distinct products per brand and category, with the mart's brand key."""
    counts = staged.groupBy("brand", "category").agg(
        F.count("*").cast("bigint").alias("listings"),
        F.countDistinct(product_key("product_name")).cast("bigint").alias("products"),
    )
    return attach_brand_key(counts, brand_dim).select(
        "brand", "category", "listings", "products", "brand_key")


def approx_distinct_products(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per source and crawl day (HLL sketches).

    Each group keeps one mergeable sketch of about 2^lg_config_k bytes, so
    partial sketches combine map-side and no product key is shuffled. At the
    default size the relative standard error is under 1%; small sets are
    held as exact lists of hashes, so counts below a few hundred are exact.
    """
    return staged.groupBy("source", F.to_date("crawled_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(product_key("product_name"), lg_config_k))
        .cast("bigint").alias("products"))


def approx_price_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per brand: listing count and estimated median and 90th percentile price.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error under
    0.01% of n, and it returns one of the brand's own prices.
    """
    rows = priced(staged).withColumn("_p", F.col("price_value").cast("double"))
    return rows.groupBy("brand").agg(
        F.count("*").cast("bigint").alias("listings"),
        F.percentile_approx("_p", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_p", 0.9, accuracy).alias("p90"),
    )


def url_path(url: Column | str) -> Column:
    """The path part of a URL: scheme and host removed, query and fragment cut."""
    u = F.col(url) if isinstance(url, str) else url
    no_host = F.regexp_replace(u, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.regexp_replace(no_host, r"[?#].*$", "")


def url_path_base(url: Column | str) -> Column:
    """Last non-empty path segment of a URL without a trailing '.html'; NULL if no path."""
    path = url_path(url)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    last = F.element_at(segments, -1)
    base = F.regexp_replace(last, r"\.html$", "")
    return F.when(F.size(segments) > 0, base)


def product_slug_key(listings: DataFrame) -> DataFrame:
    """A slug per distinct (url, name): from the URL path when there is one, else the name."""
    pairs = listings.select("url", "product_name").distinct() \
        .filter(F.col("url").isNotNull() | F.col("product_name").isNotNull())
    base = F.coalesce(url_path_base("url"), strip("product_name"))
    return pairs.select("url", "product_name", slugify(base).alias("slug"))


def product_match_key(name: Column | str) -> Column:
    """Cross-site product key: decorations removed, accents folded, words joined by '-'.

    'Điện thoại iPhone 28 Pro+ 8GB 256GB Đỏ' and 'iPhone 28 Pro+ 8GB 256GB Đỏ |
    Chính hãng VN/A' both give 'iphone-28-pro-8gb-256gb-do', the same words a
    product URL's last path segment carries.
    """
    return slugify(match_key(name))


def cross_source_product_match(listings: DataFrame, page_listings: DataFrame) -> DataFrame:
    """Listings of all sources grouped under one product key.

    One row per (product_key, source, product_name) with its listing count
    and the number of sources sharing the key; keys seen at two or more
    sources are the cross-source matches. Matching is an exact join on the
    normalised key, so it never compares listings pairwise.
    """
    from vitrine.operators.staging import clean_source

    def shape(df: DataFrame) -> DataFrame:
        return df.select(F.lower(clean_source("source")).alias("source"),
                         strip("product_name").alias("product_name")) \
            .filter(F.col("product_name").isNotNull() & (F.col("product_name") != ""))

    rows = shape(listings).unionByName(shape(page_listings))
    keyed = rows.withColumn("product_key", product_match_key("product_name")) \
        .filter(F.col("product_key").isNotNull())
    per_name = keyed.groupBy("product_key", "source", "product_name").agg(
        F.count("*").cast("bigint").alias("listings"))
    w = Window.partitionBy("product_key")
    return per_name.withColumn(
        "sources", F.size(F.collect_set("source").over(w)).cast("bigint"))


def catalog_churn(staged: DataFrame) -> DataFrame:
    """Products a source started or stopped listing from one of its crawl days to the next.

    For each source, its crawl days are ordered (a window over the source's
    days, one row per day); a product listed on one crawl day and absent on
    the source's next crawl day is 'delisted' on that next day, and one
    absent on the previous crawl day but listed now is 'listed'. The first
    crawl day of a source lists nothing as new. Rows without a source are
    compared among themselves.
    """
    present = staged.select(
        "source", F.to_date("crawled_at").alias("day"),
        product_key("product_name").alias("product_name"),
    ).filter((F.col("product_name") != "") & F.col("day").isNotNull()).distinct()
    by_day = Window.partitionBy("_source").orderBy("_day")
    days = present.select(F.col("source").alias("_source"), F.col("day").alias("_day")).distinct() \
        .withColumn("next_day", F.lead("_day").over(by_day)) \
        .withColumn("prev_day", F.lag("_day").over(by_day))
    own = Window.partitionBy("source", "product_name").orderBy("day")
    seen = present.join(days, present["source"].eqNullSafe(days["_source"]) & (present["day"] == days["_day"])) \
        .withColumn("_next", F.lead("day").over(own)).withColumn("_prev", F.lag("day").over(own))
    delisted = F.col("next_day").isNotNull() & ~F.col("next_day").eqNullSafe(F.col("_next"))
    listed = F.col("prev_day").isNotNull() & ~F.col("prev_day").eqNullSafe(F.col("_prev"))
    changes = F.array(
        F.when(delisted, F.struct(F.col("next_day").alias("day"), F.lit("delisted").alias("change"))),
        F.when(listed, F.struct(F.col("day").alias("day"), F.lit("listed").alias("change"))))
    return seen.select("source", "product_name", F.explode(F.array_compact(changes)).alias("_c")).select(
        "source", "_c.day", "product_name", "_c.change")


def listing_lifetime(staged: DataFrame) -> DataFrame:
    """Per product and source: first and last crawl day, days listed and listing rows.

    One aggregation keyed by (product, source), combined map-side; the
    distinct-day count is an exact distinct aggregate.
    """
    keyed = staged.withColumn("_key", product_key("product_name")).filter(F.col("_key") != "") \
        .withColumn("_day", F.to_date("crawled_at"))
    return keyed.groupBy(F.col("_key").alias("product_name"), "source").agg(
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.countDistinct("_day").cast("bigint").alias("days_listed"),
        F.count("*").cast("bigint").alias("listings"),
    )


# Spec fields compared across sites for the same product and day.
CONFLICT_FIELDS: tuple[str, ...] = ("ram", "rom", "chip")


def spec_value_conflicts(staged: DataFrame, fields: tuple[str, ...] = CONFLICT_FIELDS) -> DataFrame:
    """Products whose spec values disagree between sources on the same crawl day.

    Products are matched by :func:`match_key`, since sites decorate names in
    their own ways, and values are compared stripped and lower-cased. Each
    source has the set of values it showed that day; one row per (product,
    day, field) for which the sets of two sources differ: all values in order
    and the number of sources. Rows without a source are left out.
    """
    keyed = staged.filter(F.col("source").isNotNull()).withColumn("match_key", match_key("product_name")) \
        .filter(F.col("match_key") != "").withColumn("day", F.to_date("crawled_at"))
    long = keyed.unpivot(["match_key", "day", "source"], list(fields), "field", "value") \
        .withColumn("value", F.lower(strip("value"))).filter(F.col("value").isNotNull())
    per_source = long.groupBy("match_key", "day", "field", "source").agg(
        F.array_sort(F.collect_set("value")).alias("own"))
    return per_source.groupBy("match_key", "day", "field").agg(
        F.collect_set("own").alias("_sets"), F.count("*").cast("bigint").alias("sources"),
    ).filter(F.size("_sets") > 1).select(
        "match_key", "day", "field", F.array_sort(F.array_distinct(F.flatten("_sets"))).alias("values"), "sources")
