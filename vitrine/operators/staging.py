"""From raw landed listings to the staging table.

The raw table holds one row per crawl record exactly as landed: fifteen
scraped text fields, the crawl file name, the record's position in it, the
crawl date text and the landing time. Staging drops junk names, clears
null words, defaults the source, derives brand and category from the name
and reads the crawl time. Every step is a projection or a filter, so the
whole stage is one narrow, code-generated pass over the raw scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_crawl_date, yyyymmdd_key
from vitrine.functions.fingerprint import HASH_COLUMNS, SCRAPED_FIELDS, SPEC_FIELDS, record_hash
from vitrine.functions.price import price_value
from vitrine.functions.text import (
    DEFAULT_SOURCE,
    brand_from_upper,
    category_from_upper,
    clear_null_word,
    is_junk_name,
    strip,
)

# Columns of the staging table, in table order.
STAGING_COLUMNS: tuple[str, ...] = (
    "url", "product_name", "price", *SPEC_FIELDS, "source", "brand", "category",
    "crawled_at", "date_key", "file_name", "record_no", "loaded_at",
)

# Identity of a landed raw row: rows equal on these are copies of each other.
RAW_ROW_ID: tuple[str, ...] = ("file_name", "record_no", "loaded_at")

# Order that decides "first" among landed rows: earlier landing, then file
# and record position.
INPUT_ORDER: tuple[str, ...] = ("loaded_at", "file_name", "record_no")


def junk_flags(listings: DataFrame) -> DataFrame:
    """Every raw row with ``is_junk``: name missing, blank or the not-found marker."""
    return listings.select(*RAW_ROW_ID[:2], "loaded_at", "product_name",
                           is_junk_name("product_name").alias("is_junk"))


def clean_source(source: Column | str, default: str = DEFAULT_SOURCE) -> Column:
    """NULL becomes ``default``, then the value is stripped and null words cleared."""
    src = F.col(source) if isinstance(source, str) else source
    return clear_null_word(strip(F.coalesce(src, F.lit(default))))


def clear_null_words(listings: DataFrame, default_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Raw rows with null words of the scraped fields turned into NULL; source defaulted."""
    cols = [
        clean_source("source", default_source).alias(c) if c == "source"
        else clear_null_word(c).alias(c)
        for c in SCRAPED_FIELDS
    ]
    return listings.select("file_name", "record_no", "loaded_at", *cols)


def crawl_time(crawl_date: Column | str, run_time: dt.datetime) -> Column:
    return F.coalesce(parse_crawl_date(crawl_date), F.lit(run_time).cast("timestamp_ntz"))


def crawl_stamps(listings: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One row per distinct crawl-date text with its crawl time, key and parse flag."""
    parsed = parse_crawl_date("crawl_date")
    stamped = (
        listings.select("crawl_date").distinct()
        .select("crawl_date", parsed.alias("_parsed"))
        .select(
            "crawl_date",
            F.coalesce("_parsed", F.lit(run_time).cast("timestamp_ntz")).alias("crawled_at"),
            F.col("_parsed").isNotNull().alias("parsed"),
        )
    )
    return stamped.select("crawl_date", "crawled_at",
                          yyyymmdd_key("crawled_at").alias("date_key"), "parsed")


def stage_listings(listings: DataFrame, run_time: dt.datetime,
                   default_source: str = DEFAULT_SOURCE) -> DataFrame:
    """The staging rows: junk names dropped, null words cleared, brand, category, crawl time.

    ``run_time`` stands in for a crawl date that is missing or unreadable.
    Repeated raw rows stay repeated.
    """
    kept = listings.filter(~is_junk_name("product_name")) \
        .withColumn("_upper_name", F.upper("product_name"))
    text_cols = [clear_null_word(c).alias(c)
                 for c in ("url", "product_name", "price", *SPEC_FIELDS)]
    staged = kept.select(
        *text_cols,
        clean_source("source", default_source).alias("source"),
        brand_from_upper(F.col("_upper_name")).alias("brand"),
        category_from_upper(F.col("_upper_name")).alias("category"),
        crawl_time("crawl_date", run_time).alias("crawled_at"),
        "file_name", "record_no", "loaded_at",
    )
    return staged.select(*STAGING_COLUMNS[:-4], yyyymmdd_key("crawled_at").alias("date_key"),
                         "file_name", "record_no", "loaded_at")


def with_record_hash(staged: DataFrame) -> DataFrame:
    return staged.withColumn("record_hash", record_hash(HASH_COLUMNS))


def snapshot_for_date(staged: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Staged rows with a name, of one crawl day or of all days, with their fingerprint."""
    rows = staged.filter(F.col("product_name").isNotNull())
    if day is not None:
        rows = rows.filter(F.to_date("crawled_at") == F.lit(day))
    return with_record_hash(rows)


def with_price_value(staged: DataFrame, column: str = "price_value") -> DataFrame:
    return staged.withColumn(column, price_value("price"))


def product_key(name: Column | str = "product_name") -> Column:
    """The natural product key: the name stripped at both ends, case kept."""
    return strip(name)


# Width limits of the staging table's text columns, in characters.
STAGING_WIDTHS: dict[str, int] = {
    "product_name": 255,
    "price": 50,
    "source": 100,
    "brand": 50,
    "category": 50,
    "network_support": 10,
    "os": 50,
    "date_key": 8,
}


def staging_type_violations(staged: DataFrame) -> DataFrame:
    """Per column and rule, how many staged values would not fit the staging types.

    One aggregation pass computes every count; the result is unpivoted and
    rules without violations are left out.
    """
    aggs = [
        F.count_if(F.length(F.col(c).cast("string")) > n).alias(f"{c}|too_long")
        for c, n in STAGING_WIDTHS.items()
    ]
    aggs.append(F.count_if(F.col("price").isNotNull() & price_value("price").isNull())
                .alias("price|not_decimal"))
    counts = staged.agg(*aggs)
    names = [a for a in counts.columns]
    long = counts.unpivot([], names, "column_rule", "violations")
    return (
        long.filter(F.col("violations") > 0)
        .select(
            F.split_part("column_rule", F.lit("|"), F.lit(1)).alias("column"),
            F.split_part("column_rule", F.lit("|"), F.lit(2)).alias("rule"),
            F.col("violations").cast("bigint").alias("violations"),
        )
    )


# Fields profiled for completeness, per source.
COMPLETENESS_FIELDS: tuple[str, ...] = ("url", "product_name", "price", *SPEC_FIELDS)


def field_completeness(staged: DataFrame) -> DataFrame:
    """Per source and field: staged rows, rows with a value, and the share in percent."""
    aggs = [F.count("*").alias("rows")] + [
        F.count(F.col(c)).alias(c) for c in COMPLETENESS_FIELDS
    ]
    per_source = staged.groupBy("source").agg(*aggs)
    long = per_source.unpivot(["source", "rows"], list(COMPLETENESS_FIELDS), "field", "filled")
    return long.select(
        "source", "field", F.col("rows").cast("bigint").alias("rows"),
        F.col("filled").cast("bigint").alias("filled"),
        (F.lit(100.0) * F.col("filled") / F.col("rows")).alias("filled_pct"),
    )


def duplicate_listing_report(listings: DataFrame) -> DataFrame:
    """Crawl files landed more than once or holding rows repeated by retried inserts.

    Rows equal on (file_name, record_no, loaded_at) are equal in every column,
    so distinct whole rows are counted on that identity rather than by
    comparing every column.
    """
    per_row = listings.groupBy(*RAW_ROW_ID).agg(F.count("*").alias("copies"))
    per_file = per_row.groupBy("file_name").agg(
        F.countDistinct("loaded_at").alias("loads"),
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count("*")).alias("exact_repeats"),
        F.countDistinct("record_no").alias("distinct_records"),
    )
    return per_file.filter((F.col("loads") > 1) | (F.col("exact_repeats") > 0)).select(
        "file_name",
        F.col("loads").cast("bigint"), F.col("rows").cast("bigint"),
        F.col("exact_repeats").cast("bigint"), F.col("distinct_records").cast("bigint"),
    )


def crawl_file_quality(listings: DataFrame) -> DataFrame:
    """Per crawl file: how much of it is usable, to find broken crawls early.

    One row per file name: loads (distinct landing times), rows, junk_rows
    (names missing, blank or "not found"), unreadable_prices (a price text
    present but not a number), undated_rows (crawl date missing or in no
    accepted layout), missing_urls, and junk_pct. One aggregation pass,
    combined map-side, so a file with most of the rows costs nothing extra.
    """
    price = clear_null_word("price")
    url = clear_null_word("url")
    per_file = listings.groupBy("file_name").agg(
        F.countDistinct("loaded_at").cast("bigint").alias("loads"),
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(is_junk_name("product_name")).cast("bigint").alias("junk_rows"),
        F.count_if(price.isNotNull() & price_value(price).isNull()).cast("bigint")
        .alias("unreadable_prices"),
        F.count_if(parse_crawl_date("crawl_date").isNull()).cast("bigint").alias("undated_rows"),
        F.count_if(url.isNull()).cast("bigint").alias("missing_urls"),
    )
    return per_file.withColumn("junk_pct", F.lit(100.0) * F.col("junk_rows") / F.col("rows"))


# Staging column names of the warehouse tables: the name, price and source
# columns are renamed, the spec columns keep the crawler's keys, URL is first.
WAREHOUSE_NAMES: tuple[tuple[str, str], ...] = (
    ("url", "URL"),
    ("product_name", "ten_san_pham"),
    ("price", "sale_price_vnd"),
    ("screen_tech", "Công nghệ màn hình"),
    ("camera_back", "Cam sau"),
    ("camera_front", "Cam trước"),
    ("chip", "Chip"),
    ("sim", "Sim"),
    ("network_support", "Hỗ trợ mạng"),
    ("ram", "RAM"),
    ("rom", "ROM"),
    ("battery", "Pin"),
    ("os", "Hệ điều hành"),
    ("ip_rating", "Kháng nước bụi"),
    ("source", "nguon"),
    ("crawled_at", "ngay_crawl"),
)


def to_warehouse_names(staged: DataFrame) -> DataFrame:
    """Staged rows under the warehouse's staging column names (URL first)."""
    renames = dict(WAREHOUSE_NAMES)
    return staged.select(*[F.col(c).alias(renames.get(c, c)) for c in staged.columns
                           if c not in ("file_name", "record_no", "loaded_at")])
