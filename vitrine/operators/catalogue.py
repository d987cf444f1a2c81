"""The catalogue as a whole: one record per phone, past month ends, and late crawls folded in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.fingerprint import HASH_COLUMNS, SPEC_FIELDS
from vitrine.functions.price import price_value
from vitrine.functions.text import NOT_FOUND, strip
from vitrine.operators import dimensions as dims
from vitrine.operators.reports import match_key
from vitrine.operators.staging import product_key


def unified_catalogue(staged: DataFrame) -> DataFrame:
    """One row per phone over all sites, matched by undecorated name.

    Each specification is the newest known value, whichever site gave it, and
    ``price_vnd`` the newest readable price, with a dot before three digits
    read as a thousands mark. One aggregation, combined before the shuffle.
    """
    newest = F.struct("crawled_at", "loaded_at", "file_name", "record_no")
    price = price_value("price", dot_thousands=True)

    def newest_known(value, known):
        return F.max_by(value, F.when(known, newest))

    def spec(name: str):
        value = strip(name)
        return newest_known(value, F.lower(value) != NOT_FOUND.lower()).alias(name)

    rows = staged.withColumn("match_key", match_key("product_name")).filter(F.col("match_key") != "")
    return rows.groupBy("match_key").agg(
        F.max_by("brand", newest).alias("brand"), F.max_by("category", newest).alias("category"),
        *[spec(name) for name in SPEC_FIELDS],
        newest_known(price, price.isNotNull()).alias("price_vnd"),
        F.countDistinct("source").cast("bigint").alias("sources"),
        F.min("crawled_at").alias("first_seen"), F.max("crawled_at").alias("last_seen"))


def catalogue_at_month_end(history: DataFrame) -> DataFrame:
    """Products on offer at each month's end and their mean price, per brand and category.

    ``history`` is the versioned dimension. Months run from its first to its
    last version start. Of several versions valid at once, a product's
    greatest version_no counts.
    """
    first_of = F.trunc("effective_start", "month")
    last_month = history.agg(F.max(first_of)).first()[0]
    # A version that ends within a month is no longer valid at that month's end.
    until = F.least(F.lit(last_month).cast("date"), F.add_months(F.trunc("effective_end", "month"), -1))
    months = F.when(first_of <= until, F.sequence(first_of, until, F.expr("interval 1 month")))
    valid = history.select(
        product_key("product_name").alias("_key"), "brand", "category", "price", "version_no", "product_id",
        F.explode(months).alias("_month"))
    products = valid.groupBy("_month", "_key").agg(
        F.max_by(F.struct("brand", "category", "price"), F.struct("version_no", "product_id")).alias("_v"))
    priced = products.select("_month", "_v.brand", "_v.category", price_value("_v.price").alias("_price"))
    groups = priced.groupBy(F.last_day("_month").alias("month_end"), "brand", "category").agg(
        F.count("*").cast("bigint").alias("products"), F.count("_price").cast("bigint").alias("priced"),
        F.sum("_price").cast("double").alias("_sum"))
    return groups.select("month_end", "brand", "category", "products", "priced",
                         F.when(F.col("priced") > 0, F.col("_sum") / F.col("priced")).alias("avg_price"))


def load_preview(latest: DataFrame, dim: DataFrame) -> DataFrame:
    """Products that a load would add or change, and the fields in which changed ones differ.

    ``latest`` has one row per product. ``changed_fields`` is NULL for a new
    product and empty if only the fingerprints differ.
    """
    changes = dims.label_changes(latest, dims.dimension_keys(dim)).filter(F.col("change") != dims.UNCHANGED)
    current = dim.filter("is_current = 1").groupBy(product_key("product_name").alias("_current_key")).agg(
        F.max_by(F.struct(*HASH_COLUMNS), F.struct("version_no", "product_id")).alias("_current"))
    both = changes.join(current, changes["product_name"] == current["_current_key"], "left")

    def shown(value):
        return F.coalesce(strip(value.cast("string")), F.lit(""))

    differing = F.array_compact(F.array(*[
        F.when(shown(F.col(c)) != shown(F.col(f"_current.{c}")), F.lit(c)) for c in HASH_COLUMNS]))
    return both.select(
        "product_name", "change", (F.coalesce("max_version", F.lit(0)) + 1).cast("int").alias("version_no"),
        "crawled_at", F.when(F.col("change") == dims.CHANGED, differing).alias("changed_fields"))


def backfill_late_crawls(dim: DataFrame, snapshot: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """The dimension with crawls that landed late folded in at the time they were crawled.

    A product's versions and its newest late row of each crawl day are its
    states, in time order. Neighbouring states with the same fingerprint are
    one version, but existing versions are never merged with each other. A
    version keeps the id and values of its existing row; others get new ids.
    Doing it again with the same crawls changes nothing.
    """
    daily = dims.latest_per_product(snapshot.withColumn("_day", F.to_date("crawled_at")), ("_day",))
    late = dims.with_calendar_key(daily, "crawled_at", calendar, days)
    payload = [c for c in dims.DIM_COLUMNS if c not in
               ("product_id", "product_name", "effective_start", "effective_end", "is_current", "version_no")]
    states = dim.select(
        product_key("product_name").alias("product_name"), F.col("effective_start").alias("_at"), "version_no",
        "product_id", F.struct(*payload).alias("_row")).unionByName(late.select(
            "product_name", F.col("crawled_at").alias("_at"), F.lit(None).cast("int").alias("version_no"),
            F.lit(None).cast("bigint").alias("product_id"), F.struct(*payload).alias("_row")))
    # A product has at most one late state a day, so no window is long.
    in_time = Window.partitionBy("product_name").orderBy("_at", F.col("product_id").isNull(), "version_no", "product_id")
    fresh = ~F.col("_row.record_hash").eqNullSafe(F.lag("_row.record_hash").over(in_time))
    runs = (states.withColumn("_place", F.row_number().over(in_time)).withColumn("_fresh", fresh.cast("int"))
            .withColumn("_run", F.sum("_fresh").over(in_time)))
    in_run = Window.partitionBy("product_name", "_run").orderBy("_place")
    parts = runs.withColumn("_part", F.greatest(F.lit(1), F.count("product_id").over(in_run)))
    versions = parts.groupBy("product_name", "_run", "_part").agg(
        F.max("product_id").alias("product_id"), F.min("_place").alias("_place"), F.min("_at").alias("effective_start"),
        F.min_by("_row", F.struct(F.col("product_id").isNull(), F.col("_place"))).alias("_row"))
    by_place = Window.partitionBy("product_name").orderBy("_place")
    rows = versions.select(
        "product_id", "product_name", "_row.*", "effective_start",
        F.lead("effective_start").over(by_place).alias("effective_end"),
        F.lead("_place").over(by_place).isNull().cast("int").alias("is_current"),
        F.row_number().over(by_place).alias("version_no"))
    added = dims.assign_product_ids(rows.filter("product_id is null").drop("product_id"), dims.max_product_id(dim),
                                    ("product_name", "effective_start"))
    return rows.filter("product_id is not null").select(*dims.DIM_COLUMNS).unionByName(
        added.select(*dims.DIM_COLUMNS))
