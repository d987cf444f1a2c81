"""The versioned product dimension: snapshots, change detection and merges.

A product's natural key is its name stripped of surrounding white space
(case and Unicode form kept). The dimension holds one row per version with
a half-open validity interval ``[effective_start, effective_end)``.

Spark has no MERGE on plain Parquet tables, so every merge computes the
next table state as a DataFrame (kept rows, closed rows, inserted rows) and
the caller writes it to a new path.

Skew: one product may carry a large share of all listings. Reductions to
"the newest row per product" are aggregations (``min_by`` over an ordering
struct), which Spark combines map-side before the shuffle, so a hot key
costs one partial row per input partition rather than one huge task.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.fingerprint import HASH_COLUMNS, SPEC_FIELDS, record_hash
from vitrine.functions.price import price_value
from vitrine.operators.calendar import calendar_side
from vitrine.operators.combine import one_row
from vitrine.operators.sequence import number_rows
from vitrine.operators.staging import product_key
from vitrine.session import shared_dir

# Columns of the product dimension, in table order.
DIM_COLUMNS: tuple[str, ...] = (
    "product_id", "url", "product_name", "price", *SPEC_FIELDS, "source", "brand",
    "category", "crawled_at", "date_key", "record_hash", "effective_start",
    "effective_end", "is_current", "version_no",
)

# Staging columns a snapshot row carries into the dimension.
SNAPSHOT_PAYLOAD: tuple[str, ...] = (
    "url", "price", *SPEC_FIELDS, "source", "brand", "category", "crawled_at",
    "file_name", "record_no", "loaded_at",
)

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"


def _latest_first_order(ts: str = "crawled_at") -> Column:
    """Ordering struct whose minimum is the newest row, NULL times last, ties to first landed."""
    return F.struct(
        F.col(ts).isNull().alias("_no_time"),
        (-F.unix_micros(F.col(ts).cast("timestamp_ltz"))).alias("_newest"),
        F.col("loaded_at"), F.col("file_name"), F.col("record_no"),
    )


def latest_per_product(snapshot: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The newest snapshot row per product key (and per ``extra_keys``).

    Ties on crawl time go to the row landed first (loaded_at, file_name,
    record_no). The row keeps its columns, takes the key as its name and its
    fingerprint is recomputed on that name.
    """
    keyed = snapshot.withColumn("_key", product_key("product_name")).filter(F.col("_key") != "")
    payload = F.struct(*[F.col(c) for c in SNAPSHOT_PAYLOAD])
    reduced = keyed.groupBy("_key", *extra_keys).agg(
        F.min_by(payload, _latest_first_order()).alias("_row"))
    flat = reduced.select(F.col("_key").alias("product_name"), *extra_keys, "_row.*")
    return flat.withColumn("record_hash", record_hash(HASH_COLUMNS))


def dimension_keys(dim: DataFrame) -> DataFrame:
    """Per stripped product name: the largest version and the current version.

    One aggregation over the dimension gives both; the current version is
    the current row with the largest version_no, ties to the largest id.
    """
    keyed = dim.withColumn("_key", product_key("product_name")).filter(F.col("_key") != "")
    current = F.col("is_current") == 1
    cur_row = F.struct("product_id", "version_no", "record_hash", "effective_start")
    cur_order = F.struct("version_no", "product_id")
    agg = keyed.groupBy("_key").agg(
        F.max("version_no").alias("max_version"),
        F.max_by(F.when(current, cur_row), F.when(current, cur_order)).alias("_cur"),
    )
    return agg.select(
        F.col("_key").alias("product_name"), "max_version",
        F.col("_cur.product_id").alias("current_product_id"),
        F.col("_cur.version_no").alias("current_version_no"),
        F.col("_cur.record_hash").alias("current_hash"),
        F.col("_cur.effective_start").alias("current_start"),
    )


def current_dimension(dim: DataFrame) -> DataFrame:
    """The current version of each product key."""
    keys = dimension_keys(dim).filter(F.col("current_product_id").isNotNull())
    return keys.select(
        "product_name", F.col("current_product_id").alias("product_id"),
        F.col("current_version_no").alias("version_no"),
        F.col("current_hash").alias("record_hash"),
        F.col("current_start").alias("effective_start"),
    )


def label_changes(latest: DataFrame, keys: DataFrame) -> DataFrame:
    """Snapshot rows joined to their dimension key with the change label."""
    joined = latest.join(keys, "product_name", "left")
    change = (
        F.when(F.col("current_product_id").isNull(), F.lit(NEW))
        .when(F.col("record_hash") == F.col("current_hash"), F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return joined.withColumn("change", change)


def change_detection(latest: DataFrame, dim: DataFrame) -> DataFrame:
    """Each snapshot key labelled new, changed or unchanged against the current version."""
    labelled = label_changes(latest, dimension_keys(dim))
    return labelled.select(
        "product_name", "change", "current_product_id", "current_version_no",
        "record_hash", "crawled_at",
    )


def max_product_id(dim: DataFrame) -> int:
    """Largest surrogate id in the dimension (0 when empty); one scalar to the driver."""
    value = dim.agg(F.max("product_id")).first()[0]
    return int(value or 0)


def assign_product_ids(rows: DataFrame, base: int, order_by: tuple[str, ...] = ("product_name",)
                       ) -> DataFrame:
    """Surrogate ids ``base + 1, base + 2, ...`` in ``order_by`` (binary string) order."""
    return number_rows(rows, list(order_by), "product_id", start=base + 1)


def with_calendar_key(rows: DataFrame, ts: str, calendar: DataFrame, days: int) -> DataFrame:
    """``date_key`` set to the calendar key of the day of ``ts`` (NULL outside the calendar)."""
    cal = calendar_side(calendar.select(F.col("full_date").alias("_cal_day"),
                                        F.col("date_sk").alias("_cal_key")), days)
    joined = rows.join(cal, F.to_date(rows[ts]) == cal["_cal_day"], "left")
    return joined.withColumn("date_key", F.col("_cal_key").cast("bigint")).drop("_cal_day", "_cal_key")


def _inserted_versions(changes: DataFrame, base_id: int, calendar: DataFrame, days: int,
                       order_by: tuple[str, ...] = ("product_name",)) -> DataFrame:
    """Dimension rows for new and changed keys, numbered after ``base_id``."""
    rows = changes.select(
        "product_name", *[c for c in SNAPSHOT_PAYLOAD if c not in ("file_name", "record_no", "loaded_at")],
        "record_hash",
        F.col("crawled_at").alias("effective_start"),
        F.lit(None).cast("timestamp_ntz").alias("effective_end"),
        F.lit(1).alias("is_current"),
        (F.coalesce(F.col("max_version"), F.lit(0)) + 1).cast("int").alias("version_no"),
        *[c for c in order_by if c != "product_name"],
    )
    rows = with_calendar_key(rows, "crawled_at", calendar, days)
    numbered = assign_product_ids(rows, base_id, order_by)
    return numbered.select(*DIM_COLUMNS)


def scd2_merge(dim: DataFrame, latest: DataFrame, calendar: DataFrame, days: int,
               base_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one snapshot to the dimension; returns (next dimension, labelled snapshot).

    Changed keys close every current row at the snapshot row's crawl time
    and get a successor version; new keys get version 1; unchanged and
    absent keys are untouched. Applying the same snapshot twice equals once.
    """
    keys = dimension_keys(dim)
    # The labelled snapshot (one row per product) feeds the numbering, the
    # closings and the counts; keep it rather than re-stage the listings.
    labelled = label_changes(latest, keys).persist(StorageLevel.MEMORY_AND_DISK)
    base = max_product_id(dim) if base_id is None else base_id
    changes = labelled.filter(F.col("change") != UNCHANGED)
    inserted = _inserted_versions(changes, base, calendar, days)

    closing = labelled.filter(F.col("change") == CHANGED).select(
        F.col("product_name").alias("_close_key"), F.col("crawled_at").alias("_close_at"))
    keyed_dim = dim.withColumn("_key", product_key("product_name"))
    with_close = keyed_dim.join(closing, keyed_dim["_key"] == closing["_close_key"], "left")
    closes = (F.col("is_current") == 1) & F.col("_close_key").isNotNull()
    kept = with_close.select(
        *[
            F.when(closes, F.lit(0)).otherwise(F.col("is_current")).alias(c) if c == "is_current"
            else F.when(closes, F.col("_close_at")).otherwise(F.col("effective_end")).alias(c)
            if c == "effective_end" else F.col(c)
            for c in DIM_COLUMNS
        ]
    )
    return kept.unionByName(inserted), labelled


def merge_counts(labelled: DataFrame) -> DataFrame:
    """Inserted (new + changed) and expired (changed) counts of a labelled snapshot."""
    return labelled.agg(
        F.count_if(F.col("change") != UNCHANGED).cast("bigint").alias("inserted"),
        F.count_if(F.col("change") == CHANGED).cast("bigint").alias("expired"),
    )


def closed_versions(dim: DataFrame, labelled: DataFrame) -> int:
    """How many current dimension rows a merge of ``labelled`` closes (a key may have two)."""
    changed = labelled.filter(F.col("change") == CHANGED).select(
        F.col("product_name").alias("_changed"))
    current = dim.filter(F.col("is_current") == 1).withColumn("_key", product_key("product_name"))
    return current.join(changed, current["_key"] == changed["_changed"], "left_semi").count()


def late_rows(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    """Snapshot rows crawled before their key's current version began."""
    cur = current_dimension(dim).select(
        F.col("product_name").alias("_cur_key"), F.col("effective_start").alias("current_start"))
    keyed = snapshot.withColumn("_key", product_key("product_name"))
    joined = keyed.join(cur, keyed["_key"] == cur["_cur_key"], "inner")
    return joined.filter(F.col("crawled_at") < F.col("current_start")).drop("_cur_key")


def late_listing_quarantine(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    late = late_rows(snapshot, dim)
    return late.select("file_name", "record_no", "loaded_at",
                       F.col("_key").alias("product_name"), "crawled_at", "current_start")


def without_late_rows(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    cur = current_dimension(dim).select(
        F.col("product_name").alias("_cur_key"), F.col("effective_start").alias("_cur_start"))
    keyed = snapshot.withColumn("_key", product_key("product_name"))
    joined = keyed.join(cur, keyed["_key"] == cur["_cur_key"], "left")
    on_time = F.col("_cur_start").isNull() | ~(F.col("crawled_at") < F.col("_cur_start"))
    return joined.filter(on_time).drop("_key", "_cur_key", "_cur_start")


def scd2_history(dim: DataFrame, snapshot: DataFrame, calendar: DataFrame, days: int,
                 base_id: int | None = None, track_days: bool = False) -> tuple[DataFrame, DataFrame]:
    """Version history from many daily snapshots in one pass; returns (dimension, late rows).

    Equal to merging each crawl day's newest-row snapshot in ascending day
    order: a key gets a new version on each day whose fingerprint differs
    from the previous day's (or, on its first day, from the current
    version's). Late rows, older than their key's current version, are set
    aside first. New ids follow the largest existing id in (day, name) order.
    With ``track_days`` the dimension also says on which day's load each version
    was inserted and closed (``loaded_on``, ``closed_on``), null for versions of
    ``dim`` and for what these loads did not close; see :func:`as_of_load`.
    """
    shared_dir(dim.sparkSession)
    late = late_rows(snapshot, dim).drop("_key", "current_start")
    # If the newest row of a product's day is late, so is the whole day: late rows can be set aside after the
    # reduction. Fingerprints are long and do not compress, so they are computed anew after each shuffle.
    daily = latest_per_product(snapshot.withColumn("_day", F.to_date("crawled_at")), ("_day",)).drop("record_hash")
    keys = dimension_keys(dim)
    joined = daily.join(keys, "product_name", "left").filter(
        F.col("current_start").isNull() | ~(F.col("crawled_at") < F.col("current_start"))
    ).withColumn("record_hash", record_hash(HASH_COLUMNS))
    by_day = Window.partitionBy("product_name").orderBy("_day")
    prev = F.coalesce(F.lag("record_hash").over(by_day), F.col("current_hash"))
    with_prev = joined.withColumn("_prev_hash", prev)
    changes = with_prev.filter(F.col("_prev_hash").isNull()
                               | (F.col("_prev_hash") != F.col("record_hash")))
    changes = (
        changes
        .withColumn("_n", F.row_number().over(by_day))
        .withColumn("_next_start", F.lead("crawled_at").over(by_day))
    )
    base = max_product_id(dim) if base_id is None else base_id
    rows = changes.select(
        "product_name", *[c for c in SNAPSHOT_PAYLOAD if c not in ("file_name", "record_no", "loaded_at")],
        "_day",
        F.col("crawled_at").alias("effective_start"),
        F.col("_next_start").alias("effective_end"),
        F.when(F.col("_next_start").isNull(), 1).otherwise(0).alias("is_current"),
        (F.coalesce(F.col("max_version"), F.lit(0)) + F.col("_n")).cast("int").alias("version_no"),
        ((F.col("_n") == 1) & F.col("current_product_id").isNotNull()).alias("_closes"),
    )
    rows = with_calendar_key(rows, "effective_start", calendar, days)
    # The numbering writes these rows to the shared folder, so both uses below read them from there.
    numbered = assign_product_ids(rows, base, ("_day", "product_name"))
    inserted = numbered.withColumn("record_hash", record_hash(HASH_COLUMNS))

    first_change = numbered.filter("_closes").select(
        F.col("product_name").alias("_close_key"), F.col("effective_start").alias("_close_at"))
    # Only current versions can be closed; the others, most of a long history, are not shuffled.
    is_current = F.col("is_current").eqNullSafe(1)
    current = dim.filter(is_current).withColumn("_key", product_key("product_name"))
    with_close = current.join(first_change, current["_key"] == first_change["_close_key"], "left")
    closes = F.col("_close_key").isNotNull()
    kept = with_close.withColumns({
        "closed_on": F.when(closes, F.to_date("_close_at")),
        "is_current": F.when(closes, F.lit(0)).otherwise(F.col("is_current")),
        "effective_end": F.when(closes, F.col("_close_at")).otherwise(F.col("effective_end"))
    }).select(*DIM_COLUMNS, "closed_on").unionByName(
        dim.filter(~is_current).select(*DIM_COLUMNS, F.lit(None).cast("date").alias("closed_on")))
    if not track_days:
        return kept.select(*DIM_COLUMNS).unionByName(inserted.select(*DIM_COLUMNS)), late
    kept = kept.select(*DIM_COLUMNS, F.lit(None).cast("date").alias("loaded_on"), "closed_on")
    inserted = inserted.select(*DIM_COLUMNS, F.col("_day").alias("loaded_on"),
                               F.to_date("effective_end").alias("closed_on"))
    return kept.unionByName(inserted), late


def as_of_load(tracked: DataFrame, day: dt.date) -> DataFrame:
    """The dimension as the load of ``day`` left it, from a history with tracked days.

    Versions inserted by later loads are left out, and those closed by later
    loads are open again.
    """
    reopened = F.col("closed_on") > F.lit(day)
    return tracked.filter(F.coalesce(F.col("loaded_on") <= F.lit(day), F.lit(True))).withColumns({
        "is_current": F.when(reopened, F.lit(1)).otherwise(F.col("is_current")),
        "effective_end": F.when(~F.coalesce(reopened, F.lit(False)), F.col("effective_end"))}).select(*DIM_COLUMNS)


def load_counts(tracked: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What each day's load did, one row per crawl day of ``snapshot``.

    ``new_products``, ``changed_products`` and ``unchanged_products`` split the
    day's products; ``closed_versions`` exceeds the changed ones if a product
    had several current versions.
    """
    listed = snapshot.groupBy(F.to_date("crawled_at").alias("day")).agg(
        F.countDistinct(product_key("product_name")).alias("listed"))
    inserted = tracked.filter("loaded_on IS NOT NULL").groupBy(F.col("loaded_on").alias("day")).agg(
        F.count("*").alias("inserted"))
    closed = tracked.filter("closed_on IS NOT NULL").groupBy(F.col("closed_on").alias("day")).agg(
        F.count("*").alias("closed"), F.countDistinct(product_key("product_name")).alias("changed"))
    inserted_n, changed_n, closed_n = (F.coalesce(c, F.lit(0)) for c in ("inserted", "changed", "closed"))
    return listed.filter("day IS NOT NULL").join(inserted, "day", "left").join(closed, "day", "left").select(
        "day", (inserted_n - changed_n).alias("new_products"), changed_n.alias("changed_products"),
        (F.col("listed") - inserted_n).alias("unchanged_products"), closed_n.alias("closed_versions"))


def insert_only_rows(latest: DataFrame, dim: DataFrame, base_id: int | None = None) -> DataFrame:
    """Snapshot keys the dimension never held (any version), as version-1 rows with new ids."""
    seen = dim.select(product_key("product_name").alias("product_name")).distinct()
    unseen = latest.join(seen, "product_name", "left_anti")
    base = max_product_id(dim) if base_id is None else base_id
    rows = unseen.select(
        "product_name", *[c for c in SNAPSHOT_PAYLOAD if c not in ("file_name", "record_no", "loaded_at")],
        "record_hash",
        price_value("price").alias("price_value"),
        F.lit(1).alias("version_no"), F.lit(1).alias("is_current"),
        F.col("crawled_at").alias("effective_start"),
        F.lit(None).cast("timestamp_ntz").alias("effective_end"),
    )
    return assign_product_ids(rows, base)


def change_summary(latest: DataFrame, dim: DataFrame) -> DataFrame:
    """Dry-run counts: snapshot size, current versions, new / changed / unchanged, closings."""
    keys = dimension_keys(dim)
    labelled = label_changes(latest, keys)
    snap = labelled.agg(
        F.count("*").alias("total_stg"),
        F.count_if(F.col("change") == NEW).alias("new_records"),
        F.count_if(F.col("change") == CHANGED).alias("changed_records"),
        F.count_if(F.col("change") == UNCHANGED).alias("unchanged"),
    )
    changed_keys = labelled.filter(F.col("change") == CHANGED).select(
        F.col("product_name").alias("_changed"))
    cur = dim.filter(F.col("is_current") == 1).withColumn("_key", product_key("product_name"))
    dim_side = cur.join(changed_keys, cur["_key"] == changed_keys["_changed"], "left").agg(
        F.count("*").alias("dim_current"),
        F.count("_changed").alias("expire_candidates"),
    )
    return one_row([snap, dim_side], (
        "total_stg", "dim_current", "new_records", "changed_records",
        "expire_candidates", "unchanged"))


def change_sample(latest: DataFrame, dim: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` products a load would insert, in name (code point) order."""
    labelled = label_changes(latest, dimension_keys(dim))
    return (
        labelled.filter(F.col("change") != UNCHANGED)
        .select("product_name", "change", "price")
        .orderBy("product_name")
        .limit(n)
    )
