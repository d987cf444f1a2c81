"""Extraction from stored web pages: links from list pages, listings from product pages.

Site rules (selectors per purpose and spec-label rules) are small per-site
tables; they are resolved with ordinary DataFrame operations and attached
to every page by a size-checked broadcast join. Each page's HTML is read
once, in ``mapInArrow``, into the elements it holds; everything else
(selectors, URL filtering, de-duplication, label mapping, pivoting) is plain
Spark.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import html as html_reader
from vitrine.functions.fingerprint import SPEC_FIELDS
from vitrine.functions.text import strip
from vitrine.operators import page_elements
from vitrine.operators.combine import bounded_broadcast
from vitrine.operators.sequence import number_rows

# The page reader runs in Python workers; ship its code with the task so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(html_reader)

SELECTOR_KEYS: tuple[str, ...] = ("links", "name", "price", "spec_rows")

# Words of product URLs and of URLs that are not products, used for sites
# without a link pattern.
ALLOW_WORDS: tuple[str, ...] = (
    "dien-thoai", "iphone", "samsung", "xiaomi", "oppo", "tecno", "honor", "nubia",
    "sony", "nokia", "vivo", "realme", "oneplus",
)
DENY_WORDS: tuple[str, ...] = ("bo-loc", "mobile/", "sforum", "tin-tuc")


def site_rules(sites: DataFrame, selectors: DataFrame, fields: DataFrame) -> DataFrame:
    """Each active site's selector list per purpose and its spec-label rules.

    Selector rows whose value is not a JSON list of strings are skipped and
    the highest priority row per site and purpose wins; field rows keep
    their priority and an unreadable keyword list becomes empty.
    """
    active = sites.filter(F.col("is_active") == 1).select("site_id", "site_name")
    sel = selectors.withColumn("rule_values", F.from_json("selector_values", "array<string>")) \
        .filter(F.col("rule_values").isNotNull())
    sel = sel.groupBy("site_id", F.col("selector_key").alias("rule_key")).agg(
        F.max_by(F.struct("rule_values", "priority"), "priority").alias("_r"))
    sel = sel.select(
        "site_id", F.lit("selector").alias("rule_kind"), "rule_key", "_r.rule_values",
        F.lit(None).cast("string").alias("regex_pattern"), "_r.priority")
    fld = fields.select(
        "site_id", F.lit("field").alias("rule_kind"), F.col("field_name").alias("rule_key"),
        F.coalesce(F.from_json("mapping_keywords", "array<string>"),
                   F.array().cast("array<string>")).alias("rule_values"),
        "regex_pattern", "priority")
    rules = sel.unionByName(fld)
    return active.join(rules, "site_id").select(
        "site_id", "site_name", "rule_kind", "rule_key", "rule_values", "regex_pattern",
        F.col("priority").cast("int"))


def unsupported_selectors(rules: DataFrame) -> DataFrame:
    """Selectors of active sites that extraction passes over because it cannot read them."""
    listed = rules.filter(F.col("rule_kind") == "selector").select(
        "site_id", "site_name", "rule_key", F.explode("rule_values").alias("selector"))
    return listed.filter(~page_elements.is_supported(F.col("selector")))


def site_profiles(rules: DataFrame) -> DataFrame:
    """One row per active site: its selector lists (as steps) and its field rules sorted by priority."""
    sel = rules.filter(F.col("rule_kind") == "selector")
    steps = F.transform(F.filter("rule_values", page_elements.is_supported), page_elements.selector_steps)
    profile = sel.withColumn("steps", steps).groupBy("site_id", "site_name").agg(*[
        F.max(F.when(F.col("rule_key") == k, F.col("steps"))).alias(f"{k}_selectors")
        for k in SELECTOR_KEYS
    ])
    fld = rules.filter(F.col("rule_kind") == "field").groupBy("site_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("priority"), F.col("rule_key").alias("field"),
            F.col("rule_values").alias("keywords"), F.col("regex_pattern").alias("regex"),
        ))).alias("field_rules"))
    return profile.join(fld, "site_id", "left")


def cut_at(url: Column, chars: str) -> Column:
    """The URL up to (not including) the first of ``chars``."""
    return F.regexp_replace(url, f"[{chars}].*$", "")


def classify_pages(pages: DataFrame, sites: DataFrame, profiles: DataFrame,
                   inactive: bool = False) -> DataFrame:
    """Fetched pages of active sites, or of all with ``inactive``, with ``is_list``, ``source`` and the site's rules.

    A list page is fetched with status 200, has HTML and its URL without
    query or fragment is an active site's list-page URL; every other page is
    a product page. Inactive sites have no rules, so nothing is read from
    their pages.
    """
    active = F.col("is_active") == 1
    named = sites.filter(active | F.lit(inactive)).select(
        "site_id", F.col("site_name").alias("source"), "link_validation_pattern",
        F.when(active, F.col("list_page_url")).alias("list_page_url"))
    site_side = bounded_broadcast(named.join(profiles.drop("site_name"), "site_id", "left"))
    joined = pages.join(site_side, "site_id")
    is_list = (
        (F.col("http_status") == 200) & F.col("html").isNotNull()
        & F.coalesce(cut_at(F.col("url"), "?#") == F.col("list_page_url"), F.lit(False))
    )
    return joined.withColumn("is_list", is_list)


# Columns of a page that its links and fields are reported with.
PAGE_META: tuple[str, ...] = ("page_id", "site_id", "url", "source", "fetched_at", "http_status", "is_list",
                              "link_validation_pattern")


def extract_pages(classified: DataFrame) -> DataFrame:
    """Each page with the links of list pages, and the name, price and spec pairs of product pages.

    Pages without HTML or not fetched with status 200 have none of them.
    Reading a page takes far longer than moving it, and one task reads all of a
    Parquet row group, however many pages it has. So pages are dealt out by id first.
    """
    selectors = [f"{key}_selectors" for key in SELECTOR_KEYS]
    spark = classified.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    needed = classified.select(*PAGE_META, *selectors, "html").repartition(tasks, "page_id")
    kept = needed.drop("html")
    schema = T.StructType([*kept.schema, *T.StructType.fromDDL(
        f"elements {page_elements.ELEMENTS_TYPE}, texts array<string>")])
    read = needed.mapInArrow(html_reader.element_reader(kept.columns), schema)
    elements, texts = F.col("elements"), F.col("texts")
    product = ~F.col("is_list") & elements.isNotNull()
    pairs = page_elements.spec_pairs(elements, texts, F.col("spec_rows_selectors"))
    return read.select(
        *PAGE_META,
        F.when(F.col("is_list"), page_elements.links(elements, F.col("links_selectors"))).alias("links"),
        F.when(product, page_elements.first_text(elements, texts, F.col("name_selectors"))).alias("product_name"),
        F.when(product, page_elements.first_text(elements, texts, F.col("price_selectors"))).alias("price"),
        F.when(product, F.coalesce(pairs, F.array().cast(
            "array<struct<pos: int, label: string, value: string>>"))).alias("specs"))


def page_links(extracted: DataFrame) -> DataFrame:
    """Link candidates of list pages: page_id, site_id, pos, absolute url, and what later steps judge them by."""
    return extracted.filter(F.col("is_list")).select(
        "page_id", "site_id", "fetched_at", "link_validation_pattern", F.inline("links"))


def link_passes(url: Column, pattern: Column, allow: tuple[str, ...] = ALLOW_WORDS,
                deny: tuple[str, ...] = DENY_WORDS) -> Column:
    """Product-link test: the site's pattern (found anywhere, any case) or the word lists."""
    lower = F.lower(url)
    no_deny = ~F.exists(F.array(*[F.lit(w) for w in deny]), lambda w: lower.contains(w))
    some_allow = F.exists(F.array(*[F.lit(w) for w in allow]), lambda w: lower.contains(w))
    by_pattern = F.regexp_like(url, F.concat(F.lit("(?i)"), pattern))
    return F.when(pattern.isNotNull(), by_pattern).otherwise(no_deny & some_allow)


def product_link_filter(links: DataFrame, allow: tuple[str, ...] = ALLOW_WORDS,
                        deny: tuple[str, ...] = DENY_WORDS) -> DataFrame:
    """Links (of :func:`page_links`) that look like product pages."""
    return links.filter(link_passes(F.col("url"), F.col("link_validation_pattern"), allow, deny))


def link_dedup(links: DataFrame) -> DataFrame:
    """One row per site and URL (query string cut), numbered by first occurrence.

    Occurrences are ordered by the page's fetch time, page id and position.
    The per-site numbering uses :func:`number_rows`, so a site holding most
    links is still numbered by many tasks.
    """
    rows = links.withColumn("url", cut_at(F.col("url"), "?"))
    first = rows.groupBy("site_id", "url").agg(
        F.min(F.struct("fetched_at", "page_id", "pos")).alias("_first"))
    first = first.select("site_id", "url", F.col("_first.fetched_at").alias("_f"),
                         F.col("_first.page_id").alias("_p"), F.col("_first.pos").alias("_q"))
    numbered = number_rows(first, ["_f", "_p", "_q", "url"], "pos", start=1, group_by=["site_id"])
    return numbered.select("site_id", "url", "pos")


def links_per_source_limit(deduped: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` links of each site; 0 or None keeps all."""
    if not n:
        return deduped
    return deduped.filter(F.col("pos") <= n)


def page_fields(extracted: DataFrame) -> DataFrame:
    """Name and price text per product page (status 200, HTML present)."""
    pages = extracted.filter(~F.col("is_list") & (F.col("http_status") == 200)
                             & F.col("specs").isNotNull())
    return pages.select("page_id", "url", "source", "product_name", "price")


def spec_pairs(extracted: DataFrame, with_site: bool = False) -> DataFrame:
    """Label and value pairs of the spec rows of product pages."""
    pages = extracted.filter(~F.col("is_list") & F.col("specs").isNotNull())
    site = ["site_id"] if with_site else []
    return pages.select("page_id", *site, F.inline("specs")).select(
        "page_id", *site, "pos", "label", "value")


def _rule_matches(label: Column, rule: Column) -> Column:
    lower = F.lower(label)
    by_keyword = F.exists(rule["keywords"], lambda k: lower.contains(F.lower(k)))
    by_regex = F.coalesce(
        F.regexp_like(label, F.concat(F.lit("(?iu)"), rule["regex"])), F.lit(False))
    return by_keyword | by_regex


def label_fields(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Spec pairs (with ``site_id``) with ``field``: the first site rule that names the label.

    The rules travel as one priority-sorted array per site, so each pair is
    tested against its own site's rules in order without a join that
    multiplies pairs by rules.
    """
    rules = bounded_broadcast(profiles.select("site_id", "field_rules"))
    joined = pairs.join(rules, "site_id", "left")
    label = F.col("label")
    matched = F.filter(F.coalesce(F.col("field_rules"), F.array()), lambda r: _rule_matches(label, r))
    return joined.withColumn("field", F.try_element_at(matched, F.lit(1))["field"]).drop("field_rules")


def spec_label_mapping(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs (with ``site_id``) named with a standard field; unnamed labels are dropped."""
    labelled = label_fields(pairs, profiles)
    return labelled.filter(F.col("field").isNotNull()).select(
        "page_id", "pos", "label", "value", "field")


def spec_pivot(mapped: DataFrame, fields_pages: DataFrame) -> DataFrame:
    """The eleven spec columns per product page; the pair with the greatest pos wins."""
    wide = mapped.groupBy("page_id").pivot("field", list(SPEC_FIELDS)).agg(
        F.max_by("value", "pos"))
    pages = fields_pages.select("page_id")
    return pages.join(wide, "page_id", "left").select("page_id", *SPEC_FIELDS)


def open_label(label: Column) -> Column:
    return F.replace(strip(label), F.lit(":"), F.lit(""))


def open_value(value: Column) -> Column:
    return F.regexp_replace(strip(value), r"\r|\n", " ")


def spec_open_map(pairs: DataFrame) -> DataFrame:
    """Every spec label of a page as a map; the pair with the greatest pos wins per label."""
    cleaned = pairs.select("page_id", "pos", open_label(F.col("label")).alias("label"),
                           open_value(F.col("value")).alias("value")) \
        .filter((F.col("label") != "") & (F.col("value") != ""))
    last = cleaned.groupBy("page_id", "label").agg(F.max_by("value", "pos").alias("value"))
    return last.groupBy("page_id").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("specs"))


def unmapped_spec_labels(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Labels no field rule names, per site: pages holding them and pair count."""
    labelled = label_fields(pairs, profiles).filter(F.col("field").isNull())
    labelled = labelled.withColumn("label", open_label(F.col("label"))).filter(F.col("label") != "")
    return labelled.groupBy("site_id", "label").agg(
        F.countDistinct("page_id").cast("bigint").alias("pages"),
        F.count("*").cast("bigint").alias("pairs"))


def extraction_yield(extracted: DataFrame, sites: DataFrame) -> DataFrame:
    """Per active site: product pages attempted, extracted with a name, and failed."""
    products = extracted.filter(~F.col("is_list"))
    counts = products.groupBy("source").agg(
        F.count("*").alias("attempted"),
        F.count_if(F.col("product_name").isNotNull()).alias("succeeded"))
    active = sites.filter(F.col("is_active") == 1).select(F.col("site_name").alias("source"))
    joined = active.join(counts, "source", "left")
    attempted = F.coalesce(F.col("attempted"), F.lit(0)).cast("bigint")
    succeeded = F.coalesce(F.col("succeeded"), F.lit(0)).cast("bigint")
    return joined.select("source", attempted.alias("attempted"), succeeded.alias("succeeded"),
                         (attempted - succeeded).alias("failed"))


def listings_from_pages(extracted: DataFrame, profiles: DataFrame) -> DataFrame:
    """Product pages as listings: name, price, the eleven spec fields, URL and source."""
    fields_pages = page_fields(extracted)
    mapped = spec_label_mapping(spec_pairs(extracted, with_site=True), profiles)
    wide = spec_pivot(mapped, fields_pages)
    return fields_pages.join(wide, "page_id", "left").select(
        "page_id", "product_name", "price", *SPEC_FIELDS, "url", "source")
