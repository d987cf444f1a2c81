"""DuckDB text of the column rules, for the reference SQL kept beside each query.

Each function returns a SQL expression equal to the Spark column function
of the same name, so the reference queries state the rules once more in a
second engine. Strings are DuckDB dialect (RE2 regular expressions).
"""

from __future__ import annotations

from vitrine.functions.dates import CRAWL_DATE_LAYOUTS
from vitrine.functions.fingerprint import HASH_COLUMNS
from vitrine.functions.text import (
    BRAND_DEFAULT,
    BRAND_RULES,
    DEFAULT_SOURCE,
    NOT_FOUND,
    NULL_WORDS,
    URL_BRAND_DEFAULT,
    URL_BRAND_RULES,
    WHITESPACE,
)

# White space as Python's str.strip sees it, for RE2 character classes.
WS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"

RUN_TIME_SQL = "TIMESTAMP '2026-02-01 00:00:00'"


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    chars = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
    return f"trim({x}, {chars})"


def null_word(x: str) -> str:
    words = ", ".join(q(w) for w in NULL_WORDS)
    return f"(CASE WHEN {strip(x)} IN ({words}) THEN NULL ELSE {x} END)"


def junk(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '' OR {x} = {q(NOT_FOUND)})"


def _rules(text: str, rules, default: str) -> str:
    whens = " ".join(f"WHEN contains({text}, {q(k)}) THEN {q(v)}" for k, v in rules)
    return f"(CASE {whens} ELSE {q(default)} END)"


def brand(x: str) -> str:
    return _rules(f"upper({x})", BRAND_RULES, BRAND_DEFAULT)


def url_brand(x: str) -> str:
    return _rules(f"lower({x})", URL_BRAND_RULES, URL_BRAND_DEFAULT)


def category(x: str) -> str:
    u = f"upper({x})"
    return (f"(CASE WHEN contains({u}, 'FOLD') OR contains({u}, 'FLIP') OR contains({u}, 'GALAXY Z') "
            f"THEN 'Foldable' WHEN contains({u}, 'TAB') OR contains({u}, 'IPAD') THEN 'Tablet' "
            f"ELSE 'Smartphone' END)")


def source(x: str) -> str:
    return null_word(strip(f"coalesce({x}, {q(DEFAULT_SOURCE)})"))


def crawl_ts(x: str) -> str:
    s = strip(x)
    parts = []
    for _, pattern, groups in CRAWL_DATE_LAYOUTS:
        p = q(pattern)

        def g(i: int, width: int) -> str:
            if i == 0:
                return "'00'"
            return f"lpad(regexp_extract({s}, {p}, {i}), {width}, '0')"

        y, mo, d, h, mi, se = groups
        text = (f"{g(y, 4)} || '-' || {g(mo, 2)} || '-' || {g(d, 2)} || ' ' || "
                f"{g(h, 2)} || ':' || {g(mi, 2)} || ':' || {g(se, 2)}")
        parts.append(f"CASE WHEN regexp_full_match({s}, {p}) "
                     f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")
    return f"coalesce({', '.join(parts)})"


def price(x: str) -> str:
    k = f"regexp_replace({x}, '[^0-9.,]', '', 'g')"
    dots = f"(length({k}) - length(replace({k}, '.', '')))"
    commas = f"(length({k}) - length(replace({k}, ',', '')))"
    dot_end = f"strpos(reverse({k}), '.')"
    comma_end = f"strpos(reverse({k}), ',')"
    after_comma = f"(length({k}) - strpos({k}, ','))"
    norm = (f"(CASE WHEN {dots} > 0 AND {commas} > 0 THEN "
            f"(CASE WHEN {dot_end} < {comma_end} THEN replace({k}, ',', '') "
            f"ELSE replace(replace({k}, '.', ''), ',', '.') END) "
            f"WHEN {commas} > 0 THEN (CASE WHEN {commas} > 1 OR {after_comma} = 3 "
            f"THEN replace({k}, ',', '') ELSE replace({k}, ',', '.') END) "
            f"WHEN {dots} > 1 THEN replace({k}, '.', '') ELSE {k} END)")
    return f"(CASE WHEN {k} <> '' THEN TRY_CAST({norm} AS DECIMAL(15,2)) END)"


def mart_price(x: str) -> str:
    rest = strip(f"replace(replace(replace({x}, 'đ', ''), '.', ''), ',', '')")
    return (f"(CASE WHEN regexp_full_match({rest}, '[+-]?[0-9]+') "
            f"THEN CAST({rest} AS DOUBLE) ELSE 0.0 END)")


def record_hash(prefix: str = "") -> str:
    parts = ", ".join(f"coalesce({strip(f'CAST({prefix}{c} AS VARCHAR)')}, '')"
                      for c in HASH_COLUMNS)
    return f"sha256(concat_ws('||', {parts}))"


def calendar(start: str = "2005-01-01", end: str = "2025-12-31") -> str:
    """The calendar dimension as a DuckDB subquery."""
    return f"""(
  SELECT
    CAST(date_diff('day', DATE '2005-01-01', d) + 1 AS INTEGER) AS date_sk,
    d AS full_date,
    CAST(date_diff('day', DATE '2005-01-01', d) + 1 AS INTEGER) AS day_since_2005,
    CAST((year(d) - 2005) * 12 + month(d) AS INTEGER) AS month_since_2005,
    strftime(d, '%A') AS day_of_week,
    strftime(d, '%B') AS calendar_month,
    strftime(d, '%Y') AS calendar_year,
    strftime(d, '%Y-%b') AS calendar_year_month,
    CAST(dayofmonth(d) AS INTEGER) AS day_of_month,
    CAST(dayofyear(d) AS INTEGER) AS day_of_year,
    CAST(floor((dayofyear(d) + 7 - (dayofweek(d) + 1)) / 7) + 1 AS INTEGER) AS week_of_year_sunday,
    printf('%d-W%02d', year(d), CAST(floor((dayofyear(d) + 7 - (dayofweek(d) + 1)) / 7) + 1 AS INTEGER)) AS year_week_sunday,
    CAST(d - INTERVAL (isodow(d)) DAY AS DATE) AS week_sunday_start,
    CAST(floor((dayofyear(d) + 6 - (isodow(d) - 1)) / 7) + 1 AS INTEGER) AS week_of_year_monday,
    printf('%d-W%02d', year(d), CAST(floor((dayofyear(d) + 6 - (isodow(d) - 1)) / 7) + 1 AS INTEGER)) AS year_week_monday,
    CAST(d - INTERVAL (isodow(d) - 1) DAY AS DATE) AS week_monday_start,
    'Non-Holiday' AS holiday,
    CASE WHEN isodow(d) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM (SELECT CAST(t.range AS DATE) AS d
        FROM range(TIMESTAMP '{start}', TIMESTAMP '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t)
)"""


def staged_listings(run_time: str = RUN_TIME_SQL) -> str:
    """stage_listings as a DuckDB subquery over the ``listings`` view."""
    spec = ["screen_tech", "camera_back", "camera_front", "chip", "sim", "network_support",
            "ram", "rom", "battery", "os", "ip_rating"]
    text_cols = ",\n    ".join(f"{null_word(c)} AS {c}" for c in ["url", "product_name", "price", *spec])
    ordered = ", ".join(["url", "product_name", "price", *spec, "source", "brand", "category",
                         "crawled_at"])
    return f"""(
  SELECT {ordered}, CAST(strftime(crawled_at, '%Y%m%d') AS INTEGER) AS date_key,
    file_name, record_no, loaded_at FROM (
  SELECT
    {text_cols},
    {source('source')} AS source,
    {brand('product_name')} AS brand,
    {category('product_name')} AS category,
    coalesce({crawl_ts('crawl_date')}, {run_time}) AS crawled_at,
    file_name, record_no, loaded_at
  FROM listings
  WHERE NOT {junk('product_name')}
  )
)"""


def latest_per_product() -> str:
    """latest_per_product as a DuckDB subquery: newest staged row per stripped name."""
    cols = ["url", "price", "screen_tech", "camera_back", "camera_front", "chip", "sim",
            "network_support", "ram", "rom", "battery", "os", "ip_rating", "source", "brand",
            "category", "crawled_at", "file_name", "record_no", "loaded_at"]
    body = f"""(
  SELECT product_name, {', '.join(cols)} FROM (
    SELECT {strip('product_name')} AS product_name, {', '.join(cols)},
      row_number() OVER (PARTITION BY {strip('product_name')}
        ORDER BY crawled_at DESC NULLS LAST, loaded_at, file_name, record_no) AS rn
    FROM {staged_listings()} s
    WHERE product_name IS NOT NULL AND {strip('product_name')} <> ''
  ) WHERE rn = 1
)"""
    return f"(SELECT *, {record_hash()} AS record_hash FROM {body} lp)"


def current_dimension() -> str:
    return f"""(
  SELECT product_name, product_id, version_no, record_hash, effective_start FROM (
    SELECT {strip('product_name')} AS product_name, product_id, version_no, record_hash,
      effective_start,
      row_number() OVER (PARTITION BY {strip('product_name')}
        ORDER BY version_no DESC, product_id DESC) AS rn
    FROM product_dim WHERE is_current = 1 AND {strip('product_name')} <> ''
  ) WHERE rn = 1
)"""


def change_detection() -> str:
    return f"""(
  SELECT s.*, c.product_id AS current_product_id, c.version_no AS current_version_no,
    c.record_hash AS current_hash,
    CASE WHEN c.product_id IS NULL THEN 'new'
         WHEN s.record_hash = c.record_hash THEN 'unchanged' ELSE 'changed' END AS change
  FROM {latest_per_product()} s LEFT JOIN {current_dimension()} c USING (product_name)
)"""


def brand_keys() -> str:
    return "(SELECT lower(brand_name) AS brand_lc, min(brand_key) AS brand_key FROM brand_dim GROUP BY 1)"


def run_rows() -> str:
    """run_log_state rows with process_id, as a DuckDB subquery."""
    return """(
  SELECT l.etl_id, l.batch_id, l.process_id, p.process_name, lower(l.status) AS status,
    l.records_inserted, l.records_updated, l.records_skipped, l.start_time, l.end_time,
    CASE WHEN l.end_time IS NOT NULL
         THEN CAST(epoch_us(l.end_time) - epoch_us(l.start_time) AS DOUBLE) / 1e6 END AS duration_s,
    l.end_time IS NULL AS open,
    CASE WHEN length(l.error_message) <= 100 THEN l.error_message
         ELSE substr(l.error_message, 1, 97) || '...' END AS error_short
  FROM etl_log l LEFT JOIN etl_process p ON l.process_id = p.process_id
)"""
