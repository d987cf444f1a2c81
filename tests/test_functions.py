"""Column rules on hand-made values, odd ones included."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions.dates import normalize_date_key, parse_crawl_date, yyyymmdd_key
from vitrine.functions.fingerprint import HASH_COLUMNS, record_hash
from vitrine.functions.price import mart_price, price_value
from vitrine.functions.text import (
    brand_from_name,
    category_from_name,
    clear_null_word,
    is_junk_name,
    slugify,
    strip,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


PRICES = [
    ("24.990.000đ", decimal.Decimal("24990000.00"), 24990000.0),
    ("6.190.000₫", decimal.Decimal("6190000.00"), 0.0),
    ("990.000đ", decimal.Decimal("990.00"), 990000.0),
    ("1.234,56", decimal.Decimal("1234.56"), 123456.0),
    ("1,234.56", decimal.Decimal("1234.56"), 123456.0),
    ("1,234", decimal.Decimal("1234.00"), 1234.0),
    ("12,5", decimal.Decimal("12.50"), 125.0),
    ("-5", decimal.Decimal("5.00"), -5.0),
    ("1.2,3,4", None, 1234.0),
    ("Không tìm thấy", None, 0.0),
    ("", None, 0.0),
    (None, None, 0.0),
    ("Giá: 23.290.000 đ", decimal.Decimal("23290000.00"), 0.0),
    ("2.675", decimal.Decimal("2.68"), 2675.0),
    ("12.345.678.901.234,99", None, 1234567890123499.0),
    ("Liên hệ", None, 0.0),
]


@pytest.mark.parametrize("text,expected,_", PRICES)
def test_price_value(spark, text, expected, _):
    assert one_column(spark, [text], price_value) == [expected]


@pytest.mark.parametrize("text,_,expected", PRICES)
def test_mart_price(spark, text, _, expected):
    assert one_column(spark, [text], mart_price) == [expected]


NAMES = [
    ("Samsung Galaxy Z Flip7", "Samsung", "Foldable"),
    ("POCO X7", "Xiaomi", "Smartphone"),
    ("iPad Air", "Other", "Tablet"),
    ("OPPO FIND N5", "Oppo", "Smartphone"),
    ("Sony portable case for iPhone", "Apple", "Tablet"),
    ("  xiaomi redmi note  ", "Xiaomi", "Smartphone"),
    ("Nothing Phone (3)", "Nothing", "Smartphone"),
    ("Đồng hồ", "Other", "Smartphone"),
]


@pytest.mark.parametrize("name,brand,category", NAMES)
def test_brand_and_category(spark, name, brand, category):
    assert one_column(spark, [name], brand_from_name) == [brand]
    assert one_column(spark, [name], category_from_name) == [category]


def test_strip_removes_unicode_space_and_keeps_inner(spark):
    values = [" \t a  b\n", " x　", "", None]
    assert one_column(spark, values, strip) == ["a  b", "x", "", None]


def test_null_words_are_case_sensitive_and_untrimmed(spark):
    values = [" nan ", "None", "NaT", "<NA>", "null", "NULL", "none", " keep ", "", "\t"]
    assert one_column(spark, values, clear_null_word) == [
        None, None, None, None, "null", "NULL", "none", " keep ", None, None]


def test_junk_names(spark):
    values = [None, "", "  \n", "Không tìm thấy", " Không tìm thấy", "KHÔNG TÌM THẤY", "iPhone"]
    assert one_column(spark, values, is_junk_name) == [True, True, True, True, False, False, False]


CRAWL_DATES = [
    ("1/2/2025", dt.datetime(2025, 2, 1)),
    ("2025-3-1", dt.datetime(2025, 3, 1)),
    ("2025-03-01", dt.datetime(2025, 3, 1)),
    ("15-3-2025", dt.datetime(2025, 3, 15)),
    ("27/7/2025 0:30:0", dt.datetime(2025, 7, 27, 0, 30)),
    ("20250303", dt.datetime(2025, 3, 3)),
    (" 20250303 ", dt.datetime(2025, 3, 3)),
    ("32/13/2025", None),
    ("29/2/2025", None),
    ("2025/03/01", None),
    ("1/2/25", None),
    ("27/7/2025 0:30:60", None),
    ("not a date", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CRAWL_DATES)
def test_crawl_date_layouts(spark, text, expected):
    assert one_column(spark, [text], parse_crawl_date) == [expected]


def test_yyyymmdd_key(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 27, 0, 30),)], "t timestamp_ntz")
    assert df.select(yyyymmdd_key("t")).first()[0] == 20250727


def test_normalize_date_key(spark):
    values = ["20250101.0", " 7 ", "NaN", "None", "nat", "NULL", "", "12.05"]
    assert one_column(spark, values, normalize_date_key) == [
        "20250101", "7", None, None, None, None, None, "12.05"]


def test_slug_ignores_case_accents_and_unicode_form(spark):
    import unicodedata

    name = "Điện thoại iPhone 28 Pro+ Đỏ"
    values = [name, unicodedata.normalize("NFD", name), name.upper(), "---", "Ünïcødé  Tëst"]
    out = one_column(spark, values, slugify)
    assert out[0] == out[1] == out[2] == "dien-thoai-iphone-28-pro-do"
    assert out[3] is None
    assert out[4] == "unic-de-test"


def test_record_hash_matches_python_rule(spark):
    import hashlib

    row = {c: None for c in HASH_COLUMNS}
    row.update(url=" https://x ", product_name="iPhone\t", price="1.000đ", brand="Apple",
               category="Smartphone", source="S")
    df = spark.createDataFrame([tuple(row[c] for c in HASH_COLUMNS)],
                               ", ".join(f"{c} string" for c in HASH_COLUMNS))
    got = df.select(record_hash()).first()[0]
    text = "||".join("" if row[c] is None else row[c].strip() for c in HASH_COLUMNS)
    assert got == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_nfc_composes_and_keeps_null(spark):
    import unicodedata

    from vitrine.functions.unicode_forms import nfc

    name = "Điện thoại Đỏ ầ"
    out = one_column(spark, [unicodedata.normalize("NFD", name), name, None], nfc)
    assert out == [name, name, None]
