"""Column rules against plain-Python versions of the same rules on generated text."""

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.functions.dates import parse_crawl_date
from vitrine.functions.price import mart_price, price_value


def python_price(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.,]", "", text)
    if not kept:
        return None
    dots, commas = kept.count("."), kept.count(",")
    if dots and commas:
        if kept.rfind(".") > kept.rfind(","):
            kept = kept.replace(",", "")
        else:
            kept = kept.replace(".", "").replace(",", ".")
    elif commas:
        if commas > 1 or len(kept.split(",")[-1]) == 3:
            kept = kept.replace(",", "")
        else:
            kept = kept.replace(",", ".")
    elif dots > 1:
        kept = kept.replace(".", "")
    try:
        value = decimal.Decimal(kept).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    return value if abs(value) < decimal.Decimal("1e13") else None


def python_mart_price(text):
    if text is None:
        return 0.0
    rest = text.replace("đ", "").replace(".", "").replace(",", "").strip()
    return float(rest) if re.fullmatch(r"[+-]?[0-9]+", rest) else 0.0


def python_crawl_date(text):
    if text is None:
        return None
    s = text.strip()
    layouts = [
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1)),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)),
        (r"(\d{1,2})-(\d{1,2})-(\d{4})", (3, 2, 1)),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})", (3, 2, 1, 4, 5, 6)),
        (r"(\d{4})(\d{2})(\d{2})", (1, 2, 3)),
    ]
    for pattern, order in layouts:
        m = re.fullmatch(pattern, s, flags=re.ASCII)
        if m:
            try:
                return dt.datetime(*[int(m.group(i)) for i in order])
            except ValueError:
                continue
    return None


PRICE_TEXT = st.text(alphabet="0123456789.,đ₫ -Gá:", max_size=14) | st.none()
DATE_TEXT = st.one_of(
    st.none(),
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 35), st.integers(0, 14), st.integers(1990, 2030)),
    st.builds(lambda d, m, y: f"{y}-{m}-{d:02d}", st.integers(0, 35), st.integers(0, 14), st.integers(1990, 2030)),
    st.builds(lambda d, m, y, h, mi, s: f"{d}/{m}/{y} {h}:{mi}:{s}", st.integers(1, 31), st.integers(1, 12),
              st.integers(2000, 2030), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda y, m, d: f"{y}{m:02d}{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789/-: ", max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PRICE_TEXT, min_size=1, max_size=30))
def test_price_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(price_value("t").alias("p"), mart_price("t").alias("m")).collect()
    assert [r["p"] for r in rows] == [python_price(t) for t in texts]
    assert [r["m"] for r in rows] == [python_mart_price(t) for t in texts]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT, min_size=1, max_size=30))
def test_crawl_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_crawl_date("t")).collect()]
    assert got == [python_crawl_date(t) for t in texts]
