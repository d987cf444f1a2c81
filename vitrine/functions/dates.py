"""Crawl-date parsing and date keys.

Crawl files record their date as text in several day-first and year-first
layouts. Each layout is matched by a whole-text pattern and its parts are
assembled with ``try_make_timestamp_ntz``, so invalid dates (32/13/2025)
give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import NULL_WORDS_ANY_CASE, col_of, strip

# Accepted crawl-date layouts in the order they are tried, each as a
# whole-text pattern and the group numbers of year, month, day, hour, minute
# and second (0 means the part is absent). Day, month and time parts may
# have one or two digits.
CRAWL_DATE_LAYOUTS: tuple[tuple[str, str, tuple[int, ...]], ...] = (
    ("d/M/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 2, 1, 0, 0, 0)),
    ("yyyy-M-d", r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (1, 2, 3, 0, 0, 0)),
    ("d-M-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", (3, 2, 1, 0, 0, 0)),
    ("d/M/yyyy H:m:s",
     r"^(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$", (3, 2, 1, 4, 5, 6)),
    ("yyyyMMdd", r"^(\d{4})(\d{2})(\d{2})$", (1, 2, 3, 0, 0, 0)),
)


def _layout_value(s: Column, pattern: str, groups: tuple[int, ...]) -> Column:
    def part(g: int) -> Column:
        if g == 0:
            return F.lit(0)
        return F.regexp_extract(s, pattern, g).try_cast("int")

    y, mo, d, h, mi, se = (part(g) for g in groups)
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(s.rlike(pattern) & (se <= 59), F.try_make_timestamp_ntz(y, mo, d, h, mi, se))


def parse_crawl_date(text: Column | str) -> Column:
    """``timestamp_ntz`` of the first layout that reads the stripped text, else NULL."""
    s = strip(col_of(text))
    return F.coalesce(*[_layout_value(s, p, g) for _, p, g in CRAWL_DATE_LAYOUTS])


def yyyymmdd_key(ts: Column | str) -> Column:
    """The day of a timestamp as the integer yyyyMMdd."""
    ts = col_of(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def normalize_date_key(text: Column | str) -> Column:
    """Drop a trailing '.0', strip, and turn null-like words (any case) into NULL."""
    s = strip(F.regexp_replace(col_of(text), r"\.0$", ""))
    return F.when(~F.lower(s).isin(list(NULL_WORDS_ANY_CASE)), s)
