"""Text-cleaning column expressions shared by every stage.

All functions take and return ``Column`` objects so that they stay inside
whole-stage code generation; none of them needs Python at run time.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the sense of Python's str.strip (tabs, newlines, the
# non-breaking and ideographic spaces and the other Unicode spaces), derived
# from the character database rather than listed by hand.
WHITESPACE = "".join(chr(cp) for cp in range(0x3100) if chr(cp).isspace())

# Values that the crawler wrote for "no value"; matched case-sensitively on
# the stripped text.
NULL_WORDS: tuple[str, ...] = ("", "nan", "None", "NaT", "<NA>")

# Null-like words recognised in any letter case when normalising date keys.
NULL_WORDS_ANY_CASE: tuple[str, ...] = ("", "nan", "none", "nat", "null")

# The crawler's "not found" marker for a missing name, price or spec value.
NOT_FOUND = "Không tìm thấy"

# Source assumed for listings that arrived without one.
DEFAULT_SOURCE = "CellphoneS"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (``trim`` alone only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clear_null_word(c: Column | str, words: Sequence[str] = NULL_WORDS) -> Column:
    """NULL when the stripped value is one of ``words``; otherwise the raw value."""
    c = col_of(c)
    return F.when(~strip(c).isin(list(words)), c)


def is_junk_name(name: Column | str) -> Column:
    """True for a missing, blank or exactly "not found" product name."""
    name = col_of(name)
    return name.isNull() | (strip(name) == "") | (name == F.lit(NOT_FOUND))


def first_rule(text: Column, rules: Sequence[tuple[str, str]], default: str | None) -> Column:
    """Value of the first ``(keyword, value)`` rule whose keyword occurs in ``text``.

    Rule order decides, not the keyword's position in the text.
    """
    expr = F.lit(default)
    for keyword, value in reversed(list(rules)):
        expr = F.when(text.contains(keyword), F.lit(value)).otherwise(expr)
    return expr


# Brand rules on the upper-cased product name, in the order they are tried.
BRAND_RULES: tuple[tuple[str, str], ...] = (
    ("IPHONE", "Apple"),
    ("SAMSUNG", "Samsung"),
    ("XIAOMI", "Xiaomi"),
    ("OPPO", "Oppo"),
    ("REALME", "Realme"),
    ("VIVO", "Vivo"),
    ("NOKIA", "Nokia"),
    ("TECNO", "Tecno"),
    ("HONOR", "Honor"),
    ("SONY", "Sony"),
    ("ASUS", "Asus"),
    ("INFINIX", "Infinix"),
    ("POCO", "Xiaomi"),
    ("NOTHING", "Nothing"),
    ("NUBIA", "Nubia"),
    ("GOOGLE", "Google"),
    ("VSMART", "Vsmart"),
)
BRAND_DEFAULT = "Other"

# Brand rules on the lower-cased listing URL, as the older crawler reported.
URL_BRAND_RULES: tuple[tuple[str, str], ...] = (
    ("iphone", "Apple"),
    ("samsung", "Samsung"),
    ("xiaomi", "Xiaomi"),
    ("oppo", "OPPO"),
    ("tecno", "TECNO"),
    ("honor", "HONOR"),
)
URL_BRAND_DEFAULT = "Khác"


def brand_from_name(name: Column | str) -> Column:
    return brand_from_upper(F.upper(col_of(name)))


def brand_from_upper(upper_name: Column) -> Column:
    """Brand rules on an already upper-cased name (upper-case once, test many keywords)."""
    return first_rule(upper_name, BRAND_RULES, BRAND_DEFAULT)


def category_from_name(name: Column | str) -> Column:
    """Foldable, Tablet or Smartphone from keywords in the upper-cased name."""
    return category_from_upper(F.upper(col_of(name)))


def category_from_upper(up: Column) -> Column:
    foldable = up.contains("FOLD") | up.contains("FLIP") | up.contains("GALAXY Z")
    tablet = up.contains("TAB") | up.contains("IPAD")
    return (
        F.when(foldable, F.lit("Foldable"))
        .when(tablet, F.lit("Tablet"))
        .otherwise(F.lit("Smartphone"))
    )


def brand_from_url(url: Column | str) -> Column:
    return first_rule(F.lower(col_of(url)), URL_BRAND_RULES, URL_BRAND_DEFAULT)


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and their unaccented base letters.

    Built from Unicode decomposition, so it covers Vietnamese and other Latin
    scripts without listing letters by hand.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def fold_accents(c: Column | str) -> Column:
    """Remove accents from both composed and decomposed letters; đ/Đ read as d/D."""
    c = F.translate(col_of(c), "đĐ", "dD")
    c = F.regexp_replace(c, r"\p{M}+", "")
    return F.translate(c, _ACCENTED, _UNACCENTED)


def slugify(c: Column | str) -> Column:
    """Lower-case ASCII slug: accents folded, other runs turned into one '-'."""
    s = F.lower(fold_accents(c))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.when(s != "", s)
