"""Price text to numbers.

Two cleaners exist because two loaders used different rules:

- :func:`price_value` reads mixed-locale text (``23.290.000đ``, ``1,234.56``,
  ``12,5``) into ``decimal(15,2)``, deciding per value which mark is decimal.
- :func:`mart_price` is the mart's simpler rule: drop ``đ``, dots and commas
  and read what is left as a signed number, else 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import col_of, strip

PRICE_TYPE = "decimal(15,2)"


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def price_value(text: Column | str, dot_thousands: bool = False) -> Column:
    """Parse price text into ``decimal(15,2)`` or NULL.

    Only digits, '.' and ',' are kept. With both marks, the rightmost one is
    the decimal mark and the other is dropped. Commas alone are thousands
    marks when there are several, or one followed by exactly three digits;
    otherwise the comma is decimal. Dots alone are thousands marks when there
    are several; a single dot is decimal, unless ``dot_thousands`` is set and
    exactly three digits follow it. The number is rounded half up to two
    places; unreadable or too large values give NULL. Signs are lost.
    """
    kept = F.regexp_replace(col_of(text), r"[^0-9.,]", "")
    dots = _count(kept, ".")
    commas = _count(kept, ",")
    # Position counted from the end: the smaller one is the rightmost mark.
    dot_from_end = F.instr(F.reverse(kept), ".")
    comma_from_end = F.instr(F.reverse(kept), ",")
    no_commas = F.replace(kept, F.lit(","), F.lit(""))
    no_dots = F.replace(kept, F.lit("."), F.lit(""))
    comma_as_dot = F.replace(kept, F.lit(","), F.lit("."))
    digits_after_comma = F.length(F.substring_index(kept, ",", -1))
    normalized = (
        F.when((dots > 0) & (commas > 0),
               F.when(dot_from_end < comma_from_end, no_commas)
               .otherwise(F.replace(no_dots, F.lit(","), F.lit("."))))
        .when(commas > 0,
              F.when((commas > 1) | (digits_after_comma == 3), no_commas)
              .otherwise(comma_as_dot))
        .when((dots > 1) | (F.lit(dot_thousands) & (dots == 1)
                            & (F.length(F.substring_index(kept, ".", -1)) == 3)), no_dots)
        .otherwise(kept)
    )
    return F.when(kept != "", normalized.try_cast(PRICE_TYPE))


def mart_price(text: Column | str) -> Column:
    """The mart's price rule: remove 'đ', '.' and ',' and read a signed integer.

    Anything else, NULL included, gives 0.0. The sign '₫' is not removed, so
    such values give 0.0 as well.
    """
    rest = strip(F.translate(col_of(text), "đ.,", ""))
    return (
        F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("double"))
        .otherwise(F.lit(0.0))
    )
