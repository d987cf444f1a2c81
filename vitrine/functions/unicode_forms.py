"""Unicode normalisation, which Spark SQL has no named function for.

Spark ships ICU4J (it backs collations), so composing a string into normal
form C is a JVM call through ``reflect``: no Python worker, no Arrow round
trip. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(c: Column) -> Column:
    """``c`` in Unicode normal form C (composed accents)."""
    composed = F.reflect(F.lit(ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), composed)
