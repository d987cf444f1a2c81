"""Row fingerprints used to tell product versions apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import strip

# The fifteen scraped fields with their English column names, in the order
# of a crawl record.
SPEC_FIELDS: tuple[str, ...] = (
    "screen_tech", "camera_back", "camera_front", "chip", "sim",
    "network_support", "ram", "rom", "battery", "os", "ip_rating",
)
SCRAPED_FIELDS: tuple[str, ...] = ("product_name", "price", *SPEC_FIELDS, "url", "source")

# Business columns of a staged listing in staging-table order; crawl time
# and date key are not part of a version's identity.
HASH_COLUMNS: tuple[str, ...] = (
    "url", "product_name", "price", *SPEC_FIELDS, "source", "brand", "category",
)

HASH_SEPARATOR = "||"


def record_hash(columns: Sequence[str] = HASH_COLUMNS) -> Column:
    """Lower-case hex SHA-256 of the stripped values joined with '||'; NULL counts as ''."""
    parts = [F.coalesce(strip(F.col(c).cast("string")), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)
