"""Small staged listings and an empty product dimension, built by hand for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.functions.fingerprint import SPEC_FIELDS
from vitrine.operators.dimensions import DIM_COLUMNS

STAGED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("url", "product_name", "price", *SPEC_FIELDS,
                                                 "source", "brand", "category")]
    + [T.StructField("crawled_at", T.TimestampNTZType()), T.StructField("date_key", T.IntegerType()),
       T.StructField("file_name", T.StringType()), T.StructField("record_no", T.IntegerType()),
       T.StructField("loaded_at", T.TimestampNTZType())])

DIM_TYPES = {"product_id": T.LongType(), "crawled_at": T.TimestampNTZType(),
             "date_key": T.LongType(), "effective_start": T.TimestampNTZType(),
             "effective_end": T.TimestampNTZType(), "is_current": T.IntegerType(),
             "version_no": T.IntegerType()}
DIM_SCHEMA = T.StructType([T.StructField(c, DIM_TYPES.get(c, T.StringType())) for c in DIM_COLUMNS])


def staged(spark: SparkSession, rows: list[tuple[str, str, dt.datetime]]) -> DataFrame:
    """Staged rows from (name, price, crawl time); other fields fixed, record numbers in order."""
    out = []
    for i, (name, price, at) in enumerate(rows, start=1):
        values = {c.name: None for c in STAGED_SCHEMA.fields}
        values.update(url=f"https://shop.example/{name.lower()}", product_name=name, price=price,
                      source="Shop", brand="Other", category="Smartphone", crawled_at=at,
                      date_key=int(at.strftime("%Y%m%d")), file_name=f"shop_{at:%Y%m%d}_000000.json",
                      record_no=i, loaded_at=at + dt.timedelta(hours=1))
        out.append(tuple(values[c.name] for c in STAGED_SCHEMA.fields))
    return spark.createDataFrame(out, STAGED_SCHEMA)


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_SCHEMA)


def day(n: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 3, n, hour, 0, 0)
