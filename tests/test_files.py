"""Crawl files and exports: parsing layouts, sinks and round trips with odd text."""

import json
import os
import random

from pyspark.sql import functions as F
from vitrine.sources import exports
from vitrine.sources.tables import attempt_path

# Made-up crawl records for the tests.
ARRAY_FILE = """[
  {"Tên sản phẩm": "Điện thoại A \\"Pro\\"", "Giá": "1.000đ", "RAM": 8, "Nguồn": null},
  {"Tên sản phẩm": "B\\nmới", "Extra": true}
]"""
LINES_FILE = '{"Tên sản phẩm": "C"}\n\n{"Giá": "2"}\n'


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_round_trip_keeps_text(spark, scratch):
    # CSV has one spelling for NULL and the empty string; staged text holds no empty strings.
    df = spark.createDataFrame([("a,b", 'say "hi"\nnext', None), ("Đỏ", "x\r\ny", "x")],
                               "a string, b string, c string")
    counts = exports.export_csv_hub({"t": df}, scratch).collect()
    assert [(r["output_name"], r["rows"]) for r in counts] == [("t", 2)]
    back = exports.read_csv(spark, f"{scratch}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_land_raw_text_keeps_previous_on_empty_input(spark, scratch):
    df = spark.createDataFrame([("f", 1, "A", None)], "file_name string, record_no int, "
                                                     "product_name string, price string")
    first = exports.land_raw_text(df, f"{scratch}/g1")
    again = exports.land_raw_text(df.limit(0), f"{scratch}/g2", previous=first)
    assert again.count() == 1 and again.first()["price"] is None


def test_csv_keeps_outer_white_space(spark, scratch):
    df = spark.createDataFrame([("  iPhone 1\t", 1), ("a\n b ", 2)], "name string, n int")
    exports.write_csv(df, f"{scratch}/padded")
    back = exports.read_csv(spark, f"{scratch}/padded", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_files_stay_small_enough_for_one_task(spark, scratch):
    df = spark.range(0, 10, numPartitions=1).select(F.concat(F.lit("a\n"), F.col("id").cast("string")).alias("name"))
    exports.write_csv(df, f"{scratch}/parts", rows_per_file=4)
    back = exports.read_csv(spark, f"{scratch}/parts", df.schema)
    assert len(back.inputFiles()) == 3
    assert sorted(back.collect()) == sorted(df.collect())


def test_half_written_folder_is_passed_over(spark, scratch):
    base = f"{scratch}/table"
    assert attempt_path(spark, base) == (base, False)
    os.makedirs(base)  # what a killed write leaves: a folder without a success marker
    assert attempt_path(spark, base) == (f"{base}-1", False)
    spark.range(3).write.parquet(f"{base}-1")
    assert attempt_path(spark, base) == (f"{base}-1", True)
