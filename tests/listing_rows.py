"""Raw listings made up for tests."""

import datetime as dt
import os


def listings_of_days(spark, days):
    """Listings made up here: (product, price) pairs of each day, two products named with outer white space."""
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "listings.parquet")).schema
    rows = []
    for n, products in enumerate(days):
        for i, (name, price) in enumerate(products):
            row = dict.fromkeys(schema.names)
            row |= {"file_name": f"shop_{n:02}.json", "record_no": i, "product_name": name, "price": price,
                    "source": "shop", "crawl_date": f"2025-03-{n + 1:02}",
                    "loaded_at": dt.datetime(2025, 3, n + 1, 8)}
            rows.append(tuple(row[c] for c in schema.names))
    return spark.createDataFrame(rows, schema)
