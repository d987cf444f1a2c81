"""vitrine: a Spark-native warehouse builder for scraped phone listings.

The package turns stored retail web pages and landed crawl records into a
versioned product dimension, a calendar dimension, a product data mart and a
set of reports, all as DataFrame-to-DataFrame operators that Catalyst plans
and Spark executes.

Layout:

- ``functions``: column expressions (text cleaning, price parsing, crawl dates,
  rule matching, fingerprints, slugs).
- ``operators``: DataFrame operators grouped by concern (staging, calendar,
  dimensions, mart, reports, run log, pages).
- ``sources``: readers and writers for crawl files, tables and CSV exports.
- ``plans``: end-to-end jobs that chain operators and write tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
