"""Column rules: text cleaning, prices, crawl dates, fingerprints, HTML reading, Unicode forms."""
