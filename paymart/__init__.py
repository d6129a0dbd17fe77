"""paymart: card-payment analytics on Apache Spark.

Broker records carrying JSON payment messages are landed as raw Parquet,
parsed into basket line items, deduplicated, enriched with merchant,
category and bank lookups, and published as batch marts (hourly turnover,
product sales by city, card activity) and a watermarked per-minute
streaming mart.  Every step is a DataFrame or Structured Streaming
transformation over Spark built-ins.
"""

__version__ = "0.1.0"
