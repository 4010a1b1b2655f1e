"""Market price-series analytics on Spark.

Turns landed API payloads and raw candle / metadata loads into current price
history, staged tables, per-coin return series, marts and data-quality reports.
Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
