"""rentlens: rental-listing analytics on Spark.

Turns raw listing feeds into a current-state listings table and an append-only
price history, matches homes to transit stations, reports market statistics,
builds model features, trains and compares rent models with MLlib, scores
requests in batches or streams, and analyses the scoring service's logs.

Every job is a plain function from DataFrames to DataFrames (``operators``),
wired to table locations by the functions in ``plans`` and ``streaming``.
"""

__version__ = "0.1.1"
