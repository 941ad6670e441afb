"""shelfspark: sales, demand and stock analytics for an online store, built on Spark.

Every operator is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so Catalyst can prune columns, push filters into the scans, pick join
strategies and combine aggregates map-side.  Jobs in :mod:`shelfspark.plans.jobs`
chain the operators and write their results; :mod:`shelfspark.streaming` runs the
incremental variants on Structured Streaming.
"""

__version__ = "0.1.0"
