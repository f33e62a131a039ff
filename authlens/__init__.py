"""Authentication analytics on Spark.

Validated ingest of sign-in events, session and alert lifecycles, rolling
dashboard metrics, security and summary reports, listings, exports, an hourly
metrics rollup with retention and incremental extraction, and the streaming
forms of the same jobs.  Every operator is a function from DataFrames to a
lazy DataFrame built only from Spark's own column expressions.
"""

__version__ = "0.1.0"
