"""shoplens: real-time shop analytics on Spark.

Clickstream logs become daily active device tables and reports; database
change envelopes become fact topics and current dimension tables; order
headers and lines are joined into an enriched wide table that answers keyword
searches with paging and sales shares.  Every operator is a DataFrame to
DataFrame function, shared by batch backfills and Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
