"""eventide: event-time analytics on click, login, order and payment data, built on Spark.

Every job is a plain function from DataFrames to a DataFrame (batch) or a streaming
query (Structured Streaming). Spark plans and runs all of the work; the library only
declares it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
