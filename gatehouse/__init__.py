"""gatehouse: a gated batch pipeline for retail order data on Apache Spark.

Sources are loaded into an all-text raw layer, checked against declarative
quality rules, and turned into enriched tables, marts and dashboard metrics
only when the blocking checks pass. Every operator is a lazy DataFrame
transformation; check results and run status are DataFrames too.
"""

__version__ = "0.4.0"
