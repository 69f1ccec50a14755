"""strata: table, graph and text analytics expressed as Spark DataFrame jobs.

Sub-packages
------------
sources    table readers with fixed schemas, file-order positions, writers
functions  column expressions (text, arrays, chemistry strings)
operators  reusable DataFrame operators (graphs, windows, neighbours, ...)
plans      end-to-end jobs over named tables; each takes (spark, root)
streaming  Structured Streaming versions of the feed aggregations
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
