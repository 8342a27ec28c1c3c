"""meridian: Spark-native jobs for friend graphs, group PageRank, match and
tournament tables, and keyword-filtered message streams.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming:

* ``meridian.functions`` - column expressions (lenient casts, tokenizing,
  JSON text extraction, keyword predicates, time buckets).
* ``meridian.sources`` - readers and parsers for raw text, CSV and edge lines,
  plus table and text sinks.
* ``meridian.operators`` - reusable DataFrame-to-DataFrame operators (graph
  algorithms, PageRank, table statistics, word counts).
* ``meridian.streaming`` - Structured Streaming jobs over message feeds.
* ``meridian.plans`` - end-to-end jobs taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
