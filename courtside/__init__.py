"""courtside: basketball game-data ingestion and analytics on Spark.

Layout:

- ``sources``    readers and writers for the landed and loaded tables
- ``functions``  column expressions shared by many jobs (seasons, minutes, latest rows)
- ``operators``  DataFrame-to-DataFrame transformations (leaderboards, finals, checks, ...)
- ``plans``      end-to-end jobs that read tables from a folder and return a DataFrame
- ``streaming``  Structured Streaming jobs over the staged logs and landed documents
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
