"""strata: layered (bronze / silver / gold) lakehouse jobs on Apache Spark.

The package is a set of plain DataFrame-to-DataFrame transforms (``functions``,
``operators``), readers for landed data (``sources``), batch jobs that chain
them into stored layers (``plans``) and Structured Streaming jobs
(``streaming``).  Importing it starts no Spark session.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
