"""eventlane: batch and streaming event analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``functions``  column expressions (tokenizers, JSON decoding, report formatting)
* ``sources``    readers for tables, text lines, topics, lookup hashes and sequences
* ``operators``  DataFrame -> DataFrame building blocks (lookups, ordered scans,
                 sessions, windows, lateness, quantiles, routing)
* ``sinks``      writers for text, topics, lists and databases, replay-safe where needed
* ``plans``      the end-to-end batch jobs, each a function of (spark, table folder)
* ``streaming``  the same jobs as Structured Streaming queries
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
