"""sensorloom: batch ingestion and sensor analytics on Spark.

The library shreds fetched JSON and XML documents into typed tables, types
and cleans landed sensor CSV lines, trims temperatures to exact percentile
bands, ranks hot and cold days, loads tables by append, refresh or merge with
surrogate keys and audits, and reports on the loaded history.  Every job is a
chain of DataFrame operations, so Catalyst plans it and the cluster runs it.

Modules:

* ``functions``  column expressions (timestamp and number parsing, JSON text,
  display formatting)
* ``sources``    table scans, CSV landing scans, HTTP fetches
* ``operators``  reusable DataFrame operators (exact quantiles, consecutive
  ids, per-group top-k, XML normalisation, JSON shredding, table loads)
* ``plans``      the named jobs and reports built from those operators
* ``streaming``  Structured Streaming versions of the ingestion jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
