"""Airline punctuality analytics on Spark.

The package turns raw on-time flight files and the airport directory into
typed tables, summarises departure delay by airport, route, carrier and time,
scores airports and routes for delay maps, and trains, evaluates and applies a
logistic regression that predicts late departures.

Layout:

* ``tarmac.sources``   - readers and parsers for raw lines, landed records and
  the airport directory.
* ``tarmac.functions`` - column expressions (labels, hours, scores, map
  projection, repeatable split buckets).
* ``tarmac.operators`` - DataFrame-to-DataFrame operators: delay summaries,
  airport joins and scores, record versioning, model features and evaluation.
* ``tarmac.plans``     - named jobs that read a folder of tables and return a
  result DataFrame.
* ``tarmac.streaming`` - restartable Structured Streaming versions of ingest
  and the per-airport and per-route summaries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
