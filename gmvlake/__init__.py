"""gmvlake: purchase change logs to type-2 history and GMV reports, on Spark.

The package turns three purchase change logs (purchase, item, extra info) into
a type-2 history of every purchase and reports gross merchandise value (GMV,
quantity times unit price) from it. Everything is expressed as DataFrame
operations so Catalyst plans the scans, shuffles and joins.

Layout:

- ``functions``: column expressions (landing-day parsing, row hash, GMV).
- ``sources``: declared schemas, landing-zone readers, writers and catalog.
- ``operators``: DataFrame -> DataFrame building blocks (latest state,
  history backfill and merge, revenue rankings, reports, data checks).
- ``plans``: jobs that chain operators and sinks (daily run, date ranges,
  restarts, the older local job) and the named entry points.
- ``streaming``: Structured Streaming versions of the history update,
  event de-duplication and live daily GMV.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
