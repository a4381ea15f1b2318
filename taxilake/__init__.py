"""Trip-record analytics on Spark.

The package loads raw monthly trip feeds, conforms them to one schema, keeps
the trips of each file month, adds trip durations and pickup/dropoff boroughs,
checks their quality with declarative constraints, and maintains a stage
table partitioned by feed, year and month that answers distance, duration,
volume and revenue reports.

Sub-packages:

- ``functions``: column expressions (exact rounding, key parsing, durations).
- ``sources``: reading and writing the raw feeds, the zone lookup, the stage
  table, validation results and the validation log.
- ``operators``: DataFrame-to-DataFrame steps (filters, joins, aggregates,
  reports, constraints, profiling, diagnostics).
- ``plans``: whole jobs that chain operators and sinks (monthly load,
  backfill, history merge) and one entry point per job taking a table folder.
- ``streaming``: Structured Streaming jobs (arrival-triggered ingest,
  notice de-duplication, continuous stage aggregation).
"""

__version__ = "0.1.0"
