"""dimstack: warehouse operators for daily batch feeds, built on Spark DataFrames.

The library turns append-only raw feeds (transactions, customers, branches)
into a star schema with a quarantine table beside it, and surrounds that with
data tests, freshness and volume monitors, reconciliation queries and a
profiler.  Every operator is a function from DataFrames to a DataFrame; only
the modules in ``sources`` and the pipelines in ``plans`` touch storage.

Packages:

* ``functions``  column helpers (parsing, hashing, calendar, elapsed time)
* ``sources``    landing CSV, raw tables, seeds, sinks
* ``operators``  staging, joins, dimensions, snapshots, merges, checks,
                 monitors, diagnostics, profiling
* ``plans``      the warehouse build and one function per named report
* ``streaming``  Structured Streaming ingest and micro-batch maintenance
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
