"""tarmac: Spark jobs for a bitumen market desk and a B2B marketing team.

The package turns raw exchange trades, deal fetches, official FX quotes,
customs and rail flows, CRM leads, ad statistics, web analytics events and
report text into the tables a weekly market report and a marketing review
are built from.  Every job is a ``DataFrame -> DataFrame`` function made of
built-in Spark SQL expressions, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans the shuffles.

Layout:

* ``functions``  column expressions (text, numbers, calendar, statistics)
* ``sources``    table readers, payload parsers and versioned sinks
* ``operators``  the jobs, grouped by domain
* ``plans``      named queries that read a folder of tables and run a job
* ``streaming``  Structured Streaming forms of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
