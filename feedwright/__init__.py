"""feedwright: incremental customer-data feeds on Spark.

A feed selects the changed rows of a source system, joins and cleans them,
refuses an empty batch, upserts the batch into a keyed target and exports it
as a pipe-delimited file. The package is organised as

* ``functions``  - ``Column -> Column`` cleaning and formatting rules,
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (change
  selection, joins, deduplication, keyed upsert, publishing),
* ``sources``    - reading the source tables and writing work tables,
  targets and export files,
* ``plans``      - the four feeds and the reports and checks built on them,
* ``streaming``  - the same rules run continuously with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
