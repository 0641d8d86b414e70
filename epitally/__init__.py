"""epitally: Spark jobs that ingest, clean, filter and total published case-report snapshots.

Sub-packages:

* ``sources``   - reading raw folders, fetching remote files, writing sized datasets.
* ``functions`` - column expressions for cleaning and dates.
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, grouping, joins, series).
* ``plans``     - the jobs and reports, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and totals jobs.
"""

__version__ = "0.1.0"
