"""fieldops: Spark jobs for a field-service repair worklist.

The package builds the daily repair worklist of an internet provider's field-service
operation from its warehouse tables (service orders, support tickets, subscriber and
prospect plans), merges it into date-partitioned snapshots without losing analysts'
annotations, keeps a comment log and a change feed of analysts' edits, and enriches
orders with optical signal readings.

Layout:

* ``sources``   -- declared-schema readers of the warehouse tables and the snapshot store.
* ``functions`` -- column expressions (dates, logins, integer codes, signal replies).
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, joins, ranking, merges).
* ``plans``     -- end-to-end jobs (worklist, refresh, annotations, signals, data quality).
* ``streaming`` -- Structured Streaming jobs (order-change refresh, annotation feed).
* ``jobs``      -- one entry point per job taking a SparkSession and a source folder.
"""

__version__ = "0.1.0"
