"""All jobs and reports, exposed as functions that take a Spark session and a data folder.

The folder contains the datasets defined in ``railclock.sources.datasets``. Queries that need a lake or stored
tables build them in a new folder under ``spark.checkpoint.dir``. Queries with an exactly specified result have
a DuckDB reference implementation in ``sql/<name>.sql``, and the tests compare the two.
"""
