"""Named queries over a folder of raw tables. Each query is a function that takes ``(spark, folder)``.

The folder contains the ``sources.tables.SCHEMAS`` tables as ``<name>.parquet`` and is treated as read-only. A query
that runs a job uses its own scratch lake under the session's shared folder and returns the job's stored output.
"""
