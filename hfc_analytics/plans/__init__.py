"""Batch jobs and reports.

Each public function takes a Spark session and a source (a Parquet folder or a ``Database``) and returns a DataFrame.
Jobs that write data also take ``output`` and overwrite only their own subfolders within it. If ``output`` is omitted,
they use a new folder under ``spark.checkpoint.dir``.

Each ``*_sql`` module is an independent reference implementation of the corresponding module in DuckDB SQL.
"""
