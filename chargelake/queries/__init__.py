"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the feeds as ``<name>.parquet``.

If the directory also contains a lake, its stored tables are used; see :mod:`chargelake.queries.inputs`.

Queries compose the operators and jobs with their standard parameters. A query that writes tables uses a new
scratch directory and returns the written data; to keep the tables, call the job with your own output paths.
"""
