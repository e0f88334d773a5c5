"""Jobs for a data warehouse loaded from a person registry.

Each job is a function that takes a Spark session and ``data_dir``, the directory containing the
tables declared in ``tables``. Jobs that publish output also take a ``target_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``, and return the published data read back from
storage. Input tables are never modified.

Each job module has a matching ``*_sql`` module of DuckDB reference queries that produce the same
results, written for clarity rather than scale. The tests compare the two implementations.
"""
