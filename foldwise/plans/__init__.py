"""End-to-end jobs over the input tables.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that also write
tables take an ``output_dir`` and write to a subdirectory named after the job; if it is omitted, they write to a new
location in the cluster's shared directory. The ``*_sql`` modules define the jobs' expected results in DuckDB SQL.
"""
