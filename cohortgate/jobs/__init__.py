"""The programme's job entry points: ``job(spark, data_dir)`` returns a DataFrame.

``data_dir`` contains the tables defined in :mod:`cohortgate.sources.tables`. Jobs that write files
also take an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with reference queries in plain DuckDB SQL. The tests
check that both produce the same results.
"""
