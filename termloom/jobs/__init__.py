"""Built-in jobs that run on a directory of tables; see ``termloom.sources.dataset`` for the tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables or indexes
also take ``out_dir``, which defaults to a scratch directory that exists for the lifetime of the application.

Each module has a ``<module>_sql.py`` counterpart with reference queries in plain DuckDB SQL. The tests compare
their results with the job output.
"""
