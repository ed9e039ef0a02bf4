"""Ready-made jobs. Each takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame; jobs that store datasets do
so under a fresh folder in the session's shared checkpoint folder.

Where a job's result can be stated in SQL, the module keeps that statement
beside it as a ``*_SQL`` constant (DuckDB dialect, tables as views by name);
the tests compare the job with it.
"""
