"""Query plans: one module per domain.

Each public query function has the signature ``(spark, data_dir, **params)``
and returns a lazy DataFrame. Where a query's result can be stated in plain
SQL, the module keeps that statement beside it as a ``*_SQL`` constant
(DuckDB dialect over views named after the tables); the tests compare the
two.
"""
