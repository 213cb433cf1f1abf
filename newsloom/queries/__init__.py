"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write files accept an ``output`` directory, which defaults to a new one under the shared
checkpoint directory. Queries expressible in SQL have an adjacent ``*_SQL`` constant with the DuckDB equivalent.
"""
