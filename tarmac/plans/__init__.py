"""Named queries: each reads a folder of tables and runs one job.

Every query is a function ``(spark, root) -> DataFrame``; ``root`` is the
folder holding the ``<table>.parquet`` inputs.  Where a query's result can
be stated in SQL, the ``*_sql`` module beside its code holds a constant of
the same name (upper-cased) that states it for DuckDB over the same tables,
registered as views under their table names.  The tests compare the two.
"""
