"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet``
per table. Intermediate output is written to a new directory under the session's
``spark.checkpoint.dir``. A query that can be expressed in SQL is followed by a DuckDB reference
statement named ``<QUERY>_SQL``; the tests verify that both return the same result.
"""
