"""Predefined queries over a log warehouse.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables of :mod:`logweir.sources.tables`,
and returns a DataFrame. Queries that write output use a scratch directory under ``spark.checkpoint.dir``. A
companion ``<module>_sql`` module defines the equivalent DuckDB SQL, which the tests use as a reference.

A *slice* is one service in one environment. *Clean* logs have been processed by
:func:`logweir.operators.cleaning.clean_logs`; *raw* logs have not.
"""
