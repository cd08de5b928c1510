"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The dataset is never modified. A query that writes tables initializes a ``Store`` from the dataset, at ``location``
or in a temporary directory, and reads its result from that store.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use to cross-check results.
"""
