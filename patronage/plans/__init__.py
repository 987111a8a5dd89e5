"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables named in ``patronage.sources.tables``. Queries that also
write outputs put them in a new directory under ``spark.checkpoint.dir`` and log its path; call the
underlying job directly to choose the location.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used by the tests.
"""
