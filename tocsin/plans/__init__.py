"""Named queries that expose each job and report as a function of ``(spark, data_dir)``.

``data_dir`` holds the tables listed in :data:`tocsin.schema.TABLES`, including the saved model. If
a job writes output, its query uses a new path in the shared scratch directory and returns the
written data. Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL.
"""
