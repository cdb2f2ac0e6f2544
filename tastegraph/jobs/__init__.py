"""Built-in jobs that run on a folder of the service's tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist a model or a table also take
an output ``folder``, which defaults to a new one under the checkpoint folder. Unless documented otherwise, jobs
use only rows with non-null ids and a finite rating, and deduplicate user-item pairs by keeping the highest rating.

Each module has a companion ``<module>_sql`` with DuckDB reference queries that give the tests exact expected results.
"""
