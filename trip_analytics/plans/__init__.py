"""Published queries: one job per name, each taking ``(spark, data_dir)``.

``data_dir`` holds the delivered tables (``trips``, ``zone_lookup``,
``zone_file_lines``, ``task_history``), one Parquet dataset each. Report jobs
derive the fact lazily from the raw rows, so Spark fuses scan, validity filter,
broadcast zone joins and the aggregation into one pass that reads only the
columns the report needs. Jobs that publish tables write under the session's
shared folder (``spark.checkpoint.dir``).

Where a query's result can be stated in SQL, the SQL sits beside the job as a
``*_SQL`` constant, written for DuckDB over the same tables registered as views
under their names; the tests compare the two.
"""
