"""Jobs: each reads the stored tables below a folder and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``; jobs that also write tables take an
optional ``output_dir`` and otherwise write to a fresh folder below the
session's shared folder (``spark.checkpoint.dir``).
"""
