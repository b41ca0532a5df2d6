"""Scans of the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from duet.schemas import schema_of


def table_path(tables_dir: str, table: str) -> str:
    """Location of ``table`` below ``tables_dir`` (``<dir>/<table>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Parquet scan of ``table`` with its declared schema; raises ValueError if a declared column is not stored.

    Column pruning and filter pushdown reach the scan because callers only
    select and filter on the returned DataFrame.
    """
    path, declared = table_path(tables_dir, table), schema_of(table)
    stored = read_stored(spark, tables_dir, table)
    missing = sorted(set(declared.names) - set(stored.columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if all(stored.schema[field.name].dataType == field.dataType for field in declared):
        return stored.select(*declared.names)
    return spark.read.schema(declared).parquet(path)


def read_stored(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Parquet scan of ``table`` with whatever columns it has."""
    return spark.read.parquet(table_path(tables_dir, table))


def read_table_stream(spark: SparkSession, tables_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of ``table``: new files below its location arrive as micro-batches.

    A table stored as a single file is watched through its parent folder with a
    file-name filter, because a file source watches folders.
    """
    path = table_path(tables_dir, table)
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
