"""Tables published as versions below one folder.

Every write makes a new folder of its own, and readers take the newest complete
one.  A job can therefore run again on the same output folder, may read the
table that it replaces, and leaves that table readable if it fails.  Nothing is
deleted; old versions can be removed once no reader uses them.
"""

from __future__ import annotations

import hashlib
import uuid

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKET = "bucket"


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def files_state(spark: SparkSession, path: str) -> str:
    """A short name for the files at ``path`` as they are now: it changes when one is added, removed or rewritten."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)
    listed = sorted((file.getPath().toString(), file.getLen(), file.getModificationTime()) for file in files)
    return hashlib.sha256(repr(listed).encode()).hexdigest()[:16]


def _current(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest version whose write was completed."""
    complete = matching(spark, f"{table_dir}/version-*/_SUCCESS")
    return complete[-1].removesuffix("/_SUCCESS") if complete else None


def current_number(spark: SparkSession, table_dir: str) -> int:
    """Number of the current version, -1 if there is none."""
    current = _current(spark, table_dir)
    return int(current.rsplit("/", 1)[1].split("-")[1]) if current else -1


def _folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Folders that make up the current table, by bucket; a table without buckets has one, named empty."""
    complete = [path.removesuffix("/_SUCCESS") for path in matching(spark, f"{table_dir}/version-*/_SUCCESS")]
    held = [path for path in matching(spark, f"{table_dir}/version-*/{BUCKET}=*") if path.rsplit("/", 1)[0] in set(complete)]
    # Paths are in order of their versions, so the newest one of each bucket stays.
    return {path.rsplit("=", 1)[1]: path for path in held} or {"": path for path in complete[-1:]}


def read_current(spark: SparkSession, table_dir: str, schema: StructType, buckets: Collection[int] | None = None) -> DataFrame:
    """The current table, or only the given buckets of it; no rows if they were never published."""
    folders = [path for bucket, path in _folders(spark, table_dir).items() if buckets is None or bucket == "" or int(bucket) in buckets]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


def publish(df: DataFrame, table_dir: str, number: int | None = None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the next version, or as version ``number``; returns it read back.

    Rows are not moved: each task writes a file for every value of ``partition_by`` that it holds, so lay ``df`` out by that column.
    """
    spark = df.sparkSession
    number = current_number(spark, table_dir) + 1 if number is None else number
    path = f"{table_dir}/version-{number:012d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*[partition_by] if partition_by else []).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
