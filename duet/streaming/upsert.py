"""Upserts from streams into versioned tables.

Each micro-batch is logged as it came in a folder of its batch.  When the available
batches are in, those logged since the last version are resolved (copies dropped,
latest version per key) together with the table; the buckets that they touch are
published as the next one.  So a new row moves between tasks once.  Resolution can be applied in any grouping and more than once, so a
batch replayed after a failure changes nothing, and folded batches are never
read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duet.sources.versions import BUCKET, current_number, matching, publish, read_current

BUCKETS = 128  # per table; the number must stay the same for as long as a table is kept

# Takes rows and the column to lay the result out by.
Resolve = Callable[[DataFrame, str], DataFrame]


def log_stream(stream: DataFrame, log_dir: str, checkpoint_dir: str) -> None:
    """Log everything that has arrived, one folder per micro-batch, then stop; resumes from ``checkpoint_dir``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{log_dir}/batch-{batch_id}")

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def fold_log(spark: SparkSession, log_dir: str, table_dir: str, schema: StructType, resolve: Resolve, key: str) -> DataFrame:
    """Merge the batches logged since the current version into the table; returns the table.

    Rows are kept in ``BUCKETS`` buckets by ``key``, a column that all versions of
    a row share.  Only buckets that have new rows are read and written again.  A
    version's number is the count of batches that the table holds.
    """
    batches = {int(path.rsplit("-", 1)[1]): path for path in matching(spark, f"{log_dir}/batch-*")}
    held, logged = current_number(spark, table_dir), max(batches, default=-1) + 1
    new = [path for batch, path in batches.items() if batch >= held]
    if logged > held and new:
        bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
        arrived = spark.read.schema(schema).parquet(*new)
        touched = {row.bucket for row in arrived.select(bucket.alias("bucket")).distinct().collect()}
        rows = read_current(spark, table_dir, schema, touched).unionByName(arrived).withColumn(BUCKET, bucket)
        publish(resolve(rows, BUCKET), table_dir, logged, BUCKET)
    return read_current(spark, table_dir, schema)
