"""Parquet directories bucketed and sorted by a key, so that joins and windows on that key avoid a shuffle.

Spark reads bucketing metadata from the catalog. A table is registered only while writing or planning a scan, so no
metastore is needed and the directory remains plain Parquet for other readers.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, when
from pyspark.sql.types import StructType

from hirelake.operators.packing import repartition_packed
from hirelake.operators.skew import (
    HotKeys,
    KeyCounts,
    SessionSetting,
    estimate_input_bytes,
    row_hash,
)
from hirelake.session import rebind_to_session, clone_session
from hirelake.sources.files import qualify_path, parquet_writer

# A bucketed write needs a few extra jobs. Below this input size, shuffling the table is faster than running them.
MIN_BUCKETED_BYTES = SessionSetting(
    "spark.hirelake.warehouse.minBucketedBytes", 16 << 20
)

# One task sorts an entire bucket, both on write and on join. Above this row count the sort would spill to disk.
ROWS_PER_BUCKET = SessionSetting("spark.hirelake.warehouse.rowsPerBucket", 1_500_000)

# Without concurrent writers, Spark sorts by bucket ID first and rehashes the key in every comparison.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    table_name = f"hirelake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def should_bucket(df: DataFrame) -> bool:
    """Return whether the estimated input size is large enough to justify bucketing."""
    return estimate_input_bytes(df) >= MIN_BUCKETED_BYTES.of(df)


def _write_task_count(df: DataFrame, row_count: int) -> int:
    conf = df.sparkSession.conf
    num_tasks = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / ROWS_PER_BUCKET.of(df)),
    )
    return min(num_tasks, int(conf.get("spark.sql.sources.bucketing.maxBuckets")))


def bucket_count(dfs: Iterable[DataFrame]) -> int | None:
    """Return a common bucket count for joined tables, or None if none is large enough to bucket.

    Uses one bucket per shuffle partition, or more if the largest table requires it.
    """
    return max(
        (_write_task_count(df, df.count()) for df in dfs if should_bucket(df)),
        default=None,
    )


def write_bucketed(
    df: DataFrame,
    path: str,
    sort_columns: Sequence[str],
    counts: KeyCounts,
    num_buckets: int,
) -> None:
    """Write Parquet bucketed by the first of ``sort_columns``, whose hot keys are given by ``counts``.

    Each bucket is written as one file by one task. Hot-key rows are salted across extra tasks and written as
    additional files in their buckets, which scans for other keys skip using Parquet statistics.
    """
    spark, key = df.sparkSession, sort_columns[0]
    partition_id = pmod(F.hash(key), num_buckets)
    num_hot_tasks = 0
    if hot_keys := HotKeys.among(df, key, counts):
        num_hot_tasks = _write_task_count(df, sum(counts.rows.values()))
        salted_hash = F.hash(key, hot_keys.salt(row_hash(df.columns[0])))
        partition_id = when(
            hot_keys.is_hot(), num_buckets + pmod(salted_hash, num_hot_tasks)
        ).otherwise(partition_id)
    partitioned_df = repartition_packed(
        rebind_to_session(df, clone_session(spark, _CONCURRENT_WRITER_CONF)),
        num_buckets + num_hot_tasks,
        partition_id,
    )
    writer = parquet_writer(
        partitioned_df.sortWithinPartitions(*sort_columns)
    ).bucketBy(num_buckets, key)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=qualify_path(spark, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed directory with one task per bucket. Hot keys are not split, so callers must filter them out."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        storage_clause = (
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {storage_clause}"
        )
        return spark.table(table_name).select(schema.names)
