"""Repartitioning that shuffles rows as compressed Parquet blobs.

Spark shuffles row by row with light compression, so repetitive text takes about four times its stored size in a
shuffle. Here each task packs rows with the same target partition into one Parquet blob, and Spark shuffles the blobs.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.utils import (
    require_minimum_pandas_version,
    require_minimum_pyarrow_version,
)

from hirelake.operators.skew import SessionSetting

# Approximate number of bytes a task buffers before packing, regardless of its input size.
BUFFER_BYTES = SessionSetting("spark.hirelake.packing.gatheredBytes", 64 << 20)

# Above this partition count, the buffer splits into blobs that are too small to be worth packing.
MAX_PARTITIONS = SessionSetting("spark.hirelake.packing.maxPartitions", 2048)

# Types that round-trip through Parquet unchanged.
_PACKABLE_TYPES = {"string", "boolean", "int", "bigint", "double", "decimal", "date"}

_PARTITION = "_partition"


def _can_pack(df: DataFrame) -> bool:
    try:
        require_minimum_pyarrow_version()
        require_minimum_pandas_version()
    except ImportError:
        return False
    return all(
        name.isidentifier() and dtype.partition("(")[0] in _PACKABLE_TYPES
        for name, dtype in df.dtypes
    )


def _make_pack_and_unpack(buffer_bytes: int) -> tuple[Callable, Callable]:
    """Build the pre- and post-shuffle functions. Closures are pickled by value, so executors need only PyArrow."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    def serialize(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        # A small dictionary page suits low-cardinality columns, while id columns quickly fall back to plain encoding.
        pq.write_table(
            table,
            sink,
            compression="zstd",
            dictionary_pagesize_limit=4096,
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()

    def flush(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        partition_ids, table = table[_PARTITION].to_numpy(), table.drop_columns(
            _PARTITION
        )
        unique_ids, counts = np.unique(partition_ids, return_counts=True)
        groups = np.split(
            np.argsort(partition_ids, kind="stable"), np.cumsum(counts)[:-1]
        )
        return pa.record_batch(
            {
                _PARTITION: unique_ids,
                "parcel": [serialize(table.take(group)) for group in groups],
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch)
            size += batch.nbytes
            if size > buffer_bytes:
                yield flush(buffer)
                size = 0
        if size:
            yield flush(buffer)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["parcel"]:
                yield from pq.ParquetFile(blob.as_buffer()).iter_batches(
                    use_threads=False
                )

    return pack, unpack


def repartition_packed(
    df: DataFrame, num_partitions: int, partition_id: Column
) -> DataFrame:
    """Repartition like ``repartitionById``, shuffling about a quarter of the bytes. ``partition_id`` must not be null.

    Spark does not know the output partitioning, so use this before a write rather than a join. Falls back to a regular
    shuffle with the same partition assignment if packing is not worthwhile or possible, e.g. without PyArrow or pandas.
    """
    if num_partitions > MAX_PARTITIONS.of(df) or not _can_pack(df):
        return df.repartitionById(num_partitions, partition_id)
    pack, unpack = _make_pack_and_unpack(BUFFER_BYTES.of(df))
    packed = df.withColumn(_PARTITION, partition_id).mapInArrow(
        pack, f"{_PARTITION} int, parcel binary"
    )
    return packed.repartitionById(num_partitions, _PARTITION).mapInArrow(
        unpack, df.schema
    )
