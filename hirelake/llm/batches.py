"""Helpers for applying NumPy and Arrow functions to a DataFrame in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _slice_batch(batch: pa.RecordBatch, slice_size: int) -> Iterator[pa.RecordBatch]:
    """Yield row slices whose last column holds about ``slice_size`` bytes of text or array elements."""
    values = batch.columns[-1]
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(lengths.to_numpy()) // slice_size, prepend=-1)
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_batch_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices whose last column holds about ``slice_size`` bytes or elements."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_size):
                yield from func(batch_slice)
        # Python workers are reused across tasks and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_values(
    df: DataFrame,
    passthrough_columns: Sequence[Column | str],
    values: Column,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Return ``passthrough_columns`` followed by the columns that ``func`` computes from ``values``.

    ``values`` must be non-null strings or arrays, and ``result_ddl`` is the schema of the new columns. ``func``
    receives about ``slice_size`` bytes or elements per call to limit memory use. A larger value is never split.
    """
    input_df = df.select(*passthrough_columns, values.alias("_values"))
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType([*input_df.schema[:-1], *result_schema])
    result_arrow_schema = to_arrow_schema(result_schema)
    column_names = output_schema.names

    def add_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        *passthrough_arrays, input_array = batch.columns
        results = pa.RecordBatch.from_arrays(
            list(func(input_array)), schema=result_arrow_schema
        )
        yield pa.RecordBatch.from_arrays(
            [*passthrough_arrays, *results.columns], column_names
        )

    return map_batch_slices(input_df, add_columns, output_schema, slice_size)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(vectors: Sequence[np.ndarray]) -> pa.Array:
    """Convert a non-empty sequence of NumPy vectors to an Arrow list array with one list per vector."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, vectors)], dtype=np.int32), np.concatenate(vectors)
    )


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, ``owners`` holds the index of its source text and ``codes`` its index in the ``spellings`` vocabulary.
    """

    owners: np.ndarray
    codes: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
        words.indices.to_numpy(),
        words.dictionary,
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(texts),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
