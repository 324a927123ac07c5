"""Partition groups of any size into tiles small enough for pairwise comparison in a single task.

Each group is split into blocks, and a tile contains one or two blocks. Members marked ``settled`` are not compared
with each other, for example because they are already known to be linked. The cost of a large group of near-duplicates
is therefore linear in its size, and only its unsettled members are compared with every other member.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.steps import CheckpointFn, get_shuffle_partitions
from hirelake.operators.skew import lookup_join

TILE_KEYS = ("group", "low", "high")

_BLOCK_BYTES = 8 << 20
_SMALL_BLOCK_ROWS = 64


def blocks_needed(block_rows: Column | int, condition: Column | None = None) -> Column:
    """Build an aggregate for the number of blocks that rows matching ``condition`` need, by row count or ``bytes``."""
    size = col("bytes") if condition is None else when(condition, col("bytes"))
    return ceil(greatest(count(size) / block_rows, F.sum(size) / _BLOCK_BYTES))


def deal_into_tiles(
    members: DataFrame, block_rows: int, save: CheckpointFn
) -> DataFrame:
    """Replicate members into tiles so each pair in a ``group`` is compared exactly once, unless both are ``settled``.

    ``members`` must be materialized and also have an ``id`` and a size in ``bytes``. The output adds the member's
    ``block`` and the tile's block ids, ``low`` and ``high``. In a two-block tile, compare only cross-block pairs.
    """
    settled = col("settled")
    block = col("block")
    unsettled_blocks = col("unsettled_blocks")
    # Replicating a few unsettled members is cheap, so the settled blocks can be small for better parallelism.
    settled_block_rows = least(
        greatest(count_if(~settled), lit(_SMALL_BLOCK_ROWS)), lit(block_rows)
    )
    block_counts = members.groupBy("group").agg(
        blocks_needed(block_rows, ~settled).alias("unsettled_blocks"),
        blocks_needed(settled_block_rows, settled).alias("settled_blocks"),
    )
    tiled = lookup_join(
        members, save(block_counts.filter(unsettled_blocks > 0)), "group", "inner"
    )
    block_id = when(settled, unsettled_blocks + pmod(xxhash64("id"), "settled_blocks"))
    block_id = block_id.otherwise(pmod(xxhash64("id"), unsettled_blocks))
    num_partners = when(settled, unsettled_blocks).otherwise(
        unsettled_blocks + col("settled_blocks")
    )
    tiled = tiled.withColumn("block", block_id).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    tile_cols = least(block, "partner").alias("low"), greatest(block, "partner").alias(
        "high"
    )
    return tiled.select(*members.columns, block, *tile_cols)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by tile into one batch per tile."""
    current_key, slices = None, []
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEYS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = keys[start].tolist()
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            current_key = key
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.concat_batches(slices)


def map_whole_tiles(
    members: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile's members, sorted by ``block``, and return the resulting rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            chain.from_iterable(map(tile_fn, _rebatch_by_tile(batches))), 10_000
        ):
            yield pa.RecordBatch.from_arrays(list(zip(*rows)), schema=arrow_schema)

    ordered = members.repartition(
        get_shuffle_partitions(members), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, "block")
    return ordered.mapInArrow(process_partition, schema)


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch, int], Iterable[Sequence[int]]],
    names: Sequence[str],
) -> DataFrame:
    """Apply ``compare`` to each tile and return the resulting rows as long columns named by ``names``.

    ``compare`` receives the tile's members and the row offset of its second block, which is 0 for a single-block tile.
    """

    def compare_tile(tile: pa.RecordBatch) -> Iterable[Sequence[int]]:
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        second_block = int(np.searchsorted(tile["block"].to_numpy(), high))
        return (
            compare(tile, second_block)
            if low == high or 0 < second_block < len(tile)
            else ()
        )

    return map_whole_tiles(
        members, compare_tile, ", ".join(f"{name} long" for name in names)
    )
