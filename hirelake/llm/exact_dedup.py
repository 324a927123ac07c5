"""Exact deduplication that shuffles only candidate duplicates.

The first pass inserts the text digests into a counting Bloom filter whose counters saturate at two. The second pass
looks up each digest. If any of its cells was hit only once, the text is unique and the row skips the shuffle. The
remaining rows are grouped by their full digest, so a false positive costs one shuffled row and never changes the
result.

The counting filter stays distributed across the executors. Only the saturated cells are broadcast, compressed into
bitmaps with eight bits per saturated cell. The broadcast size therefore scales with the number of duplicated texts and
barely depends on the number of unique ones. The broadcast is released along with the job's scratch storage.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct, xxhash64

from hirelake.llm.batches import to_list_array, map_values, get_bytes_and_offsets
from hirelake.llm.columns import text_or_empty
from hirelake.llm.steps import store, working_steps
from hirelake.operators.relational import first_per_key
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import create_scratch_broadcast

_NUM_HASHES = 3

# All cells of a digest fall in one stripe, which is aggregated by a single task. Counters are stored sparsely, so a
# stripe can have enough cells to make hash collisions rare.
_STRIPE_ROWS = 1 << 16
_STRIPE_CELLS = 1 << 26

MAX_FILTER_BYTES = 256 << 20


def _compute_digests(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 hex digest of each text after ASCII lowercasing."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    return pa.array(
        [
            hashlib.sha256(data[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def _hash_to_cells(
    digests: pa.Array, num_stripes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's stripe index (as a column vector) and its cell indices within that stripe.

    The 64-bit words of a digest serve as independent hashes.
    """
    words = np.frombuffer(
        bytes.fromhex(get_bytes_and_offsets(digests)[0].tobytes().decode()), np.int64
    ).reshape(-1, 4)
    return words[:, -1:] % num_stripes, words[:, :_NUM_HASHES] % _STRIPE_CELLS


def _cap_hits_at_two(hits: np.ndarray) -> np.ndarray:
    """Sort the cell indices, keeping at most two occurrences of each."""
    cells, counts = np.unique(hits, return_counts=True)
    return np.repeat(cells, np.minimum(counts, 2))


def _build_duplicate_bitmaps(
    digests: DataFrame, num_stripes: int, max_stripe_bytes: int
) -> list[bytes]:
    """Build one bitmap per stripe. Each cell hit more than once sets the bit at its index modulo the bitmap size."""

    def emit_cell_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stripe, cell = _hash_to_cells(batch["digest"], num_stripes)
            stripe, cell = np.divmod(
                _cap_hits_at_two(stripe * _STRIPE_CELLS + cell), _STRIPE_CELLS
            )
            stripe_ids, starts = np.unique(stripe, return_index=True)
            yield pa.record_batch(
                {
                    "stripe": stripe_ids,
                    "cells": to_list_array(np.split(cell.astype(np.int32), starts[1:])),
                }
            )

    def build_stripe_bitmap(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hits = np.empty(0, np.int32)
        for batch in batches:
            hits = _cap_hits_at_two(np.append(hits, batch["cells"].flatten()))
        saturated_cells = hits[1:][hits[1:] == hits[:-1]]
        bits = np.zeros(8 * min(len(saturated_cells) + 1, max_stripe_bytes), bool)
        bits[saturated_cells % len(bits)] = True
        yield pa.record_batch(
            {
                "stripe": [key[0]],
                "bits": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )

    hits_by_stripe = (
        digests.select("digest")
        .mapInArrow(emit_cell_hits, "stripe long, cells array<int>")
        .groupBy("stripe")
    )
    bitmaps = dict(
        hits_by_stripe.applyInArrow(
            build_stripe_bitmap, "stripe long, bits binary"
        ).collect()
    )
    return [bitmaps.get(stripe, bytes(1)) for stripe in range(num_stripes)]


def _build_duplicate_filter(
    digests: DataFrame, max_filter_bytes: int
) -> Callable[[pa.Array], np.ndarray]:
    """Run the first pass and return a vectorized predicate that flags digests that may occur more than once."""
    if max_filter_bytes < 1:
        raise ValueError("max_filter_bytes must be positive")
    num_stripes = min(digests.count() // _STRIPE_ROWS + 1, max_filter_bytes)
    bitmaps = _build_duplicate_bitmaps(
        digests, num_stripes, max_filter_bytes // num_stripes
    )
    packed_filter = np.frombuffer(b"".join(bitmaps), np.uint8), 8 * np.cumsum(
        [0, *map(len, bitmaps)]
    )
    filter_broadcast = create_scratch_broadcast(digests.sparkSession, packed_filter)

    def might_be_duplicate(values: pa.Array) -> np.ndarray:
        (bits, offsets), (stripe, cells) = filter_broadcast.value, _hash_to_cells(
            values, num_stripes
        )
        bit_indices = offsets[stripe] + cells % (offsets[stripe + 1] - offsets[stripe])
        return (bits[bit_indices >> 3] >> (bit_indices & 7) & 1).all(axis=1)

    return might_be_duplicate


def _with_digest(
    docs: DataFrame, passthrough_columns: list[Column], text_column: str
) -> DataFrame:
    return map_values(
        docs,
        passthrough_columns,
        text_or_empty(text_column),
        lambda texts: [_compute_digests(texts)],
        "digest string",
    )


def exact_copy_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Group exact duplicates, returning each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates when they are identical after ASCII lowercasing, and the highest id in each group is kept.
    Null text is treated as empty, and texts may be of any length. A null id is kept only if all ids in its group are
    null. Duplicate rows are each counted and each produce an output row. Other columns are ignored. Empty input
    returns an empty result.

    The filter uses three bytes per duplicate group and one byte per 200 other texts, with a false positive rate of
    about 1 in 600. Its size is capped at ``max_filter_bytes``, at the cost of shuffling more rows.
    """
    digests = store(
        _with_digest(docs, [col(id_column).alias("id")], text_column), "digests"
    )
    might_be_duplicate = _build_duplicate_filter(digests, max_filter_bytes)
    flagged = map_values(
        digests,
        ["*"],
        col("digest"),
        lambda values: [might_be_duplicate(values)],
        "suspect boolean",
    )
    candidates = store(flagged.filter("suspect").drop("suspect"), "suspects")
    groups = candidates.groupBy("digest").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    unique = flagged.filter(~col("suspect")).drop("suspect")
    unique = unique.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    return unique.unionByName(
        lookup_join(candidates, store(groups, "copy-groups"), "digest", "inner")
    ).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep exactly one row with the highest id from each ``exact_copy_groups`` group, preserving all columns.

    Null and empty texts collapse to a single row, as do duplicate rows. Empty input returns an empty result.
    """
    # Materialize the digests, since two Python operators in one stage would double the Python workers per executor.
    with working_steps(docs.sparkSession, "digests") as checkpoint:
        might_be_duplicate = _build_duplicate_filter(
            checkpoint(_with_digest(docs, [], text_column)), max_filter_bytes
        )

    @arrow_udf("string")
    def candidate_digest(texts: pa.Array) -> pa.Array:
        digests = _compute_digests(texts)
        return pc.if_else(might_be_duplicate(digests), digests, None)

    # Mark the UDF nondeterministic so Spark does not evaluate it once for the filter and again for the projection.
    digest = candidate_digest.asNondeterministic()(text_or_empty(text_column))
    flagged = docs.select(struct("*").alias("row"), digest.alias("digest"))
    row = col("row")
    is_unique = col("digest").isNull()
    deduplicated = first_per_key(
        flagged.filter(~is_unique),
        "digest",
        [row[id_column].desc(), xxhash64(row[text_column])],
    )
    return flagged.filter(is_unique).union(deduplicated).select("row.*")
