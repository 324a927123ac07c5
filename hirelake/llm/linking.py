"""Exact clustering of similar items from their signatures, without enumerating the pairs in each bucket.

Any two matching items must share a signature. Items with the same signature form a bucket.

1. Exact duplicates are collapsed to one item.
2. A bucket's lowest id is its *pivot*, and buckets with the same pivot are merged into one group. Near-duplicates that
   share hundreds of signatures therefore land in a few groups, and content is fetched only for items in a group.
3. Tasks compare the members of a group and emit just enough edges to connect them. An oversized group is split into
   small blocks with the pivot replicated to each, which is sufficient when the group consists of near-duplicates.
4. Members outside an oversized group's largest cluster are *unresolved* and are compared with all other members, in
   tiles. If there are very many, the group shares only a template or a passage. It is then re-bucketed with signatures
   of the content that differs between members, recursively, as long as that at least halves the candidate pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from hirelake.llm.batches import to_list_array, map_batch_slices
from hirelake.llm.relational import anti_join, matching, screen
from hirelake.llm.steps import CheckpointFn, get_shuffle_partitions
from hirelake.llm.tiles import (
    blocks_needed,
    deal_into_tiles,
    map_tiles,
    map_whole_tiles,
)
from hirelake.operators.graph import connected_components
from hirelake.operators.relational import union_all
from hirelake.operators.skew import lookup_join

# Up to this many members, comparing all pairs is cheaper than building sketches.
_SMALL_GROUP_SIZE = 4

# Blocks used only for comparison with the pivot are smaller than regular blocks by this factor, to reduce their cost.
_PIVOT_BLOCKS_PER_BLOCK = 8

# Tiling replicates a group once per block of unresolved members. Splitting it costs about as much as this many copies.
_MAX_UNRESOLVED_BLOCKS = 8

# Members sampled to find a group's shared content. This affects how well the group splits, never which items match.
_MEMBER_SAMPLE_SIZE = 48

# When a group is split, only the resulting buckets up to this size are merged by pivot.
_MERGED_PART_ROWS = 32


class Similarity(Protocol):
    """Interface for comparing the contents of two items."""

    def linked(self, left, right) -> bool:
        """Return whether two contents match, using the exact comparison."""

    def features(self, content) -> np.ndarray:
        """Return the content as a multiset of uniformly distributed unsigned hashes."""

    def tolerance(self, content) -> int:
        """Return the maximum number of features by which the content can differ from a match."""

    def what_varies(self, sample: list) -> bytes:
        """Return a serialized profile of where a group's members differ, given a sample of their contents."""

    def signatures_within(self, content, profile: bytes, level: int) -> np.ndarray:
        """Return distinct signatures. Matching contents must share at least one, for any profile and level."""


def _parity_sketches(
    contents: list, similarity: Similarity, tolerance: int
) -> np.ndarray:
    """Return one bit vector per content. Their Hamming distance is a lower bound on the feature difference."""
    num_bits = 64 * (4 + tolerance // 4)
    positions = (
        (similarity.features(content) % np.uint64(num_bits)).astype(np.intp)
        for content in contents
    )
    return np.stack(
        [
            np.packbits(np.bincount(indices, minlength=num_bits) & 1)
            for indices in positions
        ]
    ).view(np.uint64)


def _connect(
    similarity: Similarity, tile: pa.RecordBatch, second_block: int
) -> Iterator[tuple[int, int]]:
    """Yield cluster edges that connect all matches in the tile. Members with the same ``class`` are not compared."""
    cluster_ids = np.array(tile["class"])
    contents = tile["content"].to_pylist()
    if len(contents) <= _SMALL_GROUP_SIZE:
        for i, j in combinations(range(len(contents)), 2):
            if cluster_ids[i] != cluster_ids[j] and similarity.linked(
                contents[i], contents[j]
            ):
                yield int(cluster_ids[i]), int(cluster_ids[j])
        return
    tolerances = np.array([similarity.tolerance(content) for content in contents])
    sketches = _parity_sketches(contents, similarity, int(tolerances.max()))
    for member in range(second_block, len(contents)):
        candidates = np.flatnonzero(
            cluster_ids[: second_block or member] != cluster_ids[member]
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[member]).sum(
            axis=1
        )
        candidates = candidates[
            distances <= np.minimum(tolerances[candidates], tolerances[member])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.linked(contents[member], contents[candidate]):
                low, high = sorted(cluster_ids[[member, candidate]].tolist())
                yield high, low
                cluster_ids[cluster_ids == high] = low
                candidates = candidates[cluster_ids[candidates] != cluster_ids[member]]


def _copies(items: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map each exact duplicate's ``id`` to its ``original``, the lowest id with the same fingerprint."""
    fingerprints = items.filter(col("fingerprint").isNotNull()).select(
        "id", "fingerprint"
    )
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("rows")
    )
    duplicates = matching(
        fingerprints, checkpoint(counts.filter(col("rows") > 1)), "fingerprint"
    )
    return checkpoint(
        duplicates.filter(col("id") != col("original")).select("id", "original")
    )


def _assign_groups(entries: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map (``id``, ``bucket``) rows to (``id``, ``group``) rows, where each group is identified by its pivot."""
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("group"), F.count("*").alias("entries")
    )
    shared_buckets = checkpoint(buckets.filter(col("entries") > 1).drop("entries"))
    return checkpoint(
        matching(entries, shared_buckets, "bucket").select("id", "group").distinct()
    )


def _join_contents(members: DataFrame, contents: DataFrame) -> DataFrame:
    # Force a sort-merge join: stored contents are compressed and may look small enough to broadcast when they are not.
    return members.join(contents.select("id", "content").hint("merge"), "id")


def _build_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    return map_tiles(tiles, partial(_connect, similarity), ("one", "other")).distinct()


def _build_pivot_tiles(
    members: DataFrame, oversized_groups: DataFrame, contents: DataFrame
) -> DataFrame:
    """Build one tile per small block of an oversized group, each including the pivot, and one tile per other group.

    A pivot is replicated in two stages with a shuffle in between, so no task writes more than the square root of its
    total copies.
    """
    member_id = col("id")
    num_blocks = when(
        col("blocks") > 1, col("blocks") * _PIVOT_BLOCKS_PER_BLOCK
    ).otherwise(1)
    assigned = members.filter((member_id != col("group")) | (num_blocks == 1))
    assigned = _join_contents(
        assigned.select(
            "id", "group", pmod(xxhash64(member_id, "group"), num_blocks).alias("block")
        ),
        contents,
    )
    if not oversized_groups.isEmpty():
        fanout = ceil(sqrt(num_blocks))
        pivots = matching(
            contents, oversized_groups.withColumn("id", col("group")), "id"
        )
        pivots = pivots.withColumn("lane", explode(sequence(lit(0), fanout - 1)))
        pivots = pivots.repartition(get_shuffle_partitions(pivots), "group", "lane")
        assigned = assigned.union(
            pivots.withColumn(
                "block", explode(sequence("lane", num_blocks - 1, fanout))
            )[assigned.columns]
        )
    return assigned.withColumns(
        {"class": member_id, "low": col("block"), "high": col("block")}
    )


def _resolve_largest_clusters(
    members: DataFrame, clusters: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Add each member's current cluster as ``class``, and mark each group's largest ``settled`` if it covers 25%+."""
    labeled = checkpoint(
        members.join(clusters.toDF("id", "class"), "id", "left").withColumn(
            "class", coalesce("class", "id")
        )
    )
    cluster_sizes = labeled.groupBy("group", "class").count().groupBy("group")
    # Resolved members get their own blocks, which for a small cluster would only increase replication of the rest.
    largest = when(
        F.max("count") * 4 >= F.sum("count"), max_by("class", "count")
    ).alias("largest")
    with_largest = lookup_join(labeled, checkpoint(cluster_sizes.agg(largest)), "group")
    is_resolved = col("class").eqNullSafe(col("largest")).alias("settled")
    return checkpoint(with_largest.select("id", "group", "bytes", "class", is_resolved))


def _rebucket_members(
    members: DataFrame, similarity: Similarity, level: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Re-bucket members by ``content``, returning each ``id`` with every new ``bucket`` in its ``parent`` group."""

    def profile_group(sample: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        yield sample["group"][0].as_py(), similarity.what_varies(
            sample["content"].to_pylist()
        )

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        content_profiles = zip(
            batch["content"].to_pylist(), batch["varies"].to_pylist()
        )
        signatures = to_list_array(
            [
                similarity.signatures_within(*member, level)
                for member in content_profiles
            ]
        )
        yield pa.record_batch(
            [batch["id"], batch["group"], signatures], ["id", "parent", "signatures"]
        )

    sample_rank = row_number().over(
        Window.partitionBy("group").orderBy("settled", xxhash64("id"))
    )
    sampled_ids = checkpoint(
        members.select("id", "group", sample_rank.alias("block")).filter(
            col("block") <= _MEMBER_SAMPLE_SIZE
        )
    )
    sample = screen(members, sampled_ids, "id")[0].join(sampled_ids, ["id", "group"])
    sample = sample.withColumns({"low": lit(0), "high": lit(0)})
    profiled = lookup_join(
        members,
        checkpoint(map_whole_tiles(sample, profile_group, "group long, varies binary")),
        "group",
    )
    profiled = profiled.select("id", "group", "varies", "content")
    with_signatures = checkpoint(
        map_batch_slices(
            profiled, compute_signatures, "id long, parent long, signatures array<long>"
        )
    )
    entries = with_signatures.select(
        "id", "parent", explode("signatures").alias("signature")
    )
    return entries.select(
        "id", "parent", xxhash64("parent", "signature").alias("bucket")
    )


def _parts(entries: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return each ``id`` with every subgroup (``group``) it belongs to within its ``parent`` group."""
    buckets = entries.groupBy("bucket", "parent").agg(
        F.min("id").alias("pivot"), F.count("*").alias("entries")
    )
    group_key = when(
        col("entries") <= _MERGED_PART_ROWS, xxhash64("parent", "pivot")
    ).otherwise(col("bucket"))
    shared_buckets = checkpoint(
        buckets.filter(col("entries") > 1).select(
            "bucket", xxhash64(group_key).alias("group")
        )
    )
    return checkpoint(
        matching(entries, shared_buckets, "bucket")
        .select("id", "parent", "group")
        .distinct()
    )


def _split_skewed_groups(
    groups: DataFrame,
    contents: DataFrame,
    clusters: DataFrame,
    similarity: Similarity,
    block_rows: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Replace groups that have too many unresolved members with subgroups. Matching pairs are never separated."""
    is_unresolved, finished = ~col("settled"), []
    pair_count = (count_if(is_unresolved).cast("double") * F.count("*")).alias("pairs")
    for level in count(1):
        group_costs = groups.groupBy("group").agg(
            pair_count, blocks_needed(block_rows, is_unresolved).alias("blocks")
        )
        if (
            skewed := checkpoint(
                group_costs.filter(col("blocks") > _MAX_UNRESOLVED_BLOCKS)
            )
        ).isEmpty():
            return union_all([*finished, groups])
        members = checkpoint(
            _join_contents(lookup_join(groups, skewed, "group", "left_semi"), contents)
        )
        assignments = _parts(
            _rebucket_members(members, similarity, level, checkpoint), checkpoint
        )
        subgroups = _resolve_largest_clusters(
            assignments.join(contents.select("id", "bytes"), "id"), clusters, checkpoint
        )
        subgroup_costs = checkpoint(
            subgroups.groupBy("group")
            .agg(pair_count)
            .join(assignments.select("group", "parent").distinct(), "group")
        )
        remaining_pairs = subgroup_costs.groupBy(col("parent").alias("group")).agg(
            F.sum("pairs").alias("left")
        )
        unsplittable = checkpoint(
            skewed.join(remaining_pairs, "group")
            .filter(col("left") * 2 > col("pairs"))
            .select("group")
        )
        finished.append(
            lookup_join(
                groups,
                skewed.join(unsplittable, "group", "left_anti"),
                "group",
                "left_anti",
            )
        )
        accepted_subgroups = lookup_join(
            subgroup_costs, unsplittable.toDF("parent"), "parent", "left_anti"
        )
        groups = checkpoint(
            lookup_join(subgroups, accepted_subgroups, "group", "left_semi")
        )


def _cluster_groups(
    groups: DataFrame,
    contents: DataFrame,
    similarity: Similarity,
    block_rows: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Map each matched id to the lowest id in its cluster. The lowest id gets no row of its own."""
    sizes = contents.select("id", "bytes")
    is_oversized = col("blocks") > 1
    block_counts = checkpoint(
        groups.join(sizes, "id")
        .groupBy("group")
        .agg(blocks_needed(block_rows).alias("blocks"))
    )
    members = lookup_join(groups, block_counts, "group", "inner")
    oversized_groups = block_counts.filter(is_oversized)
    clusters = connected_components(
        _build_edges(
            _build_pivot_tiles(members, oversized_groups, contents), similarity
        )
    )
    if oversized_groups.isEmpty():
        return clusters

    oversized_members = _resolve_largest_clusters(
        members.filter(is_oversized).join(sizes, "id"), clusters, checkpoint
    )
    if oversized_members.filter(~col("settled")).isEmpty():
        return clusters
    contents, _ = screen(contents, oversized_members, "id")
    tiles = deal_into_tiles(
        _split_skewed_groups(
            oversized_members, contents, clusters, similarity, block_rows, checkpoint
        ),
        block_rows,
        checkpoint,
    )
    new_edges = checkpoint(_build_edges(_join_contents(tiles, contents), similarity))
    return (
        clusters
        if new_edges.isEmpty()
        else connected_components(new_edges.union(clusters))
    )


def find_duplicate_members(
    items: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    checkpoint: CheckpointFn,
    block_rows: int,
) -> DataFrame:
    """Return each duplicate's ``name`` with ``first``, the lowest name in its cluster.

    ``items`` is a materialized table with a unique numeric ``id``, a ``name``, a ``fingerprint`` shared by exact
    duplicates (null for an item that matches nothing) and an array of ``signatures``. Items with the same name must be
    exact duplicates. ``fetch_contents`` maps a materialized table of ``id`` and ``name`` to one of ``id`` and
    ``content``. ``block_rows`` limits how many rows a task holds at once and does not affect the result.
    """
    names = items.select("id", "name")
    exact_duplicates = _copies(items, checkpoint)
    originals = anti_join(items.select("id", "signatures"), exact_duplicates, "id")
    groups = _assign_groups(
        originals.select("id", explode("signatures").alias("bucket")), checkpoint
    )
    contents = fetch_contents(checkpoint(names.join(groups, "id", "left_semi")))
    contents = checkpoint(contents.withColumn("bytes", octet_length("content")))
    clusters = _cluster_groups(
        groups, contents, similarity, block_rows, checkpoint
    ).toDF("id", "class")

    duplicate_clusters = lookup_join(
        exact_duplicates, clusters.withColumnRenamed("id", "original"), "original"
    )
    non_roots = clusters.union(
        duplicate_clusters.select("id", coalesce("class", "original"))
    )
    all_members = non_roots.union(
        non_roots.select("class").distinct().select("class", "class")
    )
    named_members = checkpoint(names.join(all_members, "id"))
    representatives = checkpoint(
        named_members.groupBy("class").agg(F.min("name").alias("first"))
    )
    duplicates = lookup_join(named_members, representatives, "class", "inner").filter(
        col("name") != col("first")
    )
    return duplicates.select("name", "first").distinct()
