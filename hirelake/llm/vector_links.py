"""Count all links within connected components of near-duplicate vectors without an all-pairs comparison.

A sliding window may miss some of a vector's neighbours. In a component larger than the window, all vectors within half
the threshold angle of the centroid are linked to each other. The sorted component is also divided into chunks, which
are split into small bounding balls. Distant balls have no links and close balls are fully linked, so individual
vectors are compared only for ball pairs whose distance bounds straddle the threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
    zip_with,
)

from hirelake.llm.relational import with_prefix_sums
from hirelake.llm.steps import CheckpointFn
from hirelake.llm.tiles import deal_into_tiles, map_tiles, map_whole_tiles
from hirelake.operators.relational import union_all
from hirelake.operators.skew import lookup_join

_BALL_SCHEMA = "id long, ball long, centre array<double>, radius double, rows long"
_BALLS_PER_CHUNK = 12

# Numerical tolerance for angles, in radians.
_TOLERANCE = 1e-6


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def compute_centroids(points: DataFrame, key: str, min_points: int) -> DataFrame:
    """Compute the mean unit vector (``centre``) for each ``key`` with more than ``min_points`` points."""
    large_groups = points.groupBy(key).count().filter(col("count") > min_points)
    with_norm = lookup_join(points, large_groups, key, "left_semi").withColumn(
        "norm", sqrt(_dot("vector", "vector"))
    )
    exploded = with_norm.select(key, "norm", posexplode("vector"))
    means = exploded.groupBy(key, "pos").agg(
        zeroifnull(avg(try_divide("col", "norm"))).alias("mean")
    )
    return means.groupBy(key).agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _split_into_balls(max_rows: int, stretch: pa.RecordBatch) -> Iterator[tuple]:
    """Repeatedly bisect a chunk along its direction of greatest spread into balls of at most ``max_rows`` vectors.

    Only the first member of each ball carries its centre, radius and row count.
    """
    stretch = stretch.sort_by("id")
    vectors = normalize_rows(stretch["vector"])
    ids = stretch["id"].to_numpy()
    copies = stretch["copies"].to_numpy()
    nodes = [np.arange(len(ids))]
    for node in nodes:
        if len(node) > max_rows:
            pivot = vectors[node[np.argmin(vectors[node] @ vectors[node[0]])]]
            projection = vectors[node] @ (
                pivot - vectors[node[np.argmin(vectors[node] @ pivot)]]
            )
            split_index = np.clip(
                np.sum(2 * projection < projection.min() + projection.max()),
                1 + len(node) // 16,
                len(node) * 15 // 16,
            )
            nodes += np.split(node[np.argsort(projection)], [split_index])
            continue
        total = vectors[node].sum(axis=0)
        centre = (
            total / np.linalg.norm(total)
            if np.linalg.norm(total) > _TOLERANCE
            else vectors[node[0]]
        )
        ball_id, *other_ids = ids[node].tolist()
        yield ball_id, ball_id, centre.tolist(), _angles(
            vectors[node] @ centre
        ).max(), copies[node].sum()
        yield from ((member_id, ball_id, None, None, None) for member_id in other_ids)


def _mask_tile_pairs(pair_mask: np.ndarray, second_block: int) -> np.ndarray:
    """Keep the whole pair matrix for a two-block tile, or only its strict upper triangle for a single-block tile."""
    return pair_mask if second_block else np.triu(pair_mask, 1)


def _sum_link_weights(
    tile: pa.RecordBatch, adjacency: np.ndarray, weights: np.ndarray, second_block: int
) -> Iterator[tuple]:
    """Return the id and total neighbour weight of each member that has at least one link."""
    counts = np.zeros(len(tile), np.int64)
    counts[: len(adjacency)] += adjacency @ weights[second_block:]
    counts[second_block:] += weights[: len(adjacency)] @ adjacency
    return zip(tile["id"].to_numpy()[counts > 0].tolist(), counts[counts > 0].tolist())


def _compare_balls(
    min_cosine: float, tile: pa.RecordBatch, second_block: int
) -> Iterator[tuple]:
    """Yield each ball with a ``partner`` that needs exact comparison, or a count of ``rows`` it is fully linked to."""
    centres = normalize_rows(tile["centre"])
    radii = tile["radius"].to_numpy()
    ids = tile["id"].to_numpy()
    left = slice(second_block or None)
    right = slice(second_block, None)
    margin = _angles(centres[left] @ centres[right].T) - math.acos(min_cosine)
    error_bound = radii[left, None] + radii[right] + _TOLERANCE
    fully_linked = _mask_tile_pairs(margin < -error_bound, second_block)
    yield from (
        (ball, None, rows)
        for ball, rows in _sum_link_weights(
            tile, fully_linked, tile["rows"].to_numpy(), second_block
        )
    )
    left_indices, right_indices = np.nonzero(
        _mask_tile_pairs(np.abs(margin) <= error_bound, second_block)
    )
    for left_id, right_id in zip(
        ids[left][left_indices].tolist(), ids[right][right_indices].tolist()
    ):
        yield from ((left_id, right_id, None), (right_id, left_id, None))


def _compare_vectors(
    min_cosine: float, tile: pa.RecordBatch, second_block: int
) -> Iterator[tuple[int, int]]:
    vectors = normalize_rows(tile["vector"])
    adjacency = _mask_tile_pairs(
        vectors[: second_block or None] @ vectors[second_block:].T >= min_cosine,
        second_block,
    )
    return _sum_link_weights(tile, adjacency, tile["copies"].to_numpy(), second_block)


def _prune_with_balls(
    members: DataFrame, min_cosine: float, ball_rows: int, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return known link counts (``rows``) by id, and the ``ball``/``partner`` pairs that need exact comparison."""
    settled = col("settled")
    copies = col("copies")
    cosine = try_divide(
        _dot("vector", "centre"),
        sqrt(_dot("vector", "vector")) * sqrt(_dot("centre", "centre")),
    )
    is_near_centre = cosine.between(
        math.cos(math.acos(min_cosine) / 2 - _TOLERANCE), 2
    ).eqNullSafe(True)
    members = members.withColumn("settled", is_near_centre).drop("centre")
    members = save(
        with_prefix_sums(members, ["group", "settled", "rank"], save, offset=1)
    )
    chunk_id = floor(col("offset") / (ball_rows * _BALLS_PER_CHUNK))
    chunks = members.withColumns(
        {"low": settled.cast("long"), "high": chunk_id, "block": lit(0)}
    )
    balls = map_whole_tiles(chunks, partial(_split_into_balls, ball_rows), _BALL_SCHEMA)
    balls = save(balls.join(members.select("id", "group", settled, copies), "id"))

    ball_summaries = balls.dropna(subset="centre").withColumn(
        "bytes", size("centre") * 8
    )
    compare = partial(_compare_balls, min_cosine)
    comparisons = save(
        map_tiles(
            deal_into_tiles(ball_summaries, 2 * ball_rows, save),
            compare,
            ("ball", "partner", "rows"),
        )
    )
    assignments = balls.select("id", "ball")
    candidates = lookup_join(
        comparisons.dropna(subset="partner").drop("rows"), assignments, "ball", "inner"
    )
    candidates = candidates.unionByName(
        balls.filter(~settled).select("id", "ball", col("ball").alias("partner"))
    )
    ball_links = assignments.join(
        comparisons.groupBy("ball").agg(F.sum("rows").alias("rows")), "ball"
    )
    core_sizes = balls.filter(settled).groupBy("group").agg(F.sum(copies).alias("core"))
    core_links = lookup_join(balls.filter(settled), core_sizes, "group").select(
        "id", (col("core") - copies).alias("rows")
    )
    return core_links.union(ball_links.select("id", "rows")), candidates


def count_links(
    members: DataFrame, min_cosine: float, block_rows: int, save: CheckpointFn
) -> DataFrame:
    """For each ``id``, count the ``rows`` of other vectors linked to it within its connected component.

    ``members`` must be materialized and have an ``id``, the component id as ``group``, a ``vector``, its number of
    ``copies`` and its ``rank`` in a sorted pass. ``block_rows`` limits how many vectors are compared at once and does
    not affect the result.
    """
    centroids = save(compute_centroids(members, "group", block_rows))
    small_groups = lookup_join(members, centroids, "group", "left_anti")
    counts = []
    candidates = [
        small_groups.select(
            "id", col("group").alias("ball"), col("group").alias("partner")
        )
    ]
    if not centroids.isEmpty():
        large_groups = lookup_join(members, centroids, "group", "inner")
        known_counts, ball_candidates = _prune_with_balls(
            large_groups, min_cosine, block_rows // 2 + 1, save
        )
        counts = [known_counts]
        candidates = [*candidates, ball_candidates]
    tiles = union_all(candidates).join(
        members.select("id", "group", "vector", "copies").hint("merge"), "id"
    )
    ball = col("ball")
    tiles = tiles.withColumns(
        {
            "block": ball,
            "low": least(ball, "partner"),
            "high": greatest(ball, "partner"),
        }
    )
    counts.append(
        map_tiles(tiles, partial(_compare_vectors, min_cosine), ("id", "rows"))
    )
    return union_all(counts).groupBy("id").agg(F.sum("rows").alias("rows"))
