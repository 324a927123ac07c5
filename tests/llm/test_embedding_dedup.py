"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import vector_links
from hirelake.llm.embedding_dedup import EmbeddingDedupSettings, cluster_embeddings
from tests.llm.corpus import documents, brute_force_components
from tests.support import assert_same_rows, collect_by_key, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _compute_embedding_classes(
    spark, vectors: np.ndarray, labels: np.ndarray, settings: EmbeddingDedupSettings
) -> dict[int, tuple]:
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return collect_by_key(
        cluster_embeddings(documents(spark, rows, EMBEDDING_SCHEMA), settings),
        "n_links",
        "component_id",
    )


def test_finds_all_links_in_clusters_much_larger_than_window(salting_spark):
    rng = np.random.default_rng(13)
    size_by_std = {0.01: 120, 0.05: 80, 0.07: 60, 5.0: 60}
    clusters = [
        _l2_normalize(rng.normal(size=16)) + std * rng.normal(size=(size, 16))
        for std, size in size_by_std.items()
    ]
    vectors = np.concatenate(clusters)
    vectors = rng.permutation(np.concatenate([vectors, vectors[::7], vectors[::7]]))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = brute_force_components(
        {vec_id: vec_id for vec_id in range(len(vectors))},
        lambda left, right: adjacency[left, right],
    )
    actual = _compute_embedding_classes(
        salting_spark,
        vectors,
        labels,
        EmbeddingDedupSettings(window=24, recall=0.99999),
    )
    assert actual == {
        vec_id: (adjacency[vec_id].sum() - 1, component_ids[vec_id])
        for vec_id in component_ids
    }


def test_links_isolated_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(14)
    originals, orthogonal = _l2_normalize(rng.normal(size=(2, 1000, 48)))
    orthogonal = _l2_normalize(
        orthogonal - (orthogonal * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.tile([0.9301, 0.9299], 500)[:, None]
    vectors = np.concatenate(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    actual = _compute_embedding_classes(
        spark, vectors, np.zeros(2000, int), EmbeddingDedupSettings(window=32)
    )
    assert (
        sum(
            actual[vec_id + 1000] == actual[vec_id] == (1, vec_id)
            for vec_id in range(0, 1000, 2)
        )
        >= 0.98 * 500
    )
    assert all(actual[vec_id] == (0, vec_id) for vec_id in range(1, 2000, 2))


def _create_single_label_df(spark, vectors: np.ndarray):
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors),
            "label": np.zeros(len(vectors)),
        }
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize("directions", [1, 2])
def test_finds_links_among_anisotropic_embeddings(spark, directions):
    rng = np.random.default_rng(15)
    common_directions = _l2_normalize(rng.normal(size=(directions, 128)))[
        np.arange(4000) % directions
    ]
    vectors = _l2_normalize(
        math.sqrt(0.85) * common_directions
        + math.sqrt(0.15) * _l2_normalize(rng.normal(size=(4000, 128)))
    )
    orthogonal = rng.normal(size=(400, 128))
    orthogonal = _l2_normalize(
        orthogonal
        - (orthogonal * vectors[:400]).sum(axis=1, keepdims=True) * vectors[:400]
    )
    vectors = np.concatenate(
        [vectors, 0.935 * vectors[:400] + math.sqrt(1 - 0.935**2) * orthogonal]
    )
    link_counts = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    actual = collect_by_key(
        cluster_embeddings(
            _create_single_label_df(spark, vectors),
            EmbeddingDedupSettings(window=48, recall=0.98),
        ),
        "n_links",
    )
    assert (
        all(actual[vec_id] <= link_counts[vec_id] for vec_id in actual)
        and sum(actual.values()) >= 0.95 * link_counts.sum()
    )


def test_ring_shaped_component_gets_exact_link_counts_with_linear_work(
    spark, monkeypatch
):
    tile_row_counts = []
    original_map_tiles = vector_links.map_tiles

    def map_tiles_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(vector_links, "map_tiles", map_tiles_spy)
    angles = np.sort(np.random.default_rng(16).uniform(0, math.tau, 20_000))
    extended_angles = np.concatenate([angles - math.tau, angles, angles + math.tau])
    max_angle = math.acos(0.93)
    link_counts = (
        np.searchsorted(extended_angles, angles + max_angle)
        - np.searchsorted(extended_angles, angles - max_angle)
        - 1
    )
    clusters_df = cluster_embeddings(
        _create_single_label_df(
            spark, np.column_stack([np.cos(angles), np.sin(angles)])
        )
    )
    assert collect_by_key(clusters_df, "n_links", "component_id") == {
        vec_id: (count, 0) for vec_id, count in enumerate(link_counts)
    }
    assert sum(tile_row_counts) < 8 * len(angles)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, [1, 0], 1, 4, 1),
        (2, [1e300, 1e299], 1, 4, 1),
        (3, [1e-300, 0], 1, 4, 1),
        *[(4, [2, 0], 1, 4, 1)] * 2,
        (5, [1, 0], 2, 0, 5),
        (6, [1, 0, 0], 1, 0, 6),
        (7, [-1, 0], 1, 0, 7),
        (None, [1, 0], 1, 0, None),
        (8, [1] * 20_000, 1, 1, 8),
        (9, [3] * 20_000, 1, 1, 8),
    ]
    for vector, label in [
        ([1, 0], None),
        (None, 1),
        ([], 1),
        ([0, 0], 1),
        ([1, None], 1),
        ([1, math.nan], 1),
    ] * 2:
        cases.append((len(cases), vector, label, 0, len(cases)))
    cases += [(40, [math.inf, 0], 1, 0, 40), (41, [math.inf, 0], 1, 0, 41)]
    clusters_df = cluster_embeddings(
        documents(spark, [case[:3] for case in cases], EMBEDDING_SCHEMA)
    )
    assert_same_rows(
        collect_rows(clusters_df),
        [
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, _, _, n_links, component_id in cases
        ],
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert cluster_embeddings(documents(spark, [], EMBEDDING_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="min_cosine"):
        EmbeddingDedupSettings(min_cosine=1.5)
