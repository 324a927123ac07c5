"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

import random
import re

import numpy as np
import pytest

from hirelake.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    brute_force_components,
    generate_prose,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows


def _get_shingles(text: str, size: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_sets_at_threshold_always_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    similarity = ShingleSimilarity(percent=percent)
    for union_size in [*range(2, 120), *rng.integers(120, 3000, 60)] * 12:
        shingles, intersection_size = rng.integers(
            0, 2**64, union_size, np.uint64
        ), -(-union_size * percent // 100)
        left_only_size = rng.integers(0, union_size - intersection_size + 1)
        left, right = (
            shingles[: left_only_size + intersection_size],
            shingles[left_only_size:],
        )
        if intersection_size < union_size:
            assert similarity.linked(left.tobytes(), right.tobytes())
            assert np.intersect1d(
                similarity.signatures(left), similarity.signatures(right)
            ).size
            bucket_sample = [
                rng.choice(
                    shingles, rng.integers(1, union_size + 1), replace=False
                ).tobytes()
                for _ in range(3)
            ]
            variation = similarity.what_varies(bucket_sample)
            refined_signatures = (
                similarity.signatures_within(side.tobytes(), variation, 2)
                for side in (left, right)
            )
            assert np.intersect1d(*refined_signatures).size


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    similarity = ShingleSimilarity()
    shingle_sets = (
        rng.integers(0, 2**64, size, np.uint64) for size in rng.integers(30, 300, 2000)
    )
    signatures = np.concatenate(
        [similarity.signatures(shingles) for shingles in shingle_sets]
    )
    assert len(np.unique(signatures)) == len(signatures)


@pytest.mark.parametrize(
    ("session", "words", "percent"), [("spark", 3, 90), ("salting_spark", 5, 80)]
)
def test_clusters_match_brute_force(request, session, words, percent):
    rng = random.Random(percent)
    base_texts = [
        generate_prose(rng, length).split()
        for length in (2, 5, 12, 40, 70, 70, 70, 150, 600)
    ]
    texts = {
        doc_id: " ".join(
            apply_random_edits(
                rng, rng.choice(base_texts), rng.randint(0, 5), base_texts[-1]
            )
        )
        for doc_id in range(300)
    }
    shingle_sets = {
        doc_id: _get_shingles(text, words) for doc_id, text in texts.items()
    }
    component_ids = brute_force_components(
        shingle_sets,
        lambda left, right: bool(left)
        and 100 * len(left & right) >= percent * len(left | right),
    )
    docs = documents(request.getfixturevalue(session), texts.items())
    clusters_df = cluster_by_jaccard(
        docs, ShingleSimilarity(words, percent), block_rows=6
    )
    assert collect_by_key(clusters_df, "n_shingles", "component_id") == {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    }
    assert len(base_texts) < len(set(component_ids.values())) < len(set(texts.values()))


def test_splits_shared_passage_bucket_to_avoid_all_pairs_comparison(
    spark, tiled_members
):
    passage = " ".join(f"shared{i}" for i in range(75))
    texts = [
        " ".join([passage, *(f"own{doc_id}-{i}" for i in range(25))])
        for doc_id in range(3000)
    ]
    texts += [f"{text} more" for text in texts[:50]]
    component_ids = collect_by_key(
        cluster_by_jaccard(documents(spark, enumerate(texts)), block_rows=16),
        "component_id",
    )
    assert component_ids == {doc_id: doc_id % 3000 for doc_id in range(3050)}
    assert len(tiled_members) == 1 and tiled_members[0] < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(60_000)]
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n\x0b\x0c\r", 0, 3),
        (4, "Two\x0bWORDS ", 1, 4),
        (5, "two words", 1, 4),
        (5, "two words", 1, 4),
        (None, "two words", 1, 4),
        (None, "nameless", 1, None),
        (6, "two\xa0words", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, "la " * 50_000, 1, 9),
        (10, "la la la", 1, 9),
        (11, " ".join(words[:12]), 10, 11),
        (12, " ".join(words[:11]), 9, 11),
        (13, " ".join(words[:10]), 8, 13),
        (14, " ".join(words), 59_998, 14),
        (15, " ".join(words[5000:]), 54_998, 14),
    ]
    clusters_df = cluster_by_jaccard(
        documents(spark, [case[:2] for case in cases]), ShingleSimilarity(3, 90)
    )
    assert_same_rows(
        collect_rows(clusters_df),
        [
            (doc_id, n_shingles, component_id)
            for doc_id, _, n_shingles, component_id in cases
        ],
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_prose(random.Random(3), 100)
    docs = documents(
        spark,
        [
            (3, f"{text} more"),
            (2, text),
            (None, text),
            (4, None),
            (5, None),
            (6, text[:200]),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_by_key(deduplicated_df, "name") == dict.fromkeys(
        [2, 4, 5, 6], "extra"
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        ShingleSimilarity(percent=0)
