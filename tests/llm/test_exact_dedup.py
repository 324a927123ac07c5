"""Test exact deduplication and how well its Bloom filter limits the number of shuffled rows."""

import hashlib
import random

import pytest
from pyspark import Broadcast
from pyspark.sql.functions import count, count_if

from hirelake.llm import exact_dedup
from hirelake.llm.exact_dedup import drop_exact_copies, exact_copy_groups
from hirelake.sources.scratch import scratch_scope
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_by_key, collect_rows

LONG_TEXT = "long text " * 300_000

# Each case is (doc_id, text, expected keep_id, expected group_size).
CASES = [
    (1, None, 2, 2),
    (2, "", 2, 2),
    (3, " ", 3, 1),
    (4, "Hello", 6, 4),
    (6, "hELLO", 6, 4),
    (5, "hello", 6, 4),
    (None, "hello", 6, 4),
    (7, "É", 7, 1),
    (8, "é", 8, 1),
    (9, "twice", 9, 2),
    (9, "twice", 9, 2),
    (None, "nameless", None, 1),
    (10, LONG_TEXT, 11, 2),
    (11, LONG_TEXT.upper(), 11, 2),
    (12, f"{LONG_TEXT}.", 12, 1),
]


def test_assigns_every_row_to_its_duplicate_group(either_spark):
    groups_df = exact_copy_groups(documents(either_spark, [case[:2] for case in CASES]))
    expected = [
        (
            doc_id,
            keep_id,
            group_size,
            doc_id == keep_id,
            hashlib.sha256((text or "").encode().lower()).hexdigest(),
        )
        for doc_id, text, keep_id, group_size in CASES
    ]
    assert_same_rows(collect_rows(groups_df), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, [case[:2] for case in CASES])
    deduplicated_df = drop_exact_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {
        (doc_id, text, "extra")
        for doc_id, text, keep_id, _ in CASES
        if doc_id == keep_id
    }
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text", "digest"), expected
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = {
        doc_id: "".join(rng.choices("aAbéÉ ", k=rng.randint(0, 6)))
        for doc_id in rng.sample(range(9999), 900)
    }
    lowercased = {doc_id: text.encode().lower() for doc_id, text in texts.items()}
    groups = {
        doc_id: [
            other_id for other_id in texts if lowercased[other_id] == lowercased[doc_id]
        ]
        for doc_id in texts
    }
    docs = documents(spark, texts.items())
    assert collect_by_key(exact_copy_groups(docs), "keep_id", "group_size") == {
        doc_id: (max(group), len(group)) for doc_id, group in groups.items()
    }
    assert collect_by_key(drop_exact_copies(docs), "text") == {
        max(group): texts[max(group)] for group in groups.values()
    }


@pytest.mark.parametrize(
    ("max_filter_bytes", "false_alarms"),
    [
        (1 << 20, range(2000)),
        (1 << 10, range(2000)),
        (100, range(10_000, 200_000)),
        (1, [200_000]),
    ],
    ids=["roomy", "far below a bit per row", "too small", "full"],
)
def test_undersized_bloom_filter_shuffles_more_rows_without_changing_results(
    spark, monkeypatch, max_filter_bytes, false_alarms
):
    stored_dfs, original_store = {}, exact_dedup.store
    monkeypatch.setattr(
        exact_dedup,
        "store",
        lambda df, label: stored_dfs.setdefault(label, original_store(df, label)),
    )
    docs = spark.range(300_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', string(id)) AS text"
    )
    groups_df = exact_copy_groups(docs, max_filter_bytes=max_filter_bytes)
    size_counts_df = groups_df.groupBy("group_size").agg(count("*"), count_if("kept"))
    assert_same_rows(
        collect_rows(size_counts_df), [(1, 200_000, 200_000), (100_000, 100_000, 1)]
    )
    assert stored_dfs["suspects"].count() - 100_000 in false_alarms


@pytest.mark.parametrize(
    ("operator", "rows"), [(exact_copy_groups, 3), (drop_exact_copies, 2)]
)
def test_bloom_filter_broadcast_is_destroyed_on_scratch_scope_exit(
    spark, monkeypatch, operator, rows
):
    destroyed = []
    monkeypatch.setattr(
        Broadcast, "destroy", lambda broadcast: destroyed.append(broadcast)
    )
    with scratch_scope(spark):
        assert (
            operator(documents(spark, [(1, "a"), (2, "A"), (3, "b")])).count() == rows
        )
        assert not destroyed
    assert len(destroyed) == 1


def test_handles_empty_input(spark):
    assert (
        exact_copy_groups(documents(spark, [])).collect()
        == drop_exact_copies(documents(spark, [])).collect()
        == []
    )


def test_rejects_zero_size_bloom_filter(spark):
    with pytest.raises(ValueError, match="max_filter_bytes"):
        exact_copy_groups(documents(spark, []), max_filter_bytes=0)
