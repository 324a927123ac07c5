"""Test source mixing: per-source targets, schedule interleaving and document sampling."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import batched, cycle

import pytest

from hirelake.llm.mixing import (
    MixConfig,
    golden_stride,
    mix_sources,
    named_weights,
    cyclic_weights,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(cyclic_weights(3, 1, 2), volume=1.5, max_repeats=2, block_words=16)


def _compute_expected_targets(source_sizes: dict) -> dict:
    """Compute the targets for RECIPE by redistributing the excess from capped sources until none is left."""
    weights = dict(zip(source_sizes, cycle([3, 1, 2])))
    targets = dict.fromkeys(source_sizes, 0.0)
    excess = 1.5 * sum(source_sizes.values())
    while excess > 1e-9:
        uncapped_weights = {
            source: weights[source]
            for source in source_sizes
            if targets[source] < 2 * source_sizes[source]
        }
        for source, weight in uncapped_weights.items():
            targets[source] = min(
                targets[source] + excess * weight / sum(uncapped_weights.values()),
                2 * source_sizes[source],
            )
        excess = 1.5 * sum(source_sizes.values()) - sum(targets.values())
    return targets


@pytest.mark.parametrize(
    ("recipe", "targets"),
    [
        (RECIPE, [20, 270, 400, 810]),
        (MixConfig(named_weights({"a": 1, "b": 0.5, "c": -1})), [10, 290, 0, 0]),
    ],
    ids=["a and then c are full, b and d share 1080", "all that are used are full"],
)
def test_redistributes_excess_from_capped_sources_by_weight(spark, recipe, targets):
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(zip("abcd", (10, 290, 200, 500)))
    ]
    usage_df = mix_sources(
        documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), recipe
    ).usage()
    assert collect_rows(usage_df.orderBy("source"), "target", "taken") == list(
        zip(targets, targets)
    )


@pytest.mark.parametrize("slots", [1, 2, 3, 144, 1000, 30_030])
def test_golden_stride_visits_every_slot(slots):
    stride = golden_stride(slots)
    assert len({slot * stride % slots for slot in range(slots)}) == slots


@pytest.fixture(scope="module")
def docs(salting_spark):
    rng = random.Random(15)
    sources = rng.choices(["B", "a", "é", "🙂", None], [2, 10, 5, 1, 4], k=400)
    rows = [
        (doc_id, "word\n" * rng.choice([0, 1, 5, 20, 90]), source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(salting_spark, rows, SOURCE_DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, RECIPE)


def test_sources_meet_targets_without_exceeding_max_repeats(mix):
    usage_rows = mix.usage().collect()
    source_sizes = Counter()
    sampled_words = Counter()
    for row in usage_rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = _compute_expected_targets(
        {source: source_sizes[source] for source in ["B", "a", "é", "🙂", None]}
    )
    assert len(usage_rows) == 400 and sampled_words == pytest.approx(targets, abs=0.5)
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.target // row.source_size * row.size <= row.taken <= 2 * row.size


def test_slots_hold_equal_size_blocks_and_prefixes_match_target_weights(mix):
    slots = defaultdict(list)
    for segment in mix.schedule().orderBy("slot", "place").collect():
        assert segment.place == sum(previous.words for previous in slots[segment.slot])
        slots[segment.slot].append(segment)
    assert list(slots) == list(range(len(slots))) and len(slots) > 500
    assert (
        sum(
            sum(segment.words for segment in segments) != RECIPE.block_words
            for segments in slots.values()
        )
        <= 5
    )
    slot_sources = [
        source
        for segments in slots.values()
        for source in {segment.source for segment in segments}
    ]
    assert len(slot_sources) == len(slots)
    for source, total in Counter(slot_sources).items():
        assert (
            max(
                abs(slot_sources[:end].count(source) - end * total / len(slot_sources))
                for end in range(len(slot_sources))
            )
            < 4
        )


def test_schedule_matches_word_level_reference_implementation(docs, mix):
    draws_df = docs.selectExpr("*", "explode(array(0L, 1L)) AS round").selectExpr(
        "*", "xxhash64(doc_id, round, 0) draw"
    )
    words_by_source = {source: [] for source in ["B", "a", "é", "🙂", None]}
    for doc in draws_df.orderBy("round", "draw").collect():
        words_by_source[doc.source] += [
            (doc.doc_id, doc.round, word_idx)
            for word_idx in range(len(doc.text.split()))
        ]
    targets = _compute_expected_targets(
        {
            source: len(repeated_words) // 2
            for source, repeated_words in words_by_source.items()
        }
    )
    blocks = {
        source: list(
            batched(
                words_by_source[source][: int(targets[source] + 0.5)],
                RECIPE.block_words,
            )
        )
        for source in words_by_source
    }
    block_sources = [source for source in blocks for _ in blocks[source]]
    expected = [
        blocks[
            block_sources[slot * golden_stride(len(block_sources)) % len(block_sources)]
        ].pop(0)
        for slot in range(len(block_sources))
    ]

    slots = [()] * len(expected)
    for slot, _, _, doc_id, repeat, first_word, count in (
        mix.schedule().orderBy("place").collect()
    ):
        slots[slot] += tuple(
            (doc_id, repeat, first_word + offset) for offset in range(count)
        )
    assert slots == expected
    sampled_words = Counter(doc_id for block in expected for doc_id, _, _ in block)
    assert {
        doc_id: count
        for doc_id, count in collect_rows(mix.usage(), "doc_id", "taken")
        if count
    } == sampled_words


def test_mix_is_deterministic_across_partitionings_and_varies_with_seed(docs, mix):
    assert_same_rows(
        collect_rows(mix_sources(docs.repartition(7), RECIPE).schedule()),
        collect_rows(mix.schedule()),
    )
    assert set(collect_rows(mix_sources(docs, replace(RECIPE, seed=1)).usage())) != set(
        collect_rows(mix.usage())
    )


def test_repeats_whole_documents_and_preserves_columns(docs, mix):
    mixed_df = mix.documents()
    repeat_counts = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mix.usage().collect()
        if row.size
    }
    assert mixed_df.dtypes == docs.dtypes and set(repeat_counts.values()) == {0, 1, 2}
    assert_same_rows(
        mixed_df.collect(),
        [
            row
            for row in docs.collect()
            for _ in range(repeat_counts.get(row.doc_id, 0))
        ],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, " \x0b", "blank"),
        (3, "a\xa0b c", "x"),
        (3, "a\xa0b c", "x"),
        (None, "d", None),
    ]
    mix = mix_sources(
        documents(spark, [*rows, (4, "w " * 500_000, "x")], SOURCE_DOCUMENT_SCHEMA),
        MixConfig(volume=2, max_repeats=2),
    )
    expected = [(1, 0, 0), (2, 0, 0), (3, 4, 8), (None, 1, 2), (4, 500_000, 1_000_000)]
    assert_same_rows(collect_rows(mix.usage(), "doc_id", "size", "taken"), expected)
    assert Counter(row.doc_id for row in mix.documents().collect()) == {
        3: 4,
        None: 2,
        4: 2,
    }


def test_supports_one_source_per_document(spark):
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id", "'a b c d' AS text", "format_string('%06d', id) AS source"
    )
    usage_df = mix_sources(docs, RECIPE).usage().selectExpr("doc_id % 3", "taken")
    assert sorted(collect_rows(usage_df.distinct())) == [(0, 8), (1, 3), (2, 7)]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_mix = mix_sources(documents(spark, [], SOURCE_DOCUMENT_SCHEMA), RECIPE)
    assert (
        empty_mix.usage().collect()
        == empty_mix.schedule().collect()
        == empty_mix.documents().collect()
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        MixConfig(volume=0)
