"""Test the generic operators against brute-force implementations, with and without salting."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta
from string import ascii_lowercase

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from hirelake.operators import similarity, skew
from hirelake.operators.graph import connected_components, roll_up_forest
from hirelake.operators.markov import absorption_probabilities
from hirelake.operators.nearest import with_nearest_anchors
from hirelake.operators.ordering import with_neighbours
from hirelake.operators.sequences import with_days_to_next
from hirelake.operators.similarity import find_min_partners, find_similar_pairs
from hirelake.operators.skew import (
    MAX_SAMPLED_FILES,
    HotKeys,
    fan_out_join,
    lookup_join,
)
from hirelake.operators.translation import ValueMapping
from tests.support import assert_same_rows, collect_by_key, collect_rows, create_df

SAMPLE_DATES = [
    None,
    *(date(2024, 1, 1) + timedelta(days=offset) for offset in (0, 1, 2, 5, 9, 30, 400)),
]


def test_hot_key_detection_includes_null(salting_spark):
    keys = ["hot"] * 50 + [None] * 20 + ["a", "b", "b"]
    assert set(
        HotKeys.find(create_df(salting_spark, "key string", zip(keys)), "key").lanes
    ) == {"hot", None}


def test_salting_is_deterministic_regardless_of_row_order(spark):
    df = spark.range(500, numPartitions=4).selectExpr("id div 2 AS id", "'hot' AS key")
    hot_keys = HotKeys("key", {"hot": 64})
    assert_same_rows(
        collect_rows(hot_keys.spread(df)),
        collect_rows(hot_keys.spread(df.sortWithinPartitions(desc("id")))),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(salting_spark, how):
    keys = (
        ["hot"] * 30
        + ["hot and unknown"] * 30
        + [None] * 30
        + ["cold", "cold and unknown"]
    )
    df = create_df(salting_spark, "id int, key string", [*enumerate(keys), (0, "hot")])
    lookup_df = create_df(
        salting_spark, "key string, value int", [("hot", 1), ("cold", 2), (None, 3)]
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, "key", how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_fan_out_join_matches_left_join_with_skew_on_either_side(salting_spark):
    left_keys = (
        ["left"] * 20
        + ["both"] * 9
        + ["alone"] * 9
        + ["right", "right", "cold", "unmatched", None]
    )
    right_keys = ["right"] * 20 + ["both"] * 9 + [None] * 9 + ["left", "left", "cold"]
    left_df = create_df(salting_spark, "id int, key string", enumerate(left_keys))
    right_df = create_df(salting_spark, "match int, key string", enumerate(right_keys))
    assert_same_rows(
        collect_rows(fan_out_join(left_df, right_df, "key")),
        collect_rows(left_df.join(right_df, "key", "left")),
    )


@pytest.mark.parametrize("max_inline", [256, 1], ids=["inlined", "joined"])
def test_value_mapping(spark, max_inline):
    mapping_df = create_df(
        spark,
        "spelling string, value string",
        [("li", "LinkedIn"), ("o'k \"\\", "Quoted")],
    )
    df = create_df(
        spark, "id int, text string", enumerate([" LI ", "O'K \"\\", " Fair ", None])
    )
    mapped_df = ValueMapping(mapping_df, max_inline).translate(df, "text")
    assert collect_by_key(mapped_df, "text") == {
        0: "LinkedIn",
        1: "Quoted",
        2: "Fair",
        3: None,
    }


def test_large_value_mapping_supports_streaming(salting_spark, tmp_path):
    create_df(salting_spark, "text string", [[" A"], ["c"]]).write.parquet(
        str(tmp_path / "in")
    )
    mapping_df = create_df(
        salting_spark,
        "spelling string, value string",
        [("a", "first"), ("b", "second")],
    )
    stream_df = salting_spark.readStream.schema("text string").parquet(
        str(tmp_path / "in")
    )
    writer = (
        ValueMapping(mapping_df, max_inline=1)
        .translate(stream_df, "text")
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_same_rows(
        collect_rows(salting_spark.read.parquet(str(tmp_path / "out"))),
        [("first",), ("c",)],
    )


def test_days_to_next_event(either_spark):
    rng = random.Random(1)
    events = [
        (
            f"E{n:03d}",
            rng.choice(["hot", "hot", None, f"A{n % 40}"]),
            rng.choice(SAMPLE_DATES),
        )
        for n in range(300)
    ]
    events += events[:20] + [("E999", "hot", SAMPLE_DATES[3])] * 100
    rng.shuffle(events)
    expected = []
    sorted_events = sorted(
        events, key=lambda event: (event[1] or "", event[2] or date.min, event[0])
    )
    for _, application_events in itertools.groupby(
        sorted_events, key=lambda event: event[1]
    ):
        for event, next_event in itertools.pairwise([*application_events, None]):
            expected.append(
                (
                    *event,
                    (
                        (next_event[2] - event[2]).days
                        if next_event and event[2]
                        else None
                    ),
                )
            )
    events_df = create_df(
        either_spark, "event_id string, application_id string, event_date date", events
    ).repartition(5)
    assert_same_rows(collect_rows(with_days_to_next(events_df)), expected)


def test_nearest_anchors(either_spark):
    rng = random.Random(2)
    keys = ["hot", "hot", "a", "b", "c", "d", None]
    rows = [
        (n, rng.choice([*keys, "no anchors"]), rng.choice(SAMPLE_DATES))
        for n in range(120)
    ]
    anchors = [
        (f"X{n:02d}", rng.choice(keys), rng.choice(SAMPLE_DATES)) for n in range(25)
    ]

    def compute_expected(key, day):
        key_anchors = [
            (anchor, anchor_day)
            for anchor, anchor_key, anchor_day in anchors
            if key and anchor_key == key
        ]
        gaps = [
            ((anchor_day - day).days, anchor)
            for anchor, anchor_day in key_anchors
            if anchor_day and day
        ]
        before = min(((-gap, anchor) for gap, anchor in gaps if gap <= 0), default=None)
        after = min(((gap, anchor) for gap, anchor in gaps if gap >= 0), default=None)
        return before, after, min((anchor for anchor, _ in key_anchors), default=None)

    result_df = with_nearest_anchors(
        create_df(either_spark, "id int, key string, day date", rows),
        create_df(either_spark, "anchor_id string, key string, day date", anchors),
        "key",
        "day",
        "anchor_id",
    )
    assert collect_by_key(result_df, "before", "after", "lowest_anchor") == {
        n: compute_expected(key, day) for n, key, day in rows
    }


def test_connected_components_on_chain_star_and_random_graphs(either_spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(200, 300), 100)
    int_edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        *((450, n) for n in range(400, 500)),
    ]
    int_edges += [
        (rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(130)
    ] + [(1, 0), (1, 0)]
    edges = [(f"N{a:03d}", f"N{b:03d}") for a, b in int_edges]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual = collect_by_key(
        connected_components(create_df(either_spark, "a string, b string", edges)),
        "component",
    )
    assert actual == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


@pytest.mark.parametrize("chain_length", [2, 16, 17, 70])
def test_roll_up_forest_handles_cycles_and_high_fan_out(spark, chain_length):
    parents = {f"chain{n}": f"chain{n - 1}" for n in range(chain_length)} | {
        f"team{n}": "chain0" for n in range(30)
    }
    parents |= {
        "self": "self",
        "loop1": "loop2",
        "loop2": "loop1",
        "beneath": "loop1",
        "alone": None,
    }

    def get_path_to_root(node):
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return path if len(path) <= len(parents) else []

    paths = {node: get_path_to_root(node) for node in parents}
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[1:]
    )
    expected = {
        node: (
            (path[-1], len(path) - 1, descendant_counts[node]) if path else (None,) * 3
        )
        for node, path in paths.items()
    }
    forest_df = roll_up_forest(
        create_df(spark, "node string, parent string", parents.items())
    )
    assert collect_by_key(forest_df, "root", "depth", "descendants") == expected


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def _add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(2 + len(text) // 7)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "ž", "🙂"])
            + text[pos + rng.randrange(2) :]
        )
    return text or "a"


def _assert_finds_all_similar_pairs(spark, records, min_similarity, max_anchors):
    expected = []
    for (low_id, block, text), (
        high_id,
        other_block,
        other_text,
    ) in itertools.combinations(records, 2):
        max_len = max(len(text), len(other_text))
        if (
            block == other_block
            and (match_len := max_len - _edit_distance(text, other_text)) * 100
            >= max_len * min_similarity
        ):
            expected.append((low_id, high_id, block, 100 * match_len / max_len))
    pairs_df = find_similar_pairs(
        create_df(spark, "id string, block string, text string", records),
        min_similarity,
        max_anchors,
    )
    assert len(expected) > 50
    assert_same_rows(collect_rows(pairs_df), expected)


@pytest.fixture
def free_splits(monkeypatch):
    """Set the entry cost to zero so that buckets are split even on small inputs."""
    monkeypatch.setattr(similarity, "_ENTRY_COST", 0)


@pytest.mark.usefixtures("free_splits")
@pytest.mark.parametrize(
    ("min_similarity", "max_anchors"),
    [(60, 256), (85, 256), (100, 256), (85, 9), (100, 1)],
)
def test_similar_pairs_match_brute_force(spark, min_similarity, max_anchors):
    rng = random.Random(min_similarity)
    base_texts = [
        "".join(rng.choices("abž ", k=length))
        for length in (1, 3, 6, 7, 13, 14, 20, 20, 27, 40, 90)
    ]
    records = [
        (f"R{n:03d}", rng.choice("xxxy"), _add_typos(rng, rng.choice(base_texts)))
        for n in range(260)
    ]
    records += [
        ("R900", "alone", "a"),
        ("R901", "edge", "a" * 20),
        ("R902", "edge", "a" * 17),
        ("R903", "edge", "a" * 16),
    ]
    _assert_finds_all_similar_pairs(spark, records, min_similarity, max_anchors)


@pytest.mark.usefixtures("free_splits")
def test_similar_pairs_with_long_common_prefix_and_suffix(either_spark):
    rng = random.Random(10)
    texts = [
        f"ž🙂 the same start {''.join(rng.choices('abcd', k=9))} and end 🙂"
        for _ in range(150)
    ]
    texts += [text[1:] for text in texts[:10]] + [text[:-2] for text in texts[:10]]
    records = [(f"R{n:03d}", "inbox", text) for n, text in enumerate(texts)]
    _assert_finds_all_similar_pairs(
        either_spark, records, min_similarity=90, max_anchors=15
    )


def _brute_force_similar_pairs(records) -> list[tuple]:
    ids, _, texts = map(list, zip(*records))
    statement = """
        WITH names AS (SELECT unnest($1) AS id, unnest($2) AS text)
        SELECT a.id, b.id FROM names a, names b
        WHERE a.id < b.id AND 100 * levenshtein(a.text, b.text) <= 15 * greatest(length(a.text), length(b.text))"""
    return duckdb.execute(statement, [ids, texts]).fetchall()


@pytest.mark.parametrize(
    ("middle", "splits"), [(" of the same long made up name", 0), ("", 1)]
)
def test_oversized_bucket_is_split_only_when_cheaper(
    spark, monkeypatch, middle, splits
):
    rng = random.Random(17)
    split_buckets = []
    original_fn = similarity._worth_splitting
    texts = [
        middle.join("".join(rng.choices(ascii_lowercase, k=5)) for _ in range(2))
        for _ in range(1100)
    ]
    texts += [f"{text[:-1]}!" for text in texts[:60]]
    records = [(f"R{n:04d}", "inbox", text) for n, text in enumerate(texts)]
    monkeypatch.setattr(
        similarity,
        "_worth_splitting",
        lambda *args: split_buckets.append(original_fn(*args)) or split_buckets[-1],
    )
    pairs_df = find_similar_pairs(
        create_df(spark, "id string, block string, text string", records), 85
    )
    assert [buckets_df.count() for buckets_df in split_buckets] == [splits]
    assert_same_rows(
        collect_rows(pairs_df, "low_id", "high_id"), _brute_force_similar_pairs(records)
    )


def test_segment_layout_targets_varying_positions(spark):
    texts = (
        "dear {}{} and dear {}{}, see {}{} soon".format(*chars)
        for chars in itertools.product("xy", repeat=6)
    )
    anchors_df = create_df(
        spark, "bucket long, edits int, rest string", ((0, 2, text) for text in texts)
    )
    (layout,) = similarity._compute_segment_layouts(anchors_df).collect()
    varying_positions = [5, 6, 17, 18, 25, 26]
    assert sorted(layout.places[:6]) == varying_positions and (
        layout.cuts[0],
        layout.cuts[-1],
    ) == (0, 32)
    assert [
        len(set(varying_positions) & set(range(*bounds)))
        for bounds in itertools.pairwise(layout.cuts)
    ] == [2, 2, 2]


@pytest.mark.parametrize("entry_cost", [0, 10**6], ids=["split", "tiled"])
def test_similar_pairs_in_templated_texts_with_shifted_characters(
    spark, monkeypatch, entry_cost
):
    monkeypatch.setattr(similarity, "_ENTRY_COST", entry_cost)
    rng = random.Random(23)
    texts = [
        " of the same made up ".join(
            "".join(rng.choices(ascii_lowercase, k=16)) for _ in "ab"
        )
        for _ in range(99)
    ]
    for text, num_inserted, num_deleted in itertools.product(
        texts[:12], range(5), range(9)
    ):
        texts.append(f"{'#' * num_inserted}{text[:20]}{text[20 + num_deleted :]}")
    # DuckDB computes edit distance over bytes, so restrict the texts to ASCII.
    mistyped_texts = (
        _add_typos(rng, _add_typos(rng, text)).encode("ascii", "replace").decode()
        for text in texts
    )
    texts = sorted({*texts, *mistyped_texts})
    records = [(f"R{n:04d}", "inbox", text) for n, text in enumerate(texts)]
    pairs_df = find_similar_pairs(
        create_df(spark, "id string, block string, text string", records),
        85,
        max_anchors=60,
    )
    assert_same_rows(
        collect_rows(pairs_df, "low_id", "high_id"), _brute_force_similar_pairs(records)
    )


def test_min_partners_avoids_enumerating_pairs_in_large_group(spark):
    records_df = spark.range(200_000).selectExpr(
        "id",
        "'inbox' AS block",
        "IF(id = 5, 'same long names', 'same long name') AS text",
    )
    partners_df = find_min_partners(
        records_df.union(spark.sql("SELECT -1, 'inbox', 'someone else'")), 85
    )
    assert collect_by_key(partners_df.groupBy("partner").count(), "count") == {
        0: 199_999,
        1: 1,
    }


def test_neighbours_span_range_boundaries_of_hot_key(either_spark):
    df = either_spark.range(600).selectExpr(
        "id", "IF(id % 3 = 0, -1 - id % 2, id div 6) AS key"
    )
    expected, rows_by_key = {}, {}
    for row_id, key in collect_rows(df):
        rows_by_key.setdefault(key, []).append((row_id,))
    for group in rows_by_key.values():
        for row_number, (prev_row, (row_id,), next_row) in enumerate(
            zip([None, *group], group, [*group[1:], None]), 1
        ):
            expected[row_id] = (row_number, group[0], prev_row, next_row)
    assert (
        collect_by_key(
            with_neighbours(df, "key", ["id"]), "number", "first", "previous", "next"
        )
        == expected
    )


def test_hot_key_detection_samples_files_above_file_limit(spark, tmp_path):
    spark.range(40_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    ).write.parquet(str(tmp_path / "keys"))
    session = spark.newSession()
    session.conf.set(MAX_SAMPLED_FILES.name, "13")
    keys_df = session.read.parquet(str(tmp_path / "keys")).selectExpr(
        "string(key) AS key"
    )
    sampled_df, stride = skew._sample_files(keys_df)
    assert stride == 3 and 0 < sampled_df.count() < 30_000
    assert (
        list(HotKeys.above(keys_df, "key", 500).lanes)
        == list(HotKeys.above(keys_df.union(keys_df), "key", 500).lanes)
        == ["-1"]
    )


def test_similar_pairs_distributes_hot_text_across_partitions(spark):
    records = [
        (f"R{n:04d}", "inbox", "same long name" if n else "same long names")
        for n in range(1500)
    ]
    pairs_df = find_similar_pairs(
        create_df(spark, "id string, block string, text string", records), 85
    )
    partition_counts = collect_by_key(
        pairs_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_counts.values()) == 1500 * 1499 // 2
    assert max(partition_counts.values()) < sum(partition_counts.values()) / 3


def test_absorption_probabilities_match_matrix_power(spark):
    rng, num_states = random.Random(4), 6
    transitions = [
        (f"chain{chain}", state, target)
        for chain in range(40)
        for state, target in (
            (rng.randrange(num_states), rng.choice([*range(num_states + 1), None]))
            for _ in range(chain + 1)
        )
        if state != target
    ]
    transitions += [
        ("circling", 0, 1),
        ("circling", 1, 2),
        ("circling", 2, 1),
        ("circling", 0, num_states),
    ]
    expected = []
    for chain in {name for name, _, _ in transitions}:
        counts = np.zeros((num_states + 1, num_states + 2))
        counts[num_states, num_states] = 1
        for _, state, target in (
            transition for transition in transitions if transition[0] == chain
        ):
            counts[state, -1 if target is None else target] += 1
        totals = counts.sum(axis=1)
        limit = np.linalg.matrix_power(
            counts[:, :-1] / np.maximum(totals, 1)[:, None], 1 << 14
        )
        expected += [
            (chain, s, int(totals[s]), float(limit[s, num_states]))
            for s in range(num_states)
            if totals[s]
        ]
    result_df = absorption_probabilities(
        create_df(spark, "chain string, state int, target int", transitions),
        "chain",
        num_states,
    )
    assert_same_rows(collect_rows(result_df), expected)
    assert ("circling", 0, 2, 0.5) in expected
