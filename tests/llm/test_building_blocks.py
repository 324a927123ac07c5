"""Tests for prefiltered joins, prefix sums, sampling, tiling and intermediate storage."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hirelake.llm import relational
from hirelake.llm.steps import CORPUS_SETTINGS, step_settings, working_steps
from hirelake.llm.tiles import deal_into_tiles
from hirelake.sources.scratch import SHARED_FOLDER_SETTING
from tests.support import collect_by_key, collect_rows


@pytest.fixture
def save(spark):
    with working_steps(spark, "test") as save:
        yield save


@pytest.mark.parametrize(
    "screen_words", [1 << 20, 5, 1], ids=["roomy", "nearly full", "left out"]
)
def test_prefilter_does_not_change_join_results(spark, monkeypatch, screen_words):
    monkeypatch.setattr(relational, "_MAX_SCREEN_WORDS", screen_words)
    df = spark.range(1000)
    join_keys = spark.range(0, 1000, 10)
    assert sorted(
        row.id for row in relational.matching(df, join_keys, "id").collect()
    ) == list(range(0, 1000, 10))
    assert sorted(
        row.id for row in relational.anti_join(df, join_keys, "id").collect()
    ) == [n for n in range(1000) if n % 10]


def test_prefix_sums_accumulate_across_partitions(spark, save):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 7) AS kind")
    sorted_ids = sorted(range(30_000), key=lambda n: (n % 7 if n % 3 else 0, n))
    prefix_sums = collect_by_key(
        relational.with_prefix_sums(df, ["kind", "id"], save, rank=1, total=col("id")),
        "rank",
        "total",
    )
    assert prefix_sums == dict(
        zip(sorted_ids, enumerate(accumulate(sorted_ids, initial=0)))
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        set(
            collect_rows(
                relational.bounded_sample(
                    spark.range(0, 5000, 1, num_partitions), 200, "id"
                )
            )
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and 150 < len(single_partition_sample) <= 200
    )
    assert relational.bounded_sample(spark.range(200), 200, "id").count() == 200


def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(spark, save):
    members = spark.range(330).selectExpr(
        "id", "id div 300 AS group", "id % 10 > 0 AS settled", "100 AS bytes"
    )
    tiles = defaultdict(list)
    for member in deal_into_tiles(members, 12, save).collect():
        tiles[member.group, member.low, member.high].append(member)
    pair_counts = Counter(
        (left.id, right.id)
        for (_, low, high), tile in tiles.items()
        for left, right in combinations(sorted(tile), 2)
        if low == high or left.block != right.block
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(330), 2)
        if a // 300 == b // 300 and not (a % 10 and b % 10)
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) < 4 * 12


def test_working_steps_write_to_shared_dir_and_clean_up(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    original_conf = spark.conf.getAll
    with working_steps(spark, "probe") as save:
        assert save(spark.range(9).repartition(2)).count() == 9
        assert list(shared_dir.glob("*-probe-*/step-0/*.parquet"))
    assert not list(shared_dir.glob("*-probe-*")) and spark.conf.getAll == original_conf


def test_step_settings_persist_until_last_context_exits_and_preserve_user_config(spark):
    session, (user_set_key, unset_key) = spark.newSession(), CORPUS_SETTINGS
    session.conf.set(user_set_key, "9m")
    original_conf = session.conf.getAll
    first_context = step_settings(session)
    second_context = step_settings(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert (session.conf.get(user_set_key), session.conf.get(unset_key)) == (
            "9m",
            CORPUS_SETTINGS[unset_key],
        )
    assert session.conf.getAll == original_conf


def test_row_index_preserves_write_order(spark, save):
    ordered_df = spark.range(0, 500, numPartitions=12).selectExpr(
        "id AS row", "repeat(md5(string(id)), int(id)) AS path"
    )
    for df in (ordered_df, save(ordered_df)):
        assert collect_by_key(relational.with_row_index(df, "index"), "index") == {
            row: row for row in range(500)
        }
