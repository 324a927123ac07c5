"""Test the properties that keep jobs fast at scale: plan shape, pruning, and partition balance under key skew."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from hirelake.analytics import speed, stages
from hirelake.catalog import QUERIES
from hirelake.operators.relational import deduplicate_by_key
from hirelake.operators.sequences import with_days_to_next, with_stage_bounds
from hirelake.operators.skew import (
    HOT_KEY_ROWS,
    MIN_INPUT_BYTES,
    HotKeys,
    fan_out_join,
    lookup_join,
)
from hirelake.plans import queries as trial_runs
from hirelake.plans.layers import publish_table
from hirelake.schemas import GOLD, SILVER
from hirelake.session import clone_session
from hirelake.silver.recruiting import flag_duplicates
from hirelake.tables import Tables
from tests.support import collect_by_key, collect_executed_nodes, get_physical_plan

# Unpartitioned windows are safe in these queries: they run over a fixed set of departments, sources or tenure bands.
FIXED_SIZE_WINDOWS = {
    "dim_department",
    "dim_source",
    "fact_applications",
    "source_effectiveness",
    "attrition_by_tenure",
}


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so shuffle partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def plans(large_spark, sample_dir):
    def get_plan(name):
        if name in SILVER or name in GOLD:
            return get_physical_plan(Tables.open(large_spark, sample_dir)[name])
        return get_physical_plan(QUERIES[name](large_spark, sample_dir))

    names = [name for name in QUERIES if not hasattr(trial_runs, name)]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return dict(zip(names, pool.map(get_plan, names)))


@pytest.mark.parametrize(
    "operator",
    ["Python|Pandas|InArrow", "CartesianProduct|NestedLoopJoin", "BroadcastExchange"],
)
def test_plans_avoid_python_udfs_cross_joins_and_broadcasts(plans, operator):
    assert [name for name, plan in plans.items() if re.search(operator, plan)] == []


def test_unpartitioned_windows_are_limited_to_fixed_size_inputs(plans):
    unpartitioned_pattern = (
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))"
    )
    assert {
        name for name, plan in plans.items() if re.search(unpartitioned_pattern, plan)
    } == FIXED_SIZE_WINDOWS


def test_event_notes_column_is_pruned_unless_needed_for_output(plans):
    queries_reading_notes = {
        name
        for name, plan in plans.items()
        if re.search(r"ReadSchema: .*event_.*notes", plan)
    }
    assert queries_reading_notes == {"silver_stage_events", "silver_column_profile"}


def test_stage_events_have_no_shuffle_in_silver_and_one_in_fact(plans):
    assert "Exchange" not in plans["silver_stage_events"]
    assert (
        len(re.findall(r"\) Exchange\nInput .*event_id", plans["fact_stage_events"]))
        == 1
    )


def test_report_filters_are_pushed_down_to_fact_table(spark, sample_dir):
    fact_df = publish_table(Tables.open(spark, sample_dir), "fact_stage_events")
    assert re.search(
        r"PushedFilters: .*EqualTo\(to_stage,Technical Assessment\)",
        get_physical_plan(stages.stage_bottlenecks(fact_df)),
    )


def test_hire_reports_prune_fact_table_partitions(spark, sample_dir):
    fact_df = publish_table(Tables.open(spark, sample_dir), "fact_applications")
    assert re.search(
        r"PartitionFilters: .*hired", get_physical_plan(speed.time_to_hire(fact_df))
    )


@pytest.mark.parametrize("name", ["fact_offers", "offer_acceptance_model"])
def test_hot_key_detection_runs_no_join(salting_spark, sample_dir, monkeypatch, name):
    captured_plans, original_fn = [], HotKeys.above
    monkeypatch.setattr(
        HotKeys,
        "above",
        lambda df, *args: captured_plans.append(get_physical_plan(df))
        or original_fn(df, *args),
    )
    QUERIES[name](salting_spark, sample_dir)
    assert captured_plans and not any(
        re.search(r"Join.*application_id", plan, re.DOTALL) for plan in captured_plans
    )


def test_hot_application_filter_is_pushed_down_to_event_scan(salting_spark, odd_dir):
    events_df = publish_table(
        Tables.open(salting_spark, odd_dir), "silver_stage_events"
    )
    assert re.search(
        r"PushedFilters: .*In\(application_id",
        get_physical_plan(with_days_to_next(events_df)),
    )


def test_rows_are_partially_deduplicated_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        get_physical_plan(
            deduplicate_by_key(spark.range(9).selectExpr("id % 3 AS k"), "k")
        ),
    )


def test_flag_duplicates_shuffles_few_unique_rows(large_spark):
    session = clone_session(large_spark, {MIN_INPUT_BYTES.name: "0"})
    key_expr = "CASE WHEN id < 400 THEN string(id div 2) WHEN id >= 1000 THEN string(id) END AS key"
    flagged_df = flag_duplicates(
        session.range(20_000).selectExpr("id", key_expr, "string(id) AS details"), "key"
    )
    shuffles = collect_executed_nodes(flagged_df, "Exchange")
    assert collect_by_key(flagged_df, "dq_duplicate_flag") == {
        n: "PROBABLE_DUPLICATE" if n < 400 else "" for n in range(20_000)
    }
    assert (
        400
        <= sum(
            node["shuffleRecordsWritten"]
            for node in shuffles
            if "details" in node["columns"]
        )
        < 1200
    )


HOT_KEY_OPERATORS = {
    "lookup_join": lambda events_df, applications_df: lookup_join(
        events_df, applications_df, "application_id"
    ),
    "fan_out_join": lambda events_df, applications_df: fan_out_join(
        applications_df, events_df, "application_id"
    ),
    "with_days_to_next": with_days_to_next,
    "with_stage_bounds": lambda events_df, applications_df: with_stage_bounds(
        events_df, "event_date", applications_df
    ),
}


@pytest.mark.parametrize("operator", HOT_KEY_OPERATORS)
@pytest.mark.parametrize(
    "hot_event", ["id", "0"], ids=["one application", "copies of one event"]
)
def test_hot_key_rows_are_distributed_across_partitions(
    large_spark, operator, hot_event
):
    session = large_spark.newSession()
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"):
        session.conf.set(name, large_spark.conf.get(name))
    session.conf.set(MIN_INPUT_BYTES.name, "0")
    session.conf.set(HOT_KEY_ROWS.name, "5000")
    events_df = session.range(90_000, numPartitions=40).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_event}, id) AS n"
    )
    events_df = events_df.selectExpr(
        "string(n) AS event_id",
        "IF(id % 3 = 0, '0', string(id div 5)) AS application_id",
        "DATE '2024-01-01' + int(n % 7) AS event_date",
        "int(n % 11) AS stage_order",
    )
    applications_df = session.range(18_000).selectExpr(
        "string(id) AS application_id", "id AS detail"
    )
    result_df = HOT_KEY_OPERATORS[operator](events_df, applications_df)
    partition_counts = collect_by_key(
        result_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.max(F.hash("*"))
        ),
        "n",
    )
    assert sum(partition_counts.values()) == 90_000
    assert max(partition_counts.values()) < 90_000 / 4
