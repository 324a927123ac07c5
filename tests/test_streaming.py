"""Test that incremental jobs match batch results across out-of-order events, restarts and replayed batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, udf

from hirelake import cli
from hirelake.gold.facts import build_stage_facts
from hirelake.plans.layers import load_gold, load_silver
from hirelake.silver.recruiting import clean_stage_events
from hirelake.sources import live_table
from hirelake.sources.live_table import LiveTable
from hirelake.sources.lookups import Lookups
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import ingest, stage_durations, status, weekly_flow
from hirelake.streaming.inbox import EventInbox
from hirelake.tables import Tables
from tests.definitions import build_sql_statements
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    make_records,
    collect_rows,
    run_sql,
    create_df,
)


def _replay_events_with_failure(
    spark, data_dir, work_dir, start_query, monkeypatch, table: LiveTable
):
    """Stream the events in random order across four files and return the number of table writes.

    The second batch fails after its write but before it is checkpointed, so it is replayed on restart.
    """
    events = pq.read_table(f"{data_dir}/stage_events.parquet")
    shuffled_indices = random.Random(8).sample(range(events.num_rows), events.num_rows)
    inbox = EventInbox(spark, str(work_dir / "inbox"), max_files_per_batch=1)
    checkpoint_dir = str(work_dir / "progress")
    Path(inbox.path).mkdir()
    original_write, write_calls = table.write, []

    def write_and_crash_once(*args):
        original_write(*args)
        write_calls.append(args)
        assert len(write_calls) != 2, "crashed before the batch was marked done"

    monkeypatch.setattr(table, "write", write_and_crash_once)
    for file_index in range(3):
        pq.write_table(
            events.take(shuffled_indices[file_index::4]),
            f"{inbox.path}/{file_index}.parquet",
        )
    with pytest.raises(StreamingQueryException, match="crashed before"):
        start_query(inbox, checkpoint_dir).awaitTermination()
    pq.write_table(events.take(shuffled_indices[3::4]), f"{inbox.path}/3.parquet")
    start_query(inbox, checkpoint_dir).awaitTermination()
    return len(write_calls)


def _assert_matches_sql_definition(df, name, data_dir):
    columns, expected = run_sql(build_sql_statements([name])[name], data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def test_ingest_deduplicates_events(spark, odd_dir, tmp_path, monkeypatch):
    table = ingest.event_table(spark, str(tmp_path / "table"))

    def start_query(inbox, checkpoint_dir):
        return ingest.start_event_ingest(inbox, table, Lookups(spark), checkpoint_dir)

    assert (
        _replay_events_with_failure(
            spark, odd_dir, tmp_path, start_query, monkeypatch, table
        )
        == 5
    )
    _assert_matches_sql_definition(table.read(), "distinct_stage_events", odd_dir)


def test_status_upsert_uses_latest_event(spark, odd_dir, tmp_path, monkeypatch):
    table = status.status_table(spark, str(tmp_path / "table"))

    def start_query(inbox, checkpoint_dir):
        return status.start_status_upsert(inbox, table, Lookups(spark), checkpoint_dir)

    assert (
        _replay_events_with_failure(
            spark, odd_dir, tmp_path, start_query, monkeypatch, table
        )
        == 5
    )
    _assert_matches_sql_definition(table.read(), "application_statuses", odd_dir)


def test_weekly_flow_counts_late_events_by_event_time(
    either_spark, odd_dir, tmp_path, monkeypatch
):
    model = Tables.from_exports(either_spark, odd_dir)
    table = weekly_flow.weekly_table(either_spark, tmp_path / "table")
    departments_df = weekly_flow.snapshot_application_departments(
        model.application_context()
    )

    def start_query(inbox, checkpoint_dir):
        return weekly_flow.start_weekly_flow(
            inbox, table, departments_df, model.lookups, checkpoint_dir
        )

    assert (
        _replay_events_with_failure(
            either_spark, odd_dir, tmp_path, start_query, monkeypatch, table
        )
        == 4
    ), "the repeat must be skipped"
    _assert_matches_sql_definition(table.read(), "weekly_stage_flow", odd_dir)


def test_stream_commands_start_on_empty_inbox_and_process_new_files(
    spark, sample_dir, tmp_path
):
    inbox_dir = tmp_path / "event inbox"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    model = Tables.from_exports(spark, sample_dir)
    load_silver(model, warehouse, ["silver_applications"])
    load_gold(model, warehouse, ["dim_job"])

    def run_streaming_jobs():
        for job in ("events", "statuses", "weekly"):
            cli.main(["stream", warehouse.root, job, str(inbox_dir)])

    inbox_dir.mkdir()
    run_streaming_jobs()
    pq.write_table(
        pq.read_table(f"{sample_dir}/stage_events.parquet"), inbox_dir / "all.parquet"
    )
    run_streaming_jobs()
    events_table = ingest.event_table(spark, warehouse.path("live", "events"))
    statuses_table = status.status_table(spark, warehouse.path("live", "statuses"))
    _assert_matches_sql_definition(
        events_table.read(), "distinct_stage_events", sample_dir
    )
    _assert_matches_sql_definition(
        statuses_table.read(), "application_statuses", sample_dir
    )
    cli.main(["live", warehouse.root, "weekly", "--output", str(tmp_path / "weekly")])
    _assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "weekly")), "weekly_stage_flow", sample_dir
    )


def _list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(
    either_spark, odd_dir, tmp_path
):
    events_df = Tables.from_exports(either_spark, odd_dir).silver_stage_events
    table = stage_durations.duration_table(either_spark, str(tmp_path))
    bucket = pmod(F.hash("event_id"), 4)
    for batch_id in range(3):
        stage_durations.merge_event_batch(
            table, events_df.filter(bucket.isin(batch_id, 3)), batch_id
        )
    files_before = _list_parquet_files(tmp_path)
    stage_durations.merge_event_batch(table, events_df, 3)
    assert _list_parquet_files(tmp_path) == files_before
    merged_df = stage_durations.read_durations(table)
    rebuilt_df = build_stage_facts(events_df.distinct())
    assert collect_by_key(merged_df, "days_in_stage") == collect_by_key(
        rebuilt_df, "days_in_stage"
    )


def test_merge_command_stores_each_event_once(spark, odd_dir, tmp_path):
    cli.main(["merge", str(tmp_path), odd_dir, "1"])
    table = stage_durations.duration_table(
        spark, Warehouse(spark, tmp_path).path("live", "durations")
    )
    assert len(collect_by_key(table.read(), "delivery")) == 1200


def _count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_late_event_writes_only_itself_and_updated_previous_event(
    spark, tables, tmp_path
):
    def merge_batch(batch_id, *rows):
        events_df = tables(
            stage_events=make_records("event_id application_id event_date", *rows)
        ).silver_stage_events
        stage_durations.merge_event_batch(table, events_df, batch_id)

    table = stage_durations.duration_table(spark, str(tmp_path))
    merge_batch(
        1,
        ("a", "APP-10001", "2024-01-01"),
        ("c", "APP-10001", "2024-01-11"),
        ("x", "APP-10002", "2024-01-02"),
    )
    files_before = _list_parquet_files(tmp_path)
    merge_batch(2, ("b", "APP-10001", "4/1/2024"))
    assert (
        files_before <= _list_parquet_files(tmp_path)
        and _count_parquet_rows(_list_parquet_files(tmp_path) - files_before) == 2
    )
    durations = collect_by_key(
        stage_durations.read_durations(table), "days_in_stage", "delivery", "revised"
    )
    assert [durations[event_id] for event_id in "abcx"] == [
        (3, 1, True),
        (7, 2, False),
        (None, 1, False),
        (None, 1, False),
    ]


def _generate_skewed_events(spark, start_id: int, end_id: int):
    """Generate raw events where one hot application has a third of the rows and the others have up to two each."""
    return spark.range(start_id, end_id, numPartitions=4).selectExpr(
        "format_string('EVT-%09d', id) AS event_id",
        "format_string('APP-%09d', IF(id % 3 = 0, 0, id div 3)) AS application_id",
        "string(DATE '2024-01-01' + int(id div 5000)) AS event_date",
        *(
            f"'Offer' AS {name}"
            for name in "from_stage to_stage event_type rejection_reason interviewer_id notes".split()
        ),
    )


def _count_scanned_rows(rows) -> int:
    """Execute the query and return the number of rows its scans output after Parquet data skipping."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


STREAMING_JOBS = {
    "ingest": (
        ingest.event_table,
        lambda table, raw_df, lookups: ingest.append_new_events(table, lookups, raw_df),
    ),
    "upsert": (
        status.status_table,
        lambda table, raw_df, lookups: status.upsert_statuses(
            table, clean_stage_events(raw_df, lookups)
        ),
    ),
    "merge": (
        stage_durations.duration_table,
        lambda table, raw_df, lookups: stage_durations.merge_event_batch(
            table, clean_stage_events(raw_df, lookups), 1
        ),
    ),
}


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_small_batch_io_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch, job):
    (open_table, process_batch), lookups = STREAMING_JOBS[job], Lookups(spark)

    def measure_batch_io(history_size: int) -> tuple[int, int]:
        table = open_table(spark, tmp_path / str(history_size))
        read_dfs = []
        process_batch(
            table,
            _generate_skewed_events(spark, 300_000 - history_size, 300_001),
            lookups,
        )
        files_before = _list_parquet_files(tmp_path)
        original_read = table.read
        monkeypatch.setattr(
            table,
            "read",
            lambda near: read_dfs.append(original_read(near)) or read_dfs[-1],
        )
        process_batch(table, _generate_skewed_events(spark, 299_900, 300_200), lookups)
        return sum(map(_count_scanned_rows, read_dfs)), _count_parquet_rows(
            _list_parquet_files(tmp_path) - files_before
        )

    (scanned_small, written_small), (scanned_large, written_large) = measure_batch_io(
        30_000
    ), measure_batch_io(300_000)
    assert 0 < written_small == written_large < 300
    assert 0 < scanned_small < 12_000 and 0 < scanned_large < 12_000


def test_skewed_application_is_aggregated_before_join(spark):
    departments_df = weekly_flow.snapshot_application_departments(
        create_df(
            spark,
            "application_id string, department string",
            [("APP-000000000", "People")],
        )
    )
    counts_df = weekly_flow.count_events_by_application(
        clean_stage_events(_generate_skewed_events(spark, 3, 90_003), Lookups(spark)),
        departments_df,
    )
    assert [
        moves
        for (moves,) in collect_rows(counts_df.dropna().orderBy("week_start"), "moves")
    ] == [9999, 11_667, 8334]


def test_weekly_flow_rejects_checkpoint_from_another_table(spark, tmp_path):
    with pytest.raises(ValueError, match="does not follow"):
        weekly_flow.update_weekly_flow(
            weekly_flow.weekly_table(spark, tmp_path), None, None, batch=5
        )


def test_readers_see_last_commit_across_failed_writes_and_compactions(
    spark, tmp_path, monkeypatch
):
    schema, expected, rng = "id string, version int", {}, random.Random(16)
    table = LiveTable(spark, tmp_path / "live table", schema, "id", identity=["id"])
    original_touch = live_table.touch

    def read_and_crash(*_):
        assert collect_by_key(table.read(), "version") == expected
        raise OSError("crashed before the commit")

    for version in range(9):
        changes = dict.fromkeys(
            rng.sample([None, *"abcdefghijklmnopqrstuvwxyz"], 4), version
        )
        if version % 3 == 0:
            monkeypatch.setattr(live_table, "touch", read_and_crash)
            with pytest.raises(OSError, match="crashed"):
                table.write(
                    create_df(spark, schema, [("a", -1), ("never committed", -1)])
                )
        monkeypatch.setattr(live_table, "touch", original_touch)
        table.write(create_df(spark, schema, changes.items()))
        expected |= changes
    assert collect_by_key(table.read(), "version") == expected
    assert table.writes() == 9 and len(list((tmp_path / "live table").iterdir())) <= 5


def test_lookup_finds_keys_spread_across_table(spark, tmp_path):
    table = LiveTable(spark, tmp_path, "id string", "id")
    ids_df = spark.range(5000).selectExpr("IF(id = 7, NULL, md5(string(id))) AS id")
    table.write(ids_df)
    lookup_keys_df = ids_df.filter("id IS NULL OR id LIKE '%0'")
    assert set(collect_rows(lookup_keys_df)) <= set(
        collect_rows(table.read(near=lookup_keys_df))
    )


def test_lookup_evaluates_keys_once_when_widening_key_ranges(spark, tmp_path):
    table = LiveTable(spark, tmp_path, "id string", "id")
    udf_calls = spark.sparkContext.accumulator(0)
    ids_df = spark.range(400).selectExpr("format_string('EVT-%09d', id * 100003) AS id")
    table.write(ids_df)
    counting_udf = udf(lambda key: udf_calls.add(1) or key).asNondeterministic()
    assert_same_rows(
        collect_rows(table.read(near=ids_df.select(counting_udf("id").alias("id")))),
        collect_rows(ids_df),
    )
    assert udf_calls.value == 400


def test_lookup_finds_short_keys_and_keys_with_shared_prefixes(spark, tmp_path):
    table = LiveTable(spark, tmp_path, "id string", "id")
    keys = ["", "z", "azzz", "aazzz", "a" + "\U0010ffff" * 3]
    ids_df = create_df(
        spark,
        "id string",
        [*zip(keys), *((f"{chr(0x100 + n)}xyz",) for n in range(200))],
    )
    table.write(ids_df)
    for lookup_keys_df in (ids_df, create_df(spark, "id string", zip(keys))):
        assert set(collect_rows(lookup_keys_df)) <= set(
            collect_rows(table.read(near=lookup_keys_df))
        )


def test_identity_lookup_avoids_shuffle_and_prunes_by_key_range(spark, tmp_path):
    table = LiveTable(spark, tmp_path, "id string", "id", identity=["id"])
    ids_df = spark.range(100_000).selectExpr("format_string('EVT-%09d', id) AS id")
    lookup_keys_df = ids_df.filter("id >= 'EVT-000099990'")
    table.write(ids_df)
    table.write(lookup_keys_df)
    existing_keys_df = table.identities(near=lookup_keys_df)
    assert set(collect_rows(lookup_keys_df)) <= set(collect_rows(existing_keys_df))
    assert (
        "Exchange" not in get_physical_plan(existing_keys_df)
        and _count_scanned_rows(existing_keys_df) < 5000
    )
