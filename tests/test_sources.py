"""Test CSV reads and writes, lookup tables, the warehouse and scratch storage."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from hirelake.plans.bronze import export_csv, load_bronze, profile_bronze
from hirelake.schemas import EXPORTS, OPTIONAL_COLUMNS
from hirelake.sources import scratch
from hirelake.sources.exports import (
    MissingExportError,
    read_csv,
    read_export,
    write_csv,
)
from hirelake.sources.lookups import Lookups
from hirelake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows, create_df, write_csv_exports

PLAN_EXPORT = EXPORTS["headcount_plan"]
CELL_STRATEGY = st.text(
    st.one_of(
        st.sampled_from('",\\\r\n #\t\0'), st.characters(exclude_categories=["Cs"])
    ),
    max_size=6,
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[CELL_STRATEGY] * len(PLAN_EXPORT)), min_size=25, max_size=60)
)
@example(
    [
        tuple(PLAN_EXPORT),
        ("",) * len(PLAN_EXPORT),
        ("#1", " x ", '"', "a\r\nb", "\\", '"\0"'),
        ("2", '""', '"a"', '\\"', " ", "\r"),
    ]
)
@example([])
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    csv_dir = tmp_path_factory.mktemp("csv")
    write_csv(
        create_df(spark, ", ".join(f"{name} string" for name in PLAN_EXPORT), rows),
        str(csv_dir),
        rows_per_file=20,
    )
    spark_rows = collect_rows(read_csv(spark, str(csv_dir), "headcount_plan"))
    assert_same_rows(spark_rows, [[cell or None for cell in row] for row in rows])

    csv_reader_rows = []
    for part_file in csv_dir.glob("*.csv"):
        with open(part_file, newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == PLAN_EXPORT
        csv_reader_rows += data_rows
    assert_same_rows(csv_reader_rows, rows)


def test_bronze_load_matches_exports_and_is_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    csv_dir = write_csv_exports(tmp_path, odd_dir)
    source_counts = {
        table: pq.read_metadata(f"{odd_dir}/{table}.parquet").num_rows
        for table in EXPORTS
    }
    assert (
        load_bronze(csv_dir, warehouse)
        == load_bronze(csv_dir, warehouse)
        == source_counts
    )
    for table in EXPORTS:
        assert_same_rows(
            collect_rows(warehouse.read("bronze", table)),
            collect_rows(read_export(spark, odd_dir, table)),
        )


def test_missing_export_is_skipped_or_fails_before_writing(spark, tmp_path):
    required_columns = [
        name
        for name in reversed(EXPORTS["employees"])
        if name not in OPTIONAL_COLUMNS["employees"]
    ]
    (tmp_path / "staff.csv").write_text(
        f"{','.join(required_columns)}\n{',' * (len(required_columns) - 1)}P1\n",
        encoding="utf-8-sig",
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    file_names = {"employees": "staff.csv"}
    with pytest.raises(MissingExportError, match="offers"):
        load_bronze(str(tmp_path), warehouse, skip_missing=False, file_names=file_names)
    assert not warehouse.exists("bronze", "employees")

    assert load_bronze(
        str(tmp_path), warehouse, file_names=file_names
    ) == dict.fromkeys(EXPORTS) | {"employees": 1}
    assert collect_rows(
        warehouse.read("bronze", "employees"), "employee_id", "quota_carrying"
    ) == [("P1", None)]


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_non_multiline_csv_is_split_across_partitions(spark, tmp_path, line_ending):
    rows = [(f"L{n}", "HR, Legal", None, "1", "2", 'say "hi"') for n in range(300)]
    with open(tmp_path / "plan.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows([PLAN_EXPORT, *rows])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    plan_df = read_csv(
        session, str(tmp_path / "plan.csv"), "headcount_plan", multiline=False
    )
    assert plan_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(collect_rows(plan_df), rows)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("", "no header"),
        ("plan_id,team\n1,a\n", "declares"),
        (f"{','.join(PLAN_EXPORT)}\n1,2,3,4,5,6,7\n", "MALFORMED"),
    ],
)
def test_malformed_csv_is_rejected(spark, tmp_path, content, complaint):
    (tmp_path / "plan.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path / "plan.csv"), "headcount_plan").collect()


def test_export_overwrites_previous_output_but_not_its_input(spark, odd_dir, tmp_path):
    plan_df = read_export(spark, odd_dir, "headcount_plan")
    assert export_csv(spark, {"headcount_plan": plan_df}, str(tmp_path)) == {
        "headcount_plan": 60
    }
    assert export_csv(spark, {"headcount_plan": plan_df.limit(2)}, str(tmp_path)) == {
        "headcount_plan": 2
    }
    exported_df = read_export(spark, str(tmp_path), "headcount_plan")
    with pytest.raises(ValueError, match="would overwrite"):
        export_csv(spark, {"headcount_plan": exported_df}, str(tmp_path))
    assert exported_df.count() == 2


def test_export_evaluates_table_once_and_returns_written_row_count(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    note_udf = udf(lambda number: udf_calls.add(1) or f'line\nbreak, "{number}"')
    assert export_csv(
        spark, {"notes": spark.range(7).select("id", note_udf("id"))}, str(tmp_path)
    ) == {"notes": 7}
    assert export_csv(
        spark, {"notes": spark.range(7).filter(note_udf("id") > "")}, str(tmp_path)
    ) == {"notes": 7}
    assert udf_calls.value == 14


def test_bronze_load_handles_mixed_line_endings_column_order_and_compression(
    spark, tmp_path
):
    header = ",".join(PLAN_EXPORT)
    table_dir = tmp_path / "headcount_plan"
    table_dir.mkdir()
    (table_dir / "unix [1].csv").write_bytes(f'{header}\n1,HR,,,,"a\r\nb"\n'.encode())
    (table_dir / "windows 100%.csv").write_bytes(
        f'{header}\r\n2,nan,,,,"c\nd"\r\n3,,,,,e\r\n'.encode()
    )
    (table_dir / "backwards.csv.gz").write_bytes(
        gzip.compress(f"{','.join(reversed(PLAN_EXPORT))}\nf,,,,,4\n".encode())
    )
    (table_dir / "empty.csv").touch()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    load_bronze(str(tmp_path), warehouse)
    notes = collect_rows(warehouse.read("bronze", "headcount_plan"), "plan_id", "notes")
    assert sorted(notes) == [("1", "a\r\nb"), ("2", "c\nd"), ("3", "e"), ("4", "f")]
    profile = {
        column: stats for _, column, *stats in collect_rows(profile_bronze(warehouse))
    }
    assert (list(profile), profile["department"], profile["notes"]) == (
        PLAN_EXPORT,
        [4, 3, 2],
        [4, 0, 9],
    )


def test_lookups_load_from_directory_with_fallback_to_defaults(spark, tmp_path):
    (tmp_path / "salary_bands.csv").write_text(
        "country,job_level,currency,band_min,band_max\nPeru,ic1,USD,10,20\n"
    )
    lookups = Lookups(spark, str(tmp_path))
    assert ("Technology", "Engineering", "Engineering & Product") in collect_rows(
        lookups.departments
    )
    warehouse = Warehouse(spark, tmp_path / "ware house")
    warehouse.store_lookups(lookups)
    warehouse.store_lookups(warehouse.lookups())
    assert collect_rows(warehouse.lookups().salary_bands) == [
        ("Peru", "ic1", "USD", 10, 20)
    ]


def test_reload_enforces_schema_and_load_if_empty_keeps_existing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    df = create_df(
        spark,
        "extra int, source_category string, source_name string, source_key int",
        [(0, "Paid", "Ads", 1)],
    )
    with pytest.raises(FileNotFoundError):
        warehouse.read("gold", "dim_source")
    for input_df in (df.limit(0), df, df.union(df)):
        warehouse.load_if_empty("gold", "dim_source", input_df)
    with pytest.raises(ValueError, match="source_name"):
        warehouse.reload("gold", "dim_source", df.drop("source_name"))
    with pytest.raises(ValueError, match="source_name"):
        warehouse.replace("gold", "dim_source", df.drop("source_name"))
    assert collect_rows(warehouse.read("gold", "dim_source")) == [(1, "Ads", "Paid")]


def test_scratch_broadcast_is_destroyed_on_scope_exit_or_release(spark):
    def read_on_executor(broadcast_var):
        return (
            spark.range(1, numPartitions=1)
            .select(udf(lambda _: broadcast_var.value)("id"))
            .first()[0]
        )

    outer = scratch.create_scratch_broadcast(spark, "outer")
    with scratch.scratch_scope(spark):
        inner = scratch.create_scratch_broadcast(spark, "inner")
        assert read_on_executor(inner) == "inner"
    assert read_on_executor(outer) == "outer"
    with pytest.raises(Exception, match="after it was destroyed"):
        inner.unpersist()
    scratch.release_scratch(spark)
    with pytest.raises(Exception, match="after it was destroyed"):
        outer.unpersist()


def test_scratch_uses_shared_directory_and_removes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    (shared_dir / "hirelake-of-another-job").mkdir()
    scratch.release_scratch(spark)
    state = scratch.IterationState("steps")
    assert state.save(state.save(spark.range(3))).count() == 3
    with scratch.staged(spark.range(2), "brief") as staged_df:
        assert staged_df.count() == 2
    assert sorted(
        path.name.split("-")[1] for path in shared_dir.glob("hirelake-*")
    ) == ["of", "steps"]


def test_scratch_requires_shared_directory_on_cluster():
    def make_fake_session(master):
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={"spark.master": master}, sparkContext=context)

    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(make_fake_session("yarn"), "job")
    assert scratch.create_scratch_folder(
        make_fake_session("local[2]"), "job"
    ).startswith("file:")
