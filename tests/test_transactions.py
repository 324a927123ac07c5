"""Test that warehouse loads are atomic: readers never see a partial load, regardless of where the writer fails."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from hirelake import cli
from hirelake.plans.refresh import refresh, run_log
from hirelake.plans.reports import run_reports
from hirelake.plans.upkeep import list_inventory
from hirelake.sources import commits
from hirelake.sources.lookups import Lookups
from hirelake.sources.warehouse import InconsistentLoadDatesError, Warehouse
from hirelake.tables import Tables
from tests.support import make_records, collect_rows, write_csv_exports

JULY, JANUARY = date(2025, 7, 1), date(2026, 1, 1)


class SimulatedCrash(BaseException):
    """Raised to simulate the writer process terminating abruptly."""


def _write_both_tables(warehouse: Warehouse, row_count: int) -> None:
    with warehouse.transaction() as txn:
        for table in ("first", "second"):
            txn.replace(
                "layer", table, warehouse.spark.range(row_count, numPartitions=1)
            )


def _get_row_counts(warehouse: Warehouse) -> list[int]:
    return [warehouse.count("layer", table) for table in ("first", "second")]


def _list_non_audit_files(root: Path) -> set[Path]:
    return {
        path for path in root.rglob("*") if path.is_file() and "audit" not in path.parts
    }


def _inject_crash_after_moves(moves_done: int, monkeypatch) -> None:
    move_counter = count()
    original_move = commits.move

    def move_or_crash(*args):
        if next(move_counter) == moves_done:
            raise SimulatedCrash
        original_move(*args)

    monkeypatch.setattr(commits, "move", move_or_crash)


def test_failed_write_keeps_old_table_and_leaves_no_orphan_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    original_df = warehouse.publish("layer", "numbers", spark.range(5))
    files_before = _list_non_audit_files(tmp_path)
    failing_df = spark.range(99, numPartitions=1).filter(
        "id < 50 OR raise_error('disk full')"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("layer", "numbers", failing_df)
    assert original_df.count() == warehouse.count("layer", "numbers") == 5
    assert _list_non_audit_files(tmp_path) == files_before


def test_overwriting_table_from_itself_retains_previous_version(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, tmp_path / "it's a warehouse")
    warehouse.replace(
        "layer",
        "numbers",
        warehouse.publish("layer", "numbers", spark.range(5)).filter("id > 2"),
    )
    assert spark.read.parquet(f"{warehouse.root}/layer/numbers").count() == 2
    ((commit_id, tables),) = warehouse.superseded().items()
    assert (
        tables == ["layer/numbers"]
        and warehouse.replaced_by(commit_id).count("layer", "numbers") == 5
    )
    cli.main(["history", warehouse.root])
    assert capsys.readouterr().out == f"{commit_id} layer/numbers\n"


def test_restore_rolls_back_data_and_as_of_date(spark, tables, tmp_path, capsys):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(SystemExit, match="has not been loaded"):
        cli.main(["status", warehouse.root])
    for as_of, offer_count in ((JULY, 1), (JANUARY, 2)):
        with warehouse.transaction(as_of) as txn:
            txn.replace(
                "silver",
                "silver_offers",
                tables(offers=[{}] * offer_count).silver_offers,
            )
    assert collect_rows(list_inventory(warehouse)) == [
        ("silver", "silver_offers", 2, JANUARY)
    ]
    with pytest.raises(SystemExit, match="keeps no tables"):
        cli.main(["restore", warehouse.root, "yesterday"])
    cli.main(["restore", warehouse.root, *warehouse.superseded()])
    cli.main(["status", warehouse.root])
    assert f"|silver|silver_offers|        1|{JULY}|" in capsys.readouterr().out
    assert [
        warehouse.replaced_by(commit_id).as_of() for commit_id in warehouse.superseded()
    ] == [JULY, JANUARY]


def test_transaction_reads_own_writes_and_is_isolated_until_commit(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    _write_both_tables(warehouse, 1)
    with warehouse.transaction() as txn:
        _write_both_tables(txn, 2)
        assert (_get_row_counts(txn), _get_row_counts(warehouse)) == ([2, 2], [1, 1])
        with pytest.raises(Exception, match="disk full"):
            txn.replace(
                "layer", "third", spark.range(1).filter("raise_error('disk full')")
            )
    assert _get_row_counts(warehouse) == [2, 2] and not warehouse.exists(
        "layer", "third"
    )


@pytest.mark.parametrize("moves_done", range(6))
def test_commit_is_atomic_when_writer_crashes_between_renames(
    spark, tmp_path, monkeypatch, moves_done
):
    warehouse = Warehouse(spark, tmp_path)
    _write_both_tables(warehouse, 1)
    _inject_crash_after_moves(moves_done, monkeypatch)
    with pytest.raises(SimulatedCrash):
        _write_both_tables(warehouse, 2)
    expected_count = 2 if moves_done else 1
    assert _get_row_counts(warehouse) == [expected_count, expected_count]

    warehouse.replace(
        "layer", "first", warehouse.read("layer", "second").union(spark.range(5))
    )
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted((tmp_path / "layer").iterdir())
    ] == [
        expected_count + 5,
        expected_count,
    ]
    assert not list(tmp_path.glob("_committed/*"))


def test_last_commit_wins_over_interrupted_transaction_started_later(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    _write_both_tables(warehouse, 1)
    with warehouse.transaction() as long_running_txn:
        _write_both_tables(long_running_txn, 3)
        _inject_crash_after_moves(1, monkeypatch)
        with pytest.raises(SimulatedCrash):
            _write_both_tables(warehouse, 2)
        assert _get_row_counts(warehouse) == [2, 2]
    assert _get_row_counts(warehouse) == [3, 3]
    assert [
        _get_row_counts(warehouse.replaced_by(commit_id))
        for commit_id in warehouse.superseded()
    ] == [[1, 1], [2, 2]]


def test_transaction_reads_both_staged_and_committed_lookups(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.store_lookups(Lookups(spark, odd_dir))
    (tmp_path / "departments.csv").write_text(
        "canonical_name,hris_name,finance_name\nA,B,C\n"
    )
    with warehouse.transaction() as txn:
        txn.store_lookups(Lookups(spark, str(tmp_path)))
        assert (
            txn.lookups().departments.count(),
            txn.lookups().salary_bands.count(),
        ) == (1, 3)
        assert warehouse.lookups().departments.count() == 8


def test_reports_never_combine_new_as_of_date_with_stale_tables(
    spark, exports, tmp_path_factory, monkeypatch
):
    def write_employee_exports(employee_count: int) -> str:
        employees = make_records(
            "department start_date status",
            *[("Finance", "2025-01-01", "active")] * employee_count,
        )
        return write_csv_exports(
            tmp_path_factory.mktemp("csv"), exports(employees=employees)
        )

    def get_headcount_and_tenure() -> list[tuple]:
        (report_df,) = run_reports(warehouse, ["attrition_by_department"]).values()
        return collect_rows(report_df, "total_employees", "avg_tenure_months")

    root = tmp_path_factory.mktemp("warehouse")
    january_dir = write_employee_exports(employee_count=2)
    warehouse = Warehouse(spark, root)
    refresh(write_employee_exports(employee_count=1), warehouse, JULY)
    files_before = _list_non_audit_files(root)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Tables, "fact_offers", property(lambda _: 1 / 0))
        refresh(january_dir, warehouse, JANUARY)
    assert collect_rows(run_log(warehouse), "status", "rows_silver") == [
        ("SUCCESS", 1),
        ("FAILED", 2),
    ]
    assert (
        _list_non_audit_files(root) == files_before
        and warehouse.as_of() == JULY
        and get_headcount_and_tenure() == [(1, 6.0)]
    )

    cli.main(["bronze", january_dir, warehouse.root, "--as-of", str(JANUARY)])
    assert get_headcount_and_tenure() == [(1, 6.0)]
    cli.main(["silver", warehouse.root])
    for read_fn in (
        get_headcount_and_tenure,
        lambda: Tables.open(spark, warehouse.root),
    ):
        with pytest.raises(
            InconsistentLoadDatesError, match=f"{JULY} but silver_.* is as of {JANUARY}"
        ):
            read_fn()
    cli.main(["gold", warehouse.root])
    assert warehouse.as_of() == JANUARY and get_headcount_and_tenure() == [(2, 12.0)]
