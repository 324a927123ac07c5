"""Test the warehouse refresh, its failure recovery, and the jobs and CLI commands that use a persisted warehouse."""

from pathlib import Path

import pytest

from hirelake import cli
from hirelake.plans import layers, queries
from hirelake.plans.corrections import publish_corrections
from hirelake.plans.forecast import FORECAST_INPUT_TABLES
from hirelake.plans.refresh import refresh, run_log
from hirelake.plans.reports import REPORTS, run_reports
from hirelake.schemas import GOLD, SILVER, get_layer
from hirelake.settings import DEFAULTS
from hirelake.sources.exports import MissingExportError
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables
from tests.definitions import build_sql_statements
from tests.support import (
    SALARY_BANDS,
    assert_same_rows,
    collect_by_key,
    make_records,
    collect_rows,
    run_sql,
    write_csv_exports,
)


class FailingWarehouse(Warehouse):
    """Warehouse that simulates a task failure partway through writing ``fact_offers``."""

    def replace(self, layer, table, rows):
        if table == "fact_offers":
            rows = rows.repartition(4).filter(
                "spark_partition_id() < 3 OR raise_error('executor lost')"
            )
        super().replace(layer, table, rows)


@pytest.fixture(scope="module")
def csv_dir(odd_dir, tmp_path_factory):
    return write_csv_exports(tmp_path_factory.mktemp("csv"), odd_dir)


@pytest.fixture(scope="module")
def warehouse(spark, csv_dir, tmp_path_factory):
    """Return a warehouse after two failed refreshes followed by a successful one."""
    root = tmp_path_factory.mktemp("warehouse")
    with pytest.raises(MissingExportError):
        refresh(
            str(tmp_path_factory.mktemp("nothing")),
            Warehouse(spark, root),
            DEFAULTS.as_of,
            "scheduled",
        )
    with pytest.raises(Exception, match="executor lost"):
        refresh(csv_dir, FailingWarehouse(spark, root), DEFAULTS.as_of, "scheduled")
    assert not Warehouse(spark, root).exists("gold", "fact_offers")
    cli.main(["refresh", csv_dir, str(root)])
    return Warehouse(spark, root)


def _assert_tables_match_sql_definitions(warehouse, layer, table_names, data_dir):
    for name, statement in build_sql_statements(table_names).items():
        columns, expected = run_sql(statement, data_dir)
        assert_same_rows(collect_rows(warehouse.read(layer, name), *columns), expected)


def test_every_run_is_logged(warehouse):
    missing_export_run, interrupted_run, successful_run = run_log(warehouse).collect()
    assert [
        (run.log_id, run.status, run.triggered_by)
        for run in (missing_export_run, interrupted_run, successful_run)
    ] == [
        (1, "FAILED", "scheduled"),
        (2, "FAILED", "scheduled"),
        (3, "SUCCESS", "manual"),
    ]
    assert (
        "lacks the exports" in missing_export_run.error_message
        and missing_export_run.rows_silver is None
    )
    assert (
        "executor lost" in interrupted_run.error_message
        and interrupted_run.rows_gold is None
    )
    assert (
        interrupted_run.rows_silver
        == successful_run.rows_silver
        == sum(warehouse.count("silver", name) for name in SILVER)
    )
    assert (
        successful_run.error_message is None
        and interrupted_run.run_end <= successful_run.run_start < successful_run.run_end
    )
    for run in (missing_export_run, interrupted_run, successful_run):
        assert run.duration_seconds == int(run.run_end.timestamp()) - int(
            run.run_start.timestamp()
        )


def test_refresh_after_failure_matches_clean_run(warehouse, odd_dir):
    _assert_tables_match_sql_definitions(warehouse, "silver", SILVER, odd_dir)
    _assert_tables_match_sql_definitions(warehouse, "gold", GOLD, odd_dir)


def test_persisted_table_is_rebuilt_from_upstream_tables(spark, warehouse, odd_dir):
    layers.load_gold(
        Tables.open(spark, warehouse.root), warehouse, ["dim_job", "fact_offers"]
    )
    _assert_tables_match_sql_definitions(
        warehouse, "gold", ["dim_job", "fact_offers"], odd_dir
    )


def test_reports_run_individually_or_together(warehouse, odd_dir):
    with pytest.raises(ValueError, match="no_such_report"):
        run_reports(warehouse, ["no_such_report"])
    assert run_reports(warehouse, ["funnel_overall"])["funnel_overall"].count() == 1
    assert not warehouse.exists("reports", "stage_velocity")
    cli.main(["report", warehouse.root])
    _assert_tables_match_sql_definitions(warehouse, "reports", REPORTS, odd_dir)


def test_forecast_writes_tables_and_logs_hiring_gap(warehouse, odd_dir, caplog):
    cli.main(["forecast", warehouse.root])
    output_tables = [
        "forecast_scenario_comparison",
        "forecast_by_department",
        "forecast_assumptions",
    ]
    _assert_tables_match_sql_definitions(warehouse, "forecast", output_tables, odd_dir)
    assert caplog.text.count("required_monthly_hires") == 3


def test_ad_hoc_forecast_materializes_full_input_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Warehouse, "in_scratch", lambda spark: Warehouse(spark, tmp_path)
    )
    queries.headcount_forecast(spark, odd_dir)
    for name in FORECAST_INPUT_TABLES:
        _assert_tables_match_sql_definitions(
            Warehouse(spark, tmp_path), get_layer(name), [name], odd_dir
        )


def test_validate_and_review_commands_write_result_tables(warehouse, odd_dir):
    for command in ("validate", "review"):
        cli.main([command, warehouse.root])
    _, expected = run_sql(
        build_sql_statements(["dictionary_validation"])["dictionary_validation"],
        odd_dir,
    )
    assert_same_rows(collect_rows(warehouse.read("review", "invalid_cells")), expected)
    assert warehouse.read("review", "worklist").select("flag").distinct().count() == 9


@pytest.mark.parametrize(
    ("folder", "complaint"), [("mistyped", "does not exist"), (".", "holds none")]
)
def test_invalid_lookup_dir_fails_before_any_write(
    spark, csv_dir, tmp_path, folder, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(
            [
                "refresh",
                csv_dir,
                str(tmp_path / "warehouse"),
                "--lookups",
                str(tmp_path / folder),
            ]
        )
    assert not (tmp_path / "warehouse").exists()


def test_warehouse_persists_lookups_and_as_of_date(spark, csv_dir, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    cli.main(["bronze", csv_dir, warehouse.root, "--lookups", odd_dir])
    cli.main(["refresh", csv_dir, warehouse.root, "--as-of", "2026-01-01"])
    assert_same_rows(collect_rows(warehouse.lookups().salary_bands), SALARY_BANDS)

    cli.main(["forecast", warehouse.root])
    assert (
        "2026-01-01"
        in collect_by_key(
            warehouse.read("forecast", "forecast_assumptions"), "value"
        ).values()
    )
    reports = []
    for as_of_args in ([], ["--as-of", "2026-01-01"], ["--as-of", "2025-07-01"]):
        cli.main(
            ["report", warehouse.root, "--name", "attrition_by_department", *as_of_args]
        )
        reports.append(
            set(collect_rows(warehouse.read("reports", "attrition_by_department")))
        )
    assert reports[0] == reports[1] != reports[2]


def test_layers_load_individually_and_dim_date_is_written_once(
    spark, csv_dir, odd_dir, tmp_path
):
    root = str(tmp_path)
    for command in (["bronze", csv_dir, root], ["silver", root], ["gold", root]):
        cli.main(command)
    warehouse = Warehouse(spark, root)
    dim_date_files = set(Path(warehouse.path("gold", "dim_date")).iterdir())
    cli.main(["gold", root, "--table", "dim_date", "--table", "fact_offers"])
    assert set(Path(warehouse.path("gold", "dim_date")).iterdir()) == dim_date_files
    _assert_tables_match_sql_definitions(warehouse, "gold", ["fact_offers"], odd_dir)
    for check in (
        "silver_stage_events_summary",
        "silver_headcount_plan_review",
        "fact_applications_repeated_ids",
    ):
        assert warehouse.count("checks", check) > 0


def test_read_only_commands(spark, warehouse, tmp_path, capsys):
    cli.main(["list"])
    cli.main(["log", warehouse.root])
    cli.main(["sql", warehouse.root, "SELECT concat(count(*), ' days') FROM dim_date"])
    stdout = capsys.readouterr().out
    assert all(
        expected in stdout
        for expected in (
            "source_effectiveness",
            "SUCCESS",
            "duration_seconds",
            "1461 days",
        )
    )

    output_path = str(tmp_path / "assumptions")
    cli.main(
        [
            "query",
            "forecast_assumptions",
            warehouse.root,
            "--target",
            "42",
            "--output",
            output_path,
        ]
    )
    assert ("headcount_target", "42") in collect_rows(spark.read.parquet(output_path))
    cli.main(["export", warehouse.root, str(tmp_path), "--table", "dim_source"])
    assert spark.read.csv(str(tmp_path / "dim_source"), header=True).count() == 11


def test_invalid_input_path_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="holds no Parquet or CSV export named applications"
    ):
        cli.main(["query", "funnel_overall", str(tmp_path)])


def test_silver_load_fails_when_cleaning_drops_rows(spark, odd_dir, tmp_path):
    model = Tables.from_exports(spark, odd_dir)
    model.silver_offers = model.silver_offers.dropna()
    with pytest.raises(layers.RowCountMismatch):
        layers.load_silver(model, Warehouse(spark, tmp_path), ["silver_offers"])


def test_publish_table_writes_data_quality_checks(spark, tables, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    layers.publish_table(
        tables(applications=make_records("source", ["INDEED "], ["li"], [None])),
        "silver_applications",
        warehouse,
    )
    assert collect_rows(warehouse.read("checks", "silver_applications_sources")) == [
        (1, 3)
    ]


def test_corrections_log_changed_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    df = spark.range(5)
    assert publish_corrections(df, "numbers", "id > 2", warehouse).count() == 5
    assert_same_rows(
        collect_rows(warehouse.read("corrections", "numbers_log")), [(3,), (4,)]
    )
