"""Trial runs of the warehouse jobs. Each builds a temporary warehouse in scratch space from a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.bronze import export_csv
from hirelake.plans.forecast import FORECAST_INPUT_TABLES, run_forecast
from hirelake.plans.layers import load_gold, load_silver, reconcile_silver
from hirelake.plans.parallel import run_concurrently
from hirelake.plans.reports import REPORT_INPUT_TABLES, run_reports
from hirelake.plans.upkeep import list_inventory
from hirelake.schemas import EXPORTS, GOLD, SILVER
from hirelake.session import clone_session
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.buckets import MIN_BUCKETED_BYTES
from hirelake.sources.exports import read_csv
from hirelake.sources.files import join_path
from hirelake.sources.scratch import create_scratch_folder
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables


def _build_warehouse(tables: Tables, names: Collection[str]) -> Warehouse:
    warehouse = Warehouse.in_scratch(tables.spark)
    with warehouse.transaction() as txn:

        def load_table(name: str) -> None:
            load_fn = load_silver if name in SILVER else load_gold
            load_fn(tables, txn, [name])

        run_concurrently(tables.spark, names, load_table)
    return warehouse


def silver_load_all(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all nine silver tables and return the source, stored and flagged row counts for each."""
    tables = Tables.open(spark, data_dir, settings)
    return reconcile_silver(tables.reading(_build_warehouse(tables, SILVER), SILVER))


def gold_load_all(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the star schema from stored silver tables twice to demonstrate idempotency, and return its row counts."""
    tables = Tables.open(spark, data_dir, settings)
    input_tables = [name for name in SILVER if name != "silver_compensation"]
    warehouse = _build_warehouse(tables, input_tables)
    tables = tables.reading(warehouse, input_tables)
    load_gold(tables, warehouse)
    load_gold(tables, warehouse)
    return warehouse.census("gold", GOLD)


def bucketed_stage_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build ``fact_stage_events`` from applications and stage events that are bucketed regardless of size."""
    tables = Tables.open(
        clone_session(spark, {MIN_BUCKETED_BYTES.name: "0"}), data_dir, settings
    )
    input_tables = ("silver_applications", "silver_stage_events")
    warehouse = Warehouse(spark, _build_warehouse(tables, input_tables).root)
    return (
        Tables.open(spark, data_dir, settings)
        .deriving(GOLD)
        .reading(warehouse, input_tables)
        .fact_stage_events
    )


def warehouse_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load silver and gold in one transaction, then list row counts and as-of dates from file footers and manifests."""
    tables = Tables.open(spark, data_dir, settings)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as txn:
        load_silver(tables, txn)
        load_gold(tables.reading(txn, SILVER), txn)
    return list_inventory(warehouse)


def analysis_report_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the report input tables, write the fifteen standard reports, and return the row count of each."""
    tables = Tables.open(spark, data_dir, settings)
    warehouse = _build_warehouse(tables, REPORT_INPUT_TABLES)
    reports = run_reports(warehouse, settings=settings, lookups=tables.lookups)
    return warehouse.census("reports", reports).withColumnRenamed(
        "table_name", "report_name"
    )


def headcount_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the forecast inputs, write the output tables, and return the monthly projection for each scenario."""
    tables = Tables.open(spark, data_dir, settings)
    return run_forecast(
        _build_warehouse(tables, FORECAST_INPUT_TABLES),
        settings.as_of,
        settings.forecast,
        tables.lookups,
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export all nine raw tables as CSV and read back the stage events, whose free text is hardest to round-trip."""
    tables = Tables.open(spark, data_dir, settings)
    export_dir = create_scratch_folder(spark, "export")
    export_csv(spark, {name: tables.raw(name) for name in EXPORTS}, export_dir)
    return read_csv(spark, join_path(export_dir, "stage_events"), "stage_events")
