"""Query entry points for the headcount forecast and its inputs, read from an export directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.forecast import backtest, company, departments, velocity
from hirelake.settings import DEFAULTS, Settings
from hirelake.tables import Tables


def _company_baseline(tables: Tables) -> DataFrame:
    return velocity.company_baseline(
        tables.employees(), tables.hires(), tables.settings
    )


def _department_baseline(tables: Tables) -> DataFrame:
    return departments.department_baseline(
        tables.employees_by_hr_department(),
        tables.hires(jobs=True),
        tables.silver_jobs,
        tables.lookups.departments,
        tables.settings,
    )


def active_headcount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active headcount per HR department, the starting point of the forecast."""
    tables = Tables.open(spark, data_dir, settings)
    return velocity.active_headcount(
        tables.employees_by_hr_department(), ["department"]
    )


def monthly_hires(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count hires by start month and recruiting department over the lookback window."""
    return velocity.monthly_hires(
        Tables.open(spark, data_dir, settings).hires(jobs=True), settings
    )


def monthly_attrition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count terminations by month, HR department and reason over the lookback window."""
    return velocity.monthly_attrition(
        Tables.open(spark, data_dir, settings).employees_by_hr_department(), settings
    )


def open_demand_and_lead_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return open requisitions, open headcount and average time to hire per department."""
    tables = Tables.open(spark, data_dir, settings)
    return velocity.demand_and_lead_time(tables.silver_jobs, tables.hires(jobs=True))


def forecast_scenario_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the forecast scenarios side by side, with one row per month."""
    tables = Tables.open(spark, data_dir, settings)
    projection = company.project_headcount(_company_baseline(tables), settings.forecast)
    return company.compare_scenarios(projection, settings.forecast)


def forecast_target_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each scenario's final gap to the headcount target and the monthly hires needed to reach it."""
    return company.target_gap(
        _company_baseline(Tables.open(spark, data_dir, settings)), settings.forecast
    )


def forecast_assumptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forecast parameters and the observed monthly rates."""
    return company.build_assumptions(
        _company_baseline(Tables.open(spark, data_dir, settings)), settings
    )


def forecast_by_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project year-end headcount per department, matching names both exactly and through the crosswalk."""
    return departments.project_departments(
        _department_baseline(Tables.open(spark, data_dir, settings)), settings
    )


def plan_for_coming_quarters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the finance plan for the quarters in the forecast horizon."""
    return departments.filter_upcoming_plan(
        Tables.open(spark, data_dir, settings).plan_facts(), settings
    )


def forecast_vs_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the base forecast with the finance plan for the upcoming quarters."""
    tables = Tables.open(spark, data_dir, settings)
    baseline = _department_baseline(tables)
    return departments.compare_with_plan(
        baseline, tables.plan(), tables.lookups.departments, settings
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the forecast from each of the last twelve months and report the error per scenario."""
    tables = Tables.open(spark, data_dir, settings)
    return backtest.backtest_forecast(tables.employees(), tables.hires(), settings)
