"""Workforce queries over an export directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.dates import quarter_ends
from hirelake.settings import DEFAULTS, Settings
from hirelake.tables import Tables
from hirelake.vocabulary import REFERRAL_SOURCE
from hirelake.workforce import careers, cohorts, headcount, planning, ramp


def daily_headcount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily headcount, joiners and leavers per department since ATS go-live."""
    tables = Tables.open(spark, data_dir, settings)
    return headcount.compute_daily_headcount(
        tables.employees(departments=True), tables.lookups, settings
    )


def headcount_at_quarter_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return quarter-end headcount per finance department."""
    tables = Tables.open(spark, data_dir, settings)
    return headcount.compute_quarter_end_headcount(
        tables.employees(), tables.lookups, settings
    )


def workforce_by_location(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active headcount by location and remote status."""
    return headcount.compute_headcount_by_location(
        Tables.open(spark, data_dir, settings).employees(locations=True)
    )


def payroll_at_quarter_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return annual payroll at each past quarter end, using the salaries effective on that date."""
    tables = Tables.open(spark, data_dir, settings)
    snapshot_dates = quarter_ends(settings.first_plan_quarter, settings.as_of)
    return headcount.compute_annual_payroll(
        tables.employees(departments=True, salaries=True),
        tables.silver_compensation,
        snapshot_dates,
    )


def referral_hire_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return employees hired through a referral."""
    tables = Tables.open(spark, data_dir, settings)
    cohort = cohorts.filter_by_hire_source(
        tables.employees(departments=True), tables.silver_applications, REFERRAL_SOURCE
    )
    return cohort.select(
        "employee_id",
        "ats_candidate_id",
        "department_canonical",
        "job_level",
        "start_date",
        "status",
    )


def review_and_raise_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return tenure-based review and raise eligibility, with the last review and salary change dates."""
    tables = Tables.open(spark, data_dir, settings)
    reviews = tables.silver_performance
    salary_changes = tables.silver_compensation
    return cohorts.compute_review_eligibility(
        tables.employees(), reviews, salary_changes, settings.as_of
    )


def org_hierarchy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each employee's root manager, depth and total reports, flagging reporting cycles."""
    return cohorts.build_org_hierarchy(
        Tables.open(spark, data_dir, settings).raw("employees")
    )


def manager_team_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each manager's span of control and team rating, with department benchmarks."""
    tables = Tables.open(spark, data_dir, settings)
    return careers.build_team_profiles(
        tables.employees(departments=True), tables.silver_performance
    )


def pay_progression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each employee's pay history with validity periods, salary growth and discontinuity flags."""
    return careers.build_pay_history(
        Tables.open(spark, data_dir, settings).silver_compensation
    )


def exits_after_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count reviews followed by an exit within 90 days, by department, rating and exit type."""
    tables = Tables.open(spark, data_dir, settings)
    return careers.count_exits_after_review(
        tables.silver_performance, tables.employees(departments=True), settings.as_of
    )


def allocate_plan_to_departments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each finance department's approved headcount to its canonical departments by actual headcount."""
    tables = Tables.open(spark, data_dir, settings)
    employees = tables.employees(departments=True)
    return planning.allocate_plan(
        tables.plan_facts(), employees, tables.lookups.departments
    )


def complete_plan_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the finance plan with a placeholder row for each missing department and quarter."""
    return planning.fill_missing_plan_rows(
        Tables.open(spark, data_dir, settings).plan()
    )


def sales_ramp_attainment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual versus target days to full quota per sales role, and the count of exits with no recorded ramp."""
    tables = Tables.open(spark, data_dir, settings)
    return ramp.compute_ramp_attainment(tables.raw("employees"), tables.lookups)
