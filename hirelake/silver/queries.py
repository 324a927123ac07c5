"""Silver table entry points. Each builds a table from a data folder, stages it, validates it and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.layers import publish_table
from hirelake.settings import DEFAULTS, Settings
from hirelake.tables import Tables


def silver_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return typed requisitions, with stale open requisitions flagged."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_jobs")


def silver_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return candidates with normalized emails, with duplicate emails flagged."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_candidates")


def silver_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return applications with canonical sources, typed dates and boolean outcomes."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_applications")


def silver_stage_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stage events with canonical stages, typed dates, filled rejection reasons and stage-skip flags."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_stage_events")


def silver_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return offers with numeric amounts and typed dates, with unparseable amounts flagged."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_offers")


def silver_employees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return employees with conformed departments, corrected locations, annual salaries and exit reasons."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_employees")


def silver_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return performance reviews with typed ratings and dates."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_performance")


def silver_compensation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return salary changes with typed amounts and dates."""
    return publish_table(Tables.open(spark, data_dir, settings), "silver_compensation")


def silver_headcount_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the headcount plan with typed counts and emergency approvals, with missing submissions flagged."""
    return publish_table(
        Tables.open(spark, data_dir, settings), "silver_headcount_plan"
    )
