"""Queries that build a gold table from a data directory, write it to scratch storage, validate it and read it back."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.layers import publish_table
from hirelake.settings import DEFAULTS, Settings
from hirelake.tables import Tables


def dim_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the crosswalk of department names across the three source systems, with surrogate keys."""
    return publish_table(Tables.open(spark, data_dir, settings), "dim_department")


def dim_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recruiting sources with their surrogate keys and categories."""
    return publish_table(Tables.open(spark, data_dir, settings), "dim_source")


def dim_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return requisitions with their department key and days open."""
    return publish_table(Tables.open(spark, data_dir, settings), "dim_job")


def dim_candidate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return candidates with their full name, excluding contact details."""
    return publish_table(Tables.open(spark, data_dir, settings), "dim_candidate")


def fact_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return applications with job and source attributes, best offer, time to hire and the hire's mean rating."""
    return publish_table(Tables.open(spark, data_dir, settings), "fact_applications")


def fact_stage_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stage events with days in stage, job attributes and whether the application resulted in a hire."""
    return publish_table(Tables.open(spark, data_dir, settings), "fact_stage_events")


def fact_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return offers with job attributes, days to acceptance and outcome."""
    return publish_table(Tables.open(spark, data_dir, settings), "fact_offers")


def fact_headcount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual vs. approved headcount per finance department and quarter."""
    return publish_table(Tables.open(spark, data_dir, settings), "fact_headcount")
