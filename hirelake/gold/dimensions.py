"""Builders for the five dimension tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    datediff,
    dayofweek,
    lit,
    lower,
    month,
    quarter,
    row_number,
    year,
)

from hirelake.functions.dates import date_key, quarter_label, week_number
from hirelake.functions.text import folded, concat_name
from hirelake.operators.translation import ValueMapping
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.lookups import Lookups


def with_surrogate_key(df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Add a 1-based surrogate key ordered by name. Runs in a single partition, so use it only for small lookups."""
    return df.withColumn(
        key_col,
        row_number().over(Window.orderBy(lower(name_col), name_col)).cast("long"),
    )


def build_calendar(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the date dimension, with one row per day of the reporting calendar. Weeks start on Sunday."""
    start = settings.calendar_start
    end = settings.calendar_end
    day = col("calendar_date")
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("calendar_date")
    ).withColumns(
        {
            "date_key": date_key(day, start, end),
            "year": year(day),
            "month": month(day),
            "month_name": date_format(day, "MMMM"),
            "month_short": date_format(day, "MMM"),
            "quarter": quarter(day),
            "quarter_label": quarter_label(day),
            "week_of_year": week_number(day),
            "day_of_week": dayofweek(day),
            "day_name": date_format(day, "EEEE"),
            "is_weekend": dayofweek(day).isin(1, 7),
        }
    )


def build_departments(lookups: Lookups) -> DataFrame:
    """Build the department dimension by adding a surrogate key to the crosswalk."""
    return with_surrogate_key(lookups.departments, "department_key", "canonical_name")


def build_sources(lookups: Lookups) -> DataFrame:
    """Build the source dimension with surrogate keys and categories, including sources with no applications."""
    source_names = (
        lookups.aliases("source").select(col("maps_to").alias("source_name")).distinct()
    )
    sources = lookups.source_categories.attach(
        source_names, "source_name", "source_category"
    )
    return with_surrogate_key(sources, "source_key", "source_name")


def enrich_jobs(jobs: DataFrame) -> DataFrame:
    """Rename ``job_id`` to ``job_key`` and add ``days_open``, which is negative if a job closed before it opened."""
    days_open = datediff("requisition_close_date", "requisition_open_date")
    return jobs.withColumnRenamed("job_id", "job_key").withColumn(
        "days_open", days_open
    )


def build_jobs(jobs: DataFrame, departments: DataFrame) -> DataFrame:
    """Build the job dimension with ``department_key``, which is null for unknown departments."""
    department_keys = ValueMapping(
        departments.select(folded("canonical_name"), "department_key")
    )
    return department_keys.attach(enrich_jobs(jobs), "department", "department_key")


def build_candidates(candidates: DataFrame) -> DataFrame:
    """Build the candidate dimension, adding ``full_name`` and dropping contact details."""
    with_full_name = candidates.withColumn(
        "full_name", concat_name("first_name", "last_name")
    )
    return with_full_name.withColumnRenamed("candidate_id", "candidate_key").drop(
        "email", "phone", "linkedin_url"
    )
