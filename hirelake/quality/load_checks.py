"""Post-load checks: parse failures, data-quality flags, value frequencies and duplicate IDs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
)

from hirelake.functions.dates import quarter_start
from hirelake.functions.measures import ratio
from hirelake.functions.text import folded, matches_code
from hirelake.operators import profiling
from hirelake.operators.relational import union_all, union_labelled
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.lookups import Lookups

# Columns to compute value counts for, by silver table. A (column, code) pair filters the rows that are counted.
VALUE_COUNT_COLUMNS = {
    "silver_jobs": {"status": None, "dq_unclosed_flag": None},
    "silver_candidates": {"dq_duplicate_flag": None},
    "silver_applications": {"source": None},
    "silver_stage_events": {
        "dq_date_sequence_flag": None,
        "dq_stage_skip_flag": None,
        "rejection_reason": ("event_type", "rejected"),
    },
    "silver_employees": {
        "pre_ats": None,
        "salary_dq_flag": None,
        "termination_reason": ("status", "terminated"),
    },
}

# Columns to compute distinct counts for, by silver table.
_DISTINCT_COUNT_COLUMNS = {
    "silver_candidates": ("email",),
    "silver_stage_events": ("from_stage", "to_stage"),
}

# The grain key of each fact table that can contain duplicates.
FACT_GRAINS = {"fact_applications": "application_id", "fact_stage_events": "event_id"}


def _value_counts(table: str, df: DataFrame) -> DataFrame:
    filters = {
        name: matches_code(*spec) if spec else None
        for name, spec in VALUE_COUNT_COLUMNS[table].items()
    }
    return profiling.value_counts(df, filters)


def value_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each status, source, flag and reason in the given silver tables."""
    return union_labelled(
        {name: _value_counts(name, df) for name, df in tables.items()}, "table_name"
    )


def summarize_load(table: str, df: DataFrame) -> DataFrame:
    """Return load metrics for one silver table as ``measure``, ``value`` and ``row_count``.

    The metrics are the row count, parsed and null counts per date column, true counts per boolean column, distinct
    counts of emails or stages, and value counts.
    """
    measures: dict[str, Column] = {"rows": count("*")}
    for name, column_type in df.dtypes:
        if column_type == "date":
            measures |= {
                f"parsed {name}": count(name),
                f"null {name}": count("*") - count(name),
            }
        elif column_type == "boolean":
            measures[f"true {name}"] = count_if(name)
    summaries = [
        profiling.aggregate_measures(df, measures).withColumn(
            "value", lit(None).cast("string")
        )
    ]
    if columns := _DISTINCT_COUNT_COLUMNS.get(table):
        distinct_counts = {f"distinct {name}": count_distinct(name) for name in columns}
        summaries.append(
            profiling.aggregate_measures(
                df.select(*columns).distinct(), distinct_counts
            )
        )
    if table in VALUE_COUNT_COLUMNS:
        summaries.append(
            _value_counts(table, df).withColumn(
                "measure", concat(lit("rows per "), "column_name")
            )
        )
    return union_all(summaries).select("measure", "value", "row_count")


def source_conformance(raw_applications: DataFrame, lookups: Lookups) -> DataFrame:
    """Count the applications whose raw source is already canonical, ignoring case, and so needs no alias."""
    sources = lookups.sources.attach(raw_applications, "source", "canonical")
    is_canonical = folded("source") == folded("canonical")
    return sources.agg(
        count_if(is_canonical).alias("already_canonical"),
        count("*").alias("applications"),
    )


def plans_for_review(plan: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """List the plans of departments with emergency approvals and the unsubmitted plans, each ordered by quarter."""
    adjusted_departments = [
        folded(lit(approval.department)) for approval in settings.emergency_approvals
    ]
    listings = {
        "adjusted_department": plan.filter(
            folded("department").isin(adjusted_departments)
        ),
        "not_submitted": plan.filter(col("dq_plan_flag") != ""),
    }
    listing_window = Window.partitionBy("listing").orderBy(
        quarter_start("quarter"), "plan_id"
    )
    ranked_plans = union_labelled(listings, "listing").select(
        "listing",
        row_number().over(listing_window).alias("position"),
        "plan_id",
        "department",
        "quarter",
        "headcount_approved",
        "headcount_emergency_approved",
        "headcount_total_approved",
        "headcount_actual",
        "dq_plan_flag",
    )
    return ranked_plans.orderBy("listing", "position")


def find_duplicate_ids(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate IDs in each given fact table, which indicate join fan-out or duplicate source rows."""
    violations = {
        name: profiling.find_duplicate_keys(df, FACT_GRAINS[name])
        for name, df in facts.items()
    }
    return union_labelled(violations, "fact_name")


def rating_and_pay_profile(reviews: DataFrame, salary_changes: DataFrame) -> DataFrame:
    """Return the range, mean and null count of ratings and salary changes in a single row."""
    rating = col("rating")
    increase = col("new_salary") - col("old_salary")
    is_review = col("table_name") == "reviews"
    tables = {
        "reviews": reviews.select(rating),
        "changes": salary_changes.select("old_salary", "new_salary"),
    }
    return union_labelled(tables, "table_name").agg(
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        avg(rating).alias("avg_rating"),
        count_if(is_review & rating.isNull()).alias("null_ratings"),
        F.min("old_salary").alias("min_old_salary"),
        F.max("new_salary").alias("max_new_salary"),
        ratio(F.sum(increase), count(increase)).alias("avg_increase"),
        count_if(~is_review & increase.isNull()).alias("null_salaries"),
    )
