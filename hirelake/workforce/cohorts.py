"""Employee cohorts by hire source, tenure and reporting hierarchy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when, zeroifnull

from hirelake.operators.graph import roll_up_forest
from hirelake.operators.skew import lookup_join


def filter_by_hire_source(
    employees: DataFrame, applications: DataFrame, source: str
) -> DataFrame:
    """Return employees with a hired application from ``source``, using a semi join to avoid duplicating rows."""
    hires = applications.filter(col("hired") & (col("source") == source))
    candidate_ids = hires.select(
        col("candidate_id").alias("ats_candidate_id")
    ).distinct()
    linked_employees = employees.filter(col("ats_candidate_id").isNotNull())
    return lookup_join(linked_employees, candidate_ids, "ats_candidate_id", "left_semi")


def filter_by_min_tenure(employees: DataFrame, as_of: date, min_days: int) -> DataFrame:
    """Return employees who started at least ``min_days`` before ``as_of``."""
    return employees.filter(col("start_date") <= as_of - timedelta(days=min_days))


def _get_latest_date_as_of(
    df: DataFrame, date_col: str, as_of: date, output_col: str
) -> DataFrame:
    return df.groupBy("employee_id").agg(
        F.max(when(col(date_col) <= as_of, col(date_col))).alias(output_col)
    )


def compute_review_eligibility(
    employees: DataFrame,
    reviews: DataFrame,
    salary_changes: DataFrame,
    as_of: date,
    review_tenure_days: int = 180,
    raise_tenure_days: int = 365,
) -> DataFrame:
    """Return review-eligible employees with a raise eligibility flag and their last review and salary change dates."""
    return (
        filter_by_min_tenure(employees, as_of, review_tenure_days)
        .select(
            "employee_id",
            "status",
            datediff(lit(as_of), "start_date").alias("days_since_start"),
        )
        .withColumn("raise_eligible", col("days_since_start") >= raise_tenure_days)
        .join(
            _get_latest_date_as_of(
                reviews, "submitted_date", as_of, "last_review_date"
            ),
            "employee_id",
            "left",
        )
        .join(
            _get_latest_date_as_of(
                salary_changes, "change_date", as_of, "last_change_date"
            ),
            "employee_id",
            "left",
        )
    )


def build_org_hierarchy(employees: DataFrame) -> DataFrame:
    """Return each employee's root manager, depth and total reports, all null in or below a reporting cycle."""
    employee_id = col("employee_id")
    manager_id = col("manager_id")
    hierarchy = roll_up_forest(
        employees.select(employee_id.alias("node"), manager_id.alias("parent"))
    )
    direct_report_counts = (
        employees.filter(manager_id != employee_id)
        .groupBy(manager_id.alias("node"))
        .count()
    )
    return hierarchy.join(direct_report_counts, "node", "left").select(
        col("node").alias("employee_id"),
        col("root").alias("root_id"),
        "depth",
        zeroifnull("count").alias("direct_reports"),
        col("descendants").alias("total_reports"),
        col("root").isNull().alias("in_loop"),
    )
