"""Attrition and retention reports by department, termination reason and tenure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    product,
    when,
)

from hirelake.functions.dates import month_diff
from hirelake.functions.measures import rounded_mean, rounded_percent
from hirelake.functions.text import folded, matches_code, position_in
from hirelake.vocabulary import (
    INVOLUNTARY_REASONS,
    UNKNOWN_EXIT_REASON,
    VOLUNTARY_REASONS,
)


def is_terminated() -> Column:
    """Return whether the employee's status is terminated. Never null."""
    return matches_code("status", "terminated")


def tenure_months(as_of: date) -> Column:
    """Count month boundaries from the start date to the termination date, or to ``as_of`` if not terminated."""
    return month_diff(
        "start_date", when(is_terminated(), col("termination_date")).otherwise(as_of)
    )


def _reason_count_aggs() -> list[Column]:
    reason = folded("termination_reason")
    return [
        count_if(reason.isin(*VOLUNTARY_REASONS)).alias("voluntary"),
        count_if(reason.isin(*INVOLUNTARY_REASONS)).alias("involuntary"),
    ]


def by_department(employees: DataFrame, as_of: date) -> DataFrame:
    """Return the cumulative (not annualised) attrition rate, termination reasons and mean tenure per department."""
    terminated_count = count_if(is_terminated())
    return (
        employees.groupBy("department")
        .agg(
            count("*").alias("total_employees"),
            terminated_count.alias("total_terminated"),
            rounded_percent(terminated_count, count("*")).alias("attrition_rate_pct"),
            *_reason_count_aggs(),
            count_if(matches_code("termination_reason", UNKNOWN_EXIT_REASON)).alias(
                "unknown_reason"
            ),
            rounded_mean(tenure_months(as_of), places=1).alias("avg_tenure_months"),
        )
        .orderBy(desc("attrition_rate_pct"))
    )


def by_tenure(
    employees: DataFrame, band_ends: Sequence[int] = (6, 12, 24)
) -> DataFrame:
    """Summarise terminations with a known reason by tenure band. Null tenure falls in the last band."""
    band_starts = [0, *(end + 1 for end in band_ends)]
    labels = [
        *(f"{start}-{end} months" for start, end in zip(band_starts, band_ends)),
        f"{band_starts[-1]}+ months",
    ]
    tenure = col("tenure")
    band = coalesce(
        *(when(tenure <= end, label) for end, label in zip(band_ends, labels)),
        lit(labels[-1]),
    )
    terminations = count("*")
    return (
        employees.filter(
            is_terminated() & ~matches_code("termination_reason", UNKNOWN_EXIT_REASON)
        )
        .withColumn("tenure", month_diff("start_date", "termination_date"))
        .groupBy(band.alias("tenure_band"))
        .agg(
            terminations.alias("terminations"),
            rounded_percent(
                terminations, F.sum(terminations).over(Window.partitionBy())
            ).alias("pct_of_terminations"),
            *_reason_count_aggs(),
            rounded_mean(tenure, places=1).alias("avg_tenure_months"),
        )
        .orderBy(position_in("tenure_band", labels))
    )


def retention_curve(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier retention per department for each tenure month with at least one termination.

    Active employees are right-censored at ``as_of``. The window functions run over one pre-aggregated row per
    department and tenure month, not over individual employees.
    """
    exit_date = col("termination_date")
    has_left = col("has_left")
    end_date = col("end_date")
    observations = (
        employees.filter(~is_terminated() | exit_date.isNotNull())
        .withColumn("has_left", is_terminated() & (exit_date <= as_of))
        .withColumn("end_date", when(has_left, exit_date).otherwise(as_of))
        .filter(col("start_date") <= end_date)
    )
    counts = observations.groupBy(
        "department_canonical",
        month_diff("start_date", end_date).alias("tenure_months"),
    ).agg(count("*").alias("observed"), count_if(has_left).alias("leavers"))
    dept_window = Window.partitionBy("department_canonical")
    counts = counts.withColumn(
        "at_risk", F.sum("observed").over(dept_window.orderBy(desc("tenure_months")))
    )
    retention = product(1 - col("leavers") / col("at_risk")).over(
        dept_window.orderBy("tenure_months")
    )
    return counts.filter(col("leavers") > 0).select(
        "department_canonical",
        "tenure_months",
        "at_risk",
        "leavers",
        retention.alias("retention"),
    )
