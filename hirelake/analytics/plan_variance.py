"""Actual versus approved headcount. Unsubmitted plans are excluded rather than treated as zero."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from hirelake.functions.dates import quarter_start
from hirelake.functions.measures import rounded_percent


def _filter_submitted_plans(plan_facts: DataFrame) -> DataFrame:
    return plan_facts.filter(col("headcount_total_approved").isNotNull())


def variance_by_department(plan_facts: DataFrame) -> DataFrame:
    """Return each submitted plan with its variance, ordered by department and quarter."""
    approved = col("headcount_total_approved")
    plans = _filter_submitted_plans(plan_facts).select(
        "finance_department",
        "quarter",
        approved,
        "headcount_actual",
        "headcount_variance",
        when(approved > 0, rounded_percent(col("headcount_variance"), approved)).alias(
            "variance_pct"
        ),
        "headcount_emergency_approved",
        "dq_plan_flag",
    )
    return plans.orderBy("finance_department", quarter_start("quarter"))


def variance_trend(plan_facts: DataFrame) -> DataFrame:
    """Return company-wide variance and counts of departments above, below and on plan per quarter, oldest first."""
    approved = col("headcount_total_approved")
    variance = col("headcount_variance")
    return (
        _filter_submitted_plans(plan_facts)
        .groupBy("quarter")
        .agg(
            F.sum(approved).alias("total_approved"),
            F.sum("headcount_actual").alias("total_actual"),
            F.sum(variance).alias("total_variance"),
            rounded_percent(F.sum(variance), F.sum(approved)).alias(
                "overall_variance_pct"
            ),
            count_if(variance > 0).alias("depts_above_plan"),
            count_if(variance < 0).alias("depts_below_plan"),
            count_if(variance == 0).alias("depts_on_plan"),
        )
        .orderBy(quarter_start("quarter"))
    )
