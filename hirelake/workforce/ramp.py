"""Sales ramp metrics: time taken to reach full quota."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile, when

from hirelake.analytics.attrition import is_terminated
from hirelake.functions.measures import percent, ratio
from hirelake.functions.numbers import money
from hirelake.silver.people import conform_departments
from hirelake.sources.lookups import Lookups


def _days(col_name: str) -> Column:
    return when(money(col_name) >= 0, money(col_name))


def compute_ramp_attainment(
    raw_employees: DataFrame, lookups: Lookups, department: str = "Commercial"
) -> DataFrame:
    """Return ramp counts, durations and pre-ramp exits per job title for the department's employees with a ramp target.

    Reads the raw export because the silver layer drops the ramp columns. Unparseable or negative day counts are
    treated as null. Averages, the on-time percentage and median days late cover only employees who ramped, and are
    null if none did.
    """
    target_days, actual_days, days_late, seller_count = map(
        col, ("target", "actual", "late", "sellers")
    )
    employees = conform_departments(raw_employees, lookups).filter(
        col("department_canonical") == department
    )
    employees = employees.withColumns(
        {"target": _days("ramp_target_days"), "actual": _days("ramp_actual_days")}
    )
    histogram = employees.filter(target_days.isNotNull()).groupBy(
        "job_title", (actual_days - target_days).alias("late")
    )
    histogram = histogram.agg(
        count("*").alias("sellers"),
        count_if(is_terminated()).alias("left"),
        F.sum(actual_days).alias("actual"),
    )
    ramped_count, on_time_count = (
        F.sum(when(condition, seller_count).otherwise(0))
        for condition in (days_late.isNotNull(), days_late <= 0)
    )
    return histogram.groupBy("job_title").agg(
        F.sum(seller_count).alias("sellers"),
        ramped_count.alias("ramped"),
        on_time_count.alias("on_time"),
        F.sum(when(days_late.isNull(), col("left")).otherwise(0)).alias(
            "left_without_ramp"
        ),
        percent(on_time_count, ramped_count).alias("on_time_pct"),
        ratio(F.sum(actual_days - days_late * seller_count), ramped_count).alias(
            "avg_target_days"
        ),
        ratio(F.sum(actual_days), ramped_count).alias("avg_actual_days"),
        percentile(days_late, 0.5, seller_count).alias("median_days_late"),
    )
