"""Year-end headcount projections per department, and comparison of the base forecast with the finance plan."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, when, zeroifnull

from hirelake.forecast import velocity
from hirelake.functions.dates import (
    month_diff,
    quarter_end,
    quarter_ends,
    quarter_label,
    shift_months,
)
from hirelake.functions.measures import rounded_ratio
from hirelake.functions.text import folded
from hirelake.operators.relational import union_all
from hirelake.settings import DEFAULTS, Settings


def department_baseline(
    employees: DataFrame,
    facts: DataFrame,
    jobs: DataFrame,
    departments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return current headcount, lookback totals and open headcount for each HR department with active employees.

    Employees use HR department names, while hires and requisitions use recruiting names, so each department gets two
    rows. The row with ``conformed`` false joins on the raw name, so a department that the two systems name
    differently shows no hiring. The row with ``conformed`` true joins through the crosswalk; use it for planning.
    """
    staffing = union_all(
        [
            velocity.active_headcount(employees, ["department"]),
            velocity.monthly_attrition(employees, settings),
        ]
    )
    staffing = staffing.groupBy(col("department").alias("hris_name")).agg(
        F.sum("current_headcount").alias("current_headcount"),
        F.sum(when(col("department").isNotNull(), col("terminations"))).alias(
            "terminations"
        ),
    )
    recruiting = union_all(
        [velocity.monthly_hires(facts, settings), velocity.open_requisitions(jobs)]
    )
    recruiting = recruiting.groupBy(col("department").alias("recruiting_name")).agg(
        F.sum("hires").alias("hires"), F.sum("open_headcount").alias("open_headcount")
    )
    return (
        staffing.filter(col("current_headcount") > 0)
        .join(departments, "hris_name", "left")
        .withColumn("department", coalesce("canonical_name", "hris_name"))
        .withColumn("conformed", explode(lit([False, True])))
        .withColumn(
            "recruiting_name",
            when(col("conformed"), col("department")).otherwise(col("hris_name")),
        )
        .join(recruiting, "recruiting_name", "left")
        .fillna(0, ["hires", "terminations", "open_headcount"])
        .withColumnRenamed("hris_name", "department_hris")
        .drop("recruiting_name", "canonical_name")
    )


def _monthly_average(total: Column, settings: Settings, places: int = 0) -> Column:
    """Average a total over the full lookback window, including months with no activity."""
    return rounded_ratio(
        total, lit(settings.forecast.lookback_months), places, half_even=True
    )


def _projected_headcount(months: Column | int, settings: Settings) -> Column:
    net_change = col("hires") - col("terminations")
    return _monthly_average(
        col("current_headcount") * settings.forecast.lookback_months
        + net_change * months,
        settings,
    )


def project_departments(
    baseline: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each department's monthly rates and headcount at the end of the forecast, largest department first."""
    hires = col("hires")
    exits = col("terminations")
    projection = baseline.select(
        "department_hris",
        "conformed",
        "department",
        "current_headcount",
        _monthly_average(hires, settings, places=1).alias("avg_monthly_hires"),
        _monthly_average(exits, settings, places=1).alias("avg_monthly_attrition"),
        _monthly_average(hires - exits, settings, places=1).alias("net_monthly_growth"),
        "open_headcount",
        _projected_headcount(settings.forecast.months, settings).alias(
            "projected_year_end"
        ),
    )
    projection = projection.withColumn(
        "headcount_change", col("projected_year_end") - col("current_headcount")
    )
    return projection.orderBy(desc("current_headcount"), "department_hris", "conformed")


def upcoming_quarter_ends(settings: Settings) -> list[date]:
    """Return the quarter-end dates within the forecast horizon that fall after the as-of date."""
    first_month = settings.forecast.first_month.replace(day=1)
    horizon_end = shift_months(first_month, settings.forecast.months)
    return quarter_ends(
        max(first_month, settings.as_of + timedelta(days=1)), horizon_end
    )


def filter_upcoming_plan(
    plan_facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the plan rows for upcoming forecast quarters, submitted or not, ordered by department and quarter."""
    upcoming_plan = plan_facts.filter(
        quarter_end("quarter_start_date").isin(upcoming_quarter_ends(settings))
    )
    return upcoming_plan.orderBy("finance_department", "quarter_start_date").select(
        col("finance_department").alias("department"),
        "quarter",
        "headcount_total_approved",
        "headcount_actual",
    )


def compare_with_plan(
    baseline: DataFrame,
    plan: DataFrame,
    departments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare projected and planned headcount per finance department and upcoming quarter.

    A missing plan is reported as null rather than zero.
    """
    count_columns = ("current_headcount", "hires", "terminations")
    mapped_baseline = baseline.filter(
        col("conformed") & col("finance_name").isNotNull()
    ).select("finance_name", *count_columns)
    finance_quarters = (
        union_all([mapped_baseline, departments.select("finance_name")])
        .groupBy(col("finance_name").alias("finance_department"))
        .agg(*(zeroifnull(F.sum(column)).alias(column) for column in count_columns))
        .withColumn(
            "quarter_end",
            explode(lit(upcoming_quarter_ends(settings)).cast("array<date>")),
        )
        .withColumn("quarter", quarter_label("quarter_end"))
        .withColumns(
            {"_department": folded("finance_department"), "_quarter": folded("quarter")}
        )
    )
    planned = plan.groupBy(
        folded("department").alias("_department"), folded("quarter").alias("_quarter")
    ).agg(F.sum("headcount_total_approved").alias("planned_headcount"))
    months = month_diff(lit(settings.forecast.first_month), "quarter_end") + 1
    comparison = finance_quarters.join(
        planned, ["_department", "_quarter"], "left"
    ).select(
        "finance_department",
        "quarter",
        _projected_headcount(months, settings).alias("projected_headcount"),
        "planned_headcount",
    )
    return comparison.withColumns(
        {
            "variance": col("projected_headcount") - col("planned_headcount"),
            "plan_status": when(
                col("planned_headcount").isNull(), "plan not available"
            ).otherwise("planned"),
        }
    )
