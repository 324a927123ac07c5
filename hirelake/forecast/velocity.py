"""Forecast input metrics: active headcount, recent hires and terminations, and open demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, zeroifnull

from hirelake.analytics.attrition import is_terminated
from hirelake.analytics.funnel import is_valid_hire
from hirelake.functions.dates import month_label, shift_months
from hirelake.functions.measures import truncated_mean
from hirelake.functions.text import folded, matches_code
from hirelake.operators.relational import union_all
from hirelake.settings import DEFAULTS, ForecastSettings, Settings


def in_lookback(date_col: str, settings: Settings) -> Column:
    """Check whether a date is in the lookback window, which ends the day before the as-of date."""
    window_start = shift_months(settings.as_of, -settings.forecast.lookback_months)
    return (col(date_col) >= window_start) & (col(date_col) < settings.as_of)


def active_headcount(employees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``current_headcount`` by status only, excluding staff on leave or notice and including future starts."""
    return (
        employees.filter(matches_code("status", "active"))
        .groupBy(*by)
        .agg(count("*").alias("current_headcount"))
    )


def monthly_hires(
    facts: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ("department",)
) -> DataFrame:
    """Count ``hires`` by start month in the lookback window. Months with no hires are omitted."""
    recent_hires = facts.filter(col("hired") & in_lookback("hired_date", settings))
    return recent_hires.groupBy(month_label("hired_date").alias("month"), *by).agg(
        count("*").alias("hires")
    )


def monthly_attrition(
    employees: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = ("department", "termination_reason"),
) -> DataFrame:
    """Count ``terminations`` by month in the lookback window. Months with no terminations are omitted."""
    return (
        employees.filter(is_terminated() & in_lookback("termination_date", settings))
        .withColumn("termination_reason", folded("termination_reason"))
        .groupBy(month_label("termination_date").alias("month"), *by)
        .agg(count("*").alias("terminations"))
    )


def open_requisitions(jobs: DataFrame) -> DataFrame:
    """Aggregate open requisitions, including stale ones, and their approved headcount per recruiting department."""
    return (
        jobs.filter(col("status") == "open")
        .groupBy("department")
        .agg(
            count("*").alias("open_reqs"),
            F.sum("headcount_approved").alias("open_headcount"),
        )
    )


def hiring_lead_time(facts: DataFrame) -> DataFrame:
    """Return the number of valid hires and their mean days to hire per recruiting department."""
    hires = facts.filter(is_valid_hire()).groupBy("department")
    return hires.agg(
        count("*").alias("n_hires"),
        truncated_mean("days_to_hire").alias("avg_days_to_hire"),
    )


def demand_and_lead_time(jobs: DataFrame, facts: DataFrame) -> DataFrame:
    """Combine open demand and average time to hire for every department that has either."""
    combined = union_all([open_requisitions(jobs), hiring_lead_time(facts)])
    return combined.groupBy("department").agg(
        *(
            zeroifnull(F.sum(metric)).alias(metric)
            for metric in ("open_reqs", "open_headcount", "n_hires")
        ),
        F.max("avg_days_to_hire").alias("avg_days_to_hire"),
    )


def count_rate_months(measure: Column | str, forecast: ForecastSettings) -> Column:
    """Count the months to average a rate over, with a minimum of 1. Aggregates over one row per month."""
    if forecast.count_empty_months:
        return lit(forecast.lookback_months).cast("long")
    return greatest(count(measure), lit(1))


def company_baseline(
    employees: DataFrame, facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the single-row baseline used by all company-level forecasts.

    The row holds ``current_headcount`` and the two monthly rates as exact fractions: ``hires / hire_months`` and
    ``terminations / exit_months``. Only months with activity are counted unless ``count_empty_months`` is set.
    """
    forecast = settings.forecast
    hires = monthly_hires(facts, settings, by=())
    terminations = monthly_attrition(employees, settings, by=())
    activity = union_all([active_headcount(employees), hires, terminations])
    return activity.agg(
        *(
            zeroifnull(F.sum(metric)).alias(metric)
            for metric in ("current_headcount", "hires", "terminations")
        ),
        count_rate_months("hires", forecast).alias("hire_months"),
        count_rate_months("terminations", forecast).alias("exit_months"),
    )
