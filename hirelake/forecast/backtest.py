"""Backtest the headcount forecast against actuals, using past months as rolling origins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    lit,
    trunc,
    when,
    zeroifnull,
)

from hirelake.analytics.attrition import is_terminated
from hirelake.forecast.company import project_trajectory
from hirelake.forecast.velocity import count_rate_months
from hirelake.functions.dates import shift_months
from hirelake.functions.measures import percent
from hirelake.operators.intervals import employment_changes
from hirelake.operators.relational import union_all
from hirelake.settings import DEFAULTS, Settings


def _monthly_activity(employees: DataFrame, facts: DataFrame) -> DataFrame:
    """Sum the net headcount ``change``, ``hires`` and ``terminations`` per ``month``. Each is null if it has no rows."""
    one = lit(1)
    hires = facts.filter("hired").select(
        col("hired_date").alias("day"), one.alias("hires")
    )
    exits = employees.filter(is_terminated()).select(
        col("termination_date").alias("day"), one.alias("terminations")
    )
    # An all-null placeholder row ensures that every origin gets a baseline, even with no employees.
    placeholder_row = employees.sparkSession.range(1, numPartitions=1).select()
    events = union_all(
        [employment_changes(employees, "employee_id"), hires, exits, placeholder_row]
    )
    sums = (F.sum(name).alias(name) for name in ("change", "hires", "terminations"))
    return events.groupBy(trunc("day", "month").alias("month")).agg(*sums)


def _build_baselines(
    activity: DataFrame, settings: Settings, num_origins: int
) -> DataFrame:
    """Build a company baseline as of each ``origin_date``, with the ``actual`` headcounts of the following months."""
    forecast = settings.forecast
    month = col("month")
    origin = col("origin_date")
    origin_dates = [
        shift_months(settings.as_of.replace(day=1), -offset)
        for offset in range(1, num_origins + 1)
    ]
    in_lookback = (month >= add_months(origin, -forecast.lookback_months)) & (
        month < origin
    )
    hires, exits = (when(in_lookback, col(name)) for name in ("hires", "terminations"))

    def opening_headcount(month_offset: int) -> Column:
        return zeroifnull(
            F.sum(when(month < add_months(origin, month_offset), col("change")))
        )

    by_origin = activity.withColumn("origin_date", explode(lit(origin_dates))).groupBy(
        origin
    )
    return by_origin.agg(
        opening_headcount(0).alias("current_headcount"),
        zeroifnull(F.sum(hires)).alias("hires"),
        zeroifnull(F.sum(exits)).alias("terminations"),
        count_rate_months(hires, forecast).alias("hire_months"),
        count_rate_months(exits, forecast).alias("exit_months"),
        array(*map(opening_headcount, range(forecast.months + 1))).alias("actual"),
    )


def backtest_forecast(
    employees: DataFrame,
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    num_origins: int = 12,
) -> DataFrame:
    """Project each scenario from the start of each of the last ``num_origins`` months and compare with actuals.

    Rates are computed as in the forecast, over the lookback window before the origin. Statuses carry no history, so
    the headcount on a date counts the employees who started before it and had not left before it. Only horizons that
    end by the as-of date are returned.
    """
    target_date = add_months("origin_date", "step")
    actual = col("actual")[col("step")]
    error = col("closing_headcount") - actual
    projected = project_trajectory(
        _build_baselines(_monthly_activity(employees, facts), settings, num_origins),
        settings.forecast,
    )
    return projected.filter(target_date <= settings.as_of).select(
        "scenario",
        "origin_date",
        col("step").alias("horizon_months"),
        target_date.alias("target_date"),
        col("current_headcount").alias("start_headcount"),
        col("closing_headcount").alias("projected_headcount"),
        actual.alias("actual_headcount"),
        error.alias("forecast_error"),
        percent(error, actual).alias("error_pct"),
    )
