"""Monthly company headcount projections for each scenario, all derived from ``company_baseline``."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_format,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from hirelake.functions.dates import shift_months
from hirelake.functions.measures import rounded_ratio, to_wide_decimal
from hirelake.settings import ForecastSettings, Scenario, Settings


def _half_even_ratio(numerator: Column, denominator: Column, places: int = 0) -> Column:
    return rounded_ratio(numerator, denominator, places, half_even=True)


def _scenario_struct(scenario: Scenario) -> Column:
    """Build a struct of the scenario's multipliers as integers over the common denominator ``scale``."""
    hiring = Fraction(str(scenario.hire_multiplier))
    attrition = Fraction(str(scenario.attrition_multiplier))
    scale = hiring.denominator * attrition.denominator
    factors = {
        "hire_factor": hiring * scale,
        "exit_factor": attrition * scale,
        "scale": scale,
    }
    return struct(
        lit(scenario.name).alias("scenario"),
        *(lit(int(value)).cast("long").alias(name) for name, value in factors.items()),
    )


def project_trajectory(baseline: DataFrame, forecast: ForecastSettings) -> DataFrame:
    """Expand the baseline to one row per scenario and month number ``step``, and add the projected metrics."""
    unit = col("unit")
    step = col("step")
    closing = col("closing")
    # Scale both rates to the common denominator `unit` so that they accumulate across months without rounding error.
    rates = baseline.select(
        "*", inline(array(*map(_scenario_struct, forecast.scenarios)))
    ).withColumns(
        {
            "unit": to_wide_decimal(col("scale"))
            * col("hire_months")
            * col("exit_months"),
            "joining": to_wide_decimal(col("hires"))
            * col("hire_factor")
            * col("exit_months"),
            "leaving": to_wide_decimal(col("terminations"))
            * col("exit_factor")
            * col("hire_months"),
            "step": explode(sequence(lit(1), lit(forecast.months))),
        }
    )
    net_change = col("joining") - col("leaving")
    scaled_target = unit * forecast.target
    month = add_months(lit(forecast.first_month.replace(day=1)), step - 1)
    return rates.withColumn(
        "closing", unit * col("current_headcount") + net_change * step
    ).withColumns(
        {
            "month_date": month,
            "month_label": date_format(month, "MMM yyyy"),
            "opening_headcount": _half_even_ratio(closing - net_change, unit),
            "projected_hires": _half_even_ratio(col("joining"), unit, places=1),
            "projected_attrition": _half_even_ratio(col("leaving"), unit, places=1),
            "closing_headcount": _half_even_ratio(closing, unit),
            "gap_to_target": _half_even_ratio(scaled_target - closing, unit),
            "pct_of_target": _half_even_ratio(closing * 100, scaled_target, places=1),
        }
    )


def project_headcount(baseline: DataFrame, forecast: ForecastSettings) -> DataFrame:
    """Project headcount per scenario and month. Opening headcount equals the previous month's closing headcount."""
    return project_trajectory(baseline, forecast).select(
        "scenario",
        "month_date",
        "month_label",
        "opening_headcount",
        "projected_hires",
        "projected_attrition",
        "closing_headcount",
        "gap_to_target",
        "pct_of_target",
    )


def compare_scenarios(projection: DataFrame, forecast: ForecastSettings) -> DataFrame:
    """Pivot a projection to one row per month, with each scenario's closing headcount, gap and percent of target."""
    metrics = {
        "closing": "closing_headcount",
        "gap": "gap_to_target",
        "pct": "pct_of_target",
    }
    pivot_columns = (
        F.max(when(col("scenario") == scenario.name, col(metric))).alias(
            f"{scenario.column_prefix}_{suffix}"
        )
        for scenario in forecast.scenarios
        for suffix, metric in metrics.items()
    )
    return (
        projection.groupBy("month_date", "month_label")
        .agg(*pivot_columns)
        .orderBy("month_date")
    )


def target_gap(baseline: DataFrame, forecast: ForecastSettings) -> DataFrame:
    """Return each scenario's final headcount and the monthly hires needed to reach the target with no attrition."""
    headcount_gap = forecast.target - col("current_headcount")
    months = lit(forecast.months)
    hires = col("hires")
    hire_months = col("hire_months")
    shortfall = _half_even_ratio(
        headcount_gap * hire_months - hires * months, hire_months * months, places=1
    )
    last_month = project_trajectory(baseline, forecast).filter(col("step") == months)
    return last_month.select(
        "scenario",
        col("closing_headcount").alias("year_end_headcount"),
        "gap_to_target",
        "pct_of_target",
        "current_headcount",
        _half_even_ratio(hires, hire_months, places=1).alias("current_monthly_hires"),
        _half_even_ratio(headcount_gap, months, places=1).alias(
            "required_monthly_hires"
        ),
        shortfall.alias("monthly_hiring_gap"),
    )


def build_assumptions(baseline: DataFrame, settings: Settings) -> DataFrame:
    """Return the forecast's parameters and observed rates as ``assumption``/``value`` rows to store with its results."""
    forecast = settings.forecast
    hires, hire_months, exits, exit_months = map(
        col, ("hires", "hire_months", "terminations", "exit_months")
    )

    def monthly_rate(total: Column, months: Column) -> Column:
        return _half_even_ratio(total, months, places=2).cast("decimal(20,2)")

    assumptions = {
        "as_of_date": lit(settings.as_of),
        "first_month": lit(f"{forecast.first_month:%Y-%m}"),
        "last_month": lit(
            f"{shift_months(forecast.first_month, forecast.months - 1):%Y-%m}"
        ),
        "headcount_target": lit(forecast.target),
        "lookback_months": lit(forecast.lookback_months),
        "active_headcount": col("current_headcount"),
        "base_monthly_hires": monthly_rate(hires, hire_months),
        "base_monthly_attrition": monthly_rate(exits, exit_months),
        "base_net_monthly_growth": monthly_rate(
            hires * exit_months - exits * hire_months, hire_months * exit_months
        ),
    }
    for scenario in forecast.scenarios:
        assumptions[f"{scenario.column_prefix}_hire_multiplier"] = lit(
            scenario.hire_multiplier
        )
        assumptions[f"{scenario.column_prefix}_attrition_multiplier"] = lit(
            scenario.attrition_multiplier
        )
    wide_df = baseline.select(
        *(value.cast("string").alias(name) for name, value in assumptions.items())
    )
    return wide_df.unpivot([], list(assumptions), "assumption", "value")
