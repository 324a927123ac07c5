"""Job that computes the headcount forecast from warehouse tables."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from hirelake.forecast import company, departments, velocity
from hirelake.plans.parallel import run_concurrently
from hirelake.settings import DEFAULTS, ForecastSettings
from hirelake.sources.lookups import Lookups
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables

log = logging.getLogger(__name__)

# The warehouse tables that the forecast reads.
FORECAST_INPUT_TABLES = ("silver_employees", "silver_jobs", "fact_applications")


def run_forecast(
    warehouse: Warehouse,
    as_of: date | None = None,
    forecast: ForecastSettings | None = None,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Write the forecast tables, log each scenario's gap to the target, and return the monthly projection.

    ``as_of`` defaults to the input tables' as-of date. ``forecast`` sets the horizon, lookback, target and scenarios.
    The measured baseline, scenario comparison, department forecast and assumptions are written to the warehouse's
    ``forecast`` layer.
    """
    settings = (
        DEFAULTS.at(as_of) if as_of else warehouse.settings(FORECAST_INPUT_TABLES)
    )
    forecast = forecast or settings.forecast
    settings = replace(settings, forecast=forecast)
    tables = Tables.from_bronze(
        warehouse, lookups or warehouse.lookups(), settings
    ).reading(warehouse, FORECAST_INPUT_TABLES)
    applications_df = tables.fact_applications
    baseline_df = materialize(
        velocity.company_baseline(tables.silver_employees, applications_df, settings),
        "baseline",
    )
    projection_df = company.project_headcount(baseline_df, forecast)
    department_baseline_df = departments.department_baseline(
        tables.employees_by_hr_department(),
        applications_df,
        tables.silver_jobs,
        tables.lookups.departments,
        settings,
    )
    outputs = {
        "baseline": baseline_df,
        "forecast_scenario_comparison": company.compare_scenarios(
            projection_df, forecast
        ),
        "forecast_by_department": departments.project_departments(
            department_baseline_df, settings
        ),
        "forecast_assumptions": company.build_assumptions(baseline_df, settings),
    }
    with warehouse.transaction(settings.as_of) as txn:
        run_concurrently(
            warehouse.spark,
            outputs,
            lambda name: txn.replace("forecast", name, outputs[name]),
        )
    for scenario_gap in company.target_gap(baseline_df, forecast).take(
        len(forecast.scenarios)
    ):
        log.info(
            "forecast against a target of %d: %s",
            forecast.target,
            scenario_gap.asDict(),
        )
    return projection_df
