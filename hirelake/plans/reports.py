"""Generate the fifteen standard reports from a stored star schema."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirelake.analytics import attrition, funnel, offers, plan_variance, speed, stages
from hirelake.plans.parallel import run_concurrently
from hirelake.schemas import FACTS
from hirelake.settings import Settings
from hirelake.sources.lookups import Lookups
from hirelake.sources.scratch import staged
from hirelake.sources.warehouse import Warehouse
from hirelake.tables import Tables

log = logging.getLogger(__name__)

# The stored tables that the reports read.
REPORT_INPUT_TABLES = (*FACTS, "silver_employees")

# These reports share a single scan of fact_applications.
_FUNNEL_REPORTS: dict[str, Callable[[funnel.FunnelInput], DataFrame]] = {
    "funnel_overall": funnel.overall,
    "funnel_by_department": funnel.by_department,
    "funnel_by_level": funnel.by_level,
    "source_effectiveness": funnel.by_source,
    "source_by_department": funnel.by_department_and_source,
}

_OTHER_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "stage_velocity": lambda t: stages.velocity(t.fact_stage_events),
    "assessment_bottleneck": lambda t: stages.stage_bottlenecks(t.fact_stage_events),
    "time_to_hire_by_department": lambda t: speed.time_to_hire(t.fact_applications),
    "recruiter_scorecard": lambda t: speed.recruiter_scorecard(t.fact_applications),
    "offer_outcomes": lambda t: offers.summarize_outcomes(t.fact_offers),
    "offer_acceptance_by_department": lambda t: offers.acceptance_by_department(
        t.fact_offers
    ),
    "headcount_vs_plan": lambda t: plan_variance.variance_by_department(
        t.fact_headcount
    ),
    "headcount_variance_trend": lambda t: plan_variance.variance_trend(
        t.fact_headcount
    ),
    "attrition_by_department": lambda t: attrition.by_department(
        t.employees_by_hr_department(), t.settings.as_of
    ),
    "attrition_by_tenure": lambda t: attrition.by_tenure(t.silver_employees),
}

REPORTS = (*_FUNNEL_REPORTS, *_OTHER_REPORTS)


def _write_reports(
    tables: Tables, names: Collection[str], txn: Warehouse
) -> dict[str, StructType]:
    """Write the reports concurrently and return their schemas."""
    schemas = {}
    funnel_names = [name for name in names if name in _FUNNEL_REPORTS]

    def write(name: str, report_df: DataFrame) -> None:
        txn.replace("reports", name, report_df)
        schemas[name] = report_df.schema

    def run_report(name: str) -> None:
        if name in _OTHER_REPORTS:
            write(name, _OTHER_REPORTS[name](tables))
        elif len(funnel_names) == 1:
            write(name, _FUNNEL_REPORTS[name](tables.fact_applications))
        elif name == funnel_names[0]:
            with staged(
                funnel.aggregate_funnel_totals(tables.fact_applications),
                "funnel-totals",
            ) as totals_df:
                totals = funnel.PrecomputedTotals(totals_df)
                run_concurrently(
                    tables.spark,
                    funnel_names,
                    lambda report: write(report, _FUNNEL_REPORTS[report](totals)),
                )

    run_concurrently(tables.spark, names, run_report)
    return schemas


def run_reports(
    warehouse: Warehouse,
    names: Collection[str] = REPORTS,
    settings: Settings | None = None,
    lookups: Lookups | None = None,
) -> dict[str, DataFrame]:
    """Write the given reports (all by default) to the warehouse's ``reports`` layer and return the stored tables.

    The reports are replaced atomically. If ``settings`` is omitted, the as-of date of the input tables is used.
    """
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"unknown reports {unknown}; choose from {list(REPORTS)}")
    settings = settings or warehouse.settings(REPORT_INPUT_TABLES)
    tables = Tables.from_bronze(
        warehouse, lookups or warehouse.lookups(), settings
    ).reading(warehouse, REPORT_INPUT_TABLES)
    with warehouse.transaction(settings.as_of) as txn:
        schemas = _write_reports(tables, dict.fromkeys(names), txn)
    for name in names:
        log.info("report written to %s", warehouse.path("reports", name))
    return {name: warehouse.read("reports", name, schemas[name]) for name in names}
