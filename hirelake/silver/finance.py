"""Silver transformations for the finance department's headcount plan."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from hirelake.functions.numbers import spreadsheet_count
from hirelake.functions.text import dq_flag, folded
from hirelake.settings import DEFAULTS, EmergencyApproval, Settings
from hirelake.sources.lookups import Lookups


def _emergency_headcount(approvals: Iterable[EmergencyApproval]) -> Column:
    headcount = lit(0)
    for approval in approvals:
        same_department = folded("department") == folded(lit(approval.department))
        same_quarter = folded("quarter") == folded(lit(approval.quarter))
        headcount += when(same_department & same_quarter, approval.heads).otherwise(0)
    return headcount


def parse_headcount_plan(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the headcounts, add emergency approvals and flag plans that were never submitted.

    A missing approval stays null and is never treated as zero. Unparseable text such as ``tbd`` also becomes null,
    but is not flagged, because a value was submitted.
    """
    plan = raw_df.withColumns(
        {
            "dq_plan_flag": dq_flag(
                col("headcount_approved").isNull(), "PLAN_NOT_SUBMITTED"
            ),
            "headcount_approved": spreadsheet_count("headcount_approved"),
            "headcount_actual": spreadsheet_count("headcount_actual"),
            "headcount_emergency_approved": _emergency_headcount(
                settings.emergency_approvals
            ),
        }
    )
    total_approved = col("headcount_approved") + col("headcount_emergency_approved")
    return plan.withColumn("headcount_total_approved", total_approved)


def clean_headcount_plan(
    raw_df: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the plan and map each finance department to the canonical departments it covers."""
    plan = parse_headcount_plan(raw_df, settings)
    return lookups.finance_to_canonical.translate(
        plan, "department", into="department_canonical"
    )
