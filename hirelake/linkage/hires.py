"""Reconciliation of hires in the applicant tracking system (ATS) with employees in the HR system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, least, lit, when

from hirelake.analytics.stages import milestone_dates
from hirelake.functions.text import folded
from hirelake.operators.nearest import with_nearest_anchors
from hirelake.operators.relational import first_per_key, union_all
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import materialize


def recorded_hires(
    applications: DataFrame, offers: DataFrame, jobs: DataFrame, events: DataFrame
) -> DataFrame:
    """Return hired applications with candidate, latest acceptance date (``day``), start date, department and level."""
    accepted = offers.filter(col("offer_status") == "accepted").groupBy(
        "application_id"
    )
    start_dates = milestone_dates(applications, events).select(
        "application_id", "hired_date"
    )
    hired = applications.filter("hired").select(
        "application_id", "candidate_id", "job_id"
    )
    hires = hired.join(
        accepted.agg(F.max("accepted_date").alias("day")), "application_id", "left"
    )
    job_attrs = jobs.select("job_id", *map(folded, ("department", "job_level")))
    job_attrs = job_attrs.toDF("job_id", "hire_department", "hire_level")
    return lookup_join(
        hires.join(start_dates, "application_id"), job_attrs, "job_id", keys_like=hired
    ).drop("job_id")


def _match_employees_to_hires(
    employees: DataFrame, links: DataFrame, hires: DataFrame
) -> DataFrame:
    """Match each employee to their candidate's hire, if any, whose acceptance date is nearest their hire date."""
    recovered = links.filter(col("link_status") == "CONFIRMED").select(
        "employee_id", "candidate_id"
    )
    staff = employees.join(recovered, "employee_id", "left").select(
        "employee_id",
        coalesce("ats_candidate_id", "candidate_id").alias("candidate_id"),
        col("hire_date").alias("day"),
        "start_date",
        "pre_ats",
        folded("department_canonical").alias("department"),
        folded("job_level").alias("level"),
    )
    matched = with_nearest_anchors(
        materialize(staff, "linked-staff"),
        hires,
        "candidate_id",
        "day",
        "application_id",
    )
    nearest = least("before", "after")
    hire_id = coalesce(nearest["anchor"], "lowest_anchor").alias("application_id")
    return matched.select(
        *staff.columns, hire_id, nearest["gap_days"].alias("gap_days")
    ).drop("candidate_id", "day")


def reconcile_hires(
    hires: DataFrame, employees: DataFrame, links: DataFrame
) -> DataFrame:
    """Reconcile hires with employees, returning one row per matched pair and per unmatched record on either side.

    Employees are joined on their recorded candidate ID, falling back to a confirmed recovered link. If several match
    one hire, the nearest by date is ``MATCHED`` and the rest are ``EXTRA_EMPLOYEE``. An unmatched hire is
    ``NO_EMPLOYEE``, and an unmatched employee is ``NO_HIRE`` unless they predate the ATS. Pairs include mismatch
    flags for department, level and start date, which are null if the value is missing in either system.
    """
    hires = materialize(hires, "recorded-hires")
    staff = materialize(
        _match_employees_to_hires(employees, links, hires), "paired-staff"
    )
    pairs = staff.filter(col("application_id").isNotNull())
    nearest = first_per_key(
        pairs, "application_id", [asc_nulls_last("gap_days"), "employee_id"]
    )
    hires = hires.join(
        nearest.select("application_id", col("employee_id").alias("match")),
        "application_id",
        "left",
    )
    compared = lookup_join(pairs, hires, "application_id", "inner").select(
        "application_id",
        "employee_id",
        when(col("employee_id") == col("match"), "MATCHED")
        .otherwise("EXTRA_EMPLOYEE")
        .alias("finding"),
        "gap_days",
        (col("department") != col("hire_department")).alias("department_differs"),
        (col("level") != col("hire_level")).alias("level_differs"),
        (col("start_date") != col("hired_date")).alias("start_differs"),
    )
    ats_only = hires.filter(col("match").isNull()).select(
        "application_id", lit("NO_EMPLOYEE").alias("finding")
    )
    hr_only = staff.filter(col("application_id").isNull() & ~col("pre_ats"))
    return union_all(
        [
            compared,
            ats_only,
            hr_only.select("employee_id", lit("NO_HIRE").alias("finding")),
        ]
    )
