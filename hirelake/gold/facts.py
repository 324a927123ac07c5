"""Builders for the four fact tables, derived from silver tables and dimensions.

Spark cannot eliminate a left join just because its columns are unused, so enrichment-only inputs are optional.
Reports computed directly from the exports pass only the inputs they need; persisted fact tables use all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, datediff, lit, when

from hirelake.functions.dates import date_key, quarter_start
from hirelake.functions.measures import percent
from hirelake.functions.text import position_in
from hirelake.operators.relational import first_per_key, union_all
from hirelake.operators.sequences import with_days_to_next
from hirelake.operators.skew import fan_out_join, lookup_join
from hirelake.settings import DEFAULTS, Settings

# Status priority for deduplicating an application's offers, highest first. Any other status ranks last.
OFFER_PRECEDENCE = ("accepted", "declined", "rescinded")

_JOB_CONTEXT_COLUMNS = (
    "department",
    "department_key",
    "job_title",
    "job_level",
    "recruiter_id",
    "hiring_manager_id",
)


def _calendar_key(date_col: str, settings: Settings) -> Column:
    return date_key(col(date_col), settings.calendar_start, settings.calendar_end)


def _rename_key_columns(applications: DataFrame) -> DataFrame:
    column_mapping = {
        "candidate_id": "candidate_key",
        "job_id": "job_key",
        "source": "source_name",
    }
    return applications.withColumnsRenamed(column_mapping)


def _select_job_context(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        "job_key", *(name for name in _JOB_CONTEXT_COLUMNS if name in jobs.columns)
    )


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Keep one offer per application, ranked by status precedence and then by lowest offer ID."""
    order_by = [
        position_in("offer_status", OFFER_PRECEDENCE).asc_nulls_last(),
        "offer_id",
    ]
    return first_per_key(
        offers.filter(col("application_id").isNotNull()), "application_id", order_by
    )


def mean_ratings(reviews: DataFrame) -> DataFrame:
    """Compute ``avg_performance_rating`` per employee, so hires are weighted equally regardless of review count."""
    return reviews.groupBy("employee_id").agg(
        avg("rating").alias("avg_performance_rating")
    )


def application_context(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per application with its outcome and job attributes. Attributes are all null for unknown jobs."""
    outcomes = applications.select(
        "application_id", "job_id", col("hired").alias("application_hired")
    )
    return lookup_join(
        outcomes,
        _select_job_context(jobs).withColumn("job_id", col("job_key")),
        "job_id",
    ).drop("job_id")


def _with_best_offer(applications: DataFrame, offers: DataFrame) -> DataFrame:
    offer_cols = (
        "offer_date",
        "offer_amount",
        "offer_currency",
        "offer_status",
        "equity_offered",
    )
    df = applications.join(
        deduplicate_offers(offers).select("application_id", *offer_cols),
        "application_id",
        "left",
    )
    return df.withColumn("days_to_offer", datediff("offer_date", "application_date"))


def _employees_by_candidate(employees: DataFrame) -> DataFrame:
    return employees.select(
        "employee_id",
        col("ats_candidate_id").alias("candidate_key"),
        col("start_date").alias("hired_date"),
    )


def build_application_facts(
    applications: DataFrame,
    employees: DataFrame,
    *,
    reviews: DataFrame | None = None,
    offers: DataFrame | None = None,
    jobs: DataFrame | None = None,
    sources: DataFrame | None = None,
    hires_only: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the application fact table, with one row per application.

    A hired application fans out to one row per employee if several employees reference its candidate.
    ``hired_date`` is the employee's start date. ``pre_ats`` is always false, since employees who predate the
    applicant tracking system (ATS) have no candidate ID to join on.
    """
    applications = _rename_key_columns(
        applications.filter("hired") if hires_only else applications
    )
    with_offers = (
        applications if offers is None else _with_best_offer(applications, offers)
    )
    # Only hires can match an employee, so the remaining applications (most of the table) skip this shuffle.
    staff = _employees_by_candidate(employees)
    rated_staff = (
        staff
        if reviews is None
        else staff.join(mean_ratings(reviews), "employee_id", "left")
    )
    facts = fan_out_join(
        with_offers.filter("hired"),
        rated_staff,
        "candidate_key",
        applications.filter("hired"),
        staff,
    )
    if not hires_only:
        facts = union_all([with_offers.filter(~col("hired")), facts])
    if jobs is not None:
        facts = lookup_join(
            facts, _select_job_context(jobs), "job_key", keys_like=applications
        )
    if sources is not None:
        facts = lookup_join(facts, sources, "source_name", keys_like=applications)
    return facts.withColumns(
        {
            "days_to_hire": datediff("hired_date", "application_date"),
            "application_date_key": _calendar_key("application_date", settings),
            "hired_date_key": _calendar_key("hired_date", settings),
            "pre_ats": lit(False),
        }
    )


def is_unflagged() -> Column:
    """Check whether a stage event has no data quality flags."""
    return (col("dq_date_sequence_flag") == "") & (col("dq_stage_skip_flag") == "")


def build_stage_facts(
    events: DataFrame, context: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the stage event fact table, adding ``days_in_stage`` and any ``context`` columns.

    ``days_in_stage`` is the number of days until the application's next event. It is null for a flagged event,
    but that event still ends the preceding stage.
    """
    return (
        with_days_to_next(events, context)
        .withColumn("days_in_stage", when(is_unflagged(), col("days_to_next")))
        .withColumn("event_date_key", _calendar_key("event_date", settings))
        .drop("days_to_next")
    )


def build_offer_facts(
    offers: DataFrame,
    applications: DataFrame,
    jobs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the offer fact table with job attributes, ``days_to_accept`` (may be negative) and ``is_accepted``."""
    applications = _rename_key_columns(applications).select(
        "application_id", "candidate_key", "job_key"
    )
    facts = lookup_join(offers, applications, "application_id")
    return lookup_join(
        facts, _select_job_context(jobs), "job_key", keys_like=applications
    ).withColumns(
        {
            "offer_date_key": _calendar_key("offer_date", settings),
            "accepted_date_key": _calendar_key("accepted_date", settings),
            "days_to_accept": datediff("accepted_date", "offer_date"),
            "is_accepted": col("offer_status").eqNullSafe("accepted"),
        }
    )


def build_plan_facts(plan: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the headcount fact table: actual vs. total approved headcount per plan row, dated by quarter start."""
    approved = col("headcount_total_approved")
    variance = col("headcount_actual") - approved
    facts = plan.withColumnRenamed("department", "finance_department").withColumns(
        {
            "headcount_variance": variance,
            "headcount_variance_pct": when(approved > 0, percent(variance, approved)),
            "quarter_start_date": quarter_start("quarter"),
        }
    )
    return facts.withColumn(
        "quarter_date_key", _calendar_key("quarter_start_date", settings)
    )
