"""Count the records affected by each known issue in the data quality issue register."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from hirelake.functions.dates import iso_date
from hirelake.functions.measures import percent
from hirelake.functions.text import matches_code
from hirelake.operators.relational import union_all
from hirelake.quality.chronology import is_out_of_sequence, with_sequence_bounds
from hirelake.settings import DEFAULTS, Settings
from hirelake.silver import finance, people, recruiting
from hirelake.sources.lookups import Lookups
from hirelake.vocabulary import UNRECORDED_REJECTION_REASON


def _is_flagged(flag_column: str) -> Column:
    return col(flag_column) != ""


def _was_changed(column: str) -> Column:
    return ~col(column).eqNullSafe(col(f"raw_{column}"))


def _was_missing(column: str) -> Column:
    return col(f"raw_{column}").isNull()


def _count_affected_rows(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    affected_counts = (
        count_if(condition).alias(code) for code, condition in conditions.items()
    )
    counts_df = df.agg(count("*").alias("total_rows"), *affected_counts)
    return counts_df.unpivot(
        "total_rows", list(conditions), "issue_code", "affected_rows"
    )


def count_issues(
    read_raw: Callable[[str], DataFrame],
    lookups: Lookups,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the affected and total row counts for each issue code. ``read_raw`` returns an export by name.

    The relevant columns are copied to ``raw_*`` columns before cleaning, so raw and cleaned values can be compared
    within the same row without a join.
    """

    def read_with_raw_columns(table: str, *columns: str) -> DataFrame:
        return read_raw(table).withColumns(
            {f"raw_{column}": col(column) for column in columns}
        )

    applications_df = recruiting.clean_applications(
        read_with_raw_columns("applications", "source", "application_date"), lookups
    )
    events_df = recruiting.clean_stage_events(
        read_with_raw_columns("stage_events", "from_stage", "to_stage"), lookups
    )
    employees_df = read_with_raw_columns(
        "employees",
        "ats_candidate_id",
        "termination_reason",
        "location_city",
        "location_country",
    )
    is_department_renamed = ~col("department_canonical").eqNullSafe(col("department"))
    issue_counts = [
        _count_affected_rows(
            with_sequence_bounds(events_df, applications_df),
            {
                "ATS-01": _was_changed("from_stage") | _was_changed("to_stage"),
                "ATS-06": is_out_of_sequence(),
                "ATS-08": col("rejection_reason") == UNRECORDED_REJECTION_REASON,
                "ATS-09": _is_flagged("dq_stage_skip_flag"),
            },
        ),
        _count_affected_rows(
            applications_df,
            {
                "ATS-02": iso_date("raw_application_date").isNull()
                & col("application_date").isNotNull(),
                "ATS-05": _was_changed("source"),
            },
        ),
        _count_affected_rows(
            read_raw("offers"), {"ATS-03": ~col("offer_amount").rlike(r"^[0-9]+\z")}
        ),
        _count_affected_rows(
            recruiting.clean_candidates(read_raw("candidates")),
            {"ATS-04": _is_flagged("dq_duplicate_flag")},
        ),
        _count_affected_rows(
            recruiting.clean_jobs(read_raw("job_requisitions"), settings),
            {"ATS-07": _is_flagged("dq_unclosed_flag")},
        ),
        _count_affected_rows(
            people.clean_employees(employees_df, lookups, settings),
            {
                "HRIS-01": _is_flagged("salary_dq_flag"),
                "HRIS-02": is_department_renamed,
                "HRIS-03": _was_missing("ats_candidate_id"),
                "HRIS-04": col("pre_ats"),
                "HRIS-05": matches_code("status", "terminated")
                & _was_missing("termination_reason"),
                "HRIS-06": col("is_remote")
                | _was_missing("location_city")
                | _was_missing("location_country"),
            },
        ),
        _count_affected_rows(
            finance.clean_headcount_plan(read_raw("headcount_plan"), lookups, settings),
            {
                "PLAN-01": is_department_renamed,
                "PLAN-02": _is_flagged("dq_plan_flag"),
                "PLAN-03": col("headcount_emergency_approved") > 0,
            },
        ),
    ]
    affected_pct = percent(col("affected_rows"), col("total_rows")).alias(
        "affected_pct"
    )
    return union_all(issue_counts).select(
        "issue_code", "affected_rows", "total_rows", affected_pct
    )
