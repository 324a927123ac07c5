"""Validate each application's events against the order of the hiring stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    bool_or,
    call_function,
    col,
    greatest,
    least,
    lit,
    trim,
    when,
    zeroifnull,
)

from hirelake.functions.dates import (
    parse_day_first_date,
    is_ambiguous_date,
    mixed_date,
    parse_month_first_date,
)
from hirelake.functions.text import folded, stage_order, yes_no
from hirelake.operators.sequences import stage_bitmask, with_stage_bounds
from hirelake.operators.skew import lookup_join
from hirelake.sources.lookups import Lookups
from hirelake.sources.scratch import materialize
from hirelake.vocabulary import STAGES

# The stages an application is expected to pass, as (stage, departments, levels). None matches any department or level.
EXPECTED_STAGES = (
    ("Resume Screen", None, None),
    ("Recruiter Screen", None, None),
    ("Hiring Manager Screen", None, None),
    (
        "Technical Assessment",
        ("technology", "data and analytics", "product"),
        ("ic1", "ic2", "ic3"),
    ),
    ("Technical Interview", ("technology", "data and analytics"), ("ic3",)),
    ("Final Panel Interview", None, None),
    ("Reference Check", None, ("ic3", "manager", "senior_manager", "director", "vp")),
    ("Offer", None, None),
    ("Offer Accepted", None, None),
)


def with_sequence_bounds(events_df: DataFrame, applications_df: DataFrame) -> DataFrame:
    """Add ``application_date`` and ``earlier_stage_date`` (the latest date of any earlier stage) to cleaned events."""
    events_df = events_df.withColumn("stage_order", stage_order("to_stage"))
    return with_stage_bounds(
        events_df,
        "event_date",
        applications_df.select("application_id", "application_date"),
    )


def is_out_of_sequence() -> Column:
    """Return whether an event from ``with_sequence_bounds`` predates either bound. Same-day events are valid."""
    return col("event_date") < greatest("application_date", "earlier_stage_date")


def find_sequence_errors(events_df: DataFrame, applications_df: DataFrame) -> DataFrame:
    """Return events dated before their application or before an earlier stage. Dates are not corrected."""
    return (
        with_sequence_bounds(events_df, applications_df)
        .filter(is_out_of_sequence())
        .select(
            "event_id",
            "application_id",
            "to_stage",
            "event_date",
            "application_date",
            "earlier_stage_date",
        )
        .distinct()
        .withColumn("dq_flag", lit("DATE_SEQUENCE_ERROR"))
    )


def _parse_unambiguous_date(column: str) -> Column:
    return when(~is_ambiguous_date(column), mixed_date(column))


def _filter_events_by_application(
    applications_df: DataFrame, raw_events_df: DataFrame
) -> DataFrame:
    return lookup_join(
        raw_events_df,
        applications_df.select("application_id"),
        "application_id",
        "left_semi",
    )


def _materialize_events(raw_events_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Materialize the small subset of events a check needs, so stage orders and dates are computed only once."""
    events_df = lookups.stages.attach(raw_events_df, "to_stage", "stage").select(
        "event_id",
        "application_id",
        stage_order("stage").alias("stage_order"),
        trim("event_date").alias("raw_date"),
        mixed_date("event_date").alias("event_date"),
        is_ambiguous_date("event_date").alias("is_ambiguous"),
    )
    return materialize(events_df, "journeys")


def _resolve_dates(events_df: DataFrame, raw_applications_df: DataFrame) -> DataFrame:
    is_ambiguous = col("is_ambiguous")
    applications_df = raw_applications_df.select(
        "application_id", _parse_unambiguous_date("application_date").alias("applied")
    )
    events_df = events_df.withColumn(
        "certain_date", when(~is_ambiguous, col("event_date"))
    )
    bounded_df = with_stage_bounds(events_df, "certain_date", applications_df).filter(
        is_ambiguous
    )
    bounded_df = bounded_df.select(
        "event_id",
        "application_id",
        "raw_date",
        greatest("applied", "earlier_stage_date").alias("lower_bound"),
        col("later_stage_date").alias("upper_bound"),
    )

    def in_bounds(parsed_date: Column) -> Column:
        return (greatest(parsed_date, "lower_bound") == parsed_date) & (
            least(parsed_date, "upper_bound") == parsed_date
        )

    day_first = col("day_first")
    month_first = col("month_first")
    only_day_first = in_bounds(day_first) & ~in_bounds(month_first)
    only_month_first = in_bounds(month_first) & ~in_bounds(day_first)
    resolution = (
        when(only_day_first, "DAY_FIRST")
        .when(only_month_first, "MONTH_FIRST")
        .otherwise("DATE_AMBIGUOUS")
    )
    resolved_date = when(only_day_first, day_first).when(only_month_first, month_first)
    return (
        bounded_df.distinct()
        .withColumns(
            {
                "day_first": parse_day_first_date("raw_date"),
                "month_first": parse_month_first_date("raw_date"),
            }
        )
        .select(
            *bounded_df.columns,
            resolved_date.alias("event_date"),
            resolution.alias("resolution")
        )
    )


def resolve_ambiguous_dates(
    raw_events_df: DataFrame, raw_applications_df: DataFrame, lookups: Lookups
) -> DataFrame:
    """Resolve each ambiguous event date as day-first or month-first, based on its application's timeline.

    Only unambiguous dates are used as bounds, so no inferred date depends on another. If both interpretations are
    within bounds, or neither is, the event is marked ``DATE_AMBIGUOUS`` and its date is null.
    """
    affected_ids_df = (
        raw_events_df.filter(is_ambiguous_date("event_date"))
        .select("application_id")
        .distinct()
    )
    affected_ids_df = materialize(affected_ids_df, "ambiguous-applications")
    # The semi join drops events with a null application_id, so add them back to keep them in the output.
    null_key_df = raw_events_df.filter(col("application_id").isNull())
    events_df = _materialize_events(
        _filter_events_by_application(affected_ids_df, raw_events_df).unionByName(
            null_key_df
        ),
        lookups,
    )
    return _resolve_dates(
        events_df,
        raw_applications_df.join(affected_ids_df, "application_id", "left_semi"),
    )


def find_hires_with_suspect_dates(
    raw_events_df: DataFrame, raw_applications_df: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the ``application_id`` of each hire with an out-of-sequence event or an unresolved event date."""
    hires_df = raw_applications_df.filter(yes_no("hired"))
    events_df = _materialize_events(
        _filter_events_by_application(hires_df, raw_events_df), lookups
    )
    application_dates_df = hires_df.select(
        "application_id", mixed_date("application_date").alias("application_date")
    )
    out_of_sequence_df = with_stage_bounds(
        events_df, "event_date", application_dates_df
    ).filter(is_out_of_sequence())
    unresolved_df = _resolve_dates(events_df, hires_df).filter(
        col("event_date").isNull()
    )
    return (
        out_of_sequence_df.select("application_id")
        .union(unresolved_df.select("application_id"))
        .distinct()
    )


def _expected_stage_bitmask() -> Column:
    department = folded("department")
    level = folded("job_level")
    expected_mask = lit(0)
    for stage, departments, levels in EXPECTED_STAGES:
        is_expected = lit(True)
        if departments:
            is_expected &= department.isin(*departments)
        if levels:
            is_expected &= level.isin(*levels)
        expected_mask += when(is_expected, 1 << STAGES.index(stage)).otherwise(0)
    return expected_mask


def detect_stage_skips(context_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return each application's stage skip flag, furthest stage, and count of expected stages that were not logged.

    The skip flag is also set for normal non-technical applications, so ``missing_stages`` counts only the stages
    expected for the job's department and level.
    """
    order = col("stage_order")
    progress_df = (
        events_df.withColumn("stage_order", stage_order("to_stage"))
        .groupBy("application_id")
        .agg(
            bool_or(col("dq_stage_skip_flag") != "").alias("skipped"),
            F.max(order).alias("furthest_stage"),
            stage_bitmask(order).alias("logged"),
        )
    )
    expected_df = context_df.select(
        "application_id", _expected_stage_bitmask().alias("expected")
    )
    passed_mask = call_function("shiftleft", lit(1), col("furthest_stage")) - 1
    missing_mask = (
        col("expected").bitwiseAND(passed_mask).bitwiseAND(bitwise_not("logged"))
    )
    return expected_df.join(progress_df, "application_id", "left").select(
        "application_id",
        col("skipped").eqNullSafe(True).alias("has_stage_skip"),
        "furthest_stage",
        zeroifnull(bit_count(missing_mask)).alias("missing_stages"),
    )
