"""Time-in-stage, dropout and outcome metrics for the hiring funnel."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    datediff,
    desc,
    explode,
    ifnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from hirelake.functions.dates import working_days
from hirelake.functions.measures import percent, ratio, rounded_percent
from hirelake.functions.text import constant_map, folded, matches_code, stage_order
from hirelake.gold.facts import is_unflagged
from hirelake.operators.durations import DayHistogram
from hirelake.operators.markov import absorption_probabilities
from hirelake.operators.sequences import has_stage, stage_bitmask
from hirelake.operators.skew import lookup_join
from hirelake.sources.lookups import Lookups
from hirelake.sources.scratch import materialize
from hirelake.vocabulary import (
    STAGE_SLA_DAYS,
    ASSESSMENT_STAGE,
    STAGES,
    UNRECORDED_REJECTION_REASON,
    WORKING_DAY_STAGES,
)

# Point-in-time stages, as opposed to steps that the hiring team works through.
_MILESTONE_STAGES = ("Applied", "Offer Accepted", "Hired")


def is_valid_dwell(max_days: int = 59) -> Column:
    """Return whether a stage transition is unflagged and its time in stage is between 0 and ``max_days``."""
    return col("days_in_stage").between(0, max_days) & is_unflagged()


def velocity(transitions: DataFrame) -> DataFrame:
    """Summarize days spent in each non-milestone stage, slowest first."""
    valid_transitions = transitions.filter(
        is_valid_dwell() & ~col("to_stage").isin(*_MILESTONE_STAGES)
    )
    histogram = DayHistogram(
        valid_transitions.withColumnRenamed("to_stage", "stage"),
        ["stage"],
        col("days_in_stage"),
    )
    return histogram.groups.agg(
        histogram.count().alias("total_events"),
        histogram.mean(places=1).alias("avg_days_in_stage"),
        histogram.quantile(0.5).alias("median_days"),
        histogram.min().alias("min_days"),
        histogram.max().alias("max_days"),
        histogram.stdev(places=1).alias("stdev_days"),
    ).orderBy(desc("avg_days_in_stage"))


def stage_bottlenecks(
    transitions: DataFrame, stage: str = ASSESSMENT_STAGE, target_days: int = 7
) -> DataFrame:
    """Summarize days spent in one stage and how often they exceeded the target per department, slowest first."""
    stage_transitions = transitions.filter(
        (col("to_stage") == stage) & is_valid_dwell()
    )
    histogram = DayHistogram(stage_transitions, ["department"], col("days_in_stage"))
    over_target_count = histogram.count_over(target_days)
    return histogram.groups.agg(
        histogram.count().alias("assessments"),
        histogram.mean(places=1).alias("avg_days"),
        histogram.min().alias("min_days"),
        histogram.max().alias("max_days"),
        histogram.stdev(places=1).alias("stdev_days"),
        over_target_count.alias(f"over_{target_days}_days"),
        rounded_percent(over_target_count, histogram.count()).alias(
            f"pct_over_{target_days}_days"
        ),
    ).orderBy(desc("avg_days"))


def dwell_profile(transitions: DataFrame) -> DataFrame:
    """Summarize uncapped days in stage per stage, and per department for the technical assessment, in one pass."""
    days = col("days_in_stage")
    is_assessment = col("to_stage") == ASSESSMENT_STAGE
    partial_aggregates = (
        transitions.filter(days.isNotNull())
        .groupBy("to_stage", when(is_assessment, col("department")).alias("department"))
        .agg(
            F.count("*").alias("events"),
            F.sum(days).alias("days"),
            F.max(days).alias("longest"),
        )
    )
    scopes = when(is_assessment, lit(["stage", "assessment"])).otherwise(lit(["stage"]))
    group_name = when(col("scope") == "stage", col("to_stage")).otherwise(
        col("department")
    )
    return (
        partial_aggregates.withColumn("scope", explode(scopes))
        .groupBy("scope", group_name.alias("group_name"))
        .agg(
            F.sum("events").alias("total_events"),
            ratio(F.sum("days"), F.sum("events")).alias("avg_days_in_stage"),
            F.max("longest").alias("max_days_in_stage"),
        )
    )


def dropout_by_stage(events: DataFrame) -> DataFrame:
    """Count the distinct applications that entered each ordered stage and that dropped out there.

    Each application is first aggregated into three stage bitmasks, which avoids four distinct counts per stage.
    """
    stage_index = col("stage_order")
    event_type = col("kind")
    application_masks = (
        events.filter(col("application_id").isNotNull())
        .select(
            "application_id",
            stage_order("to_stage").alias("stage_order"),
            folded("event_type").alias("kind"),
        )
        .groupBy("application_id")
        .agg(
            stage_bitmask(stage_index).alias("entered"),
            stage_bitmask(when(event_type == "rejected", stage_index)).alias(
                "rejected"
            ),
            stage_bitmask(when(event_type == "withdrawn", stage_index)).alias(
                "withdrawn"
            ),
        )
    )
    mask_counts = application_masks.groupBy("entered", "rejected", "withdrawn").count()
    # A zero-count placeholder row keeps every stage in the report when the event log is empty.
    placeholder_row = events.sparkSession.range(1, numPartitions=1).toDF("count")
    per_stage = mask_counts.unionByName(
        placeholder_row, allowMissingColumns=True
    ).select("*", posexplode(lit(list(STAGES))).alias("stage_order", "stage"))
    entered, rejected, withdrawn = (
        has_stage(mask, stage_index) for mask in ("entered", "rejected", "withdrawn")
    )
    conditions = {
        "entered": entered,
        "rejected": rejected,
        "withdrawn": withdrawn,
        "exited": rejected | withdrawn,
    }
    counts = per_stage.groupBy("stage", "stage_order").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return counts.withColumn(
        "dropout_pct", percent(col("exited"), col("entered"))
    ).orderBy("stage_order")


def rejection_reasons(events: DataFrame) -> DataFrame:
    """Return each reason's share of its stage's recorded rejections, with the stage's count of unrecorded ones."""
    rejections = events.filter(matches_code("event_type", "rejected")).select(
        "event_id", col("to_stage").alias("stage"), "rejection_reason"
    )
    reason_counts = (
        rejections.distinct()
        .groupBy("rejection_reason", "stage")
        .agg(F.count("*").alias("rejections"))
    )
    is_recorded = col("rejection_reason") != UNRECORDED_REJECTION_REASON
    count = col("rejections")
    # Reasons are free text and may have high cardinality per stage, so join the totals instead of using a window.
    reason_counts = materialize(
        reason_counts.withColumn("stage_key", to_json(struct("stage"))),
        "rejection-reasons",
    )
    stage_totals = reason_counts.groupBy("stage_key").agg(
        F.sum(when(is_recorded, count)).alias("recorded"),
        F.sum(when(is_recorded, 0).otherwise(count)).alias("stage_unrecorded"),
    )
    return lookup_join(
        reason_counts.filter(is_recorded), stage_totals, "stage_key"
    ).select(
        "stage",
        "rejection_reason",
        "rejections",
        percent(count, col("recorded")).alias("pct_of_recorded"),
        "stage_unrecorded",
    )


def milestone_dates(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Return the earliest offer, acceptance and start dates for each hired application."""
    milestones = {
        "Offer": "offer_date",
        "Offer Accepted": "accepted_date",
        "Hired": "hired_date",
    }
    stage = col("to_stage")
    event_date = col("event_date")
    first_dates = (
        events.filter(stage.isin(*milestones))
        .groupBy("application_id")
        .agg(
            *(
                F.min(when(stage == name, event_date)).alias(column)
                for name, column in milestones.items()
            )
        )
    )
    hires = applications.filter("hired").select("application_id", "application_date")
    return hires.join(first_dates, "application_id", "left")


def _with_outcome(
    applications: DataFrame, offers: DataFrame, jobs: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add the ``outcome`` (null while in progress), the normalized ``stage`` and the columns of ``jobs``."""
    status = col("offer_status")
    offer_responses = offers.filter(status.isin("accepted", "declined"))
    declined_flags = offer_responses.groupBy("application_id").agg(
        bool_and(status == "declined").alias("declined")
    )
    enriched = lookup_join(applications, jobs, "job_id").join(
        declined_flags, "application_id", "left"
    )
    outcome = (
        when(col("hired"), "Hired")
        .when(col("declined"), "Offer Declined")
        .when(col("withdrawn"), "Withdrawn")
        .when(col("rejected"), "Rejected")
        .when(col("status") == "cancelled", "Role Cancelled")
    )
    return lookups.stages.attach(enriched, "current_stage", "stage").withColumn(
        "outcome", outcome
    )


def terminal_outcomes(
    applications: DataFrame, offers: DataFrame, jobs: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return each application's outcome and, for a rejection, the stage at which it occurred."""
    cancelled_jobs = jobs.filter(col("status") == "cancelled").select(
        "job_id", "status"
    )
    stage = col("stage")
    in_selection = stage.isin(
        *STAGES[STAGES.index("Resume Screen") : STAGES.index("Offer")]
    )
    short_name = when(stage == "Final Panel Interview", "Final Panel").otherwise(stage)
    rejection_label = when(
        (col("outcome") == "Rejected") & in_selection,
        concat(lit("Rejected — "), short_name),
    )
    return _with_outcome(applications, offers, cancelled_jobs, lookups).select(
        "application_id",
        ifnull("outcome", lit("In Progress")).alias("outcome"),
        coalesce(rejection_label, "outcome").alias("terminal_stage"),
    )


def find_stalled_applications(
    applications: DataFrame,
    offers: DataFrame,
    jobs: DataFrame,
    lookups: Lookups,
    as_of: date,
) -> DataFrame:
    """Return in-progress applications that have exceeded their stage SLA, with their recruiter and hiring manager."""
    open_applications = applications.filter(
        ~(col("hired") | col("rejected") | col("withdrawn"))
    )
    job_owners = jobs.select("job_id", "status", "recruiter_id", "hiring_manager_id")
    stage = col("stage")
    stage_date = col("current_stage_date")
    as_of_date = lit(as_of)
    waited_days = when(
        stage.isin(*WORKING_DAY_STAGES), working_days(stage_date, as_of_date)
    ).otherwise(datediff(as_of_date, stage_date))
    return (
        _with_outcome(open_applications, offers, job_owners, lookups)
        .filter(col("outcome").isNull())
        .select(
            "application_id",
            "job_id",
            "recruiter_id",
            "hiring_manager_id",
            stage,
            stage_date,
        )
        .withColumns(
            {
                "waited_days": waited_days,
                "allowed_days": constant_map(STAGE_SLA_DAYS, "int")[stage],
            }
        )
        .filter(col("waited_days") > col("allowed_days"))
    )


def hire_probability(events: DataFrame, application_context: DataFrame) -> DataFrame:
    """Estimate the hire probability per department and stage from a Markov chain of the observed transitions."""
    hired_state = STAGES.index("Hired")
    event_type = folded("event_type")
    from_state = stage_order("from_stage")
    to_state = stage_order("to_stage")
    is_exit = event_type.isin("rejected", "withdrawn")
    is_advance = (event_type == "advanced") & (to_state != from_state)
    transitions = events.filter(
        (is_exit | is_advance) & (from_state < hired_state)
    ).select(
        "event_id",
        "application_id",
        from_state.alias("state"),
        when(~is_exit, to_state).alias("target"),
    )
    departments = application_context.filter(col("department").isNotNull()).select(
        "application_id", "department"
    )
    transitions = lookup_join(
        transitions.distinct(), departments, "application_id", "inner", keys_like=events
    )
    return absorption_probabilities(
        transitions, "department", states=hired_state
    ).select(
        "department",
        lit(list(STAGES))[col("state")].alias("stage"),
        "moves",
        col("probability").alias("hire_probability"),
    )
