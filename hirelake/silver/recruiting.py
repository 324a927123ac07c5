"""Clean the applicant-tracking exports: requisitions, candidates, applications, stage events and offers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, trim, when

from hirelake.functions.dates import iso_date, mixed_date
from hirelake.functions.numbers import typed_amount, whole_number
from hirelake.functions.text import (
    NULL_TOKENS,
    dq_flag,
    folded,
    matches_code,
    stage_order,
    yes_no,
)
from hirelake.operators.relational import may_have_duplicate_key, union_all
from hirelake.operators.skew import is_small, lookup_join
from hirelake.settings import DEFAULTS, Settings
from hirelake.sources.lookups import Lookups
from hirelake.vocabulary import OTHER_SOURCE, UNRECORDED_REJECTION_REASON


def clean_jobs(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse requisition columns and flag requisitions open for more than ``settings.stale_job_days``."""
    date_columns = (
        "requisition_open_date",
        "requisition_close_date",
        "target_fill_date",
    )
    jobs_df = raw_df.withColumns(
        {name: iso_date(name) for name in date_columns}
        | {
            "headcount_approved": whole_number("headcount_approved"),
            "status": folded("status"),
        }
    )
    stale_before = settings.as_of - timedelta(days=settings.stale_job_days)
    is_stale = (col("status") == "open") & (col("requisition_open_date") < stale_before)
    return jobs_df.withColumn(
        "dq_unclosed_flag", dq_flag(is_stale, "POSSIBLY_UNCLOSED")
    )


def parse_candidates(raw_df: DataFrame) -> DataFrame:
    """Normalize the email and parse the creation date."""
    return raw_df.withColumns(
        {"email": folded("email"), "created_date": iso_date("created_date")}
    )


def flag_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Set ``dq_duplicate_flag`` on every row whose non-null key occurs more than once, without deduplicating.

    For large tables, only rows that may have a duplicate key are shuffled and compared.
    """

    def join_duplicate_counts(subset_df: DataFrame) -> DataFrame:
        counts_df = (
            subset_df.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(count("*").alias("_copies"))
        )
        return lookup_join(
            subset_df, counts_df.filter(col("_copies") > 1), key, keys_like=df
        )

    if is_small(df):
        joined_df = join_duplicate_counts(df)
    else:
        may_be_duplicate = may_have_duplicate_key(df, key)
        joined_df = union_all(
            [
                join_duplicate_counts(df.filter(may_be_duplicate)),
                df.filter(~may_be_duplicate),
            ]
        )
    is_duplicate = col("_copies").isNotNull()
    return joined_df.select(
        *df.columns,
        dq_flag(is_duplicate, "PROBABLE_DUPLICATE").alias("dq_duplicate_flag")
    )


def clean_candidates(raw_df: DataFrame) -> DataFrame:
    """Parse candidate records and flag duplicate emails."""
    return flag_duplicates(parse_candidates(raw_df), "email")


def parse_applications(raw_df: DataFrame) -> DataFrame:
    """Parse the two mixed-format dates and the three outcome flags."""
    return raw_df.withColumns(
        {name: mixed_date(name) for name in ("application_date", "current_stage_date")}
        | {name: yes_no(name) for name in ("hired", "rejected", "withdrawn")}
    )


def canonicalize_sources(applications_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Map source aliases to canonical names. Unknown and missing sources become ``Other``."""
    return lookups.sources.translate(applications_df, "source", default=OTHER_SOURCE)


def clean_applications(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Standardize application sources, dates and outcomes."""
    return canonicalize_sources(parse_applications(raw_df), lookups)


def canonicalize_stages(events_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Map ``from_stage`` and ``to_stage`` aliases to canonical names. Unknown stages are only trimmed."""
    return lookups.stages.translate(
        lookups.stages.translate(events_df, "from_stage"), "to_stage"
    )


def _fill_rejection_reason() -> Column:
    reason = col("rejection_reason")
    is_missing = reason.isNull() | trim(reason).isin(*NULL_TOKENS)
    return when(
        matches_code("event_type", "rejected") & is_missing, UNRECORDED_REJECTION_REASON
    ).otherwise(reason)


def clean_stage_events(
    raw_df: DataFrame, lookups: Lookups, max_step: int = 2
) -> DataFrame:
    """Standardize stage events, fill missing rejection reasons and flag advances of more than ``max_step`` stages.

    All rules are row-level, so this needs no shuffle and also works on a streaming DataFrame.
    ``dq_date_sequence_flag`` is always empty, because events sorted by date cannot be out of date order; see
    ``quality.chronology`` for the check against stage order.
    """
    step = stage_order("to_stage") - stage_order("from_stage")
    return canonicalize_stages(raw_df, lookups).withColumns(
        {
            "event_date": mixed_date("event_date"),
            "rejection_reason": _fill_rejection_reason(),
            "dq_date_sequence_flag": lit(""),
            "dq_stage_skip_flag": dq_flag(step > max_step, "STAGE_SKIP_DETECTED"),
        }
    )


def clean_offers(raw_df: DataFrame) -> DataFrame:
    """Parse manually entered amounts, dates, status and equity, and flag non-null amounts that fail to parse."""
    offers_df = raw_df.withColumn("_amount", typed_amount("offer_amount"))
    is_unparseable = col("offer_amount").isNotNull() & col("_amount").isNull()
    return offers_df.withColumns(
        {
            "offer_amount": col("_amount"),
            "offer_date": mixed_date("offer_date"),
            "accepted_date": mixed_date("accepted_date"),
            "equity_offered": yes_no("equity_offered"),
            "offer_status": folded("offer_status"),
            "dq_amount_flag": dq_flag(is_unparseable, "AMOUNT_PARSE_ERROR"),
        }
    ).drop("_amount")
