"""Corrections that rely on another table or a heuristic. Each returns both the original and the corrected value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, zeroifnull

from hirelake.functions.numbers import money
from hirelake.functions.text import constant_map, dq_flag, folded, matches_code
from hirelake.operators.skew import lookup_join
from hirelake.silver.people import ANNUAL_SALARY_TYPE, clean_locations
from hirelake.silver.recruiting import canonicalize_sources
from hirelake.sources.lookups import Lookups

# The canonical source for a plain "LinkedIn" value, and the subtypes that indicate a different channel.
GENERIC_LINKEDIN = "LinkedIn Organic"
LINKEDIN_SUBTYPES = {
    "sponsored job": "LinkedIn Paid",
    "inmail outreach": "LinkedIn Recruiter",
}


def refine_sources(raw_applications: DataFrame, lookups: Lookups) -> DataFrame:
    """Reclassify generic LinkedIn sources by subtype. A source entered as its full canonical name is unchanged."""
    is_explicit_source = matches_code("source", GENERIC_LINKEDIN.lower())
    applications = canonicalize_sources(
        raw_applications.withColumn("typed_in_full", is_explicit_source), lookups
    )
    is_generic = (col("source") == GENERIC_LINKEDIN) & ~col("typed_in_full")
    refined = coalesce(
        when(is_generic, constant_map(LINKEDIN_SUBTYPES)[folded("source_subtype")]),
        "source",
    )
    sources = applications.select(
        "application_id", "source", refined.alias("refined_source")
    )
    return sources.withColumn("changed", col("source") != col("refined_source"))


def reconcile_requisitions(
    jobs: DataFrame, applications: DataFrame, employees: DataFrame
) -> DataFrame:
    """Close each open requisition that has a hire in the HRIS, using the latest start date as the close date.

    Each employee references one candidate, so pre-aggregating employees by candidate gives the distinct employee
    count per job without a many-to-many join between applications and employees.
    """
    starts_by_candidate = employees.groupBy(
        col("ats_candidate_id").alias("candidate_id")
    ).agg(
        count("start_date").alias("starters"), F.max("start_date").alias("last_start")
    )
    hires = applications.filter("hired").select("job_id", "candidate_id")
    confirmed_hires = (
        lookup_join(
            hires.distinct(),
            starts_by_candidate,
            "candidate_id",
            "inner",
            keys_like=hires,
        )
        .groupBy("job_id")
        .agg(
            F.sum("starters").alias("confirmed_hires"),
            F.max("last_start").alias("last_start"),
        )
    )
    status = col("status")
    close_date = col("requisition_close_date")
    is_mismatch = (status == "open") & (col("confirmed_hires") > 0)
    return jobs.join(confirmed_hires, "job_id", "left").select(
        "job_id",
        status.alias("original_status"),
        when(is_mismatch, "filled").otherwise(status).alias("status"),
        when(is_mismatch, col("last_start"))
        .otherwise(close_date)
        .alias("requisition_close_date"),
        zeroifnull("confirmed_hires").alias("confirmed_hires"),
        dq_flag(is_mismatch, "STATUS_MISMATCH").alias("dq_flag"),
    )


def check_salary_bands(
    raw_employees: DataFrame, lookups: Lookups, low_salary_threshold: int = 15_000
) -> DataFrame:
    """Annualize salaries. A low full-time annual salary is treated as monthly only if 12x falls in its salary band."""
    bands = lookups.salary_bands.select(
        folded("country").alias("country"),
        folded("job_level").alias("level"),
        "band_min",
        "band_max",
    )
    salaries = clean_locations(raw_employees, lookups).select(
        "employee_id",
        money("salary_amount").alias("entered_amount"),
        folded("salary_type").alias("salary_type"),
        matches_code("employment_type", "full_time").alias("full_time"),
        folded("location_country").alias("country"),
        folded("job_level").alias("level"),
    )
    amount = col("entered_amount")
    salary_type = col("salary_type")
    is_suspicious = (
        (salary_type == "annual") & col("full_time") & (amount < low_salary_threshold)
    )
    salary_flag = (
        when(amount.isNull(), "SALARY_REVIEW_NEEDED")
        .when(salary_type == "monthly", "MONTHLY_CONVERTED")
        .when(
            is_suspicious & (amount * 12).between(col("band_min"), col("band_max")),
            "PROBABLE_MONTHLY_ENTRY",
        )
        .when(is_suspicious, "SALARY_REVIEW_NEEDED")
        .otherwise("")
    )
    is_converted = col("salary_flag").isin(
        "MONTHLY_CONVERTED", "PROBABLE_MONTHLY_ENTRY"
    )
    annual_amount = (
        when(is_converted, amount * 12).otherwise(amount).cast(ANNUAL_SALARY_TYPE)
    )
    flagged_salaries = lookup_join(salaries, bands, ["country", "level"]).withColumn(
        "salary_flag", salary_flag
    )
    return flagged_salaries.select(
        "employee_id", amount, annual_amount.alias("annual_amount"), "salary_flag"
    )
