"""Time-to-hire and time-to-fill metrics by department, recruiter and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    median,
    when,
)

from hirelake.analytics.funnel import is_valid_hire
from hirelake.functions.measures import (
    percent,
    rounded_mean,
    rounded_percent,
    rounded_stdev,
)
from hirelake.operators.durations import DayHistogram
from hirelake.operators.relational import grand_total
from hirelake.sources.scratch import materialize


def time_to_hire(facts: DataFrame, target_days: int = 60) -> DataFrame:
    """Summarize days from application to start date and hires over target per department, slowest first."""
    histogram = DayHistogram(
        facts.filter(is_valid_hire()), ["department"], col("days_to_hire")
    )
    hires_over_target = histogram.count_over(target_days)
    return histogram.groups.agg(
        histogram.count().alias("total_hires"),
        histogram.mean(places=0).cast("int").alias("avg_days_to_hire"),
        histogram.min().alias("min_days"),
        histogram.max().alias("max_days"),
        histogram.stdev(places=0).cast("int").alias("stdev_days"),
        hires_over_target.alias(f"hires_over_{target_days}_days"),
        rounded_percent(hires_over_target, histogram.count()).alias(
            f"pct_over_{target_days}_days"
        ),
    ).orderBy(desc("avg_days_to_hire"))


def recruiter_scorecard(facts: DataFrame, min_hires: int = 5) -> DataFrame:
    """Summarize hire count, time to hire and quality of hire per recruiter, fastest first.

    Recruiters with fewer than ``min_hires`` hires are excluded from both the result and the percentage denominator.
    """
    days = col("days_to_hire")
    # Round to 9 places first so that floating-point summation error cannot change how an exact half is rounded.
    avg_quality = F.round(F.round(avg("avg_performance_rating"), 9), 2)
    recruiter_stats = (
        facts.filter(is_valid_hire() & col("recruiter_id").isNotNull())
        .groupBy("recruiter_id")
        .agg(
            count("*").alias("total_hires"),
            count_distinct("department").alias("departments_covered"),
            rounded_mean(days).cast("int").alias("avg_days_to_hire"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            rounded_stdev(count("*"), F.sum(days), F.sum(days * days))
            .cast("int")
            .alias("stdev_days"),
            avg_quality.alias("avg_quality_of_hire"),
        )
        .filter(col("total_hires") >= min_hires)
    )
    # Materialize so that the grand total does not recompute the lineage of the fact table.
    recruiter_stats = materialize(recruiter_stats, "recruiters")
    pct_of_total = rounded_percent(
        col("total_hires"), grand_total(recruiter_stats, "total_hires")
    )
    return recruiter_stats.withColumn("pct_of_total_hires", pct_of_total).orderBy(
        "avg_days_to_hire"
    )


def time_to_fill(jobs: DataFrame) -> DataFrame:
    """Summarize days open and missed target fill dates for filled requisitions per department."""
    with_target_count = count("target_fill_date")
    missed_target_count = count_if(
        col("requisition_close_date") > col("target_fill_date")
    )
    return (
        jobs.filter((col("status") == "filled") & (col("days_open") >= 0))
        .groupBy("department")
        .agg(
            count("*").alias("filled_jobs"),
            avg("days_open").alias("avg_days_open"),
            median("days_open").alias("median_days_open"),
            with_target_count.alias("with_target"),
            missed_target_count.alias("missed_target"),
            percent(missed_target_count, with_target_count).alias("missed_target_pct"),
        )
    )


def validated_time_to_hire(facts: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Summarize time to hire per department and source. Applications in ``excluded_ids`` are only counted."""
    excluded_ids = excluded_ids.withColumn("excluded", lit(True))
    hires = facts.filter(is_valid_hire()).join(excluded_ids, "application_id", "left")
    histogram = DayHistogram(
        hires,
        ["department", "source_name"],
        when(col("excluded").isNull(), col("days_to_hire")),
    )
    return histogram.groups.agg(
        histogram.count().alias("trusted_hires"),
        histogram.count_without_days().alias("excluded_hires"),
        histogram.mean().alias("avg_days"),
        histogram.quantile(0.5).alias("median_days"),
        histogram.quantile(0.9).alias("p90_days"),
    )
