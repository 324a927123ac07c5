"""Headline findings for the HR leadership brief, computed from the data with supporting evidence.

Each finding is one row containing the ``subject``, the ``metric`` and its ``value``, the comparison (``benchmark`` and
``benchmark_value``), the ``sample_size``, and the formatted ``headline``, ``evidence`` and ``recommendation`` text.
Findings with no data are omitted.

Departments are ranked by the metric alone, regardless of size. Findings based on small samples are flagged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    ifnull,
    lit,
    struct,
    when,
)

from hirelake.analytics.attrition import is_terminated
from hirelake.analytics.stages import is_valid_dwell
from hirelake.functions.dates import quarter_label
from hirelake.functions.measures import ratio, rounded_percent, rounded_ratio
from hirelake.functions.text import matches_code
from hirelake.operators.relational import union_labelled
from hirelake.vocabulary import ASSESSMENT_STAGE, REFERRAL_SOURCE, UNKNOWN_EXIT_REASON


def _build_finding(
    summary: DataFrame,
    *,
    metric: str,
    benchmark: str,
    headline: str,
    evidence: Column,
    recommendation: str,
) -> DataFrame:
    """Format a one-row summary as a finding. Both templates receive subject, value and benchmark value, in order."""
    template_args = col("subject"), col("value"), col("benchmark_value")
    return summary.filter(col("value").isNotNull()).select(
        "subject",
        lit(metric).alias("metric"),
        "value",
        lit(benchmark).alias("benchmark"),
        "benchmark_value",
        "sample_size",
        _format_template(headline, *template_args).alias("headline"),
        evidence.alias("evidence"),
        _format_template(recommendation, *template_args).alias("recommendation"),
    )


def _format_template(template: str, *values: Column) -> Column:
    return format_string(
        template, *(ifnull(value.cast("string"), lit("n/a")) for value in values)
    )


def _compare_worst_department(department_totals: DataFrame) -> DataFrame:
    """Return the department with the highest ``total / sample_size`` and the pooled mean of all the others."""
    size, total = col("sample_size"), col("total")
    sort_key = struct(total / size, *department_totals.columns)
    worst = F.max(when(col("department").isNotNull(), sort_key))
    summary = department_totals.agg(
        worst.alias("worst"),
        F.sum(size).alias("all_sizes"),
        F.sum(total).alias("all_totals"),
    )
    return summary.select("worst.*", "all_sizes", "all_totals").withColumns(
        {
            "subject": col("department"),
            "value": rounded_ratio(total, size, places=1),
            "benchmark_value": rounded_ratio(
                col("all_totals") - total, col("all_sizes") - size, places=1
            ),
        }
    )


def assessment_bottleneck(stage_facts: DataFrame, target_days: int = 7) -> DataFrame:
    """Find the department with the longest mean technical assessment duration."""
    days = col("days_in_stage")
    department_totals = (
        stage_facts.filter((col("to_stage") == ASSESSMENT_STAGE) & is_valid_dwell())
        .groupBy("department")
        .agg(
            count("*").alias("sample_size"),
            F.sum(days).alias("total"),
            count_if(days > target_days).alias("overruns"),
        )
    )
    overruns = col("overruns")
    size = col("sample_size")
    return _build_finding(
        _compare_worst_department(department_totals),
        metric="mean days in the technical assessment",
        benchmark="other departments",
        headline="%s takes %s days per technical assessment, against %s elsewhere.",
        evidence=_format_template(
            f"%s of its %s assessments (%s%%) took over {target_days} days.",
            overruns,
            size,
            rounded_percent(overruns, size),
        ),
        recommendation=f"Agree a {target_days}-day turnaround for assessments in %s.",
    )


def referral_gap(applications: DataFrame) -> DataFrame:
    """Compare referral conversion and ratings with other sources, and find the department using referrals least."""
    is_referral = col("source_name") == REFERRAL_SOURCE
    is_hired = col("hired")
    rating = col("avg_performance_rating")
    aggs = []
    for group, in_group in (("referral", is_referral), ("other", ~is_referral)):
        aggs += [
            count_if(in_group).alias(f"{group}_applications"),
            count_if(in_group & is_hired).alias(f"{group}_hires"),
            count(when(in_group & is_hired, rating)).alias(f"{group}_rated"),
            F.sum(when(in_group & is_hired, rating)).alias(f"{group}_ratings"),
        ]
    department_totals = applications.groupBy("department").agg(*aggs)

    hires = col("referral_hires") + col("other_hires")
    referral_hires = col("referral_hires")
    referral_pct = rounded_percent(referral_hires, hires).alias("pct")
    sort_key = struct(
        ratio(referral_hires, hires), "department", referral_pct, hires.alias("hires")
    )
    summary = department_totals.agg(
        lit(REFERRAL_SOURCE).alias("subject"),
        rounded_percent(F.sum("referral_hires"), F.sum("referral_applications")).alias(
            "value"
        ),
        rounded_percent(F.sum("other_hires"), F.sum("other_applications")).alias(
            "benchmark_value"
        ),
        F.sum("referral_applications").alias("sample_size"),
        F.round(ratio(F.sum("referral_ratings"), F.sum("referral_rated")), 2).alias(
            "referral_quality"
        ),
        F.round(ratio(F.sum("other_ratings"), F.sum("other_rated")), 2).alias(
            "other_quality"
        ),
        F.min(when(col("department").isNotNull() & (hires > 0), sort_key)).alias(
            "weakest"
        ),
    )
    return _build_finding(
        summary,
        metric="percent of applications hired",
        benchmark="other sources",
        headline="%s converts %s%% of applications, against %s%% for other sources.",
        evidence=_format_template(
            "Referred hires are rated %s against %s; %s uses referrals least, for %s%% of its %s hires.",
            *map(
                col,
                (
                    "referral_quality",
                    "other_quality",
                    "weakest.department",
                    "weakest.pct",
                    "weakest.hires",
                ),
            ),
        ),
        recommendation="Where referrals do better, promote them first in the departments that use them least.",
    )


def plan_shortfall(plan_facts: DataFrame, target_gap: DataFrame) -> DataFrame:
    """Compare actual and approved headcount in the latest quarter with actuals, for departments that have both.

    ``target_gap`` is the forecast's target gap row for a single scenario.
    """
    forecast_text = _format_template(
        "%s, which is %s%% of the target",
        col("year_end_headcount"),
        col("pct_of_target"),
    )
    variance = col("headcount_variance")
    quarterly_totals = (
        plan_facts.filter(variance.isNotNull() & col("quarter_start_date").isNotNull())
        .groupBy("quarter_start_date")
        .agg(
            count("*").alias("sample_size"),
            count_if(variance < 0).alias("below_plan"),
            F.sum("headcount_actual").alias("actual"),
            F.sum("headcount_total_approved").alias("approved"),
        )
    )
    latest_quarter = quarterly_totals.agg(F.max(struct("*")).alias("latest")).select(
        "latest.*"
    )
    summary = latest_quarter.withColumns(
        {
            "subject": quarter_label("quarter_start_date"),
            "value": rounded_percent(col("actual") - col("approved"), col("approved")),
            "benchmark_value": lit(0.0),
            "ending": target_gap.select(forecast_text).scalar(),
        }
    )
    return _build_finding(
        summary,
        metric="percent variance from approved headcount",
        benchmark="on plan",
        headline="Headcount in %s differs from plan by %s%%.",
        evidence=_format_template(
            "%s staff against %s approved; %s of %s department plans were missed. The forecast ends at %s.",
            *map(col, ("actual", "approved", "below_plan", "sample_size", "ending")),
        ),
        recommendation="Restate the coming quarters' plan and the target from the actuals of %s.",
    )


def attrition_risk(employees: DataFrame) -> DataFrame:
    """Find the department with the highest attrition rate."""
    has_unknown_reason = is_terminated() & matches_code(
        "termination_reason", UNKNOWN_EXIT_REASON
    )
    department_totals = employees.groupBy("department").agg(
        count("*").alias("sample_size"),
        (count_if(is_terminated()) * 100).alias("total"),
        count_if(is_terminated()).alias("exits"),
        count_if(has_unknown_reason).alias("unexplained"),
    )
    return _build_finding(
        _compare_worst_department(department_totals),
        metric="percent of staff who left",
        benchmark="other departments",
        headline="%s has lost %s%% of its staff, against %s%% elsewhere.",
        evidence=_format_template(
            "%s of its %s exits have no recorded reason.",
            col("unexplained"),
            col("exits"),
        ),
        recommendation="Hold stay interviews in %s and record a reason for every exit.",
    )


def build_findings(
    applications: DataFrame,
    stage_facts: DataFrame,
    plan_facts: DataFrame,
    employees: DataFrame,
    target_gap: DataFrame,
    min_sample_size: int = 30,
) -> DataFrame:
    """Union the four findings, labelled by ``finding``, and set ``is_small_sample`` below ``min_sample_size``.

    The plan shortfall is a total rather than an estimate, so it is never flagged.
    """
    findings = union_labelled(
        {
            "assessment_bottleneck": assessment_bottleneck(stage_facts),
            "referral_gap": referral_gap(applications),
            "plan_shortfall": plan_shortfall(plan_facts, target_gap),
            "attrition_risk": attrition_risk(employees),
        },
        "finding",
    )
    is_small_sample = (col("sample_size") < min_sample_size) & (
        col("finding") != "plan_shortfall"
    )
    return findings.withColumn("is_small_sample", is_small_sample)
