"""Query entry points that run the reports against a directory of exports or a warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import (
    attrition,
    backlog,
    brief,
    funnel,
    offers,
    plan_variance,
    speed,
    stages,
)
from hirelake.forecast import company, velocity
from hirelake.quality import chronology
from hirelake.settings import DEFAULTS, Settings
from hirelake.tables import Tables


def funnel_overall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company-wide volume, outcomes, conversion, speed and quality of hire."""
    return funnel.overall(
        Tables.open(spark, data_dir, settings).application_facts(ratings=True)
    )


def funnel_by_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return funnel metrics per department, lowest conversion first."""
    return funnel.by_department(
        Tables.open(spark, data_dir, settings).application_facts(
            jobs=True, ratings=True
        )
    )


def funnel_by_level(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return funnel metrics per job level, ordered by seniority."""
    return funnel.by_level(
        Tables.open(spark, data_dir, settings).application_facts(
            jobs=True, ratings=True
        )
    )


def funnel_breakdowns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dashboard table of funnel metrics by role, level, source and source within department in one scan."""
    tables = Tables.open(spark, data_dir, settings)
    return funnel.build_breakdowns(
        tables.application_facts(jobs=True, ratings=True, sources=True)
    )


def source_effectiveness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare recruiting sources on volume, conversion, speed and quality of hire."""
    return funnel.by_source(
        Tables.open(spark, data_dir, settings).application_facts(
            sources=True, ratings=True
        )
    )


def source_by_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the main recruiting sources within each department."""
    tables = Tables.open(spark, data_dir, settings)
    return funnel.by_department_and_source(
        tables.application_facts(jobs=True, sources=True, ratings=True)
    )


def source_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return applications, hires and conversion rate per source, highest volume first."""
    return funnel.conversion_by_source(
        Tables.open(spark, data_dir, settings).application_facts(sources=True)
    )


def application_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return outcome totals and averages including outliers, as a sanity check on the application fact table."""
    return funnel.kpis_with_outliers(
        Tables.open(spark, data_dir, settings).application_facts(
            offers=True, ratings=True
        )
    )


def calendar_daily_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date dimension with daily application counts."""
    tables = Tables.open(spark, data_dir, settings)
    return funnel.daily_volume(tables.applications(), tables.dim_date)


def approx_candidate_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct candidates per source, by month and overall."""
    return funnel.candidate_reach(
        Tables.open(spark, data_dir, settings).silver_applications
    )


def stage_velocity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the time spent in each hiring stage."""
    return stages.velocity(Tables.open(spark, data_dir, settings).stage_facts())


def assessment_bottleneck(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report where technical assessments take longest and exceed one week."""
    return stages.stage_bottlenecks(
        Tables.open(spark, data_dir, settings).stage_facts(jobs=True)
    )


def dwell_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise uncapped dwell time per stage, and per department for the assessment stage."""
    return stages.dwell_profile(
        Tables.open(spark, data_dir, settings).stage_facts(jobs=True)
    )


def stage_dropout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the applications that reach and drop out at each stage."""
    return stages.dropout_by_stage(
        Tables.open(spark, data_dir, settings).silver_stage_events
    )


def rejection_reason_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distribution of rejection reasons per stage."""
    return stages.rejection_reasons(
        Tables.open(spark, data_dir, settings).silver_stage_events
    )


def milestone_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the offer, acceptance and start dates of each hired application."""
    tables = Tables.open(spark, data_dir, settings)
    return stages.milestone_dates(tables.applications(), tables.silver_stage_events)


def terminal_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the final outcome of each application."""
    tables = Tables.open(spark, data_dir, settings)
    return stages.terminal_outcomes(
        tables.applications(), tables.silver_offers, tables.silver_jobs, tables.lookups
    )


def stalled_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return applications overdue for a decision, with the responsible recruiter and hiring manager."""
    tables = Tables.open(spark, data_dir, settings)
    applications = tables.applications()
    silver_offers = tables.silver_offers
    return stages.find_stalled_applications(
        applications, silver_offers, tables.silver_jobs, tables.lookups, settings.as_of
    )


def stage_backlog_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open applications per department and stage for each Sunday since ATS go-live."""
    tables = Tables.open(spark, data_dir, settings)
    events = tables.silver_stage_events
    applications = tables.application_context()
    return backlog.weekly_backlog(
        events, applications, settings.ats_go_live, settings.as_of
    )


def stage_hire_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the probability that an application at each stage ends in a hire, per department."""
    tables = Tables.open(spark, data_dir, settings)
    return stages.hire_probability(
        tables.silver_stage_events, tables.application_context()
    )


def time_to_hire_by_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return time to hire per department, with the share of hires that took over 60 days."""
    return speed.time_to_hire(Tables.open(spark, data_dir, settings).hires(jobs=True))


def recruiter_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare recruiters on hires, speed and quality of hire."""
    return speed.recruiter_scorecard(
        Tables.open(spark, data_dir, settings).hires(jobs=True, ratings=True)
    )


def time_to_fill_by_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return time to fill per department and how often filled requisitions missed their target date."""
    return speed.time_to_fill(Tables.open(spark, data_dir, settings).jobs())


def trusted_hiring_speed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return time to hire, excluding applications with impossible or unresolvable dates."""
    tables = Tables.open(spark, data_dir, settings)
    events = tables.raw("stage_events")
    applications = tables.raw("applications")
    suspect_hires = chronology.find_hires_with_suspect_dates(
        events, applications, tables.lookups
    )
    return speed.validated_time_to_hire(
        tables.hires(jobs=True, sources=True), suspect_hires
    )


def offer_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise offer counts and amounts by outcome, with currencies mixed."""
    return offers.summarize_outcomes(
        Tables.open(spark, data_dir, settings).silver_offers
    )


def offer_outcomes_by_currency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise offer counts and amounts by currency and outcome, so that averages never mix currencies."""
    return offers.summarize_outcomes(
        Tables.open(spark, data_dir, settings).silver_offers,
        by=("offer_currency", "offer_status"),
    )


def offer_acceptance_by_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the offer acceptance rate and mean accepted and declined amounts per department."""
    return offers.acceptance_by_department(
        Tables.open(spark, data_dir, settings).offer_facts()
    )


def approx_offer_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate salary percentiles per currency and job level."""
    return offers.salary_benchmarks(
        Tables.open(spark, data_dir, settings).offer_facts()
    )


def headcount_vs_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual and approved headcount for each submitted plan."""
    return plan_variance.variance_by_department(
        Tables.open(spark, data_dir, settings).plan_facts()
    )


def headcount_variance_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company-wide headcount variance from plan per quarter."""
    return plan_variance.variance_trend(
        Tables.open(spark, data_dir, settings).plan_facts()
    )


def attrition_by_department(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare departments on attrition rate, termination reasons and tenure."""
    return attrition.by_department(
        Tables.open(spark, data_dir, settings).employees_by_hr_department(),
        settings.as_of,
    )


def attrition_by_tenure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise terminations by tenure band."""
    return attrition.by_tenure(Tables.open(spark, data_dir, settings).employees())


def retention_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return employee retention per department and tenure month."""
    return attrition.retention_curve(
        Tables.open(spark, data_dir, settings).employees(departments=True),
        settings.as_of,
    )


def executive_brief_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the four headline findings for HR leadership, with supporting evidence."""
    tables = Tables.open(spark, data_dir, settings)
    baseline = velocity.company_baseline(tables.employees(), tables.hires(), settings)
    base_case = replace(settings.forecast, scenarios=settings.forecast.scenarios[:1])
    return brief.build_findings(
        tables.application_facts(jobs=True, sources=True, ratings=True),
        tables.stage_facts(jobs=True),
        tables.plan_facts(),
        tables.employees_by_hr_department(),
        company.target_gap(baseline, base_case),
    )
