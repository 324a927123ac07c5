"""Test report sort order, hand-calculated metrics, approximation accuracy and the executive brief."""

import random
import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from hirelake.analytics import funnel, offers, queries, speed
from hirelake.catalog import QUERIES
from hirelake.quality import queries as quality
from hirelake.vocabulary import JOB_LEVELS
from tests.support import collect_by_key, make_records, collect_rows, create_df


def _quarter_sort_key(quarter: str) -> str:
    return quarter[3:] + quarter[1]


REPORT_SORT_KEYS = {
    "funnel_by_department": lambda row: row.conversion_rate_pct,
    "funnel_by_level": lambda row: (
        JOB_LEVELS.index(row.job_level) if row.job_level in JOB_LEVELS else -1
    ),
    "source_effectiveness": lambda row: -row.conversion_rate_pct,
    "source_by_department": lambda row: (
        row.department or "",
        -row.conversion_rate_pct,
    ),
    "stage_velocity": lambda row: -row.avg_days_in_stage,
    "assessment_bottleneck": lambda row: -row.avg_days,
    "time_to_hire_by_department": lambda row: -row.avg_days_to_hire,
    "recruiter_scorecard": lambda row: row.avg_days_to_hire,
    "offer_outcomes": lambda row: -row.total_offers,
    "offer_acceptance_by_department": lambda row: row.acceptance_rate_pct,
    "headcount_vs_plan": lambda row: (
        row.finance_department,
        _quarter_sort_key(row.quarter),
    ),
    "headcount_variance_trend": lambda row: _quarter_sort_key(row.quarter),
    "attrition_by_department": lambda row: -row.attrition_rate_pct,
    "attrition_by_tenure": lambda row: row.avg_tenure_months,
    "forecast_by_department": lambda row: -row.current_headcount,
    "forecast_scenario_comparison": lambda row: row.month_date,
}


@pytest.mark.parametrize("name", REPORT_SORT_KEYS)
def test_reports_are_sorted(spark, data_root, name):
    keys = [
        REPORT_SORT_KEYS[name](row)
        for row in QUERIES[name](spark, str(data_root / "sf0.01")).collect()
    ]
    assert len(set(keys)) > 2 and keys == sorted(keys)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == set(QUERIES)


def test_hires_are_weighted_equally_regardless_of_review_count(spark, exports):
    export_dir = exports(
        applications=make_records("candidate_id hired", ("A", "true"), ("B", "true")),
        employees=make_records("ats_candidate_id", ["A"], ["B"]),
        performance_reviews=make_records(
            "employee_id rating", ("001", "5"), ("001", "3"), ("002", "2")
        ),
    )
    assert collect_rows(
        queries.funnel_overall(spark, export_dir), "avg_quality_of_hire"
    ) == [(3.0,)]


def test_share_of_hires_counts_only_recruiters_on_scorecard(spark):
    hires = [(recruiter, "Product", True, 30, 3.125) for recruiter in "aaaaabbbbbcccc"]
    hires += [("c", "Product", True, days, None) for days in (0, 365)]
    schema = "recruiter_id string, department string, hired boolean, days_to_hire int, avg_performance_rating double"
    scorecard_df = speed.recruiter_scorecard(create_df(spark, schema, hires))
    assert collect_by_key(
        scorecard_df, "pct_of_total_hires", "avg_quality_of_hire"
    ) == {"a": (50.0, 3.13), "b": (50.0, 3.13)}


def test_hire_probability_deduplicates_events_and_includes_backward_transitions(
    spark, exports
):
    events = make_records(
        "event_id application_id from_stage to_stage event_type",
        *[("1", "001", "applied", "Offer", "advanced")] * 3,
        ("2", "001", "Applied", "Coffee Chat", " Rejected"),
        ("3", "001", "Offer", "Hired", "advanced"),
        ("4", "001", "Offer", "Applied", "advanced"),
        ("5", "001", "Applied", "Applied", "advanced"),
        ("6", "001", "Hired", "Offer", "advanced"),
        ("7", "001", "panel", "refs", "advanced"),
        ("8", None, "Applied", "Hired", "advanced"),
    )
    export_dir = exports(
        stage_events=events,
        applications=[{"job_id": "001"}],
        job_requisitions=[{"department": "Product"}],
    )
    probabilities = collect_by_key(
        queries.stage_hire_probability(spark, export_dir).drop("department"),
        "moves",
        "hire_probability",
    )
    assert probabilities == {
        "Applied": (2, pytest.approx(1 / 3)),
        "Offer": (2, pytest.approx(2 / 3)),
        "Final Panel Interview": (1, 0.0),
    }


def test_candidate_reach_estimate_is_within_tolerance(spark):
    rng = random.Random(5)
    sources = ["big"] * 400 + ["mid"] * 20 + ["rare"]
    days = [None, *(date(2024, month, 9) for month in range(1, 5))]
    rows = [
        (
            rng.choice(sources),
            f"C{rng.randrange(30_000)}" if n % 50 else None,
            rng.choice(days),
        )
        for n in range(40_000)
    ]
    groups = defaultdict(list)
    for source, candidate, day in rows:
        if candidate and day:
            for key in (
                (source, f"{day:%Y-%m}"),
                (source, "ALL"),
                ("ALL", f"{day:%Y-%m}"),
                ("ALL", "ALL"),
            ):
                groups[key].append(candidate)
    reach = collect_rows(
        funnel.candidate_reach(
            create_df(
                spark, "source string, candidate_id string, application_date date", rows
            )
        )
    )
    assert sorted(row[:3] for row in reach) == sorted(
        (*key, len(candidates)) for key, candidates in groups.items()
    )
    for source, month, _, estimate in reach:
        assert estimate == pytest.approx(
            len(set(groups[source, month])), rel=0.05, abs=2
        )


def test_salary_benchmarks_are_within_one_percent_rank_error(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice(["EUR"] * 99 + [None]), "ic1", round(rng.lognormvariate(11, 1)))
        for _ in range(20_000)
    ]
    rows += [("GBP", None, 5), ("GBP", None, None), ("USD", None, None)]
    offers_df = create_df(
        spark,
        "offer_currency string, job_level string, offer_amount decimal(12,2)",
        rows,
    ).repartition(7)
    benchmarks = collect_by_key(
        offers.salary_benchmarks(offers_df), "offers", "p25", "p50", "p75", "p90"
    )
    assert set(benchmarks) == {"EUR", "GBP", None}
    for currency, (count, *estimates) in benchmarks.items():
        amounts = [
            amount
            for offer_currency, _, amount in rows
            if offer_currency == currency and amount
        ]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), estimates):
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.01) * count - 1
            )


def test_executive_brief_reports_expected_findings(spark, exports):
    export_dir = exports(
        job_requisitions=make_records(
            "job_id department", ("T", "Technology"), ("P", "Product")
        ),
        applications=make_records(
            "job_id source hired candidate_id",
            ("T", "referral", "true", "A"),
            ("P", "referral", "false", None),
            ("P", "Indeed", "true", "B"),
            *[("gone", None, "false", None)] * 3,
        ),
        stage_events=make_records(
            "application_id to_stage event_date",
            ("001", "coding challenge", "2024-03-01"),
            ("001", "Offer", "2024-03-11"),
            ("003", "Technical Assessment", "2024-03-01"),
            ("003", "Offer", "2024-03-03"),
            ("003", "Technical Assessment", "TBD"),
        ),
        employees=make_records(
            "ats_candidate_id department status termination_reason",
            ("A", "Engineering", "active", None),
            ("B", " hr", "terminated", None),
            (None, "HR", "active", None),
        ),
        performance_reviews=make_records(
            "employee_id rating", ("001", "5"), ("002", "3")
        ),
        headcount_plan=make_records(
            "quarter headcount_approved headcount_actual",
            ("Q4_2024", "10", "10"),
            ("Q2_2025", "40", "25"),
            ("Q2_2025", None, "99"),
            ("Q3_2025", "50", None),
        ),
    )
    findings = collect_by_key(
        queries.executive_brief_findings(spark, export_dir),
        "subject",
        "value",
        "benchmark_value",
        "evidence",
    )
    assert findings == {
        "assessment_bottleneck": (
            "Technology",
            10.0,
            2.0,
            "1 of its 1 assessments (100.0%) took over 7 days.",
        ),
        "referral_gap": (
            "Employee Referral",
            50.0,
            25.0,
            "Referred hires are rated 5.0 against 3.0; Product uses referrals least, for 0.0% of its 1 hires.",
        ),
        "plan_shortfall": (
            "Q2_2025",
            -37.5,
            0.0,
            "25 staff against 40 approved; 1 of 1 department plans were missed. "
            "The forecast ends at 2, which is 0.4% of the target.",
        ),
        "attrition_risk": (
            "HR",
            50.0,
            0.0,
            "1 of its 1 exits have no recorded reason.",
        ),
    }


def test_executive_brief_is_empty_for_empty_input(spark, empty_dir):
    assert queries.executive_brief_findings(spark, empty_dir).isEmpty()


def test_load_summary_shows_parse_failures_and_outcomes(spark, exports):
    export_dir = exports(
        applications=make_records(
            "source application_date hired",
            ("li", "5/4/2024", "TRUE"),
            ("li", "TBD", "1"),
            (None, "", ""),
        ),
        candidates=make_records("email", ["a@x.test"], [" A@x.test"], [None]),
    )
    summary = {
        row[:3]: row[3]
        for row in collect_rows(quality.silver_load_summary(spark, export_dir))
    }
    expected = {
        ("silver_applications", "rows", None): 3,
        ("silver_applications", "null application_date", None): 2,
        ("silver_applications", "true hired", None): 1,
        ("silver_applications", "rows per source", "LinkedIn Organic"): 2,
        ("silver_candidates", "distinct email", None): 1,
        ("silver_candidates", "rows per dq_duplicate_flag", "PROBABLE_DUPLICATE"): 2,
        ("silver_offers", "rows", None): 0,
    }
    assert expected.items() <= summary.items()
