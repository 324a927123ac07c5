"""Tests for the headcount forecast, using hand-calculated values and non-default settings."""

from dataclasses import replace
from datetime import date

import pytest

from hirelake.forecast import company, queries
from hirelake.settings import DEFAULTS, ForecastSettings, Scenario
from tests.support import collect_by_key, make_records, collect_rows, create_df

BASELINE_SCHEMA = "current_headcount long, hires long, terminations long, hire_months long, exit_months long"


@pytest.fixture
def two_busy_months(exports):
    """Create exports with twelve active engineers, half starting in January and half in March."""
    employees = [
        (f"C{n}", "2025-01-15" if n % 2 else "2025-03-15", "Engineering", "active")
        for n in range(12)
    ]
    return exports(
        job_requisitions=make_records("job_id department", ("J", "Technology")),
        applications=make_records(
            "candidate_id job_id hired", *((f"C{n}", "J", "true") for n in range(12))
        ),
        employees=make_records(
            "ats_candidate_id start_date department status", *employees
        ),
    )


def test_year_end_headcount_per_scenario(spark):
    target_gap_df = company.target_gap(
        create_df(spark, BASELINE_SCHEMA, [(100, 10, 2, 1, 1)]), DEFAULTS.forecast
    )
    assert collect_by_key(target_gap_df, "year_end_headcount") == {
        "Base case": 156,
        "Optimistic": 171,
        "Pessimistic": 143,
    }


def test_projection_carries_headcount_forward_and_rounds_half_to_even(spark):
    forecast_settings = ForecastSettings(
        first_month=date(2025, 11, 20),
        months=3,
        scenarios=(Scenario("Slow", "slow", 0.5, 0),),
    )
    projection_df = company.project_headcount(
        create_df(spark, BASELINE_SCHEMA, [(10, 3, 9, 3, 2)]), forecast_settings
    )
    assert collect_rows(
        projection_df, "month_label", "opening_headcount", "closing_headcount"
    ) == [
        ("Nov 2025", 10, 10),
        ("Dec 2025", 10, 11),
        ("Jan 2026", 11, 12),
    ]


@pytest.mark.parametrize(
    ("count_empty_months", "rate"), [(False, "6.00"), (True, "2.00")]
)
def test_company_hire_rate_excludes_empty_months_unless_configured(
    spark, two_busy_months, count_empty_months, rate
):
    settings = replace(
        DEFAULTS, forecast=ForecastSettings(count_empty_months=count_empty_months)
    )
    assert (
        collect_by_key(
            queries.forecast_assumptions(spark, two_busy_months, settings), "value"
        )["base_monthly_hires"]
        == rate
    )


def test_renamed_department_matches_hires_only_when_conformed(spark, two_busy_months):
    forecast_df = queries.forecast_by_department(spark, two_busy_months).drop(
        "department_hris"
    )
    assert collect_by_key(forecast_df, "avg_monthly_hires", "projected_year_end") == {
        False: (0.0, 12),
        True: (2.0, 26),
    }


def test_forecast_vs_plan_is_empty_when_horizon_has_no_quarter_end(
    spark, two_busy_months
):
    settings = replace(DEFAULTS, forecast=ForecastSettings(months=2))
    assert queries.forecast_vs_plan(spark, two_busy_months, settings).isEmpty()


@pytest.mark.parametrize(
    "mistake",
    [{"months": 0}, {"scenarios": ()}, {"scenarios": DEFAULTS.forecast.scenarios * 2}],
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        ForecastSettings(**mistake)
