"""Test the weekly backlog, forecast backtest, hire reconciliation and sales ramp against hand-calculated results."""

from datetime import date

from hirelake.analytics.queries import stage_backlog_history
from hirelake.forecast.queries import forecast_backtest
from hirelake.linkage.queries import hire_reconciliation
from hirelake.settings import DEFAULTS
from hirelake.workforce.queries import sales_ramp_attainment
from tests.support import assert_same_rows, make_records, collect_rows


def test_backlog_uses_latest_stage_and_treats_exits_as_terminal(either_spark, exports):
    data_dir = exports(
        job_requisitions=make_records("job_id department", ("J", "Finance")),
        applications=make_records("application_id job_id", ("A", "J"), ("B", "J")),
        stage_events=make_records(
            "application_id event_date to_stage event_type",
            ("A", "2023-12-28", "Applied", "advanced"),
            ("A", "2024-01-14", "Offer", "advanced"),
            ("A", "2024-01-14", "cv review", None),
            ("B", "2024-01-06", "Applied", "advanced"),
            ("B", "2024-01-15", "Applied", " Rejected"),
            ("B", "2024-01-23", "Offer", "advanced"),
            ("unknown", "2024-01-22", None, "advanced"),
            ("unknown", "TBD", "Hired", "advanced"),
            (None, "2024-01-02", "Applied", "advanced"),
        ),
    )
    expected = [
        (date(2024, 1, 7), "Finance", "Applied", 2, 5.5),
        (date(2024, 1, 14), "Finance", "Applied", 1, 8.0),
        *(
            (date(2024, 1, day), "Finance", "Resume Screen", 1, day - 14.0)
            for day in (14, 21, 28)
        ),
        (date(2024, 1, 28), None, None, 1, 6.0),
    ]
    assert_same_rows(
        collect_rows(
            stage_backlog_history(either_spark, data_dir, DEFAULTS.at(date(2024, 2, 3)))
        ),
        expected,
    )


def test_backtest_computes_rates_from_data_before_each_origin(spark, exports):
    data_dir = exports(
        applications=make_records(
            "candidate_id hired", *((f"C{n}", "true") for n in range(3))
        ),
        employees=make_records(
            "ats_candidate_id start_date termination_date status",
            ("C0", "2024-01-01", None, "active"),
            ("C1", "2024-06-30", None, "active"),
            ("C2", "2024-06-02", "2024-08-01", "terminated"),
            (None, "2024-07-01", None, "on_leave"),
        ),
    )
    backtest_df = forecast_backtest(spark, data_dir)
    base_case = {
        (row.origin_date, row.horizon_months): row[4:]
        for row in backtest_df.collect()
        if row.scenario == "Base case"
    }
    assert backtest_df.count() == 189
    # Three hires in two months give 1.5 per month; the projections 4.5 and 7.5 round half to even (4 and 8).
    assert base_case[date(2024, 7, 1), 1] == (3, 4, 4, 0, 0.0)
    assert base_case[date(2024, 7, 1), 3] == (3, 8, 3, 5, 500 / 3)
    # The lookback window contains only the termination, and the projection is not clamped at zero.
    assert base_case[date(2025, 1, 1), 6] == (3, -3, 3, -6, -200.0)


def test_hires_and_employees_are_reconciled_in_both_directions(either_spark, exports):
    data_dir = exports(
        job_requisitions=make_records(
            "job_id department job_level", ("J", "Technology", "IC1 ")
        ),
        candidates=make_records(
            "candidate_id first_name last_name", ("C2", "Ada", "Example")
        ),
        applications=make_records(
            "application_id candidate_id job_id hired",
            *(
                (application_id, candidate_id, "J", "true")
                for application_id, candidate_id in [
                    ("A1", "C1"),
                    ("A2", "C1"),
                    ("A3", "C2"),
                ]
            ),
        ),
        offers=make_records(
            "application_id offer_status accepted_date",
            ("A1", "accepted", "2024-02-01"),
            ("A2", "accepted", "2024-01-01"),
            ("A2", "accepted", "2024-05-01"),
            ("A3", "accepted", "2024-06-01"),
        ),
        stage_events=make_records(
            "application_id to_stage event_date", ("A2", "Hired", "2024-06-01")
        ),
        employees=make_records(
            "employee_id ats_candidate_id first_name last_name hire_date start_date department job_level",
            ("E1", "C1", None, None, "2024-05-11", "2024-06-02", "Finance", "ic2"),
            ("E2", "C1", None, None, "2024-04-29", "2024-06-01", "Engineering", "ic1"),
            ("E3", None, "ada", "EXAMPLE", "2024-06-04", "2024-07-01", None, None),
            ("E4", None, "Ada", "Example", "2024-09-01", "2024-10-01", None, None),
            ("E5", None, None, None, "2019-01-01", "2019-02-01", None, None),
        ),
    )
    expected = [
        ("A1", None, "NO_EMPLOYEE", None, None, None, None),
        ("A2", "E1", "EXTRA_EMPLOYEE", 10, True, True, True),
        ("A2", "E2", "MATCHED", 2, False, False, False),
        ("A3", "E3", "MATCHED", 3, None, None, None),
        (None, "E4", "NO_HIRE", None, None, None, None),
    ]
    assert_same_rows(
        collect_rows(hire_reconciliation(either_spark, data_dir)), expected
    )


def test_ramp_metrics_include_only_ramped_employees(spark, exports):
    employees = make_records(
        "department job_title ramp_target_days ramp_actual_days status",
        ("Growth", "Seller", "60.0", "60", "active"),
        (" growth", "Seller", "0", "15.5", "terminated"),
        ("Growth", "Seller", "900", "-1", " Terminated"),
        ("Growth", "Seller", "soon", "10", "active"),
        ("Growth", None, "30", None, "active"),
        ("Finance", "Seller", "30", "30", "active"),
    )
    expected = [
        ("Seller", 3, 2, 1, 1, 50.0, 30.0, 37.75, 7.75),
        (None, 1, 0, 0, 0, None, None, None, None),
    ]
    assert_same_rows(
        collect_rows(sales_ramp_attainment(spark, exports(employees=employees))),
        expected,
    )
