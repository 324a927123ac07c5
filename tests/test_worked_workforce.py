"""Test the workforce and planning queries against hand-computed edge cases."""

from datetime import date

from hirelake.analytics.queries import retention_curve
from hirelake.forecast.queries import plan_for_coming_quarters
from hirelake.workforce import queries
from tests.support import assert_same_rows, collect_by_key, make_records, collect_rows

EMPLOYEE_COLUMNS = "department start_date termination_date"


def test_plan_allocation_uses_largest_remainder_and_breaks_ties_by_name(spark, exports):
    export_dir = exports(
        employees=make_records(
            EMPLOYEE_COLUMNS,
            *[("Engineering", "2024-03-31", None)] * 2,
            ("Product", "2024-01-01", "2024-04-01"),
            ("Product", "2024-01-01", "2024-03-31"),
        ),
        headcount_plan=make_records(
            "plan_id department quarter headcount_approved",
            ("thirds", "engineering & product ", "Q1_2024", "10"),
            ("emergency", "Engineering & Product", "Q2_2024", "3"),
            ("no staff", "HR & Legal", "Q1_2024", "5"),
            ("no plan", "Finance", "Q1_2024", None),
            ("no quarter", "Finance", "Q5_2024", "5"),
            ("no department", "Labs", "Q1_2024", "5"),
        ),
    )
    assert_same_rows(
        collect_rows(
            queries.allocate_plan_to_departments(spark, export_dir),
            "plan_id",
            "department",
            "staff",
            "allocated_headcount",
        ),
        [
            ("thirds", "Technology", 2, 7),
            ("thirds", "Product", 1, 3),
            ("emergency", "Technology", 2, 10),
            ("emergency", "Product", 0, 0),
            ("no staff", "Legal and Compliance", 0, 3),
            ("no staff", "People", 0, 2),
            ("no plan", "Finance", 0, None),
        ],
    )


def test_plan_grid_fills_gaps_with_null_headcount_placeholders(spark, exports):
    plan = [
        (" HR", "Q3_2024", "1"),
        ("HR", "Q3_2024 ", "2"),
        ("HR", "Q4_2024", "3"),
        ("Labs", "Q3_2024", "4"),
        (None, "Q4_2024", "5"),
    ]
    grid_df = queries.complete_plan_grid(
        spark,
        exports(
            headcount_plan=make_records("department quarter headcount_approved", *plan)
        ),
    )
    assert sorted(
        collect_rows(grid_df.filter("NOT is_placeholder"), "headcount_approved")
    ) == [(1,), (2,), (3,), (4,), (5,)]
    assert collect_rows(grid_df.filter("is_placeholder")) == [
        (
            None,
            "Labs",
            "Q4_2024",
            None,
            None,
            "Q4 plan not submitted",
            "PLAN_NOT_SUBMITTED",
            True,
        )
    ]


def test_plan_for_coming_quarters_is_sorted_and_preserves_nulls(spark, exports):
    plan = make_records(
        "department quarter headcount_approved headcount_actual",
        ("HR", "Q4_2025", "tbd", None),
        ("HR", "q3_2025", "7.0", "6.0"),
        ("HR", "Q2_2025", "1", "1"),
        (None, "Q4_2025", "2", None),
    )
    rows = collect_rows(plan_for_coming_quarters(spark, exports(headcount_plan=plan)))
    assert rows == [
        (None, "Q4_2025", 2, None),
        ("HR", "q3_2025", 7, 6),
        ("HR", "Q4_2025", None, None),
    ]


def test_headcount_includes_start_date_and_excludes_termination_date(spark, exports):
    export_dir = exports(
        employees=make_records(
            EMPLOYEE_COLUMNS,
            ("HR", "2016-01-01", "2024-03-31"),
            (" hr", "2024-03-31", None),
            ("HR", "2024-03-31", "2024-04-01"),
            ("HR", "2024-03-31", "2024-03-31"),
            ("Legal", "2024-04-01", None),
            ("HR", None, None),
            ("Labs", "2016-01-01", None),
        )
    )
    daily_df = queries.daily_headcount(spark, export_dir)
    hr_by_date = collect_by_key(
        daily_df.filter("department = 'People'").drop("department"),
        "headcount",
        "joiners",
        "leavers",
    )
    assert (daily_df.count(), min(hr_by_date), max(hr_by_date)) == (
        8 * 548,
        date(2024, 1, 1),
        date(2025, 7, 1),
    )
    assert [
        hr_by_date[date(2024, *month_day)] for month_day in ((1, 1), (3, 31), (4, 1))
    ] == [(1, 0, 0), (2, 2, 1), (1, 0, 1)]

    quarterly_df = queries.headcount_at_quarter_end(spark, export_dir).filter(
        "finance_department = 'HR & Legal'"
    )
    assert [
        headcount
        for (headcount,) in collect_rows(
            quarterly_df.orderBy("quarter_end"), "headcount"
        )
    ] == [1, 1, *[2] * 6, None, None]


def test_payroll_uses_salary_effective_at_quarter_end(spark, exports):
    export_dir = exports(
        employees=make_records(
            f"{EMPLOYEE_COLUMNS} salary_amount",
            ("HR", "2023-12-31", "2024-09-30", "99999"),
            ("HR", "2024-06-30", "2024-07-01", "20000"),
            ("HR", "2024-06-30", "2024-07-01", None),
        ),
        compensation_changes=make_records(
            "change_id employee_id change_date old_salary new_salary",
            ("b", "001", "2024-03-31", "110", "120"),
            ("a", "001", "2024-03-31", "100", "110"),
            ("c", "001", "2024-05-01", None, "500"),
        ),
    )
    payroll = collect_by_key(
        queries.payroll_at_quarter_end(spark, export_dir),
        "headcount",
        "without_salary",
        "annual_payroll",
    )
    assert payroll == {
        date(2023, 12, 31): (1, 0, 100),
        date(2024, 3, 31): (1, 0, 120),
        date(2024, 6, 30): (3, 1, 20_120),
    }


def test_retention_curve_treats_current_employees_as_censored(spark, exports):
    employees = make_records(
        "status start_date termination_date",
        ("terminated", "2025-01-31", "2025-02-01"),
        ("active", "2025-06-30", None),
        ("terminated", "2025-05-01", "2025-07-02"),
        ("terminated", "2025-04-01", "2025-07-01"),
        ("terminated", "2020-01-01", None),
        ("active", "2025-07-02", None),
    )
    assert_same_rows(
        collect_rows(retention_curve(spark, exports(employees=employees))),
        [(None, 1, 4, 1, 0.75), (None, 3, 1, 1, 0.0)],
    )


def test_review_and_raise_eligibility_start_at_180_and_365_days(spark, exports):
    export_dir = exports(
        employees=make_records(
            "start_date", ["2025-01-03"], ["2025-01-02"], ["2024-07-02"], ["2024-07-01"]
        ),
        performance_reviews=make_records(
            "employee_id submitted_date", ("004", "2025-07-01"), ("004", "2025-07-02")
        ),
        compensation_changes=make_records(
            "employee_id change_date", ("004", "2025-07-02"), ("003", "2025-01-01")
        ),
    )
    eligible_df = queries.review_and_raise_eligibility(spark, export_dir)
    assert collect_by_key(eligible_df, *eligible_df.columns[2:]) == {
        "002": (180, False, None, None),
        "003": (364, False, None, date(2025, 1, 1)),
        "004": (365, True, date(2025, 7, 1), None),
    }


def test_pay_progression_orders_same_day_changes_by_id_and_flags_chain_breaks(
    spark, exports
):
    changes = make_records(
        "change_id employee_id change_date old_salary new_salary",
        *[("b", "P", "2024-01-01", "110", "99")] * 2,
        ("a", "P", "2024-01-01", "100", "110"),
        ("incomplete", "P", "2024-03-01", "99", "n/a"),
        ("c", "P", "2024-06-01", "0", "150"),
    )
    history_df = queries.pay_progression(spark, exports(compensation_changes=changes))
    assert collect_by_key(
        history_df,
        "change_number",
        "valid_to",
        "raise_pct",
        "total_growth_pct",
        "chain_break",
    ) == {
        "a": (1, date(2024, 1, 1), 10.0, 10.0, False),
        "b": (2, date(2024, 6, 1), -10.0, -1.0, False),
        "c": (3, None, None, 50.0, True),
    }


def test_team_profile_weights_active_direct_reports_equally(spark, exports):
    export_dir = exports(
        employees=make_records(
            "employee_id manager_id status",
            ("boss", "boss", "active"),
            ("lead", "boss", "terminated"),
            *((employee_id, "lead", " Active") for employee_id in "abcd"),
            ("e", "boss", "active"),
            ("f", "gone", "active"),
        ),
        performance_reviews=make_records(
            "employee_id rating",
            ("a", "1"),
            ("a", "1"),
            ("a", "4"),
            ("b", "5"),
            ("c", "n/a"),
        ),
    )
    expected = [
        ("lead", None, 4, 2, 3.5, 2.5, 3.5),
        ("boss", None, 1, 0, None, 2.5, 3.5),
    ]
    assert_same_rows(
        collect_rows(queries.manager_team_profile(spark, export_dir)), expected
    )


def test_counts_exits_1_to_90_days_after_review(spark, exports):
    employees = [
        ("terminated", "2025-04-03", "Involuntary_Performance"),
        ("terminated", "2025-07-01", None),
        ("terminated", "2025-07-02", "voluntary_resignation"),
        ("on_notice", "2025-05-01", "voluntary_resignation"),
        ("terminated", "2025-04-02", "retirement"),
        ("terminated", None, "retirement"),
    ]
    reviews = [(f"00{n}", "1", "2025-04-02") for n in range(1, 8)]
    export_dir = exports(
        employees=make_records(
            "status termination_date termination_reason", *employees
        ),
        performance_reviews=make_records(
            "employee_id rating submitted_date",
            *reviews,
            ("003", "1", "2025-04-03"),
            ("003", "0", "2025-01-01"),
        ),
    )
    assert collect_rows(queries.exits_after_review(spark, export_dir)) == [
        (None, 1, 4, 2, 0, 1, 1, 50.0)
    ]
