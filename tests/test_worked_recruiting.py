"""Test the recruiting queries against hand-computed edge cases. All personal data is synthetic."""

from datetime import date

import pytest

from hirelake.analytics import queries
from hirelake.linkage.queries import quality_of_hire_with_recovered_links
from tests.support import assert_same_rows, collect_by_key, make_records, collect_rows


def test_terminal_outcome_uses_first_matching_rule(spark, exports):
    export_dir = exports(
        job_requisitions=make_records("job_id status", ("J", " Cancelled")),
        applications=make_records(
            "job_id hired withdrawn rejected current_stage",
            *[
                ("J", hired, "true", "true", None)
                for hired in ("true", "false", "false")
            ],
            ("J", None, None, "true", "panel"),
            ("J", None, None, "true", "Offer"),
            ("J", None, None, None, None),
            ("gone", "yes", None, None, None),
        ),
        offers=make_records(
            "application_id offer_status",
            *((f"00{n}", "declined") for n in (1, 2, 3)),
            ("003", "accepted"),
        ),
    )
    assert collect_by_key(
        queries.terminal_outcomes(spark, export_dir), "outcome", "terminal_stage"
    ) == {
        "001": ("Hired", "Hired"),
        "002": ("Offer Declined", "Offer Declined"),
        "003": ("Withdrawn", "Withdrawn"),
        "004": ("Rejected", "Rejected — Final Panel"),
        "005": ("Rejected", "Rejected"),
        "006": ("Role Cancelled", "Role Cancelled"),
        "007": ("In Progress", None),
    }


def test_application_is_stalled_once_stage_sla_is_exceeded(spark, exports):
    export_dir = exports(
        job_requisitions=make_records(
            "job_id status recruiter_id", ("J", "open", "R"), ("off", "cancelled", "R")
        ),
        applications=make_records(
            "application_id job_id current_stage current_stage_date",
            ("five working days", "J", "Resume Screen", "2025-06-24"),
            ("six working days", "J", "cv review", "2025-06-23"),
            ("since a Saturday", "gone", "Resume Screen", "21/06/2025"),
            ("two days", "J", "Offer", "2025-06-29"),
            ("three days", "J", " offer", "2025-06-28"),
            ("yesterday", "J", "Applied", "2025-06-30"),
            ("tomorrow", "J", "Applied", "2025-07-02"),
            ("started", "J", "Hired", "2024-01-01"),
            ("cancelled", "off", "Offer", "2024-01-01"),
            ("declined", "J", "Offer", "2024-01-01"),
        ),
        offers=make_records("application_id offer_status", ("declined", "declined")),
    )
    stalled_df = queries.stalled_applications(spark, export_dir)
    assert collect_by_key(
        stalled_df, "recruiter_id", "stage", "waited_days", "allowed_days"
    ) == {
        "six working days": ("R", "Resume Screen", 6, 5),
        "since a Saturday": (None, "Resume Screen", 7, 5),
        "three days": ("R", "Offer", 3, 2),
        "yesterday": ("R", "Applied", 1, 0),
    }


def test_dropout_counts_applications_and_rejection_reasons_count_events(spark, exports):
    events = make_records(
        "event_id application_id to_stage event_type rejection_reason",
        *[("1", "A", "Offer", "rejected", "Pay")] * 2,
        ("2", "A", "Offer", "withdrawn", "Moved"),
        ("3", "B", "Offer", " REJECTED", "pay"),
        ("4", "B", "Offer", "rejected", " "),
        ("5", "C", "Offer", "advanced", None),
        ("6", "D", "Offer", None, None),
        *((event_id, None, "Offer", "rejected", "Pay") for event_id in "78"),
        ("9", "D", "Hired", "rejected", None),
    )
    export_dir = exports(stage_events=events)
    dropout = collect_by_key(
        queries.stage_dropout(spark, export_dir),
        "entered",
        "rejected",
        "withdrawn",
        "exited",
        "dropout_pct",
    )
    assert (len(dropout), dropout["Offer"], dropout["Applied"]) == (
        11,
        (4, 2, 1, 2, 50.0),
        (0, 0, 0, 0, None),
    )
    reasons = collect_rows(queries.rejection_reason_shares(spark, export_dir))
    assert_same_rows(
        reasons, [("Offer", "Pay", 3, 75.0, 1), ("Offer", "pay", 1, 25.0, 1)]
    )


def test_milestones_use_earliest_date_even_when_events_are_out_of_order(spark, exports):
    export_dir = exports(
        applications=make_records("hired", ["true"], ["true"], ["false"]),
        stage_events=make_records(
            "application_id to_stage event_date",
            *(
                ("001", "offer", event_date)
                for event_date in ("2024-03-09", "08/03/2024", "TBD")
            ),
            ("001", "Hired", "2014-01-01"),
            ("003", "Offer", "2024-03-01"),
        ),
    )
    assert collect_by_key(
        queries.milestone_dates(spark, export_dir),
        "offer_date",
        "accepted_date",
        "hired_date",
    ) == {
        "001": (date(2024, 3, 8), None, date(2014, 1, 1)),
        "002": (None, None, None),
    }


def test_requisition_filled_on_target_date_is_not_late(spark, exports):
    jobs = make_records(
        "status requisition_open_date requisition_close_date target_fill_date",
        ("filled", "2024-01-01", "2024-01-01", None),
        ("Filled", "2024-01-01", "2024-01-04", "2024-01-04"),
        ("filled", "2024-01-01", "2024-01-05", "2024-01-04"),
        ("filled", "2024-01-01", "2024-01-31", "TBD"),
        ("filled", "2024-01-01", "2023-12-31", None),
        ("cancelled", "2024-01-01", "2024-06-01", None),
    )
    time_to_fill_df = queries.time_to_fill_by_department(
        spark, exports(job_requisitions=jobs)
    )
    assert collect_rows(time_to_fill_df) == [(None, 4, 9.25, 3.5, 2, 1, 50.0)]


def test_trusted_hiring_speed_excludes_hires_with_unreliable_dates(spark, exports):
    start_dates = {
        "A": "01-02",
        "B": "01-12",
        "C": "12-30",
        "early": "02-01",
        "unclear": "02-01",
        "long": "12-31",
        "nil": "01-01",
    }
    export_dir = exports(
        applications=make_records(
            "application_id candidate_id hired application_date",
            *((hire_id, hire_id, "true", "2024-01-01") for hire_id in start_dates),
        ),
        employees=make_records(
            "ats_candidate_id start_date",
            *(
                (hire_id, f"2024-{month_day}")
                for hire_id, month_day in start_dates.items()
            ),
        ),
        stage_events=make_records(
            "application_id event_date",
            ("early", "2023-12-31"),
            ("unclear", "1/2/2024"),
            ("A", "13/1/2024"),
        ),
    )
    # The hires with reliable dates (A, B and C) took 1, 11 and 364 days from application to start.
    assert_same_rows(
        collect_rows(queries.trusted_hiring_speed(spark, export_dir)),
        [(None, "Other", 3, 2, 376 / 3, 11.0, 293.4)],
    )


def test_links_recovered_within_seven_days_are_attributed_to_latest_hire(
    spark, exports
):
    export_dir = exports(
        candidates=make_records(
            "candidate_id first_name last_name", ("C", "Ann", "Sample")
        ),
        applications=make_records(
            "candidate_id hired source application_date",
            ("C", "true", "agency", None),
            ("C", "true", "indeed", "2024-02-01"),
            ("C", "true", "github", "2024-02-01"),
        ),
        offers=make_records(
            "application_id offer_status accepted_date",
            ("001", "accepted", "2024-03-01"),
        ),
        employees=make_records(
            "ats_candidate_id first_name last_name hire_date",
            ("C", None, None, None),
            (None, "ann", " SAMPLE", "2024-03-08"),
            (None, "Ann", "Sample", "2024-03-09"),
        ),
        performance_reviews=make_records(
            "employee_id rating", ("001", "5"), ("002", "1"), ("002", "2"), ("003", "1")
        ),
    )
    assert collect_rows(quality_of_hire_with_recovered_links(spark, export_dir)) == [
        ("Indeed", 1, 1, 2, 3.25, 5.0)
    ]


@pytest.mark.parametrize(("copies", "is_small_sample"), [(1, True), (2, False)])
def test_executive_brief_reports_highest_attrition_department_regardless_of_size(
    spark, exports, copies, is_small_sample
):
    employees = (
        [("HR", "terminated")] * 20
        + [("Engineering", "terminated")] * 2
        + [("Engineering", "active")] * 38
    )
    findings_df = queries.executive_brief_findings(
        spark, exports(employees=make_records("department status", *employees * copies))
    )
    assert collect_by_key(findings_df, "headline", "is_small_sample") == {
        "attrition_risk": (
            "HR has lost 100.0% of its staff, against 5.0% elsewhere.",
            is_small_sample,
        )
    }
