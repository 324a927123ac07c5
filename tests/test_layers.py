"""Tests for silver and gold transformations against hand-calculated results. All personal data is synthetic."""

from dataclasses import replace
from datetime import date

from hirelake.schemas import GOLD, SILVER, schema_of
from hirelake.settings import DEFAULTS, EmergencyApproval
from hirelake.tables import Tables
from tests.support import collect_by_key, make_records, collect_rows


def test_every_table_matches_declared_schema(spark, odd_dir):
    model = Tables.from_exports(spark, odd_dir)
    for table_name in (*SILVER, *GOLD):
        assert (
            model[table_name].schema.simpleString()
            == schema_of(table_name).simpleString()
        )


def test_flags_jobs_open_for_more_than_120_days(tables):
    jobs = make_records(
        "status requisition_open_date",
        (" OPEN", "2025-03-02"),
        ("open", "2025-03-03"),
        ("filled", "2024-01-01"),
    )
    flags = collect_by_key(
        tables(job_requisitions=jobs).silver_jobs, "dq_unclosed_flag"
    )
    assert flags == {"001": "POSSIBLY_UNCLOSED", "002": "", "003": ""}


def test_flags_duplicate_emails_and_ignores_nulls(tables):
    candidates = [
        {"email": email} for email in ("A@x.test", " a@x.test", None, "nan", "b@x.test")
    ]
    flags = collect_by_key(
        tables(candidates=candidates).silver_candidates, "dq_duplicate_flag"
    )
    assert flags == {
        "001": "PROBABLE_DUPLICATE",
        "002": "PROBABLE_DUPLICATE",
        "003": "",
        "004": "",
        "005": "",
    }


def test_maps_sources_to_canonical_name_or_other(tables):
    applications = [
        {"source": source} for source in (" LI ", "Headhunter", "billboard", None)
    ]
    sources = collect_by_key(
        tables(applications=applications).silver_applications, "source"
    )
    assert list(sources.values()) == [
        "LinkedIn Organic",
        "Recruitment Agency",
        "Other",
        "Other",
    ]


def test_flags_stage_skips_and_fills_missing_rejection_reasons(tables):
    events = make_records(
        "from_stage to_stage event_type rejection_reason",
        ("HM CALL", "live coding", "Rejected", " nan "),
        ("HM CALL", "panel", "withdrawn", None),
        ("panel", "cv review", "rejected", " Pay "),
        (" Coffee Chat ", "panel", None, None),
    )
    cleaned_df = tables(stage_events=events).silver_stage_events
    assert collect_rows(
        cleaned_df, "from_stage", "dq_stage_skip_flag", "rejection_reason"
    ) == [
        ("Hiring Manager Screen", "", "REASON_NOT_RECORDED"),
        ("Hiring Manager Screen", "STAGE_SKIP_DETECTED", None),
        ("Final Panel Interview", "", " Pay "),
        ("Coffee Chat", "", None),
    ]


def test_normalises_locations(tables):
    employees = make_records(
        "location_city location_country",
        ("Remote", None),
        (" Riga", " "),
        ("Oslo", None),
        ("Riga", "Peru "),
    )
    assert collect_rows(
        tables(employees=employees).silver_employees,
        "location_city",
        "location_country",
        "is_remote",
    ) == [
        (None, None, True),
        ("Riga", "Latvia", False),
        ("Oslo", "LOCATION_UNKNOWN", False),
        ("Riga", "Peru", False),
    ]


def test_annualises_salaries(tables):
    employees = make_records(
        "salary_amount salary_type employment_type",
        ("3000", "monthly", "contractor"),
        ("9999", "annual", "full_time"),
        ("10000", "annual", "full_time"),
        ("5000", "annual", "contractor"),
        (None, "Monthly", None),
    )
    assert collect_rows(
        tables(employees=employees).silver_employees, "salary_amount", "salary_dq_flag"
    ) == [
        (36_000, "MONTHLY_CONVERTED"),
        (119_988, "PROBABLE_MONTHLY_CONVERTED"),
        (10_000, ""),
        (5000, ""),
        (None, "MONTHLY_CONVERTED"),
    ]


def test_pre_ats_requires_start_before_cutoff_and_no_candidate_id(tables):
    employees = make_records(
        "start_date ats_candidate_id",
        ("2023-12-31", ""),
        ("2024-01-01", None),
        ("2020-01-01", "C"),
        (None, None),
    )
    assert list(
        collect_by_key(tables(employees=employees).silver_employees, "pre_ats").values()
    ) == [True, False, False, False]


def test_plan_variance_includes_emergency_approvals_and_is_null_without_plan(tables):
    plan = make_records(
        "department quarter headcount_approved headcount_actual",
        ("engineering & product", "Q2_2024", "3.0", "8"),
        ("Finance", "Q1_2027", "0.0", "5"),
        ("Labs ", "Q1_2024", None, "5"),
        ("HR & Legal", "soon", "tbd", "5"),
    )
    columns = (
        "department_canonical",
        "headcount_variance",
        "headcount_variance_pct",
        "dq_plan_flag",
        "quarter_date_key",
    )
    assert collect_rows(tables(headcount_plan=plan).fact_headcount, *columns) == [
        ("Technology / Product", -2, -20.0, "", 20240401),
        ("Finance", 5, None, "", None),
        ("Labs", None, None, "PLAN_NOT_SUBMITTED", 20240101),
        ("People / Legal and Compliance", None, None, "", None),
    ]


def test_custom_settings_override_defaults(spark, exports):
    data_dir = exports(
        job_requisitions=make_records(
            "status requisition_open_date", ("open", "2025-06-01")
        ),
        headcount_plan=make_records(
            "department quarter headcount_approved", ("Finance", "Q1_2026", "10")
        ),
    )
    settings = replace(
        DEFAULTS,
        as_of=date(2026, 1, 1),
        emergency_approvals=(EmergencyApproval("FINANCE", "q1_2026", 2),),
    )
    model = Tables.from_exports(spark, data_dir, settings)
    assert collect_rows(model.silver_jobs, "dq_unclosed_flag") == [
        ("POSSIBLY_UNCLOSED",)
    ]
    assert collect_rows(model.silver_headcount_plan, "headcount_total_approved") == [
        (12,)
    ]


def test_links_only_hired_applications_and_selects_top_ranked_offer(tables):
    model = tables(
        applications=make_records(
            "candidate_id hired application_date",
            ("C", "True", "2022-12-31"),
            ("C", "False", "1/1/2023"),
        ),
        employees=make_records("ats_candidate_id start_date", ("C", "2023-01-30")),
        performance_reviews=make_records(
            "employee_id rating", ("001", "5"), ("001", "2"), ("001", "4.0")
        ),
        offers=make_records(
            "application_id offer_status offer_amount",
            ("001", "expired", "1"),
            ("001", "declined", "2"),
            ("001", "Accepted", "3"),
            ("001", "accepted", "4"),
        ),
    )
    facts = collect_by_key(
        model.fact_applications,
        "application_date_key",
        "days_to_hire",
        "avg_performance_rating",
        "offer_amount",
    )
    assert facts == {"001": (None, 30, 3.5, 3), "002": (20230101, None, None, None)}


def test_orphaned_job_key_is_kept_on_offers_and_null_on_stage_events(tables):
    child_records = [{"application_id": "001"}]
    model = tables(
        applications=[{"job_id": "gone"}],
        offers=child_records,
        stage_events=child_records,
    )
    assert collect_rows(model.fact_offers, "job_key") == [("gone",)]
    assert collect_rows(model.fact_stage_events, "job_key", "application_hired") == [
        (None, False)
    ]


def test_days_in_stage_orders_events_by_date_not_stage(tables):
    events = make_records(
        "application_id to_stage event_date",
        ("A", "Resume Screen", "2024-01-10"),
        ("A", "Recruiter Screen", "2024-01-05"),
        ("A", "Hiring Manager Screen", "2024-01-12"),
    )
    assert collect_by_key(
        tables(stage_events=events).fact_stage_events, "days_in_stage"
    ) == {"001": 2, "002": 5, "003": None}


def test_full_names_are_never_null(tables):
    candidates = make_records("first_name last_name", ("Ada", None), (None, None))
    assert collect_by_key(tables(candidates=candidates).dim_candidate, "full_name") == {
        "001": "Ada ",
        "002": " ",
    }
