"""Test the data quality queries against hand-computed edge cases. All personal data is synthetic."""

from datetime import date
from decimal import Decimal

from hirelake.plans.review import validate_exports
from hirelake.quality import queries
from hirelake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_by_key, make_records, collect_rows

EVENT_COLUMNS = "event_id application_id to_stage event_date"


def test_ambiguous_date_resolves_when_exactly_one_format_is_within_bounds(
    spark, exports
):
    export_dir = exports(
        applications=make_records(
            "application_id application_date",
            ("A", "2024-04-05"),
            ("B", "2024-05-04"),
            ("C", "1/2/2024"),
        ),
        stage_events=make_records(
            EVENT_COLUMNS,
            *[("on the lower bound", "A", "Resume Screen", " 05/04/2024")] * 2,
            ("certain", "A", "Offer", "2024-05-03"),
            ("neither", "A", "cv review", "01/02/2024"),
            ("no order", "A", "Coffee Chat", "05/04/2024"),
            ("month first", "B", "Resume Screen", "05/04/2024"),
            ("after a guess", "C", "Offer", "05/04/2024"),
            ("same both ways", "C", "Offer", "06/06/2024"),
            ("homeless", None, "Offer", "05/04/2024"),
            ("homeless too", None, "Applied", "2024-05-01"),
        ),
    )
    april_5 = date(2024, 4, 5)
    may_4 = date(2024, 5, 4)
    offer_date = date(2024, 5, 3)
    resolved_df = queries.resolve_ambiguous_dates(spark, export_dir)
    assert collect_by_key(
        resolved_df, "lower_bound", "upper_bound", "event_date", "resolution"
    ) == {
        "on the lower bound": (april_5, offer_date, april_5, "DAY_FIRST"),
        "neither": (april_5, offer_date, None, "DATE_AMBIGUOUS"),
        "no order": (april_5, None, None, "DATE_AMBIGUOUS"),
        "month first": (may_4, None, may_4, "MONTH_FIRST"),
        "after a guess": (None, None, None, "DATE_AMBIGUOUS"),
        "homeless": (None, None, None, "DATE_AMBIGUOUS"),
    }


def test_chronology_errors_flag_only_events_strictly_before_lower_bound(spark, exports):
    export_dir = exports(
        applications=make_records(
            "application_id application_date", ("A", "2024-03-10")
        ),
        stage_events=make_records(
            EVENT_COLUMNS,
            ("same day", "A", "Applied", "2024-03-10"),
            ("screen", "A", "Resume Screen", "2024-03-20"),
            ("same stage", "A", "cv screen", "2024-03-15"),
            *[("a day early", "A", "Offer", "19/03/2024")] * 2,
            ("on the bound", "A", "Hired", "2024-03-20"),
            ("no order", "A", "Coffee Chat", "2024-03-09"),
            ("stray", "gone", "Applied", "2042-01-01"),
            ("after the stray", "gone", "Offer", "2024-03-01"),
            ("homeless", None, "Applied", "2042-01-01"),
            ("homeless too", None, "Offer", "2024-03-01"),
        ),
    )
    assert collect_by_key(
        queries.chronology_errors(spark, export_dir),
        "event_date",
        "application_date",
        "earlier_stage_date",
    ) == {
        "a day early": (date(2024, 3, 19), date(2024, 3, 10), date(2024, 3, 20)),
        "no order": (date(2024, 3, 9), date(2024, 3, 10), None),
        "after the stray": (date(2024, 3, 1), None, date(2042, 1, 1)),
    }


def test_low_salary_is_treated_as_monthly_only_if_annualized_amount_is_in_band(
    spark, exports
):
    # The salary band for IC1 in Lithuania is 24,000 to 36,000.
    cases = {
        ("2000", "annual", "full_time", "Lithuania"): (
            24_000,
            "PROBABLE_MONTHLY_ENTRY",
        ),
        ("3000", " Annual", "FULL_TIME", " lithuania"): (
            36_000,
            "PROBABLE_MONTHLY_ENTRY",
        ),
        ("1999.99", "annual", "full_time", "Lithuania"): (
            Decimal("1999.99"),
            "SALARY_REVIEW_NEEDED",
        ),
        ("3000.01", "annual", "full_time", "Lithuania"): (
            Decimal("3000.01"),
            "SALARY_REVIEW_NEEDED",
        ),
        ("14999", "annual", "full_time", "Peru"): (14_999, "SALARY_REVIEW_NEEDED"),
        ("15000", "annual", "full_time", "Peru"): (15_000, ""),
        ("2500", "annual", "part_time", "Lithuania"): (2500, ""),
        ("90000", "monthly", None, None): (1_080_000, "MONTHLY_CONVERTED"),
        ("2,500", "monthly", "full_time", "Lithuania"): (None, "SALARY_REVIEW_NEEDED"),
    }
    columns = "salary_amount salary_type employment_type location_country job_level"
    result_df = queries.salary_band_check(
        spark,
        exports(employees=make_records(columns, *((*case, "IC1") for case in cases))),
    )
    assert collect_rows(
        result_df.orderBy("employee_id"), "annual_amount", "salary_flag"
    ) == list(cases.values())


def test_missing_stage_count_depends_on_role(spark, exports):
    jobs = [
        ("tech", " technology", "IC3"),
        ("product", "Product", "ic3"),
        ("sales", "Commercial", "ic1"),
    ]
    export_dir = exports(
        job_requisitions=make_records("job_id department job_level", *jobs),
        applications=make_records(
            "application_id job_id",
            *(
                (job_id, job_id)
                for job_id in ("tech", "product", "sales", "gone", "new")
            ),
        ),
        stage_events=make_records(
            "application_id from_stage to_stage",
            *((job_id, "Applied", "Offer") for job_id, _, _ in jobs),
            ("sales", "Applied", "Resume Screen"),
            ("gone", "Applied", "Recruiter Screen"),
        ),
    )
    skips_df = queries.application_stage_skips(spark, export_dir)
    assert collect_by_key(
        skips_df, "has_stage_skip", "furthest_stage", "missing_stages"
    ) == {
        "tech": (True, 8, 7),
        "product": (True, 8, 6),
        "sales": (True, 8, 3),
        "gone": (False, 2, 1),
        "new": (False, None, 0),
    }


def test_open_requisition_closes_on_latest_confirmed_start_date(spark, exports):
    hires = [
        ("open", "A"),
        ("open", "A"),
        ("open", "B"),
        ("held", "A"),
        ("undated", "C"),
    ]
    export_dir = exports(
        job_requisitions=make_records(
            "job_id status requisition_close_date",
            ("open", "OPEN", None),
            ("held", "on_hold", "2024-01-01"),
            ("undated", "open", None),
        ),
        applications=make_records(
            "job_id candidate_id hired",
            *((*hire, "true") for hire in hires),
            ("undated", "A", "false"),
        ),
        employees=make_records(
            "ats_candidate_id start_date",
            ("A", "2024-05-01"),
            ("B", "2026-01-01"),
            ("C", "TBD"),
        ),
    )
    assert_same_rows(
        collect_rows(queries.reconcile_requisitions(spark, export_dir)),
        [
            ("open", "open", "filled", date(2026, 1, 1), 2, "STATUS_MISMATCH"),
            ("held", "on_hold", "on_hold", date(2024, 1, 1), 1, ""),
            ("undated", "open", "open", None, 0, ""),
        ],
    )


def test_only_generic_linkedin_source_is_refined_by_subtype(spark, exports):
    cases = {
        ("LinkedIn", " Sponsored Job"): ("LinkedIn Paid", True),
        ("li", "inmail outreach"): ("LinkedIn Recruiter", True),
        ("linkedin", None): ("LinkedIn Organic", False),
        (" LINKEDIN ORGANIC", "sponsored job"): ("LinkedIn Organic", False),
        (None, "sponsored job"): ("Other", False),
    }
    refined_df = queries.refine_source_by_subtype(
        spark, exports(applications=make_records("source source_subtype", *cases))
    )
    assert collect_rows(refined_df, "refined_source", "changed") == list(cases.values())


def test_data_quality_report_counts_each_issue_against_its_source_table(spark, exports):
    export_dir = exports(
        job_requisitions=make_records(
            "status requisition_open_date",
            ("open", "2025-03-02"),
            ("open", "2025-03-03"),
        ),
        candidates=make_records("email", ["a@x.test"], ["A@x.test "], [None], [None]),
        applications=make_records(
            "application_date source",
            ("13/03/2024", "Indeed"),
            ("TBD", "indeed"),
            ("2024-03-01", None),
        ),
        stage_events=make_records(
            "application_id from_stage to_stage event_date event_type",
            ("001", "Applied", "Offer", "2024-03-12", "rejected"),
            ("002", "Applied", "cv review", None, "withdrawn"),
            ("002", " Applied", "Recruiter Screen", None, "advanced"),
        ),
        offers=make_records("offer_amount", ["47300"], ["47.3K"], [None]),
        employees=make_records(
            "department salary_type ats_candidate_id start_date status location_city location_country",
            ("HR", "monthly", None, "2023-12-31", "terminated", "Remote", "Poland"),
            ("Finance", "annual", None, "2024-01-01", "active", "Riga", "Latvia"),
        ),
        headcount_plan=make_records(
            "department quarter headcount_approved",
            ("Engineering & Product", "Q2_2024", "tbd"),
            ("Finance", "Q2_2024", "nan"),
        ),
    )
    assert collect_by_key(
        queries.data_quality_report(spark, export_dir), "affected_rows", "total_rows"
    ) == {
        **dict.fromkeys(["ATS-02", "ATS-03", "ATS-06", "ATS-08", "ATS-09"], (1, 3)),
        **dict.fromkeys(["ATS-01", "ATS-05"], (2, 3)),
        **dict.fromkeys(
            ["ATS-07", "HRIS-01", "HRIS-02", "HRIS-04", "HRIS-05", "HRIS-06"], (1, 2)
        ),
        **dict.fromkeys(["PLAN-01", "PLAN-02", "PLAN-03"], (1, 2)),
        "ATS-04": (2, 4),
        "HRIS-03": (2, 2),
    }


def test_counts_null_and_orphan_foreign_keys_using_exact_match(spark, exports):
    offers = make_records("application_id", ["A"], ["a"], ["a"], ["A "], ["nan"], [""])
    reference_counts = collect_rows(
        queries.orphan_references(
            spark,
            exports(applications=make_records("application_id", ["A"]), offers=offers),
        )
    )
    assert len(reference_counts) == 9
    assert {
        ("offers", "application_id", 6, 2, 3, 2),
        ("applications", "job_id", 1, 1, 0, 0),
    } < set(reference_counts)
    assert ("employees", "manager_id", 0, 0, 0, 0) in reference_counts


def test_unmapped_values_are_reported_trimmed_and_lowercased(spark, exports):
    export_dir = exports(
        applications=make_records(
            "source", ["Fair"], [" FAIR "], ["  "], ["other"], ["None"], ["Offer"]
        ),
        stage_events=make_records(
            "from_stage to_stage", ("PANEL ", "Coffee"), (None, "Indeed")
        ),
    )
    expected_sources = [
        ("source", value, "UNMAPPED_SOURCE", row_count)
        for value, row_count in (("fair", 2), ("", 1), ("offer", 1))
    ]
    expected_stages = [
        ("to_stage", value, "UNMAPPED_STAGE", 1) for value in ("coffee", "indeed")
    ]
    assert_same_rows(
        collect_rows(queries.unmapped_values_review(spark, export_dir)),
        expected_sources + expected_stages,
    )


def test_dataset_rates_apply_case_sensitivity_per_metric(spark, exports):
    applications = [
        ("Employee Referral", "true"),
        ("EE Ref", "TRUE"),
        ("REFERRAL", "no"),
        (" indeed", "no"),
        (None, "no"),
    ]
    export_dir = exports(
        applications=make_records("source hired", *applications),
        offers=make_records("offer_status", [" Accepted"], [None]),
        stage_events=make_records(
            "event_type rejection_reason",
            ("Rejected", "nan"),
            ("rejected", " "),
            ("withdrawn", None),
        ),
    )
    assert collect_by_key(
        queries.dataset_rates(spark, export_dir), "numerator", "denominator", "rate"
    ) == {
        "referral_applications": (2, 5, 0.4),
        "referral_hires": (1, 2, 0.5),
        "non_canonical_source": (4, 5, 0.8),
        "canonical_source_any_case": (2, 5, 0.4),
        "offer_acceptance": (1, 2, 0.5),
        "ats_link": (0, 0, None),
        "missing_rejection_reason": (1, 2, 0.5),
    }


def test_ramp_coverage_counts_unparseable_values_as_populated(spark, exports):
    employees = make_records(
        "department quota_carrying ramp_target_days ramp_actual_days status manager_change_date",
        (" GROWTH", "True", "60.0", "tbd", "Terminated", None),
        ("Growth", "yes", "60.0", "nan", "active", None),
        ("Commercial", "true", "60.0", "75.0", "terminated", "soon"),
        (None, None, None, None, None, "None"),
    )
    assert collect_rows(queries.ramp_coverage(spark, exports(employees=employees))) == [
        (2, 1, 2, 1, 0.5, 1, 0.5, 1, 0.25)
    ]


def test_plan_review_sorts_quarters_chronologically(spark, exports):
    plan = make_records(
        "plan_id department quarter headcount_approved",
        ("a", "Engineering & Product", "Q1_2024", None),
        ("b", " engineering & product", "Q4_2023", "5"),
        ("c", "Engineering & Product", "soon", "5"),
        ("d", "Finance", "Q3_2023", "nan"),
        ("e", "Finance", "Q3_2023", "tbd"),
    )
    assert collect_rows(
        queries.plan_review(spark, exports(headcount_plan=plan)),
        "listing",
        "position",
        "plan_id",
    ) == [
        *(
            ("adjusted_department", position, plan_id)
            for position, plan_id in enumerate("cba", 1)
        ),
        *(
            ("not_submitted", position, plan_id)
            for position, plan_id in enumerate("da", 1)
        ),
    ]


def test_validate_exports_writes_data_dictionary_violations_and_rates_per_table(
    spark, tables, tmp_path
):
    model = tables(
        employees=make_records(
            "hire_date start_date department gender salary_currency",
            ("2024-01-02", "2024-01-01", "Technology", " F", "pln"),
            ("2024-01-02", "2024-01-02", " engineering", "nan", "EUR"),
            ("2/1/2024", "2024-01-01", None, " ", "CHF"),
        ),
        performance_reviews=make_records(
            "review_id rating",
            ("a", "0"),
            ("a", "0"),
            ("b", "4.0"),
            ("c", "5"),
            ("d", None),
        ),
    )
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(
        collect_rows(validate_exports(model, warehouse)),
        [
            ("employees", "001", "start_date", "START_BEFORE_HIRE", "2024-01-01"),
            ("employees", "001", "department", "NOT_ALLOWED", "Technology"),
            ("employees", "003", "hire_date", "UNREADABLE", "2/1/2024"),
            ("employees", "003", "gender", "NOT_ALLOWED", " "),
            ("employees", "003", "salary_currency", "NOT_ALLOWED", "CHF"),
            ("performance_reviews", "a", "rating", "NOT_ALLOWED", "0"),
            ("performance_reviews", "b", "rating", "UNREADABLE", "4.0"),
        ],
    )
    violation_rates = collect_by_key(
        warehouse.read("review", "fault_shares"),
        "records",
        "faulty_records",
        "faulty_share",
    )
    assert [
        violation_rates[table]
        for table in ("employees", "performance_reviews", "offers")
    ] == [
        (3, 2, 2 / 3),
        (4, 2, 0.5),
        (0, 0, None),
    ]


def test_manual_review_queue_has_one_row_per_record_and_flag(spark, exports):
    last_names = {"C1": "Samples", "C2": "Sample", "C3": "Sampl", "C4": "Sampl"}
    export_dir = exports(
        candidates=make_records(
            "candidate_id last_name first_name email",
            *((*candidate, "Ann", "a@x.test") for candidate in last_names.items()),
        ),
        applications=make_records("source", ["Fair"], [None]),
        stage_events=make_records(
            "event_id from_stage to_stage event_date",
            *[("E", "Tea", "Coffee", "1/2/2024")] * 2,
        ),
        offers=make_records("offer_amount", ["50-60k"], ["50k"]),
        employees=make_records(
            "first_name last_name location_city", ("ann", "sample", "Oslo")
        ),
        headcount_plan=make_records("headcount_approved", ["tbd"], [None]),
    )
    duplicates = {"C1": "C2", "C2": "C1", "C3": "C2", "C4": "C2"}
    assert_same_rows(
        collect_rows(queries.manual_review_queue(spark, export_dir)),
        [
            ("stage_events", "E", "UNMAPPED_STAGE", "ATS-01", None),
            ("stage_events", "E", "DATE_AMBIGUOUS", "ATS-02", None),
            ("offers", "001", "AMOUNT_PARSE_ERROR", "ATS-03", None),
            *(
                ("candidates", record_id, "PROBABLE_DUPLICATE", "ATS-04", match_id)
                for record_id, match_id in duplicates.items()
            ),
            ("applications", "001", "UNMAPPED_SOURCE", "ATS-05", None),
            ("employees", "001", "SALARY_REVIEW_NEEDED", "HRIS-01", None),
            ("employees", "001", "PROBABLE_MATCH", "HRIS-03", "C2"),
            ("employees", "001", "LOCATION_UNKNOWN", "HRIS-06", None),
            ("headcount_plan", "002", "PLAN_NOT_SUBMITTED", "PLAN-02", None),
        ],
    )
